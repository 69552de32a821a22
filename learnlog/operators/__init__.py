"""DataFrame transformations. Each takes DataFrames (and plain parameters) and
returns a lazy DataFrame; none of them runs an action."""
