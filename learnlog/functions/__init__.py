"""Column expressions used by the operators. Every function returns a Column
built from Spark's built-in functions, so it stays inside whole-stage codegen."""
