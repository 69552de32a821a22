"""Table writers: partition replacement, keyed upserts, and the JSON Lines and
CSV exports of the daily report."""
