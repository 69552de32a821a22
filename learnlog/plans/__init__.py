"""End-to-end jobs. Each job takes a Spark session and the folder that holds
the input tables (answer_log, level_exports, learner_accounts as Parquet),
runs one query with its default parameters and returns a DataFrame."""
