"""Declared schemas of the inputs and of the canonical answer table.

Payloads are never read with schema inference: the raw log, the catalog
documents and the account table all have fixed schemas here.
"""

from pyspark.sql import types as T

# Raw answer log, one row per received answer.
ANSWER_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("guid", T.StringType()),
    T.StructField("actorguid", T.StringType()),
    T.StructField("levelguid", T.StringType()),
    T.StructField("interaction", T.StringType()),
])

# Canonical answers: one validated answer per row. `seq` is the log's
# arrival id and only ever breaks ties.
ANSWERS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("actor_id", T.StringType()),
    T.StructField("level_id", T.StringType()),
    T.StructField("rule_id", T.StringType()),
    T.StructField("exercise_id", T.StringType()),
    T.StructField("correct", T.BooleanType()),
    T.StructField("progress", T.DoubleType()),
    T.StructField("ts_ms", T.LongType()),
])
ANSWER_COLUMNS = [f.name for f in ANSWERS.fields]

# Rejected log rows with the reason they were rejected.
REJECTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("actor_id", T.StringType()),
    T.StructField("level_id", T.StringType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])
REJECT_COLUMNS = [f.name for f in REJECTS.fields]

# What became of a log's rows: one row per outcome.
LEDGER = T.StructType([
    T.StructField("outcome", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("share", T.DoubleType()),
    T.StructField("first_seq", T.LongType()),
    T.StructField("last_seq", T.LongType()),
])

# Level catalog export documents.
LEVEL_EXPORTS = T.StructType([
    T.StructField("export_name", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("levels", T.ArrayType(T.StructType([T.StructField("guid", T.StringType())]))),
])

LEARNER_ACCOUNTS = T.StructType([
    T.StructField("email", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("surname", T.StringType()),
])

# One answer of a rule history.
ANSWER_POINT = T.StructType([
    T.StructField("ts_ms", T.LongType()),
    T.StructField("correct", T.BooleanType()),
])

LEVEL_REPORT = T.StructType([
    T.StructField("progress", T.DoubleType()),
    T.StructField("completed_ms", T.LongType()),
    T.StructField("rules", T.MapType(T.StringType(), T.BooleanType())),
])

REPORT_FLAT_COLUMNS = [
    "actor_id", "training_ms", "last_use_s", "global_progress", "known_rules", "total_rules",
]


def dated(rows: T.StructType, day: str) -> T.StructType:
    """The schema of rows that are stored in a partition for each `day`."""
    return T.StructType([*rows.fields, T.StructField(day, T.DateType())])
