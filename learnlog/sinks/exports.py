"""JSON Lines and CSV exports of the daily report."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlog.schema import REPORT_FLAT_COLUMNS
from learnlog.sinks.tables import replace_values, table_exists

# The report's JSON field names.
REPORT_JSON = T.StructType([
    T.StructField("userId", T.StringType()),
    T.StructField("trainingDuration", T.LongType()),
    T.StructField("completionPercentage", T.DoubleType()),
    T.StructField("lastUseDate", T.LongType()),
    T.StructField("knownRulesNbr", T.LongType()),
    T.StructField("totalRulesNbr", T.LongType()),
    T.StructField("levelsProgress", T.MapType(T.StringType(), T.StructType([
        T.StructField("completionPercentage", T.DoubleType()),
        T.StructField("completionDate", T.LongType()),
        T.StructField("rules", T.MapType(T.StringType(), T.BooleanType())),
    ]))),
])

# CSV text is written unchanged: no trimming, and standard "" quote escaping.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def report_as_json_fields(report: DataFrame) -> DataFrame:
    """Rename the report's columns to its JSON field names."""
    levels = F.transform_values(
        "levels",
        lambda _, v: F.struct(
            v["progress"].alias("completionPercentage"),
            v["completed_ms"].alias("completionDate"),
            v["rules"].alias("rules"),
        ),
    )
    return report.select(
        F.col("actor_id").alias("userId"),
        F.col("training_ms").alias("trainingDuration"),
        F.col("global_progress").alias("completionPercentage"),
        F.col("last_use_s").alias("lastUseDate"),
        F.col("known_rules").alias("knownRulesNbr"),
        F.col("total_rules").alias("totalRulesNbr"),
        levels.alias("levelsProgress"),
    )


def write_report_json(report: DataFrame, path: str, day: datetime.date) -> str:
    """Write the report as JSON Lines under `path/report_day=YYYY-MM-DD`, replacing
    that day's rows only. Null values are left out of the objects."""
    out = report_as_json_fields(report).withColumn("report_day", F.lit(day))
    replace_values(out, path, "report_day", [day], fmt="json", ignoreNullFields="true", encoding="UTF-8")
    return f"{path.rstrip('/')}/report_day={day.isoformat()}"


def read_report_json(spark: SparkSession, day_path: str) -> DataFrame:
    """The rows of one day's folder; none when a day without rows never had one."""
    if not table_exists(spark, day_path):
        return spark.createDataFrame([], REPORT_JSON)
    return spark.read.schema(REPORT_JSON).json(day_path)


def write_report_csv(flat: DataFrame, path: str, export_date: datetime.date, mode: str = "replace_partition") -> None:
    """Write the report's flat columns as CSV with a header into `path/export_date=YYYY-MM-DD`.

    mode "replace_partition" (the default) replaces that date only, "append"
    adds files, "error" fails when the table exists.
    """
    out = flat.select(*REPORT_FLAT_COLUMNS).withColumn("export_date", F.lit(export_date))
    if mode == "replace_partition":
        replace_values(out, path, "export_date", [export_date], fmt="csv", **CSV_OPTIONS)
    elif mode in ("append", "error", "errorifexists", "ignore"):
        out.write.format("csv").mode(mode).options(**CSV_OPTIONS).partitionBy("export_date").save(path)
    else:
        raise ValueError(f"unknown save mode {mode!r}")


CSV_SCHEMA = T.StructType([
    T.StructField("actor_id", T.StringType()),
    T.StructField("training_ms", T.LongType()),
    T.StructField("last_use_s", T.LongType()),
    T.StructField("global_progress", T.DoubleType()),
    T.StructField("known_rules", T.LongType()),
    T.StructField("total_rules", T.LongType()),
    T.StructField("export_date", T.DateType()),
])


def read_report_csv(spark: SparkSession, path: str, export_date: datetime.date) -> DataFrame:
    """One date's partition of the CSV export, read back with its declared schema."""
    return (
        spark.read.schema(CSV_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .csv(path)
        .where(F.col("export_date") == F.lit(export_date))
    )
