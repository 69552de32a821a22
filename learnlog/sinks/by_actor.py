"""The answer table laid out by learner and hour.

Rows are bucketed by (actor, hour), so jobs that scan each learner's answers hour by hour
find them in place, and a very active learner is spread over all buckets. Folders group
the learners, and files are sorted by learner, so reading one of them skips most others.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import SCAN_BUCKET_MS

HOUR = "hour_ms"
ACTOR_GROUP = "actor_group"
ACTOR_GROUPS = 16


def group_of(actor_id: Column) -> Column:
    return F.pmod(F.xxhash64(actor_id), F.lit(ACTOR_GROUPS)).cast("int")


def store_by_actor(answers: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write the answers with hour_ms, the start of their hour, as the catalog table `table`
    with its files at `path`. Earlier rows of the table are replaced.

    `buckets` is the number of tasks that later jobs over learners run with; by default
    the session's number of shuffle partitions. hour_ms is NULL in the one hour that
    begins before the least bigint.
    """
    spark = answers.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hour = F.try_subtract(F.col("ts_ms"), F.pmod(F.col("ts_ms"), F.lit(SCAN_BUCKET_MS).cast("bigint")))
    rows = answers.withColumn(HOUR, hour).withColumn(ACTOR_GROUP, group_of(F.col("actor_id")))
    (
        rows.repartition(buckets, "actor_id", HOUR)
        .write.mode("overwrite").format("parquet").option("path", path)
        .partitionBy(ACTOR_GROUP).bucketBy(buckets, "actor_id", HOUR).sortBy("actor_id", "ts_ms")
        .saveAsTable(table)
    )
    return spark.table(table)


def read_actor(stored: DataFrame, actor_id: str) -> DataFrame:
    """All answers of one actor, matched as exact text, from the actor's folder alone."""
    own = F.lit(actor_id)
    return stored.where((F.col(ACTOR_GROUP) == group_of(own)) & (F.col("actor_id") == own)).drop(HOUR, ACTOR_GROUP)
