"""Keyed tables that a stream keeps up to date.

Every batch writes the rows of the keys it changes into a folder of its own and
leaves the earlier ones alone, so a batch writes as much as it changes. The rows
of a key are those of the last batch that wrote it. After some batches the whole
table is written once more, and reading starts there.

A write that was cut off has no success mark and is not read; when the batch is
replayed, it starts from the batches before it and writes its folder again.
Folders older than the last whole table are no longer read and can be deleted
by the storage's retention rules.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog.sinks.tables import hadoop_path

_BATCH = "_batch"
# Batches after which the whole table is written.
WHOLE_AFTER = 20


def _finished(spark: SparkSession, folder: str, first: int, end: int | None) -> list[int]:
    """The batches from `first` to before `end` whose folder was written to its end."""
    fs, path = hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    batches = [int(entry.getPath().getName()) for entry in fs.listStatus(path)]
    return sorted(b for b in batches if b >= first and (end is None or b < end)
                  and fs.exists(hadoop_path(spark, f"{folder}/{b}/_SUCCESS")[1]))


def _folders(spark: SparkSession, path: str, end: int | None) -> list[str]:
    whole = _finished(spark, f"{path}/whole", 0, end)[-1:]
    changes = _finished(spark, f"{path}/changes", whole[0] + 1 if whole else 0, end)
    return [*[f"{path}/whole/{b}" for b in whole], *[f"{path}/changes/{b}" for b in changes]]


def _latest(spark: SparkSession, folders: list[str], schema: str, keys: Sequence[str], touched: DataFrame | None) -> DataFrame:
    rows = spark.read.schema(f"{schema}, {_BATCH} bigint").parquet(*folders)
    columns = rows.columns
    if touched is not None:
        rows = rows.join(touched, touched.columns, "left_semi")
    if len(folders) == 1:
        return rows
    # Found by an aggregate, as a window would bring all rows of a key into one task.
    last = rows.groupBy(*[F.col(k).alias(f"_last_{k}") for k in keys]).agg(F.max(_BATCH).alias("_last"))
    same_key = [F.col(k).eqNullSafe(F.col(f"_last_{k}")) for k in keys]
    return rows.join(last, [*same_key, F.col(_BATCH) == F.col("_last")], "left_semi").select(*columns)


def read_state(spark: SparkSession, path: str, schema: str, keys: Sequence[str], end: int | None = None,
               touched: DataFrame | None = None) -> DataFrame:
    """The table as it was before batch `end`, or as it is now; empty before the first batch.

    `touched` holds distinct values of some of the keys and limits the rows to these.
    """
    folders = _folders(spark, path, end)
    if not folders:
        return spark.createDataFrame([], schema)
    return _latest(spark, folders, schema, keys, touched).drop(_BATCH)


def write_state(changed: DataFrame, path: str, schema: str, keys: Sequence[str], batch_id: int) -> None:
    """Replace the rows of every key in `changed`; rerunning a batch leaves the same table."""
    spark = changed.sparkSession
    columns = spark.createDataFrame([], schema).columns
    changed.select(*columns, F.lit(batch_id).cast("bigint").alias(_BATCH)).write.mode("overwrite").parquet(
        f"{path}/changes/{batch_id}")
    folders = _folders(spark, path, batch_id + 1)
    if len(folders) > WHOLE_AFTER:
        _latest(spark, folders, schema, keys, None).write.mode("overwrite").parquet(f"{path}/whole/{batch_id}")
