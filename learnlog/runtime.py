"""Helpers that depend on the running Spark session: where durable scratch
data goes, materializing a reused intermediate, and size-checked broadcasts."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session (`spark.checkpoint.dir`).

    When the session names none, a folder under the warehouse directory is
    registered instead; on a cluster the warehouse lives on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_path(spark, "_checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_path(spark: SparkSession, *parts: str) -> str:
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return "/".join([root, *parts])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint directory."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage(df: DataFrame, name: str = "stage") -> tuple[DataFrame, str]:
    """Write `df` as Parquet to a fresh folder under the checkpoint directory;
    returns a DataFrame reading it back and the folder, which the caller may
    remove with `remove_stage` once nothing reads it any more."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a folder that `stage` created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write `df` as Parquet to a fresh folder under the checkpoint directory
    and return a DataFrame that reads it back.

    Used for an intermediate that several branches of one job reuse (the
    parsed answers of a raw log): it is computed once, its lineage is cut, a
    lost executor does not force a recomputation from the raw log, and each
    branch reads only the columns it needs.
    """
    return stage(df, name)[0]


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast only when the DataFrame has at most `max_rows` rows.

    The row count is checked with a bounded scan, so the check costs at most
    `max_rows + 1` rows. Above the bound the plain DataFrame is returned and the
    join shuffles.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
