"""Parquet readers with declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from learnlog import schema


def read_answer_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw answer log: id, guid, actorguid, levelguid, interaction."""
    return spread(spark.read.schema(schema.ANSWER_LOG).parquet(path))


def spread(df: DataFrame) -> DataFrame:
    """Give a scan at least as many partitions as the cluster has cores.

    A log split into fewer input partitions than cores (one small file, one
    row group) would parse on a single core; it is spread round-robin first.
    A large log already scans into many partitions and is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_level_exports(spark: SparkSession, path: str) -> DataFrame:
    """Level catalog export documents: export_name, exported_at, levels."""
    return spark.read.schema(schema.LEVEL_EXPORTS).parquet(path)


def read_learner_accounts(spark: SparkSession, path: str) -> DataFrame:
    """Learner accounts: email, name (first name), surname."""
    return spark.read.schema(schema.LEARNER_ACCOUNTS).parquet(path)


def read_answers(spark: SparkSession, path: str) -> DataFrame:
    """A canonical answer table written by the ingest job."""
    return spark.read.schema(schema.ANSWERS).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one Parquet table in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
