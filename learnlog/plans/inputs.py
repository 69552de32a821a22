"""Loading the input tables of a job from a folder of Parquet tables."""

import zlib

from pyspark.sql import DataFrame, SparkSession

from learnlog.operators.ingest import QUARANTINE, canonical_answers
from learnlog.runtime import materialize, warehouse_path
from learnlog.sources.catalog import load_level_catalog
from learnlog.sources.tables import read_answer_log, read_learner_accounts, read_level_exports, table_path


def answer_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_answer_log(spark, table_path(tables_dir, "answer_log"))


def answers(spark: SparkSession, tables_dir: str, mode: str = QUARANTINE, reuse: bool = True) -> DataFrame:
    """Valid answers of the raw log.

    Jobs over a raw log default to quarantine mode: invalid rows are left out
    (the ingest job keeps them). With `reuse`, the payloads are parsed once and
    the answers staged as Parquet, so a job with several branches does not
    parse the log once per branch.
    """
    parsed = canonical_answers(answer_log(spark, tables_dir), mode)
    return materialize(parsed, "answers") if reuse else parsed


def catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_level_catalog(read_level_exports(spark, table_path(tables_dir, "level_exports")))


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_learner_accounts(spark, table_path(tables_dir, "learner_accounts"))


def output_root(spark: SparkSession, tables_dir: str, job: str) -> str:
    """Where a job over `tables_dir` writes its tables: a folder of the
    warehouse named after the job and the input folder."""
    tag = f"{tables_dir.rstrip('/').rsplit('/', 1)[-1]}-{zlib.crc32(tables_dir.encode()):08x}"
    return warehouse_path(spark, "learnlog", job, tag)
