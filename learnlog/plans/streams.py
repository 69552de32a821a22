"""Streaming jobs over a folder of tables: each streams the folder's answer_log
to its end and returns the final table.

A job keeps its tables and its checkpoint in a folder of the warehouse that
belongs to the log, so a later call goes on where the last one ended.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog import schema
from learnlog.plans import inputs
from learnlog.sinks.tables import hadoop_path, table_exists
from learnlog.sources.tables import table_path
from learnlog.streaming import common, jobs

# Batches that a log stored as one file arrives in, and the most rows of a file.
ARRIVALS = 2
FILE_ROWS = 100_000


def write_arrivals(log: DataFrame, path: str) -> None:
    """Cut a log by its ids into `ARRIVALS` parts and write one after another, so that a stream
    over `path` takes lower ids first. The rows stay in the tasks that read them, and files
    are small, so no task of the cut or of the stream handles a share of the log that grows."""
    inner = log.approxQuantile("id", [n / ARRIVALS for n in range(1, ARRIVALS)], 0.01)
    bounds = [None, *[int(b) for b in inner], None]
    for n, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = log if high is None else log.where((F.col("id") <= high) | F.col("id").isNull())
        part = part if low is None else part.where(F.col("id") > low)
        # Only the last part marks the folder as complete.
        (part.write.mode("append" if n else "overwrite").option("maxRecordsPerFile", FILE_ROWS)
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", str(high is None).lower()).parquet(path))


def _run(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, str, str]:
    """The log as a stream, and the job's folders for its tables and its checkpoint.

    A log that is a folder grows by files and is streamed as it is. A single file
    is fixed: it is cut by arrival order into several files first, and another
    version of it starts anew.
    """
    log = table_path(tables_dir, "answer_log")
    fs, path = hadoop_path(spark, log)
    status = fs.getFileStatus(path)
    root = inputs.output_root(spark, tables_dir, name)
    if status.isDirectory():
        return common.answer_log_stream(spark, log, max_files_per_trigger=1000), f"{root}/out", f"{root}/checkpoint"
    version = f"{status.getLen()}-{status.getModificationTime()}"
    arrivals = f"{inputs.output_root(spark, tables_dir, 'arrivals')}/{version}"
    if not table_exists(spark, f"{arrivals}/_SUCCESS"):
        write_arrivals(spark.read.schema(schema.ANSWER_LOG).parquet(log), arrivals)
    files = sum(entry.getPath().getName().startswith("part-") for entry in fs.listStatus(hadoop_path(spark, arrivals)[1]))
    stream = common.answer_log_stream(spark, arrivals, max_files_per_trigger=max(1, -(-files // ARRIVALS)))
    return stream, f"{root}/{version}/out", f"{root}/{version}/checkpoint"


def streaming_answer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out, cp = _run(spark, tables_dir, "streaming_answer_ingest")
    jobs.start_answer_ingest(stream, out, cp)
    return jobs.read_ingested(spark, out)


def streaming_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out, cp = _run(spark, tables_dir, "streaming_sessions")
    jobs.start_sessions(stream, out, cp)
    return jobs.read_sessions(spark, out)


def streaming_mastery_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out, cp = _run(spark, tables_dir, "streaming_mastery_state")
    jobs.start_mastery_state(stream, out, cp)
    return jobs.read_mastery(spark, out)


def level_progress_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out, cp = _run(spark, tables_dir, "level_progress_upsert")
    jobs.start_level_progress(stream, out, cp)
    return jobs.read_level_progress(spark, out)


def streaming_daily_active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out, cp = _run(spark, tables_dir, "streaming_daily_active_actors")
    jobs.start_daily_active(stream, out, cp)
    return jobs.read_daily_active(spark, out)


def incremental_report_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    stream, out, cp = _run(spark, tables_dir, "incremental_report_upsert")
    jobs.start_report_upsert(stream, inputs.catalog(spark, tables_dir), out, cp)
    return jobs.read_report(spark, out)
