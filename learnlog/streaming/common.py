"""Stream source, answer store and the micro-batch runner shared by the jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog import schema
from learnlog.functions.days import stored_day
from learnlog.operators import ingest
from learnlog.sinks.tables import replace_partitions

# What sessions and mastery are recounted from. The long ids of events and exercises are not needed.
STORED = ["seq", "actor_id", "level_id", "rule_id", "correct", "ts_ms"]
_STORED = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.ANSWERS if f.name in STORED)


def answer_log_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw answer log as a stream of Parquet files, read with the declared schema.

    Files are taken in arrival order; `file_glob` restricts the folder to the
    log's files.
    """
    reader = spark.readStream.schema(schema.ANSWER_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def store_batch(answers: DataFrame, store_path: str, batch_id: int) -> None:
    """Write the `STORED` columns of a batch's valid answers to the answer store, partitioned
    by (answer day, batch id). Rewriting a batch replaces the same partitions.

    Most answers of a batch are recent, so a job that needs the stored answers
    around a batch's answers reads only the days the batch touches."""
    out = answers.select(*STORED, stored_day(F.col("ts_ms")).alias("answer_day")).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    replace_partitions(out, store_path, ["answer_day", "batch_id"])


def stored_around(valid: DataFrame, store_path: str) -> DataFrame:
    """The stored answers, of any batch, of the days that a stored batch touches.

    The days are at most one per day of the log's span; only their folders are listed."""
    days = [r[0] for r in valid.select(stored_day(F.col("ts_ms"))).distinct().collect()]
    reader = valid.sparkSession.read.schema(f"{_STORED}, answer_day date, batch_id bigint").option("basePath", store_path)
    return reader.parquet(*[f"{store_path}/answer_day={day.isoformat()}" for day in days]).select(*STORED)


def parsed_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch judged once and kept for the batch's several writes. Only rejects
    keep their raw payload, which is most of a row."""
    return ingest.judged(batch).withColumn("raw", F.when(F.col("reason").isNotNull(), F.col("raw"))).persist()


def run_available(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything the source holds now, in micro-batches, then stop.

    The checkpoint records which files were consumed, so a later run resumes
    where this one ended.
    """
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
