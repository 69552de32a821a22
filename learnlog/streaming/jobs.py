"""The streaming jobs. Each `start_*` function consumes what the source holds
now (available-now trigger) and can be called again with the same checkpoint
to continue; tables are written under `out_dir`."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learnlog import defaults as D
from learnlog import schema
from learnlog.functions import actors as actors_fn
from learnlog.operators import cohorts, ingest, mastery, ordered, progress, report
from learnlog.operators import sessions as sessions_ops
from learnlog.sinks.state import read_state, write_state
from learnlog.sinks.tables import read_table, replace_partitions
from learnlog.streaming import common


# ---- ingest ---------------------------------------------------------------

def start_answer_ingest(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append each batch's valid answers to `out_dir/answers` and its rejects,
    with their reason, to `out_dir/quarantine`. Both are partitioned by batch
    id, and a replayed batch rewrites its own partitions only."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = common.parsed_batch(batch)
        try:
            bid = F.lit(batch_id).cast("bigint")
            replace_partitions(ingest.valid_answers(rows).withColumn("batch_id", bid), f"{out_dir}/answers", ["batch_id"], rebalance=False)
            replace_partitions(ingest.rejected_rows(rows).withColumn("batch_id", bid), f"{out_dir}/quarantine", ["batch_id"], rebalance=False)
        finally:
            rows.unpersist()

    common.run_available(stream, handle, checkpoint)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    t = read_table(spark, f"{out_dir}/answers", schema.ANSWERS)
    return t.select(*schema.ANSWER_COLUMNS) if t is not None else spark.createDataFrame([], schema.ANSWERS)


def _store_valid(batch: DataFrame, batch_id: int, store: str) -> DataFrame | None:
    """Judge a batch, store its valid answers, and return them (persisted), or None when empty."""
    rows = common.parsed_batch(batch)
    valid = ingest.valid_answers(rows).persist()
    rows.unpersist()
    if valid.isEmpty():
        valid.unpersist()
        return None
    common.store_batch(valid, store, batch_id)
    return valid


# ---- sessions -------------------------------------------------------------

_ACTOR_BUCKET = ["actor_id", "bucket"]
_LOCAL_SESSIONS = "actor_id string, bucket bigint, start_ms bigint, end_ms bigint, answers bigint"
_SESSIONS = "actor_id string, session_idx bigint, start_ms bigint, end_ms bigint, duration_ms bigint, answers bigint"


def _local_sessions(events: DataFrame, timeout_ms: int, bucket_ms: int) -> DataFrame:
    """Sessions of each (actor, time bucket) counted inside the bucket only."""
    b = events.select("actor_id", "ts_ms").withColumn(
        ordered.BUCKET, F.floor(F.col("ts_ms") / F.lit(bucket_ms))
    ).repartition("actor_id", ordered.BUCKET)
    inside = Window.partitionBy("actor_id", ordered.BUCKET).orderBy("ts_ms")
    flag = F.when(F.col("ts_ms") - F.lag("ts_ms").over(inside) > F.lit(timeout_ms), 1).otherwise(0)
    local = b.withColumn("_flag", flag).withColumn(
        "_local_idx", F.sum("_flag").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return local.groupBy("actor_id", F.col(ordered.BUCKET).alias("bucket"), "_local_idx").agg(
        F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("answers")
    ).drop("_local_idx")


def _stitch(local: DataFrame, timeout_ms: int) -> DataFrame:
    """Global sessions from an actor's local sessions in time order: a local
    session continues the previous one unless the gap exceeds the timeout.
    The scan runs day by day, so an actor's local sessions needn't fit one task."""
    by_day = ordered.with_bucket(local, ["actor_id"], "start_ms", D.DAY_MS)
    flagged = ordered.gap_sessions(by_day, ["actor_id"], "start_ms", ["end_ms"], timeout_ms, end="end_ms")
    return flagged.groupBy("actor_id", F.col("session_idx").cast("bigint").alias("session_idx")).agg(
        F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("answers").alias("answers")
    ).select("actor_id", "session_idx", "start_ms", "end_ms",
             (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"), F.col("answers").cast("bigint").alias("answers"))


def update_sessions(valid: DataFrame, batch_id: int, out_dir: str, store: str, timeout_ms: int, bucket_ms: int) -> None:
    """Bring the local-session and session tables up to date with a stored batch.

    The local sessions of the (actor, bucket) pairs the batch touches are
    recounted from the stored answers of those pairs, reading only the days the
    batch touches; then the touched actors' sessions are re-stitched from their
    local sessions.
    """
    spark = valid.sparkSession
    bucket = F.floor(F.col("ts_ms") / F.lit(bucket_ms)).alias("bucket")
    pairs = valid.select("actor_id", bucket).distinct()
    events = common.stored_around(valid, store).select("*", bucket).join(pairs, _ACTOR_BUCKET, "left_semi").drop("bucket")
    write_state(_local_sessions(events, timeout_ms, bucket_ms), f"{out_dir}/local_sessions", _LOCAL_SESSIONS, _ACTOR_BUCKET, batch_id)
    local = read_state(spark, f"{out_dir}/local_sessions", _LOCAL_SESSIONS, _ACTOR_BUCKET, batch_id + 1,
                       valid.select("actor_id").distinct())
    write_state(_stitch(local, timeout_ms), f"{out_dir}/sessions", _SESSIONS, ["actor_id"], batch_id)


def start_sessions(stream: DataFrame, out_dir: str, checkpoint: str, timeout_ms: int = D.SESSION_TIMEOUT_MS,
                   bucket_ms: int = D.SCAN_BUCKET_MS) -> None:
    """Keep `out_dir/sessions` equal to the sessions of every answer read so far.

    A late answer that extends or bridges sessions is handled like any other:
    its bucket is recounted and its actor re-stitched.
    """
    _check_bucket(bucket_ms)
    store = f"{out_dir}/store"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = _store_valid(batch, batch_id, store)
        if valid is None:
            return
        try:
            update_sessions(valid, batch_id, out_dir, store, timeout_ms, bucket_ms)
        finally:
            valid.unpersist()

    common.run_available(stream, handle, checkpoint)


def _check_bucket(bucket_ms: int) -> None:
    if D.DAY_MS % bucket_ms != 0:
        raise ValueError("bucket_ms must divide a day, so that a bucket lies inside one answer day")


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, f"{out_dir}/sessions", _SESSIONS, ["actor_id"])


# ---- mastery --------------------------------------------------------------

_RULE = ["actor_id", "level_id", "rule_id"]
_LOCAL_RUNS = "actor_id string, level_id string, rule_id string, bucket bigint, k_local bigint, rights bigint, wrongs bigint"
_MASTERY = "actor_id string, level_id string, rule_id string, final_box int, errors int, learned boolean"


def update_mastery(valid: DataFrame, batch_id: int, out_dir: str, store: str, bucket_ms: int) -> None:
    """Bring the bucket run counts and the mastery table up to date with a stored batch.

    The buckets the batch touches are recounted from the stored answers of the
    days it touches; then the touched histories' verdicts are rebuilt from
    their bucket counts, whose number is bounded by the buckets, not by the
    answers. A late wrong answer shifts the run numbers of every later bucket,
    which the rebuild takes into account.
    """
    spark = valid.sparkSession
    keys = [*_RULE, "bucket"]
    bucket = F.floor(F.col("ts_ms") / F.lit(bucket_ms)).alias("bucket")
    touched = common.stored_around(valid, store).select("*", bucket).join(valid.select(*_RULE, bucket).distinct(), keys, "left_semi")
    write_state(mastery.local_runs(touched, bucket_ms), f"{out_dir}/local_runs", _LOCAL_RUNS, keys, batch_id)
    runs = read_state(spark, f"{out_dir}/local_runs", _LOCAL_RUNS, keys, batch_id + 1, valid.select(*_RULE).distinct())
    verdicts = mastery.mastery_from_runs(mastery.runs_from_local(runs))
    write_state(verdicts, f"{out_dir}/mastery", _MASTERY, _RULE, batch_id)


def start_mastery_state(stream: DataFrame, out_dir: str, checkpoint: str, bucket_ms: int = D.SCAN_BUCKET_MS) -> None:
    """Keep `out_dir/mastery` equal to rule_mastery over every answer read so far,
    late answers included (see `update_mastery`)."""
    _check_bucket(bucket_ms)
    store = f"{out_dir}/store"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = _store_valid(batch, batch_id, store)
        if valid is None:
            return
        try:
            update_mastery(valid, batch_id, out_dir, store, bucket_ms)
        finally:
            valid.unpersist()

    common.run_available(stream, handle, checkpoint)


def read_mastery(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, f"{out_dir}/mastery", _MASTERY, _RULE)


# ---- level progress -------------------------------------------------------

_LEVEL = ["actor_id", "level_id"]
_LEVELS = "actor_id string, level_id string, progress double, completed_ms bigint, first_ms bigint, best_positive double"


def merge_level_progress(answers: DataFrame, batch_id: int, table_path: str) -> None:
    """Merge a batch's answers into the level table by (actor, level).

    progress keeps the greatest value (NULL counts as 0.0), completed_ms the
    least time at exactly 1.0, first_ms the least time and best_positive the
    greatest progress above 0. Greatest and least are idempotent, so merging
    the same answers twice changes nothing.
    """
    new = progress.level_summary(answers)
    old = read_state(answers.sparkSession, table_path, _LEVELS, _LEVEL, batch_id, new.select(*_LEVEL))
    merged = new.unionByName(old).groupBy(*_LEVEL).agg(
        F.max("progress").alias("progress"), F.min("completed_ms").alias("completed_ms"),
        F.min("first_ms").alias("first_ms"), F.max("best_positive").alias("best_positive"),
    )
    write_state(merged, table_path, _LEVELS, _LEVEL, batch_id)


def start_level_progress(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = common.parsed_batch(batch)
        try:
            valid = ingest.valid_answers(rows)
            if not valid.isEmpty():
                merge_level_progress(valid, batch_id, f"{out_dir}/level_progress")
        finally:
            rows.unpersist()

    common.run_available(stream, handle, checkpoint)


def read_level_progress(spark: SparkSession, out_dir: str) -> DataFrame:
    levels = read_state(spark, f"{out_dir}/level_progress", _LEVELS, _LEVEL)
    return levels.select("actor_id", "level_id", "progress", "completed_ms")


# ---- daily active actors --------------------------------------------------

_DAY_TENANT = ["day", "tenant"]
_ACTIVE = "day date, tenant string, active_actors bigint"


def start_daily_active(stream: DataFrame, out_dir: str, checkpoint: str, zone: str = D.DEFAULT_ZONE,
                       tenants=D.TENANTS) -> None:
    """Distinct active actors per (day, tenant), kept by Structured Streaming.

    The (day, tenant, actor) triples are deduplicated in the state store with
    no watermark, so an answer however late still counts for its day; the
    changed counts of each batch are merged into `out_dir/daily_active`.
    """
    valid = ingest.canonical_answers(stream, ingest.QUARANTINE)
    counts = (
        cohorts.active_pairs(valid, zone, tenants)
        .dropDuplicates(["day", "tenant", "actor_id"])
        .groupBy("day", "tenant")
        .agg(F.count(F.lit(1)).alias("active_actors"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_state(batch, f"{out_dir}/daily_active", _ACTIVE, _DAY_TENANT, batch_id)

    common.run_available(counts, handle, checkpoint, output_mode="update")


def read_daily_active(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, f"{out_dir}/daily_active", _ACTIVE, _DAY_TENANT)


# ---- incremental report ---------------------------------------------------

_PAIR = ["actor_id", "report_day"]
_PAIRS = "actor_id string, report_day date"
_REPORT = ("report_day date, actor_id string, training_ms bigint, last_use_s bigint, global_progress double, "
           "known_rules bigint, total_rules bigint")


def start_report_upsert(stream: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str,
                        first_day: datetime.date = D.BACKFILL_FIRST_DAY, last_day: datetime.date = D.BACKFILL_LAST_DAY,
                        zone: str = D.DEFAULT_ZONE, tenant: str | None = D.DEFAULT_TENANT,
                        timeout_ms: int = D.SESSION_TIMEOUT_MS, bucket_ms: int = D.SCAN_BUCKET_MS) -> None:
    """Keep `out_dir/report` equal to the backfill over every answer read so far.

    The stream keeps the report's building blocks as tables: sessions (via
    local sessions per hour bucket), rule mastery (via run counts per hour
    bucket), the level table and the (day, actor) cohort pairs. Per batch each
    block is updated for what the batch touches; then the touched actors'
    figures are rebuilt from their rows in those tables, never from their raw
    history, and merged by (report_day, actor_id) for every day the actor is in
    the cohort of, however late the answer that put it there.
    """
    _check_bucket(bucket_ms)
    spark = stream.sparkSession
    store = f"{out_dir}/store"

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = _store_valid(batch, batch_id, store)
        if valid is None:
            return
        try:
            update_sessions(valid, batch_id, out_dir, store, timeout_ms, bucket_ms)
            update_mastery(valid, batch_id, out_dir, store, bucket_ms)
            merge_level_progress(valid, batch_id, f"{out_dir}/levels")
            pairs = report.cohort_pairs(valid, first_day, last_day, zone, tenant)
            write_state(pairs, f"{out_dir}/pairs", _PAIRS, _PAIR, batch_id)
            touched = valid.where(actors_fn.has_tenant(F.col("actor_id"), tenant)).select("actor_id").distinct()

            def state(name: str, columns: str, keys: list[str]) -> DataFrame:
                return read_state(spark, f"{out_dir}/{name}", columns, keys, batch_id + 1, touched)

            levels = state("levels", _LEVELS, _LEVEL).persist()
            metrics = report.ActorMetrics(
                levels,
                state("mastery", _MASTERY, _RULE),
                sessions_ops.summarize_sessions(state("sessions", _SESSIONS, ["actor_id"])),
                catalog,
            )
            rows = state("pairs", _PAIRS, _PAIR).join(metrics.flat(), "actor_id")
            write_state(rows, f"{out_dir}/report", _REPORT, _PAIR, batch_id)
            levels.unpersist()
        finally:
            valid.unpersist()

    common.run_available(stream, handle, checkpoint)


def read_report(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_state(spark, f"{out_dir}/report", _REPORT, _PAIR)
