"""Inactivity sessions.

Each actor's answers are ordered by (ts_ms, event_id, seq). A gap strictly
greater than the timeout opens a new session; a gap of exactly the timeout
stays in the session. Sessions are numbered from 0 per actor and identified by
(actor_id, session_idx).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import SCAN_BUCKET_MS, SESSION_TIMEOUT_MS, TENANTS
from learnlog.functions.actors import tenants_of
from learnlog.functions.days import utc_date
from learnlog.operators import ordered
from learnlog.sinks.by_actor import HOUR

_ORDER = ["event_id", "seq"]


def user_events(answers: DataFrame) -> DataFrame:
    """The columns sessions are built from: seq, actor_id, event_id, ts_ms."""
    return answers.select("seq", "actor_id", "event_id", "ts_ms")


def _sessions(answers: DataFrame, timeout_ms: int, bucket_ms: int) -> DataFrame:
    if HOUR in answers.columns:
        # A table laid out by actor and hour has its slices in place.
        events = answers.select(*user_events(answers).columns, F.col(HOUR).alias(ordered.BUCKET))
    else:
        events = ordered.with_bucket(user_events(answers), ["actor_id"], "ts_ms", bucket_ms)
    return ordered.gap_sessions(events, ["actor_id"], "ts_ms", _ORDER, timeout_ms)


def event_gaps(answers: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Per answer: gap since the actor's previous answer, the new-session flag and a text marker."""
    g = _sessions(answers, timeout_ms, bucket_ms)
    marker = F.concat(F.col("ts_ms").cast("string"), F.when(F.col("new_session") == 1, F.lit(";")).otherwise(F.lit("")))
    return g.select("seq", "actor_id", "ts_ms", "gap_ms", F.col("new_session").cast("int"), marker.alias("marker"))


def sessionize(answers: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Per answer: session_idx (running count of new-session flags) and the session_id label."""
    s = _sessions(answers, timeout_ms, bucket_ms)
    return s.select(
        "seq",
        "actor_id",
        "ts_ms",
        F.col("session_idx").cast("bigint").alias("session_idx"),
        F.concat(F.col("actor_id"), F.col("session_idx").cast("string")).alias("session_id"),
    )


def session_durations(answers: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """One row per session: start_ms, end_ms, duration_ms and the number of answers."""
    s = sessionize(answers, timeout_ms, bucket_ms)
    return (
        s.groupBy("actor_id", "session_idx")
        .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("answers"))
        .select(
            "actor_id", "session_idx", "start_ms", "end_ms",
            (F.col("end_ms") - F.col("start_ms")).alias("duration_ms"), "answers",
        )
    )


def summarize_sessions(durations: DataFrame) -> DataFrame:
    """Per actor from session rows: session_count, avg, total, training time, first and last."""
    agg = durations.groupBy("actor_id").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.avg("duration_ms").alias("avg_session_ms"),
        F.sum("duration_ms").alias("total_session_ms"),
        F.min("start_ms").alias("first_ms"),
        F.max("end_ms").alias("last_ms"),
    )
    return agg.select(
        "actor_id",
        "session_count",
        "avg_session_ms",
        F.col("total_session_ms").cast("bigint").alias("total_session_ms"),
        (F.floor("avg_session_ms") * F.col("session_count")).cast("bigint").alias("training_ms"),
        "first_ms",
        "last_ms",
        F.floor(F.col("last_ms") / 1000).cast("bigint").alias("last_use_s"),
    )


def session_summary(answers: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Per actor: session_count, avg_session_ms, total_session_ms, training_ms
    (the truncated mean times the count), first_ms, last_ms and last_use_s."""
    return summarize_sessions(session_durations(answers, timeout_ms, bucket_ms))


def session_count(answers: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    return session_summary(answers, timeout_ms, bucket_ms).select("actor_id", F.col("session_count").alias("sessions"))


def average_session_time(answers: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    return session_summary(answers, timeout_ms, bucket_ms).select("actor_id", "avg_session_ms")


def first_last_activity(answers: DataFrame) -> DataFrame:
    """Per actor: first and last answer time, first as a timestamp, last also in epoch seconds.

    The timestamp is NULL for a time outside the years 1 to 9999."""
    agg = answers.groupBy("actor_id").agg(F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"))
    return agg.select(
        "actor_id",
        "first_ms",
        "last_ms",
        F.timestamp_millis(F.when(utc_date(F.col("first_ms")).isNotNull(), F.col("first_ms"))).alias("first_at"),
        F.floor(F.col("last_ms") / 1000).cast("bigint").alias("last_use_s"),
    )


def durations_by_timeout(answers: DataFrame, timeouts_ms: Sequence[int], bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """start_ms and duration_ms of every session under each timeout.

    Every answer is scanned once per timeout inside the same (actor, bucket)
    partitions, so the rows are shuffled only once for all timeouts.
    """
    rows = ordered.with_bucket(user_events(answers), ["actor_id"], "ts_ms", bucket_ms)
    timeouts = F.explode(F.array(*[F.lit(int(t)).cast("bigint") for t in timeouts_ms]))
    s = ordered.gap_sessions(rows.withColumn("timeout_ms", timeouts), ["actor_id", "timeout_ms"], "ts_ms", _ORDER, F.col("timeout_ms"))
    return s.groupBy("actor_id", "timeout_ms", "session_idx").agg(
        F.min("ts_ms").alias("start_ms"), (F.max("ts_ms") - F.min("ts_ms")).alias("duration_ms")
    )


def session_summary_by_timeout(answers: DataFrame, timeouts_ms: Sequence[int], bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """session_count, total_session_ms and training_ms per (actor, timeout_ms)."""
    agg = durations_by_timeout(answers, timeouts_ms, bucket_ms).groupBy("actor_id", "timeout_ms").agg(
        F.count(F.lit(1)).alias("session_count"),
        F.avg("duration_ms").alias("avg_session_ms"),
        F.sum("duration_ms").cast("bigint").alias("total_session_ms"),
    )
    return agg.select(
        "actor_id", "timeout_ms", "session_count", "total_session_ms",
        (F.floor("avg_session_ms") * F.col("session_count")).cast("bigint").alias("training_ms"),
    )


def session_length_histogram(answers: DataFrame, timeouts_ms: Sequence[int], width_ms: int = 60_000,
                             tenants: Sequence[str] = TENANTS, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Number of sessions per timeout, tenant, UTC day of their start and length,
    to choose the inactivity timeout from data.

    length_min counts whole steps of `width_ms`, a minute by default. Actors of no
    listed tenant are left out; day is NULL for a start outside the years 1 to 9999.
    """
    return (
        durations_by_timeout(answers, timeouts_ms, bucket_ms)
        .withColumn("tenant", F.explode(tenants_of(F.col("actor_id"), tenants)))
        .groupBy("timeout_ms", "tenant", utc_date(F.col("start_ms")).alias("day"),
                 F.floor(F.col("duration_ms") / width_ms).alias("length_min"))
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
