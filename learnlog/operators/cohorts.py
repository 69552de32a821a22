"""Daily cohorts: which actors were active on a day, and their histories."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import COHORT_BROADCAST_MAX_ROWS, DEFAULT_TENANT, DEFAULT_ZONE, TENANTS
from learnlog.functions import actors, days
from learnlog.runtime import broadcast_if_small

# Partition column of a stored answer table: the UTC date of the answer.
ANSWER_DAY = "answer_day"


def daily_active_actors(
    answers: DataFrame, day: datetime.date, zone: str = DEFAULT_ZONE, tenant: str | None = DEFAULT_TENANT
) -> DataFrame:
    """Distinct actors of the tenant with an answer strictly inside the day.

    The day bounds are literals, so on a stored answer table the filter reaches
    the Parquet scan; when the answers carry the `answer_day` partition column
    of the stored table, only that day's folders are read.
    """
    cond = days.inside_day(F.col("ts_ms"), day, zone) & actors.has_tenant(F.col("actor_id"), tenant)
    if ANSWER_DAY in answers.columns:
        first, last = days.answer_days_of(day, zone)
        cond = F.col(ANSWER_DAY).between(F.lit(first), F.lit(last)) & cond
    return answers.where(cond).select("actor_id").distinct()


def cohort_history(
    answers: DataFrame, day: datetime.date, zone: str = DEFAULT_ZONE, tenant: str | None = DEFAULT_TENANT,
    broadcast_max_rows: int = COHORT_BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Every answer, of any date, of the actors in the day's cohort (a left semi-join).

    A day's cohort is one row per active actor. When a bounded count shows it
    has at most `broadcast_max_rows` actors it is broadcast, and the answer
    table is filtered where it is read, without a shuffle; a larger cohort is
    joined with a shuffle, where adaptive execution splits a hot actor's
    partition.
    """
    cohort = broadcast_if_small(daily_active_actors(answers, day, zone, tenant), broadcast_max_rows)
    return answers.join(cohort, "actor_id", "left_semi").select(*answers.columns)


def actor_history(answers: DataFrame, actor_id: str) -> DataFrame:
    """Every answer of one actor, matched as exact text."""
    return answers.where(F.col("actor_id") == F.lit(actor_id))


def active_pairs(answers: DataFrame, zone: str = DEFAULT_ZONE, tenants: Sequence[str] = TENANTS) -> DataFrame:
    """(day, tenant, actor_id) for every answer strictly inside a day, one row per answer and day."""
    return (
        answers.select("actor_id", "ts_ms")
        .withColumn("day", F.explode(days.active_days(F.col("ts_ms"), zone)))
        .withColumn("tenant", F.explode(actors.tenants_of(F.col("actor_id"), tenants)))
        .select("day", "tenant", "actor_id")
    )


def daily_active_counts(answers: DataFrame, zone: str = DEFAULT_ZONE, tenants: Sequence[str] = TENANTS) -> DataFrame:
    """Exact distinct active actors per (day, tenant).

    The (day, tenant, actor) triples are deduplicated first with a partial
    aggregation, so a very active actor contributes one row per day.
    """
    return (
        active_pairs(answers, zone, tenants)
        .distinct()
        .groupBy("day", "tenant")
        .agg(F.count(F.lit(1)).alias("active_actors"))
    )


def approx_daily_active_counts(
    answers: DataFrame, zone: str = DEFAULT_ZONE, tenants: Sequence[str] = TENANTS, lg_k: int = 14
) -> DataFrame:
    """HyperLogLog sketch estimate of distinct active actors per (day, tenant).

    2 ** 14 buckets give a relative standard deviation below 1%, and small counts
    are kept as a list of hashes, nearly exact. Sketches are merged map-side, so
    no actor list is shuffled.
    """
    return (
        active_pairs(answers, zone, tenants)
        .groupBy("day", "tenant")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", lg_k)).alias("approx_active_actors"))
    )
