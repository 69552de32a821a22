"""Percentiles of session lengths from small daily summaries.

A summary is a quantile sketch of one tenant's sessions of one day. Sketches of several
days merge into one of all their sessions, so any date range is answered from the
stored summaries alone.
"""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from learnlog.defaults import SCAN_BUCKET_MS, SESSION_TIMEOUT_MS, TENANTS
from learnlog.functions.actors import tenants_of
from learnlog.functions.days import utc_date
from learnlog.operators.sessions import session_durations

# Values that a sketch keeps per level. With 1,000 the rank of a percentile is off by
# less than 0.4 percentage points, at some 10 KB for a sketch of any number of sessions.
SKETCH_SIZE = 1_000
PERCENTILES = (50, 75, 90, 95)

SUMMARIES = T.StructType([
    T.StructField("tenant", T.StringType()),
    T.StructField("sessions", T.LongType()),
    T.StructField("lengths", T.BinaryType()),
    T.StructField("day", T.DateType()),
])


def daily_summaries(answers: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS, tenants: Sequence[str] = TENANTS,
                    bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """tenant, sessions (their number), lengths (the sketch) and day, the UTC day on which they start."""
    return (
        session_durations(answers, timeout_ms, bucket_ms)
        .withColumn("tenant", F.explode(tenants_of(F.col("actor_id"), tenants)))
        .groupBy("tenant", utc_date(F.col("start_ms")).alias("day"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.kll_sketch_agg_bigint("duration_ms", F.lit(SKETCH_SIZE)).alias("lengths"))
        .select(SUMMARIES.names)
    )


def percentiles(summaries: DataFrame, first_day: datetime.date, last_day: datetime.date, wanted: Sequence[int] = PERCENTILES) -> DataFrame:
    """Per tenant and percentile: the number of sessions that start in the range, and
    length_ms, which about that percentage of them doesn't exceed."""
    merged = (summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day))).groupBy("tenant")
              .agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_bigint("lengths", F.lit(SKETCH_SIZE)).alias("lengths")))
    at = F.kll_sketch_get_quantile_bigint("lengths", F.array(*[F.lit(p / 100) for p in wanted]))
    each = F.arrays_zip(F.array(*[F.lit(p) for p in wanted]).alias("percentile"), at.alias("length_ms"))
    return merged.select("tenant", "sessions", F.inline(each).alias("percentile", "length_ms")).select("tenant", "percentile", "sessions", "length_ms")
