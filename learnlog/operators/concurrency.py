"""How many sessions are open at the same moment.

A session counts from its first to its last answer, both milliseconds included. It adds
one where it starts and takes one away after it ends, so the number of open sessions is
a running sum of these changes. Each day is summed in slices of a minute, so a busy day
is spread over many tasks and a slice never holds more than 60,000 different moments.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import DAY_MS
from learnlog.functions.days import FIRST_DATE, LAST_DATE
from learnlog.operators import ordered

SLICE_MS = 60_000


def peak_concurrent_sessions(durations: DataFrame, slice_ms: int = SLICE_MS) -> DataFrame:
    """Per UTC day on which a session was open: the most sessions open at one moment, as
    open_sessions, and the first such moment of the day, as peak_ms.

    `durations` holds start_ms and end_ms. A session that runs past midnight counts on each
    day it touches. Time outside the years 1 to 9999 is left out.
    """
    first_ms, last_ms = FIRST_DATE * DAY_MS, (LAST_DATE + 1) * DAY_MS - 1
    named = durations.where((F.col("end_ms") >= first_ms) & (F.col("start_ms") <= last_ms)).select(
        F.greatest("start_ms", F.lit(first_ms)).alias("start_ms"), F.least("end_ms", F.lit(last_ms)).alias("end_ms"))
    days = F.sequence(F.floor(F.col("start_ms") / F.lit(DAY_MS)), F.floor(F.col("end_ms") / F.lit(DAY_MS)))
    midnight = F.col("day_no") * F.lit(DAY_MS)
    parts = named.withColumn("day_no", F.explode(days)).select(
        "day_no", F.greatest("start_ms", midnight).alias("from_ms"), F.least(F.col("end_ms") + 1, midnight + F.lit(DAY_MS)).alias("until_ms"))
    changes = parts.select("day_no", F.inline(F.array(
        F.struct(F.col("from_ms").alias("at_ms"), F.lit(1).alias("change")),
        F.struct(F.col("until_ms").alias("at_ms"), F.lit(-1).alias("change")))))
    moments = (ordered.with_bucket(changes, ["day_no"], "at_ms", slice_ms)
               .groupBy("day_no", ordered.BUCKET, "at_ms").agg(F.sum("change").alias("change")))
    open_at = ordered.running_sum(moments, ["day_no"], "at_ms", [], "change", "open_sessions")
    peaks = open_at.groupBy("day_no").agg(F.max(F.struct("open_sessions", (-F.col("at_ms")).alias("before"))).alias("peak"))
    return peaks.select(F.date_from_unix_date(F.col("day_no").cast("int")).alias("day"), "peak.open_sessions",
                        (-F.col("peak.before")).alias("peak_ms"))
