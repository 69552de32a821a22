"""Ordered scans per key that do not put one key's rows into one task.

A plain `Window.partitionBy(key).orderBy(time)` sends every row of a key to a
single task. One load-test account can hold a large share of the log, so the
scans here cut every key into time buckets:

1. within each (key, bucket), a window does the ordered work on a bounded slice;
2. per key, a window over the small table of per-bucket summaries (one row per
   bucket) gives what every bucket needs from the buckets before it, and a join
   on (key, bucket) brings it back.

Everything is ordinary windows, aggregates and joins, so it spills and scales
out; a key's bucket table has at most (time span / bucket width) rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learnlog.defaults import SCAN_BUCKET_MS

BUCKET = "_scan_bucket"


def with_bucket(df: DataFrame, keys: Sequence[str], ts: str, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Add each row's time bucket and hash-partition by (keys, bucket) once.

    Later steps group, window or join on (keys, bucket) or a superset of it, so
    they need no further exchange of the rows. Rows without a key or a time belong
    to no bucket and are left out. That is said here, before the exchange, so that
    the rows and their bucket summaries read the same one.
    """
    bucketed = df.withColumn(BUCKET, F.floor(F.col(ts) / F.lit(bucket_ms)))
    for column in (*keys, ts, BUCKET):
        bucketed = bucketed.where(F.col(column).isNotNull())
    return bucketed.repartition(*keys, BUCKET)


def _earlier_buckets(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)


def gap_sessions(
    df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], timeout_ms: int | Column, end: str | None = None
) -> DataFrame:
    """Add `gap_ms` (time since the key's previous row in (ts, *order) order,
    NULL for its first row), `new_session` (1 when the gap exceeds the timeout)
    and `session_idx` (running count of new sessions, from 0). The timeout may
    be a column, for example when each row is scanned under several timeouts.
    Rows that last until `end` have their gap counted from there; they may not
    overlap or leave their bucket.

    One window pass per (key, bucket) computes the gaps inside the bucket and
    counts the new sessions they open. The bucket table then supplies, per
    bucket, the gap of its first row (from the last time of the previous
    bucket) and the number of sessions opened before it.
    """
    keys = list(keys)
    timeout = timeout_ms if isinstance(timeout_ms, Column) else F.lit(timeout_ms)
    inside = Window.partitionBy(*keys, BUCKET).orderBy(ts, *order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_gap = F.col(ts) - F.lag(end or ts).over(inside)
    local = df.withColumn("_local_gap", local_gap).withColumn(
        "_local_flag", F.when(F.col("_local_gap") > timeout, F.lit(1)).otherwise(F.lit(0))
    ).withColumn("_local_opened", F.sum("_local_flag").over(running))

    buckets = local.groupBy(*keys, BUCKET).agg(
        F.min(ts).alias("_first"), F.max(end or ts).alias("_last"), F.sum("_local_flag").alias("_opened")
    )
    by_bucket = Window.partitionBy(*keys).orderBy(BUCKET)
    first_gap = F.col("_first") - F.lag("_last").over(by_bucket)
    buckets = buckets.withColumn("_first_gap", first_gap).withColumn(
        "_first_flag", F.when(F.col("_first_gap") > timeout, F.lit(1)).otherwise(F.lit(0))
    ).withColumn("_total", F.col("_opened") + F.col("_first_flag"))
    offsets = buckets.select(
        *keys, BUCKET, "_first_gap", "_first_flag",
        F.coalesce(F.sum("_total").over(_earlier_buckets(keys)), F.lit(0)).alias("_offset"),
    )
    joined = local.join(offsets, [*keys, BUCKET])
    is_first = F.col("_local_gap").isNull()
    return joined.select(
        *df.columns,
        F.when(is_first, F.col("_first_gap")).otherwise(F.col("_local_gap")).alias("gap_ms"),
        F.when(is_first, F.col("_first_flag")).otherwise(F.col("_local_flag")).alias("new_session"),
        (F.col("_offset") + F.col("_first_flag") + F.col("_local_opened")).alias("session_idx"),
    )


def running_sum(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str], value: Column | str, out: str,
                gap: str | None = None) -> DataFrame:
    """Add `out`: the inclusive running sum of `value` per key in (ts, *order) order. With
    `gap`, add a column of that name too: the time since the key's previous row, NULL for
    its first, found in the same pass.

    `df` must be bucketed by these keys or a subset of them.
    """
    keys = list(keys)
    value = F.col(value) if isinstance(value, str) else value
    rows = Window.partitionBy(*keys, BUCKET).orderBy(ts, *order)
    inside = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_scan_value", value).withColumn("_local_sum", F.sum("_scan_value").over(inside))
    totals = [F.sum("_scan_value").alias("_bucket_total")]
    before = [F.coalesce(F.sum("_bucket_total").over(_earlier_buckets(keys)), F.lit(0)).alias("_bucket_offset")]
    if gap:
        local = local.withColumn("_previous", F.lag(ts).over(rows))
        totals.append(F.max(ts).alias("_bucket_last"))
        before.append(F.max("_bucket_last").over(_earlier_buckets(keys)).alias("_last_before"))
    offsets = local.groupBy(*keys, BUCKET).agg(*totals).select(*keys, BUCKET, *before)
    summed = local.join(offsets, [*keys, BUCKET]).withColumn(out, F.col("_bucket_offset") + F.col("_local_sum"))
    if gap:
        summed = summed.withColumn(gap, F.col(ts) - F.coalesce("_previous", "_last_before"))
    return summed.drop("_scan_value", "_local_sum", "_bucket_offset", "_previous", "_last_before")
