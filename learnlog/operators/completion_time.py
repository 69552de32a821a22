"""How long learners take to complete a level, with those still under way taken into account."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import SCAN_BUCKET_MS
from learnlog.operators import ordered
from learnlog.operators.progress import level_summary

SHARES = {"p25_ms": 0.25, "p50_ms": 0.5, "p75_ms": 0.75}
# Shortfalls of a share that are rounding errors.
TOLERANCE = 1e-9


def observed_times(answers: DataFrame) -> DataFrame:
    """Per (actor, level): after_ms, the time from the first answer in the level to its
    completion, or to the actor's last answer in any level when it isn't completed (done false)."""
    levels = level_summary(answers)
    last = answers.groupBy("actor_id").agg(F.max("ts_ms").alias("last_ms"))
    return levels.join(last, "actor_id").select(
        "level_id", F.col("completed_ms").isNotNull().alias("done"),
        (F.coalesce("completed_ms", "last_ms") - F.col("first_ms")).alias("after_ms"))


def completion_quantiles(times: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Product-limit estimate per level from (level_id, done, after_ms).

    At each time some learners are still watched, and a share of them completes the level;
    the product of the remaining shares is the share that needs longer. The learners
    watched are all less those that left earlier, a running count, and the product is a
    running sum of logarithms. Both run over time buckets, so a level that everybody plays
    isn't scanned by one task.
    """
    each = times.groupBy("level_id", "after_ms").agg(F.count_if("done").alias("completing"), F.count(F.lit(1)).alias("leaving"))
    left = ordered.running_sum(ordered.with_bucket(each, ["level_id"], "after_ms", bucket_ms), ["level_id"], "after_ms", [], "leaving", "left")
    totals = times.groupBy("level_id").agg(F.count(F.lit(1)).alias("learners"), F.count_if("done").alias("completed"))
    watched = F.col("learners") - F.col("left") + F.col("leaving")
    longer = 1 - F.col("completing") / watched
    # The logarithm of 0 doesn't exist; when all who are watched complete the level, nobody needs longer.
    logs = F.when(longer > 0, F.ln(longer)).otherwise(F.lit(-1e6))
    steps = ordered.running_sum(left.join(totals, "level_id"), ["level_id"], "after_ms", [], logs, "log_longer")
    reached = lambda share: F.min(F.when((F.col("completing") > 0) & (1 - F.exp("log_longer") >= share - TOLERANCE), F.col("after_ms")))
    return steps.groupBy("level_id").agg(
        F.first("learners").alias("learners"), F.first("completed").alias("completed"), *[reached(share).alias(name) for name, share in SHARES.items()])


def level_completion_time(answers: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Per level: learners, how many completed it, and the times within which a quarter, half
    and three quarters of all learners do, NULL where too few have completed it to tell."""
    return completion_quantiles(observed_times(answers), bucket_ms)
