"""How many of the learners who start in a week are still active in later weeks."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import DEFAULT_ZONE, TENANTS
from learnlog.operators.cohorts import active_pairs


def learner_retention(answers: DataFrame, first_day: datetime.date, last_day: datetime.date, zone: str = DEFAULT_ZONE,
                      tenants: Sequence[str] = TENANTS) -> DataFrame:
    """Per tenant, start_week (a Monday) and weeks_after: learners who started that week,
    how many of them are active so many weeks later, and their share.

    Only days from `first_day` to `last_day` count, so a learner starts in the first week
    with an active day in that range. Every start week has a row for each week up to the
    last of the range, with 0 when nobody was active.
    """
    monday = first_day - datetime.timedelta(first_day.weekday())
    last_week = (last_day - monday).days // 7
    active = active_pairs(answers, zone, tenants).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
    # A learner's set of weeks is no longer than the range, however many answers there are.
    weeks = (active.groupBy("tenant", "actor_id")
             .agg(F.collect_set(F.floor(F.datediff("day", F.lit(monday)) / 7).cast("int")).alias("weeks")))
    seen = (weeks.select("tenant", F.array_min("weeks").alias("start"), F.explode("weeks").alias("week"))
            .groupBy("tenant", "start", (F.col("week") - F.col("start")).alias("weeks_after")).agg(F.count(F.lit(1)).alias("active")))
    # One row for each tenant and week of the range at most, from here on.
    grid = seen.where("weeks_after = 0").select("tenant", "start", F.col("active").alias("learners"),
                                                F.explode(F.sequence(F.lit(0), F.lit(last_week) - F.col("start"))).alias("weeks_after"))
    counts = grid.join(seen, ["tenant", "start", "weeks_after"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return counts.select("tenant", F.date_add(F.lit(monday), F.col("start") * 7).alias("start_week"), "weeks_after", "learners", "active",
                         (F.col("active") / F.col("learners")).alias("retention"))
