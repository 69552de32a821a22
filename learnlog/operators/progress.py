"""Level and curriculum progress.

Progress is a fraction of a level done, 1.0 being complete; values above 1.0
and below 0 are kept as they are. Level ids are exact text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import BROADCAST_MAX_ROWS
from learnlog.runtime import broadcast_if_small
from learnlog.sources.catalog import catalog_size

_PROGRESS_EVENT_COLUMNS = ["actor_id", "level_id", "rule_id", "exercise_id", "correct", "progress", "ts_ms"]


def progress_events(answers: DataFrame) -> DataFrame:
    """Distinct answers with positive progress; copies differing only in ids count once."""
    return answers.where(F.col("progress") > 0).select(*_PROGRESS_EVENT_COLUMNS).distinct()


def level_summary(answers: DataFrame) -> DataFrame:
    """One aggregation per (actor, level) with every level figure the jobs use.

    progress      greatest progress, a missing one counting as 0.0
    completed_ms  least ts_ms with progress exactly 1.0, else NULL
    first_ms      least ts_ms in the level (when the actor started it)
    best_positive greatest progress above 0, else NULL
    """
    p = F.col("progress")
    return answers.groupBy("actor_id", "level_id").agg(
        F.max(F.coalesce(p, F.lit(0.0))).alias("progress"),
        F.min(F.when(p == 1.0, F.col("ts_ms"))).alias("completed_ms"),
        F.min("ts_ms").alias("first_ms"),
        F.max(F.when(p > 0, p)).alias("best_positive"),
    )


def best_level_progress(answers: DataFrame) -> DataFrame:
    """Greatest positive progress per (actor, level); levels without any are absent."""
    return (
        answers.where(F.col("progress") > 0)
        .groupBy("actor_id", "level_id")
        .agg(F.max("progress").alias("best_progress"))
    )


def level_progress(answers: DataFrame) -> DataFrame:
    return level_summary(answers).select("actor_id", "level_id", "progress")


def level_completion(answers: DataFrame) -> DataFrame:
    return level_summary(answers).select("actor_id", "level_id", "completed_ms")


def catalog_levels(catalog: DataFrame) -> DataFrame:
    """Distinct catalog level ids, broadcast when their number is checked to be small."""
    return broadcast_if_small(catalog.select("level_id").distinct(), BROADCAST_MAX_ROWS)


def catalog_progress(best: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows of `best_level_progress` on levels the catalog lists (a semi-join)."""
    return best.join(catalog_levels(catalog), "level_id", "left_semi").select("actor_id", "level_id", "best_progress")


def global_progress_from(actors: DataFrame, levels: DataFrame, catalog: DataFrame) -> DataFrame:
    """Curriculum progress of every actor in `actors`.

    `levels` holds (actor_id, level_id, best_positive). The sum runs over
    catalog levels only and is divided by the number of catalog entries,
    duplicates included; an empty catalog gives NULL. The sum is taken in level
    order, so that it does not depend on row order; an actor's list of levels is
    no longer than the catalog.
    """
    best = levels.where(F.col("best_positive").isNotNull()).select(
        "actor_id", "level_id", F.col("best_positive").alias("best_progress")
    )
    on_catalog = catalog_progress(best, catalog)
    by_level = F.array_sort(F.collect_list(F.struct("level_id", "best_progress")))
    sums = on_catalog.groupBy("actor_id").agg(by_level.alias("_levels")).select(
        "actor_id", F.aggregate("_levels", F.lit(0.0), lambda total, level: total + level["best_progress"]).alias("_sum")
    )
    entries = catalog_size(catalog).select("entries").scalar()
    total = F.coalesce("_sum", F.lit(0.0))
    return actors.join(sums, "actor_id", "left").select(
        "actor_id", F.try_divide(total, entries.cast("double")).alias("global_progress")
    )


def global_progress(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    levels = level_summary(answers)
    return global_progress_from(levels.select("actor_id").distinct(), levels, catalog)


def level_completion_funnel(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per level: actors that answered in it, actors that completed it, and catalog membership.

    Catalog levels nobody answered appear with 0 and 0.
    """
    per_level = level_summary(answers).groupBy("level_id").agg(
        F.count(F.lit(1)).alias("touched"), F.count("completed_ms").alias("completed")
    )
    listed = catalog_levels(catalog).withColumn("_listed", F.lit(True))
    joined = per_level.join(listed, "level_id", "full_outer")
    return joined.select(
        "level_id",
        F.coalesce("touched", F.lit(0)).cast("bigint").alias("touched"),
        F.coalesce("completed", F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce("_listed", F.lit(False)).alias("in_catalog"),
    )
