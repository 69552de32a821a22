"""How each learner developed: the report's figures as they stood after each active day.

No day is computed on its own. Every figure is a sum of changes, and each change belongs
to the day of the answer that brought it: a session opened, time added to a session,
a level's best progress raised, a level completed, a rule met, mastered or, when it is
practised in a later level, counted by that level's verdict from then on. Changes
are added up per actor and day, then along the actor's days.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from learnlog.defaults import DAY_MS, SCAN_BUCKET_MS, SESSION_TIMEOUT_MS
from learnlog.functions.days import utc_date
from learnlog.operators import mastery, progress, sessions
from learnlog.sources.catalog import catalog_size

# What a change adds to: sessions and their length, the sum of catalog levels' best
# progress, and numbers of levels and rules.
_SUMS = {"sessions": "bigint", "session_ms": "bigint", "progress_sum": "double", "completed_levels": "bigint",
         "known_rules": "bigint", "total_rules": "bigint"}


def _day_of(ts: str):
    return F.floor(F.col(ts) / F.lit(DAY_MS))


def _changes(rows: DataFrame, day, **values) -> DataFrame:
    """Changes of the given sums on `day`, a number of days since 1970; the others are 0."""
    return rows.select("actor_id", day.alias("day_no"),
                       *[F.coalesce(values.get(name, F.lit(0)), F.lit(0)).cast(kind).alias(name) for name, kind in _SUMS.items()])


def session_changes(answers: DataFrame, timeout_ms: int, bucket_ms: int) -> DataFrame:
    """A session grows by the gap before each answer that it goes on with."""
    opens = F.col("gap_ms").isNull() | (F.col("new_session") == 1)
    gaps = sessions.event_gaps(answers, timeout_ms, bucket_ms)
    return _changes(gaps, _day_of("ts_ms"), sessions=opens.cast("bigint"), session_ms=F.when(~opens, F.col("gap_ms")))


def progress_changes(answers: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each day adds to the best progress on each catalog level."""
    daily = (answers.where(F.col("progress") > 0).groupBy("actor_id", "level_id", _day_of("ts_ms").alias("on"))
             .agg(F.max("progress").alias("best")))
    listed = daily.join(progress.catalog_levels(catalog), "level_id", "left_semi")
    before = Window.partitionBy("actor_id", "level_id").orderBy("on").rowsBetween(Window.unboundedPreceding, -1)
    added = F.greatest(F.col("best") - F.coalesce(F.max("best").over(before), F.lit(0.0)), F.lit(0.0))
    return _changes(listed.withColumn("added", added), F.col("on"), progress_sum=F.col("added"))


def rule_changes(answers: DataFrame, levels: DataFrame, bucket_ms: int) -> DataFrame:
    """Rules that become known, or stop to be, and rules that are met for the first time.

    Of several levels that practise a rule, the one that the actor started last counts.
    It does so from the day the rule is met there until the rule is met in a level
    started later, and the rule is known on those of these days that follow its mastery.
    """
    places = (mastery.rule_times(answers, bucket_ms)
              .join(levels.select("actor_id", "level_id", "first_ms"), ["actor_id", "level_id"])
              .select("actor_id", "rule_id", "level_id", "first_ms", _day_of("met_ms").alias("met"), _day_of("learned_ms").alias("learned")))
    # One row for each level that practises the rule.
    rule = Window.partitionBy("actor_id", "rule_id")
    later = rule.orderBy(F.desc("first_ms"), F.desc("level_id")).rowsBetween(Window.unboundedPreceding, -1)
    places = places.withColumns({"until": F.min("met").over(later), "first_met": F.min("met").over(rule)})
    known = F.coalesce(F.col("learned") < F.col("until"), F.col("learned").isNotNull())

    def change(day, known_rules, total_rules):
        return F.struct(day.alias("on"), F.lit(known_rules).alias("known_rules"), F.lit(total_rules).alias("total_rules"))

    # The level started last has no later one; it stands for the rule.
    found = places.select("actor_id", F.inline(F.array(
        change(F.when(known, F.col("learned")), 1, 0),
        change(F.when(known, F.col("until")), -1, 0),
        change(F.when(F.col("until").isNull(), F.col("first_met")), 0, 1),
    ))).where("`on` is not null")
    return _changes(found, F.col("on"), known_rules=F.col("known_rules"), total_rules=F.col("total_rules"))


def learner_progress_timeline(answers: DataFrame, catalog: DataFrame, timeout_ms: int = SESSION_TIMEOUT_MS,
                              bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """training_ms, global_progress, completed_levels, known_rules and total_rules of each
    actor at the end of every UTC day with an answer strictly inside it.

    Later answers have no influence; one that arrives late counts from its own time on.
    A session that runs past midnight counts up to its last answer before midnight.
    An empty catalog gives a NULL global_progress.
    """
    levels = progress.level_summary(answers)
    changes = (
        session_changes(answers, timeout_ms, bucket_ms)
        .unionByName(progress_changes(answers, catalog))
        .unionByName(_changes(levels.where("completed_ms is not null"), _day_of("completed_ms"), completed_levels=F.lit(1)))
        .unionByName(rule_changes(answers, levels, bucket_ms))
    )
    inside = F.when(F.pmod(F.col("ts_ms"), F.lit(DAY_MS)) != 0, F.lit(True))
    active = answers.groupBy("actor_id", _day_of("ts_ms").alias("day_no")).agg(F.max(inside).alias("active"))
    daily = changes.groupBy("actor_id", "day_no").agg(*[F.sum(name).alias(name) for name in _SUMS]).join(active, ["actor_id", "day_no"], "left")
    # One row for each day on which the actor answered.
    upto = Window.partitionBy("actor_id").orderBy("day_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    state = daily.select("actor_id", "day_no", "active", *[F.sum(name).over(upto).alias(name) for name in _SUMS])
    entries = catalog_size(catalog).select("entries").scalar()
    return (
        state.withColumn("day", utc_date(F.col("day_no") * F.lit(DAY_MS))).where("active and day is not null")
        .select(
            "actor_id", "day",
            (F.floor(F.col("session_ms") / F.col("sessions")) * F.col("sessions")).cast("bigint").alias("training_ms"),
            F.try_divide("progress_sum", entries.cast("double")).alias("global_progress"),
            "completed_levels", "known_rules", "total_rules",
        )
    )
