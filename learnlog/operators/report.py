"""The daily learner report and its parts.

For every actor of a tenant active on a day, the report gives figures over the
actor's whole history: training time, last use, curriculum progress, known and
total rules, and a map of levels to their progress, completion time and
per-rule verdicts. The day only picks the actors.
"""

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.defaults import DEFAULT_TENANT, DEFAULT_ZONE, SCAN_BUCKET_MS, SESSION_TIMEOUT_MS
from learnlog.functions import actors, days
from learnlog.operators import cohorts, mastery, progress, sessions
from learnlog.runtime import materialize, remove_stage, stage
from learnlog.schema import REPORT_FLAT_COLUMNS


def _sorted_map(entries, key: str):
    """map_from_entries over an array of structs, entries ordered by `key`."""
    def cmp(a, b):
        return F.when(a[key] < b[key], F.lit(-1)).when(a[key] > b[key], F.lit(1)).otherwise(F.lit(0))

    return F.map_from_entries(F.array_sort(entries, cmp))


class ActorMetrics:
    """The per-level, per-rule and per-actor building blocks of the report.

    levels    (actor, level): progress, completed_ms, first_ms, best_positive
    mastery   (actor, level, rule): final_box, errors, learned
    sessions  per actor: the columns of `sessions.summarize_sessions`

    Built from answers (`of_answers`), or from the same blocks kept up to date
    elsewhere, for example by a stream. The figures read each block several times.
    """

    def __init__(self, levels: DataFrame, mastery_rows: DataFrame, session_rows: DataFrame, catalog: DataFrame):
        self.levels = levels
        self.mastery = mastery_rows
        self.sessions = session_rows
        self.catalog = catalog

    @classmethod
    def of_answers(cls, answers: DataFrame, catalog: DataFrame, timeout_ms: int, bucket_ms: int) -> "ActorMetrics":
        """The blocks are far smaller than the answers and are staged, so each is computed once."""
        return cls(
            materialize(progress.level_summary(answers), "levels"),
            materialize(mastery.rule_mastery(answers, bucket_ms), "mastery"),
            materialize(sessions.session_summary(answers, timeout_ms, bucket_ms), "sessions"),
            catalog,
        )

    def flat(self) -> DataFrame:
        """The report's flat columns, one row per actor with answers."""
        counts = mastery.rule_counts_from(self.mastery, self.levels)
        actors = self.sessions.select("actor_id")
        gp = progress.global_progress_from(actors, self.levels, self.catalog)
        return (
            self.sessions.select("actor_id", "training_ms", "last_use_s")
            .join(gp, "actor_id")
            .join(counts, "actor_id")
            .select(*REPORT_FLAT_COLUMNS)
        )

    def level_rows(self) -> DataFrame:
        """One row per (actor, level, rule) with the level's progress and completion and the rule's verdict."""
        return self.mastery.join(self.levels, ["actor_id", "level_id"]).select(
            "actor_id", "level_id", "rule_id", "progress", "completed_ms", "learned"
        )

    def levels_map(self) -> DataFrame:
        """Per actor: map level_id -> struct(progress, completed_ms, rules map rule_id -> learned).

        Map entries are sorted by key so the output does not depend on row order.
        The map is bounded by the curriculum (levels x rules), not by the log.
        """
        rules = self.mastery.groupBy("actor_id", "level_id").agg(
            F.map_from_entries(F.array_sort(F.collect_list(F.struct("rule_id", "learned")))).alias("rules")
        )
        per_level = self.levels.join(rules, ["actor_id", "level_id"]).select(
            "actor_id",
            F.struct(
                "level_id",
                F.struct("progress", "completed_ms", "rules").alias("state"),
            ).alias("entry"),
        )
        return per_level.groupBy("actor_id").agg(
            _sorted_map(F.collect_list("entry"), "level_id").alias("levels")
        )

    def report(self) -> DataFrame:
        return self.flat().join(self.levels_map(), "actor_id")


def cohort_metrics(
    answers: DataFrame,
    catalog: DataFrame,
    day: datetime.date,
    zone: str = DEFAULT_ZONE,
    tenant: str | None = DEFAULT_TENANT,
    timeout_ms: int = SESSION_TIMEOUT_MS,
    bucket_ms: int = SCAN_BUCKET_MS,
    reuse: bool = True,
) -> ActorMetrics:
    """Report building blocks over the whole history of the day's cohort.

    With `reuse`, the cohort's history is written once to the checkpoint folder
    and every branch reads that copy instead of re-reading and re-parsing the log.
    """
    history = cohorts.cohort_history(answers, day, zone, tenant)
    if reuse:
        history = materialize(history, "cohort_history")
    return ActorMetrics.of_answers(history, catalog, timeout_ms, bucket_ms)


def daily_learner_report(answers: DataFrame, catalog: DataFrame, day: datetime.date, **kw) -> DataFrame:
    """The report with its nested `levels` map, one row per cohort actor."""
    return cohort_metrics(answers, catalog, day, **kw).report()


def daily_report_levels(answers: DataFrame, catalog: DataFrame, day: datetime.date, **kw) -> DataFrame:
    """The report's level and rule maps, one row per (actor, level, rule)."""
    return cohort_metrics(answers, catalog, day, **kw).level_rows()


def daily_report_preview(answers: DataFrame, catalog: DataFrame, day: datetime.date, n: int = 3, **kw) -> DataFrame:
    """The first `n` report rows by actor id (a top-n over the flat columns)."""
    return cohort_metrics(answers, catalog, day, **kw).flat().orderBy("actor_id").limit(n)


def actor_progress(answers: DataFrame, catalog: DataFrame, day: datetime.date, **kw) -> DataFrame:
    """Global progress, rule counts and the levels map of the cohort."""
    m = cohort_metrics(answers, catalog, day, **kw)
    return (
        m.flat()
        .select("actor_id", "global_progress", "known_rules", "total_rules")
        .join(m.levels_map(), "actor_id")
    )


def level_state(answers: DataFrame) -> DataFrame:
    """Per (actor, level): progress, completed_ms, first_ms and a map rule_id -> answer history."""
    hist = mastery.answer_history(answers)
    rules = hist.groupBy("actor_id", "level_id").agg(
        _sorted_map(F.collect_list(F.struct("rule_id", "answers")), "rule_id").alias("rules")
    )
    return progress.level_summary(answers).join(rules, ["actor_id", "level_id"]).select(
        "actor_id", "level_id", "progress", "completed_ms", "first_ms", "rules"
    )


def training_duration(answers: DataFrame, day: datetime.date, zone: str = DEFAULT_ZONE,
                      tenant: str | None = DEFAULT_TENANT, timeout_ms: int = SESSION_TIMEOUT_MS,
                      bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """Training time over the whole history of every actor active on the day."""
    history = cohorts.cohort_history(answers, day, zone, tenant)
    return sessions.session_summary(history, timeout_ms, bucket_ms).select("actor_id", "training_ms")


def backfill_rows(
    answers: DataFrame,
    catalog: DataFrame,
    first_day: datetime.date,
    last_day: datetime.date,
    zone: str = DEFAULT_ZONE,
    tenant: str | None = DEFAULT_TENANT,
    timeout_ms: int = SESSION_TIMEOUT_MS,
    bucket_ms: int = SCAN_BUCKET_MS,
    reuse: bool = True,
) -> DataFrame:
    """Flat report rows for every day in [first_day, last_day] and every actor of that day's cohort.

    Figures cover an actor's whole history, so they are computed once per actor
    and joined to the actor's (day, actor) cohort pairs; the job does not
    recompute the report once per day. With `reuse`, the histories of these actors are
    picked from the answers once, staged for the figures and removed again.
    """
    pairs = cohort_pairs(answers, first_day, last_day, zone, tenant)
    # Figures depend only on an actor's own answers, so the histories of the actors in range are enough.
    in_range = pairs.select("actor_id").distinct()
    history = answers.where(actors.has_tenant(F.col("actor_id"), tenant)).join(in_range, "actor_id", "left_semi")
    folder = None
    if reuse:
        history, folder = stage(history.drop("exercise_id"), "backfill_history")
    try:
        # The building blocks are stored when this returns, and the history is no longer read.
        figures = ActorMetrics.of_answers(history, catalog, timeout_ms, bucket_ms).flat()
    finally:
        if folder:
            remove_stage(answers.sparkSession, folder)
    return pairs.join(figures, "actor_id").select("report_day", *REPORT_FLAT_COLUMNS)


def report_with_names(flat: DataFrame, names: DataFrame) -> DataFrame:
    """The report's flat columns with each actor's first and last name.

    `names` is the output of `accounts.actor_names`; actors without an account
    keep NULL names.
    """
    return flat.join(names.select("actor_id", "first_name", "last_name"), "actor_id", "left").select(
        "actor_id", "first_name", "last_name", *REPORT_FLAT_COLUMNS[1:]
    )


def cohort_pairs(answers: DataFrame, first_day: datetime.date, last_day: datetime.date,
                 zone: str = DEFAULT_ZONE, tenant: str | None = DEFAULT_TENANT) -> DataFrame:
    """Distinct (actor_id, report_day): the days in the range whose cohort holds the actor."""
    return (
        answers.where(actors.has_tenant(F.col("actor_id"), tenant))
        .select("actor_id", F.explode(days.active_days(F.col("ts_ms"), zone)).alias("report_day"))
        .where(F.col("report_day").between(F.lit(first_day), F.lit(last_day)))
        .distinct()
    )
