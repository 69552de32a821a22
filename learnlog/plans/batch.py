"""Batch jobs over a folder of tables, one per query, with default parameters.

Jobs whose plan reads the answers once parse the raw log inline
(`reuse=False`); jobs that branch over the answers several times stage the
parsed answers first so the log is parsed once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learnlog import defaults as D
from learnlog.operators import accounts as acc
from learnlog.operators import (
    cohorts, completion_time, concurrency, difficulty, dropout, ingest, mastery, progress, report, retention, rule_order, sessions,
    timeline,
)
from learnlog.plans import inputs
from learnlog.sources import catalog as cat


def parse_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.parse_interactions(inputs.answer_log(spark, tables_dir))


def load_level_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inputs.catalog(spark, tables_dir)


def catalog_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.catalog_size(inputs.catalog(spark, tables_dir))


def user_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.user_events(inputs.answers(spark, tables_dir, reuse=False))


def actor_history(spark: SparkSession, tables_dir: str, actor_id: str = "loadprobe.bot@qa-probe.example@lsf") -> DataFrame:
    return cohorts.actor_history(inputs.answers(spark, tables_dir, reuse=False), actor_id)


def daily_active_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.daily_active_actors(inputs.answers(spark, tables_dir, reuse=False), D.DEFAULT_DAY, D.DEFAULT_ZONE, D.DEFAULT_TENANT)


def cohort_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.cohort_history(inputs.answers(spark, tables_dir), D.DEFAULT_DAY, D.DEFAULT_ZONE, D.DEFAULT_TENANT)


def daily_active_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.daily_active_counts(inputs.answers(spark, tables_dir, reuse=False))


def approx_daily_active_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cohorts.approx_daily_active_counts(inputs.answers(spark, tables_dir, reuse=False))


def actor_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = inputs.answer_log(spark, tables_dir).select(F.col("actorguid").alias("actor_id"))
    return acc.actor_names(log, inputs.accounts(spark, tables_dir))


def account_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acc.account_dedup(inputs.accounts(spark, tables_dir))


def event_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.event_gaps(inputs.answers(spark, tables_dir))


def sessionize(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.sessionize(inputs.answers(spark, tables_dir))


def session_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_durations(inputs.answers(spark, tables_dir))


def session_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_count(inputs.answers(spark, tables_dir))


def average_session_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.average_session_time(inputs.answers(spark, tables_dir))


def first_last_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.first_last_activity(inputs.answers(spark, tables_dir, reuse=False))


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_summary(inputs.answers(spark, tables_dir))


def training_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.training_duration(inputs.answers(spark, tables_dir), D.DEFAULT_DAY)


def session_summary_by_timeout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_summary_by_timeout(inputs.answers(spark, tables_dir), [300_000, 21_600_000])


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.session_length_histogram(inputs.answers(spark, tables_dir, reuse=False), [60_000, 300_000, 1_800_000])


def progress_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.progress_events(inputs.answers(spark, tables_dir, reuse=False))


def best_level_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.best_level_progress(inputs.answers(spark, tables_dir, reuse=False))


def level_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.level_progress(inputs.answers(spark, tables_dir, reuse=False))


def level_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.level_completion(inputs.answers(spark, tables_dir, reuse=False))


def level_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.level_state(inputs.answers(spark, tables_dir))


def catalog_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    best = progress.best_level_progress(inputs.answers(spark, tables_dir, reuse=False))
    return progress.catalog_progress(best, inputs.catalog(spark, tables_dir))


def global_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.global_progress(inputs.answers(spark, tables_dir), inputs.catalog(spark, tables_dir))


def level_completion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return progress.level_completion_funnel(inputs.answers(spark, tables_dir, reuse=False), inputs.catalog(spark, tables_dir))


def answer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mastery.answer_history(inputs.answers(spark, tables_dir, reuse=False))


def rule_mastery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mastery.rule_mastery(inputs.answers(spark, tables_dir))


def rule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mastery.rule_counts(inputs.answers(spark, tables_dir))


def rule_level_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mastery.rule_level_conflicts(inputs.answers(spark, tables_dir))


def rule_mastery_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mastery.rule_mastery_rates(inputs.answers(spark, tables_dir))


def actor_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.actor_progress(inputs.answers(spark, tables_dir), inputs.catalog(spark, tables_dir), D.DEFAULT_DAY, reuse=False)


def daily_report_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.daily_report_levels(inputs.answers(spark, tables_dir), inputs.catalog(spark, tables_dir), D.DEFAULT_DAY, reuse=False)


def daily_report_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return report.daily_report_preview(inputs.answers(spark, tables_dir), inputs.catalog(spark, tables_dir), D.DEFAULT_DAY, reuse=False)


def daily_report_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily report's flat columns of the default day with learner names attached."""
    answers = inputs.answers(spark, tables_dir)
    flat = report.cohort_metrics(answers, inputs.catalog(spark, tables_dir), D.DEFAULT_DAY, reuse=False).flat()
    names = acc.actor_names(flat.select("actor_id"), inputs.accounts(spark, tables_dir))
    return report.report_with_names(flat, names)


def exercise_difficulty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return difficulty.exercise_difficulty(inputs.answers(spark, tables_dir, reuse=False))


def learner_progress_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.learner_progress_timeline(inputs.answers(spark, tables_dir), inputs.catalog(spark, tables_dir))


def learner_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention.learner_retention(inputs.answers(spark, tables_dir, reuse=False), D.BACKFILL_FIRST_DAY, D.BACKFILL_LAST_DAY)


def level_completion_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return completion_time.level_completion_time(inputs.answers(spark, tables_dir, reuse=False))


def account_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = inputs.answer_log(spark, tables_dir).select(F.col("actorguid").alias("actor_id"))
    return acc.account_reconciliation(log, inputs.accounts(spark, tables_dir))


def peak_concurrent_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return concurrency.peak_concurrent_sessions(sessions.session_durations(inputs.answers(spark, tables_dir)))


def mastery_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mastery.mastery_recall(inputs.answers(spark, tables_dir))


def rule_mastery_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rule_order.rule_mastery_order(inputs.answers(spark, tables_dir, reuse=False))


def learner_dropout_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dropout.learner_dropout_risk(inputs.answers(spark, tables_dir, reuse=False), D.RISK_CUTOFF)
