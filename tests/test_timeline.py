"""The progress timeline against the report's operators on answers cut at each midnight."""

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from learnlog.defaults import DAY_MS
from learnlog.operators import mastery, progress, sessions
from learnlog.operators.timeline import learner_progress_timeline
from learnlog.plans import inputs
from tests.fixtures import T0, answers_df, catalog_df

COLUMNS = ["training_ms", "global_progress", "completed_levels", "known_rules", "total_rules"]


def as_of(answers, catalog, end_ms):
    """The figures per actor from the answers before `end_ms` alone."""
    cut = answers.where(F.col("ts_ms") < end_ms)
    done = progress.level_completion(cut).groupBy("actor_id").agg(F.count("completed_ms").alias("completed_levels"))
    rows = (sessions.session_summary(cut).join(progress.global_progress(cut, catalog), "actor_id")
            .join(done, "actor_id").join(mastery.rule_counts(cut), "actor_id"))
    return {r.actor_id: [r[c] for c in COLUMNS] for r in rows.collect()}


def check(answers, catalog, days):
    found = {}
    for r in learner_progress_timeline(answers, catalog).collect():
        found.setdefault(r.day, {})[r.actor_id] = [r[c] for c in COLUMNS]
    for day in days:
        start = int(datetime.datetime.combine(day, datetime.time(), datetime.timezone.utc).timestamp()) * 1000
        active = {r.actor_id for r in answers.where((F.col("ts_ms") > start) & (F.col("ts_ms") < start + DAY_MS)).select("actor_id").distinct().collect()}
        expected = as_of(answers, catalog, start + DAY_MS)
        assert found.get(day, {}).keys() == active, day
        for actor in active:
            assert found[day][actor] == pytest.approx(expected[actor], abs=1e-12), (day, actor)
    return found


def test_invented_histories(spark):
    draw = np.random.default_rng(11)
    rows = []
    for s in range(1500):
        # Few levels and rules, many ties and answers on midnight, sessions across midnight.
        near = int(draw.integers(0, 6)) * DAY_MS + int(draw.choice([0, 1, DAY_MS - 1, DAY_MS - 200_000, 50_000, int(draw.integers(0, DAY_MS))]))
        rows.append((s, f"a{draw.integers(0, 6)}@lsf", f"L{draw.integers(0, 3)}", f"r{draw.integers(0, 4)}", bool(draw.random() < 0.75),
                     [None, 0.0, 1.0, 1.5, -1.0, 0.25, 0.5][draw.integers(0, 7)], T0 + near))
    rows.append((9000, "a0@lsf", "L0", "r0", True, 1.0, 10**17))
    answers = answers_df(spark, rows).repartition(4).cache()
    first = datetime.date(2024, 1, 16)
    found = check(answers, catalog_df(spark, ["L0", "L1", "L1", "never"]), [first + datetime.timedelta(n) for n in range(-1, 7)])
    assert len(found) == 6
    assert all(r.global_progress is None for r in learner_progress_timeline(answers, catalog_df(spark, [])).collect())


def test_given_log_on_some_days(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    answers = inputs.answers(spark, tables)
    found = check(answers, inputs.catalog(spark, tables), [datetime.date(2024, 1, 2), datetime.date(2024, 2, 10), datetime.date(2024, 3, 30)])
    for actor in {a for rows in found.values() for a in rows}:
        own = [found[day][actor] for day in sorted(found) if actor in found[day]]
        for column in (1, 2, 4):
            assert [v[column] for v in own] == sorted(v[column] for v in own)


def test_no_answers(spark):
    assert learner_progress_timeline(answers_df(spark, []), catalog_df(spark, ["L"])).count() == 0
