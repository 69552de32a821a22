"""Retention, completion times, session length percentiles and account reconciliation,
each against a plain computation over the same rows."""

import datetime
from collections import defaultdict

import numpy as np
import pytest

from learnlog.defaults import DAY_MS, TENANTS
from learnlog.operators import accounts as acc
from learnlog.operators import cohorts, completion_time, sessions
from learnlog.operators.retention import learner_retention
from learnlog.plans import batch, inputs
from tests.fixtures import T0, answers_df

FIRST, LAST = datetime.date(2024, 1, 1), datetime.date(2024, 3, 31)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retention_laws_and_counts(spark, data_dir, folder):
    answers = inputs.answers(spark, f"{data_dir}/{folder}")
    weeks = defaultdict(set)
    for r in cohorts.active_pairs(answers).distinct().collect():
        if FIRST <= r.day <= LAST:
            weeks[r.tenant, r.actor_id].add((r.day - FIRST).days // 7)
    expected = {}
    for (tenant, _), own in weeks.items():
        for after in range(13 - min(own)):
            counts = expected.setdefault((tenant, FIRST + datetime.timedelta(7 * min(own)), after), [0, 0])
            counts[0] += 1
            counts[1] += min(own) + after in own
    rows = learner_retention(answers, FIRST, LAST).collect()
    assert {(r.tenant, r.start_week, r.weeks_after): [r.learners, r.active] for r in rows} == expected and len(rows) == len(expected)
    assert all(r.retention == r.active / r.learners and (r.weeks_after or r.retention == 1) for r in rows)
    assert sum(r.learners for r in rows if r.weeks_after == 0) == len(weeks)


def test_retention_in_part_of_a_week(spark):
    rows = [(1, "a@lsf", "L", "r", True, None, T0 - DAY_MS), (2, "a@lsf", "L", "r", True, None, T0 + 5), (3, "a@lsf", "L", "r", True, None, T0 + 13 * DAY_MS + 5)]
    found = learner_retention(answers_df(spark, rows), datetime.date(2024, 1, 16), datetime.date(2024, 1, 30)).collect()
    assert sorted((r.start_week.day, r.weeks_after, r.active) for r in found) == [(15, 0, 1), (15, 1, 0), (15, 2, 1)]
    assert learner_retention(answers_df(spark, []), FIRST, LAST).count() == 0


def product_limit(times, share):
    remaining = 1.0
    for u in sorted({t for t, done in times if done}):
        remaining *= 1 - sum(done and t == u for t, done in times) / sum(t >= u for t, _ in times)
        if 1 - remaining >= share - 1e-9:
            return u
    return None


def test_completion_times(spark):
    draw = np.random.default_rng(4)
    rows = [("example", True, 2), ("example", False, 3), ("example", True, 5), ("nobody", False, 4), ("nobody", False, 0)]
    rows += [("many", bool(draw.random() < 0.7), int(draw.integers(0, 60))) for _ in range(500)]
    times = spark.createDataFrame(rows, "level_id string, done boolean, after_ms long")
    for bucket_ms in (7, 3_600_000):
        found = {r.level_id: tuple(r)[1:] for r in completion_time.completion_quantiles(times, bucket_ms).collect()}
        assert found["example"] == (3, 2, 2, 5, 5) and found["nobody"] == (2, 0, None, None, None)
        many = [(t, done) for level, done, t in rows if level == "many"]
        assert found["many"] == (500, sum(d for _, d in many), *[product_limit(many, s) for s in (0.25, 0.5, 0.75)])


def test_completion_times_of_answers(spark, data_dir):
    answers = inputs.answers(spark, f"{data_dir}/sf0.01")
    levels, last = defaultdict(list), defaultdict(int)
    for r in answers.select("actor_id", "level_id", "ts_ms", "progress").collect():
        levels[r.actor_id, r.level_id].append((r.ts_ms, r.progress))
        last[r.actor_id] = max(last[r.actor_id], r.ts_ms)
    times = defaultdict(list)
    for (actor, level), own in levels.items():
        done = [t for t, p in own if p == 1.0]
        times[level].append((min(done or [last[actor]]) - min(t for t, _ in own), bool(done)))
    found = {r.level_id: tuple(r)[1:] for r in completion_time.level_completion_time(answers).collect()}
    assert found == {level: (len(own), sum(d for _, d in own), *[product_limit(own, s) for s in (0.25, 0.5, 0.75)]) for level, own in times.items()}


def within_a_point(rows, lengths):
    for r in rows:
        own = lengths[r.tenant]
        assert r.sessions == len(own) and min(own) <= r.length_ms <= max(own)
        assert sum(x < r.length_ms for x in own) / len(own) <= r.percentile / 100 + 0.01
        assert sum(x <= r.length_ms for x in own) / len(own) >= r.percentile / 100 - 0.01
    for tenant in lengths:
        own = [r.length_ms for r in sorted(rows, key=lambda r: r.percentile) if r.tenant == tenant]
        assert len(own) == 4 and own == sorted(own)


def test_reconciliation_of_invented_accounts(spark):
    log = spark.createDataFrame([(a,) for a in ["x@lsf", "X@LSF", " x @lsf", "y@demo", "z@lsf", "z@lsf", "w", "É@lsf"]], "actor_id string")
    accounts = spark.createDataFrame([(e,) for e in ["x", "X ", "y", "y", "q", "w", "é"]], "email string").selectExpr("email", "email as name", "email as surname")
    found = {r.login: tuple(r)[1:] for r in acc.account_reconciliation(log, accounts).collect()}
    assert found == {"x": (3, 1, 2, "inexact"), "y": (1, 1, 1, "linked"), "z": (1, 0, 0, "no_account"), "w": (1, 0, 1, "inexact"),
                     "q": (0, 0, 1, "no_answers"), "É": (1, 0, 0, "no_account"), "é": (0, 0, 1, "no_answers")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciliation_sums(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    rows = batch.account_reconciliation(spark, tables).collect()
    assert len({r.login for r in rows}) == len(rows)
    assert sum(r.actors for r in rows) == inputs.answer_log(spark, tables).select("actorguid").distinct().count()
    assert sum(r.emails for r in rows) == inputs.accounts(spark, tables).select("email").distinct().count()
