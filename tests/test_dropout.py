"""The risk that learners stay away, on learners invented with habits of their own."""

import datetime

import numpy as np
from pyspark.sql import Observation
from pyspark.sql import functions as F

from learnlog.defaults import DAY_MS
from learnlog.operators.dropout import learner_dropout_risk
from tests.fixtures import answers_df

CUTOFF = datetime.date(2024, 3, 1)
END = 1709251200000  # 2024-03-01 00:00 UTC


def invented(spark, learners=300):
    """Learners answer with a daily chance of their own; some leave for good."""
    draw, rows = np.random.default_rng(3), []
    for n in range(learners):
        chance, leaves = draw.choice([0.03, 0.15, 0.6]), draw.integers(-70, 60)
        for day in range(-70, 20):
            if day < leaves and draw.random() < chance:
                rows.append((len(rows), f"{n}@lsf", "L", "r", bool(draw.random() < 0.7), None, END + day * DAY_MS + int(draw.integers(0, DAY_MS))))
    return answers_df(spark, rows)


def test_risk_beats_the_mean_and_ignores_later_answers(spark):
    answers = invented(spark)
    risk = {r.actor_id: r.risk for r in learner_dropout_risk(answers, CUTOFF).collect()}
    own = answers.groupBy("actor_id").agg(
        F.count_if((F.col("ts_ms") >= END - 28 * DAY_MS) & (F.col("ts_ms") < END)).alias("past"),
        F.count_if((F.col("ts_ms") >= END) & (F.col("ts_ms") < END + 14 * DAY_MS)).alias("ahead")).where("past > 0").collect()
    assert risk.keys() == {r.actor_id for r in own} and all(0 <= v <= 1 for v in risk.values())
    away = np.array([r.ahead == 0 for r in own], float)
    error = np.mean((np.array([risk[r.actor_id] for r in own]) - away) ** 2)
    assert len(own) >= 100 and 0.1 < away.mean() < 0.9 and error <= 0.9 * away.mean() * (1 - away.mean())
    before = {r.actor_id: r.risk for r in learner_dropout_risk(answers.where(F.col("ts_ms") < END), CUTOFF).collect()}
    assert before.keys() == risk.keys() and all(abs(before[a] - risk[a]) < 1e-9 for a in risk)


def test_risk_without_a_past_to_learn_from(spark):
    one = answers_df(spark, [(1, "a@lsf", "L", "r", True, None, END - 1), (2, "b@lsf", "L", "r", True, None, END), (3, "c", "L", "r", True, None, 2**63 - 1)])
    assert [tuple(r) for r in learner_dropout_risk(one, CUTOFF).collect()] == [("a@lsf", 0.5)]
    assert learner_dropout_risk(one.limit(0), CUTOFF).count() == 0


def test_risk_in_a_session_that_has_observed_a_metric(spark):
    rows = Observation("rows")
    spark.range(3).observe(rows, F.count(F.lit(1)).alias("n")).collect()
    assert rows.get["n"] == 3
    assert len(learner_dropout_risk(invented(spark, 100), CUTOFF).collect()) > 0
