"""Exercise difficulty against a direct maximization over all parameters."""

import numpy as np
import pytest

from learnlog import schema
from learnlog.operators import difficulty
from learnlog.operators.difficulty import exercise_difficulty, first_answers


def answers(spark, rows):
    """Invented answers: (seq, actor, exercise, correct, ts_ms)."""
    return spark.createDataFrame([(s, str(s), a, "L", "r", e, c, None, t) for s, a, e, c, t in rows], schema.ANSWERS)


def maximize(actor, exercise, right):
    """Newton's method over c, all a_i and all d_j at once."""
    n, m = actor.max() + 1, exercise.max() + 1
    design = np.zeros((len(actor), 1 + n + m))
    design[:, 0], design[np.arange(len(actor)), 1 + actor], design[np.arange(len(actor)), 1 + n + exercise] = 1, 1, -1
    ridge, x = np.diag([0.0] + [1.0] * (n + m)), np.zeros(1 + n + m)
    for _ in range(50):
        p = 1 / (1 + np.exp(-design @ x))
        x += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + ridge, design.T @ (right - p) - ridge @ x)
    return x[0], x[1: 1 + n], x[1 + n:]


def test_equals_direct_maximization(spark):
    draw = np.random.default_rng(2)
    pairs = [(i, j) for i in range(40) for j in range(25) if i == 0 or draw.random() < (0.5 if (i < 20) == (j < 12) else 0.05)]
    actor, exercise = np.array(pairs).T
    right = draw.random(len(pairs)) < 1 / (1 + np.exp(-(0.5 + draw.normal(0, 2, 40)[actor] - draw.normal(0, 1, 25)[exercise])))
    c, a, d = maximize(actor, exercise, right)
    assert abs(a.sum()) < 1e-9 and abs(d.sum()) < 1e-9
    rows = [(s, f"a{i}", f"x{j:02}", bool(r), 1000 + s) for s, (i, j, r) in enumerate(zip(actor, exercise, right))]
    # Later answers to the same exercise don't count.
    later = [(s + 5000, a, e, not r, t + 10_000) for s, a, e, r, t in rows[::3]]
    found = {r.exercise_id: r for r in exercise_difficulty(answers(spark, later + rows).repartition(3)).collect()}
    assert len(found) == 25
    for j in range(25):
        r, own = found[f"x{j:02}"], right[exercise == j]
        assert (r.learners, r.right_share) == (len(own), own.mean())
        assert r.expected_share == pytest.approx(1 / (1 + np.exp(d[j] - c)), abs=1e-8)


def test_ties_go_to_the_greatest_seq(spark):
    rows = [(1, "a", "x", True, 5), (2, "a", "x", False, 5), (3, "a", "x", True, 6), (4, "a ", "x", True, 9)]
    assert {(r.actor_id, r.correct) for r in first_answers(answers(spark, rows)).collect()} == {("a", False), ("a ", True)}


def test_no_maximum_and_no_answers(spark):
    for verdict in (True, False):
        rows = [(i, f"a{i % 3}", f"x{i % 2}", verdict, i) for i in range(6)]
        assert [(r.learners, r.right_share, r.expected_share) for r in exercise_difficulty(answers(spark, rows)).collect()] == [(3, verdict, verdict)] * 2
    assert exercise_difficulty(answers(spark, [])).count() == 0


def test_more_learners_take_no_more_steps(spark, monkeypatch):
    steps, evaluate = [], difficulty.evaluate
    monkeypatch.setattr(difficulty, "evaluate", lambda *args: steps.append(1) or evaluate(*args))
    draw = np.random.default_rng(3)
    # Some exercises are answered alike by all who try them, so their difficulty grows with the number of learners.
    chance = np.r_[0.0, 0.0, 1.0, 1.0, draw.random(16)]
    few = [(f"a{i}", f"x{j:02}", bool(draw.random() < chance[j])) for i in range(30) for j in range(20) if draw.random() < 0.4]
    rows = [(f"{a}-{copy}", x, right) for copy in range(100) for a, x, right in few]
    exercise_difficulty(answers(spark, [(s, a, x, right, s) for s, (a, x, right) in enumerate(rows)])).collect()
    assert len(steps) <= 25
