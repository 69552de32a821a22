"""Peak numbers of open sessions, recall by mastery box and the order of mastery, each
against a plain computation over the same rows."""

import datetime
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from learnlog.defaults import DAY_MS
from learnlog.operators import mastery, rule_order, sessions
from learnlog.operators.concurrency import peak_concurrent_sessions
from learnlog.plans import inputs
from tests.fixtures import T0, answers_df, automaton


def day_of(ms):
    return datetime.date(1970, 1, 1) + datetime.timedelta(ms // DAY_MS)


def peaks(spans):
    """Sweeps over the moments at which a session starts or a day begins."""
    found = {}
    for moment in sorted({s for s, _ in spans} | {d * DAY_MS for s, e in spans for d in range(s // DAY_MS + 1, e // DAY_MS + 1)}):
        n = sum(s <= moment <= e for s, e in spans)
        if n > found.get(day_of(moment), (0, 0))[0]:
            found[day_of(moment)] = (n, moment)
    return found


@pytest.mark.parametrize("slice_ms", [7, 60_000])
def test_peaks_of_invented_sessions(spark, slice_ms):
    draw = np.random.default_rng(2)
    spans = [(0, 10), (10, 20), (15, 30), (DAY_MS - 5, 3 * DAY_MS), (2 * DAY_MS - 1, 2 * DAY_MS - 1), (-DAY_MS - 3, -DAY_MS)]
    spans += [(5 * DAY_MS + int(a), 5 * DAY_MS + int(a + b)) for a, b in draw.integers(0, 200, (80, 2))]
    rows = peak_concurrent_sessions(spark.createDataFrame(spans, "start_ms long, end_ms long"), slice_ms).collect()
    assert {r.day: (r.open_sessions, r.peak_ms) for r in rows} == peaks(spans) and len(rows) == len(peaks(spans))
    assert peaks(spans)[datetime.date(1970, 1, 1)] == (2, 10)


def test_peaks_leave_out_times_without_a_date(spark):
    far = 2**63 - 1
    df = spark.createDataFrame([(far, far), (-far, -far), (5, 5)], "start_ms long, end_ms long")
    assert [tuple(r) for r in peak_concurrent_sessions(df).collect()] == [(datetime.date(1970, 1, 1), 1, 5)]
    assert peak_concurrent_sessions(df.limit(0)).count() == 0


def test_peaks_of_logged_sessions(spark, data_dir):
    durations = sessions.session_durations(inputs.answers(spark, f"{data_dir}/sf0.001"))
    expected = peaks([(r.start_ms, r.end_ms) for r in durations.collect()])
    assert {r.day: (r.open_sessions, r.peak_ms) for r in peak_concurrent_sessions(durations).collect()} == expected


def recall(histories):
    """Runs the automaton over the answers before each one."""
    groups = defaultdict(list)
    for actor, answers in histories:
        for i, (ts, correct) in enumerate(answers):
            pause = (ts - answers[i - 1][0]) // DAY_MS if i else None
            groups[automaton([c for _, c in answers[:i]])[0], pause].append((actor, correct))
    return {key: (len(g), len({a for a, _ in g}), sum(c for _, c in g) / len(g)) for key, g in groups.items()}


@pytest.mark.parametrize("bucket_ms", [DAY_MS, 3_600_000])
def test_recall_by_box(spark, bucket_ms):
    draw = np.random.default_rng(5)
    rows = [(i, "example@lsf", "L", "r", c, None, T0 + i * DAY_MS) for i, c in enumerate([True, True, False, True])]
    for n, share in enumerate([0.3, 0.6, 0.8, 0.95, 1.0] * 4):
        times = T0 + np.cumsum(draw.integers(1, 2 * DAY_MS, 40))
        rows += [(len(rows) + i, f"{n % 7}@lsf", f"L{n}", "r", bool(draw.random() < share), None, int(t)) for i, t in enumerate(times)]
    answers = answers_df(spark, rows)
    example = sorted((r.ts_ms, r.box) for r in mastery.boxes_before(answers, bucket_ms).where("actor_id = 'example@lsf'").collect())
    assert [box for _, box in example] == [0, 5, 6, 1]
    histories = [(r.actor_id, [tuple(a) for a in r.answers]) for r in mastery.answer_history(answers).collect()]
    found = mastery.mastery_recall(answers, bucket_ms).collect()
    assert {(r.box, r.pause_days): (r.answers, r.learners, r.right_share) for r in found} == recall(histories)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_recall_of_logged_answers(spark, data_dir, folder):
    answers = inputs.answers(spark, f"{data_dir}/{folder}")
    histories = [(r.actor_id, [tuple(a) for a in r.answers]) for r in mastery.answer_history(answers).collect()]
    found = mastery.mastery_recall(answers).collect()
    assert {(r.box, r.pause_days): (r.answers, r.learners, r.right_share) for r in found} == recall(histories)
    assert all((r.box == 0) == (r.pause_days is None) for r in found)


def test_order_of_mastery(spark):
    """Three right answers master a rule; every actor masters up to five rules in some order."""
    draw, rows, orders = np.random.default_rng(8), [], []
    for actor in range(60):
        at = {str(rule): int(draw.integers(0, 6)) for rule in draw.permutation(5)[: draw.integers(0, 6)]}
        orders += [at] if at else []
        rows += [(len(rows) + 3 * i + j, f"{actor}@lsf", "L", rule, True, None, T0 + 10 * t + j)
                 for i, (rule, t) in enumerate(at.items()) for j in range(3)]
        rows.append((100_000 + actor, f"{actor}@lsf", "L", "never", True, None, T0))
    counts = defaultdict(int)
    for at in orders:
        ranked = sorted(at, key=at.get)
        for n in range(1, 6):
            for chosen in combinations(ranked, n):
                if all(at[a] < at[b] for a, b in zip(chosen, chosen[1:])):
                    counts[chosen] += 1
    for least, percent in ((5, 2), (1, 20)):
        bound = max(least, percent * len(orders) / 100)
        found = rule_order.rule_mastery_order(answers_df(spark, rows), least, percent).collect()
        assert {tuple(r.rules): r.learners for r in found} == {s: n for s, n in counts.items() if n >= bound}
        assert all(r.share == r.learners / len(orders) for r in found)
    assert rule_order.rule_mastery_order(answers_df(spark, [])).count() == 0
