"""Rule mastery: 14 known answer sequences with their verdicts, and the distributed run
form against a plain fold over random histories."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from learnlog.functions.mastery import fold_answers
from learnlog.operators import mastery
from learnlog.defaults import SCAN_BUCKET_MS
from tests.fixtures import answers_df, automaton

VECTORS = [
    ("F", False, 1, 1), ("T", False, 5, 0), ("TT", False, 6, 0), ("TTT", True, 7, 0),
    ("TTTT", True, 7, 0), ("TTTTF", True, 7, 0), ("TTF", False, 1, 1), ("TTFT", False, 6, 1),
    ("TTTF", True, 7, 0), ("TFFTTT", True, 7, 2), ("TFFTTFTTTT", True, 7, 3), ("TFFTTFTTT", False, 6, 3),
    ("TFFTTFFTTTTFFTTTT", False, 5, 6), ("TFFTTFFTTTTFFTTTTTT", True, 7, 6),
]


def _rows(cases):
    rows, seq = [], 0
    for case, answers in cases:
        for i, ch in enumerate(answers):
            seq += 1
            rows.append((seq, f"actor{case}", "L", "R", ch == "T", None, 1000 + i))
    return rows


@pytest.mark.parametrize("bucket_ms", [1, SCAN_BUCKET_MS])
def test_known_sequences(spark, bucket_ms):
    df = answers_df(spark, _rows([(i, v[0]) for i, v in enumerate(VECTORS)]))
    got = {r.actor_id: r for r in mastery.rule_mastery(df, bucket_ms).collect()}
    for i, (answers, learned, box, errors) in enumerate(VECTORS):
        r = got[f"actor{i}"]
        assert (r.learned, r.final_box, r.errors) == (learned, box, errors), answers


def test_fold_expression_agrees(spark):
    df = answers_df(spark, _rows([(i, v[0]) for i, v in enumerate(VECTORS)]))
    folded = mastery.answer_history(df).select("actor_id", fold_answers(F.col("answers")).alias("s")).collect()
    for r in folded:
        answers, learned, box, errors = VECTORS[int(r.actor_id.removeprefix("actor"))]
        assert (r.s.box, r.s.errors) == (box, errors)


def test_same_timestamp_keeps_greatest_seq(spark):
    rows = [(1, "a", "L", "R", True, None, 10), (2, "a", "L", "R", False, None, 10), (3, "a", "L", "R", True, None, 11)]
    hist = mastery.answer_history(answers_df(spark, rows)).collect()[0].answers
    assert [(p.ts_ms, p.correct) for p in hist] == [(10, False), (11, True)]


histories = st.lists(st.lists(st.booleans(), min_size=1, max_size=14), min_size=1, max_size=25)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories)
def test_run_form_equals_fold(spark, hs):
    rows, seq = [], 0
    for i, h in enumerate(hs):
        for j, ok in enumerate(h):
            seq += 1
            rows.append((seq, f"a{i}", "L", "R", ok, None, 5_000 * j))
    got = {r.actor_id: r for r in mastery.rule_mastery(answers_df(spark, rows), 7_000).collect()}
    for i, h in enumerate(hs):
        box, errors = automaton(h)
        r = got[f"a{i}"]
        assert (r.final_box, r.errors, r.learned) == (box, errors, box == 7)


def test_rule_counts_take_level_started_last(spark):
    # r is learned in level A (started first) and not in level B (started last).
    rows = [(1, "x", "A", "r", True, None, 1), (2, "x", "A", "r", True, None, 2), (3, "x", "A", "r", True, None, 3),
            (4, "x", "B", "r", False, None, 2), (5, "x", "B", "other", True, None, 10)]
    df = answers_df(spark, rows)
    c = mastery.rule_counts(df).collect()[0]
    assert (c.known_rules, c.total_rules) == (0, 2)
    conflict = mastery.rule_level_conflicts(df).collect()
    assert [(r.rule_id, r.levels, r.learned_levels, r.counted_as) for r in conflict] == [("r", 2, 1, False)]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories, st.sampled_from([3_000, 7_000, 20_000]))
def test_local_runs_rebuild_the_whole_history(spark, hs, bucket_ms):
    rows, seq = [], 0
    for i, h in enumerate(hs):
        for j, ok in enumerate(h):
            seq += 1
            rows.append((seq, f"a{i}", "L", "R", ok, None, 5_000 * j))
    df = answers_df(spark, rows)
    rebuilt = mastery.mastery_from_runs(mastery.runs_from_local(mastery.local_runs(df, bucket_ms)))
    got = {r.actor_id: tuple(r)[3:] for r in rebuilt.collect()}
    for i, h in enumerate(hs):
        box, errors = automaton(h)
        assert got[f"a{i}"] == (box, errors, box == 7)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.booleans(), min_size=0, max_size=10))
def test_mastery_is_never_lost(spark, tail):
    learned = [True, True, True]
    rows = [(i + 1, "a", "L", "R", ok, None, 1000 * i) for i, ok in enumerate(learned + tail)]
    r = mastery.rule_mastery(answers_df(spark, rows)).collect()[0]
    assert (r.learned, r.final_box, r.errors) == (True, 7, 0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(histories, st.sampled_from([1, 7_000, 20_000, SCAN_BUCKET_MS]))
def test_rule_times_are_those_of_the_deciding_answers(spark, hs, bucket_ms):
    rows, seq = [], 0
    for i, h in enumerate(hs):
        for j, ok in enumerate(h):
            # Of two answers at one time, only the second counts.
            rows += [(seq + 1, f"a{i}", "L", "R", not ok, None, 5_000 * j), (seq + 2, f"a{i}", "L", "R", ok, None, 5_000 * j)]
            seq += 2
    got = {r.actor_id: (r.met_ms, r.learned_ms) for r in mastery.rule_times(answers_df(spark, rows), bucket_ms).collect()}
    for i, h in enumerate(hs):
        learned = [5_000 * j for j in range(len(h)) if automaton(h[:j + 1])[0] == 7]
        assert got[f"a{i}"] == (0, min(learned, default=None))
