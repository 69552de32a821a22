"""Sessions against a plain-Python sessionization, with buckets small enough
that sessions and ties cross bucket boundaries."""

import datetime
import random
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from learnlog.operators import sessions
from learnlog.plans import inputs
from learnlog.defaults import SCAN_BUCKET_MS, TENANTS
from tests.compare import assert_same_rows
from tests.fixtures import answers_df

TIMEOUT = 300_000


def brute_sessions(rows, timeout):
    """(actor, idx, start, end, duration, answers) by ordering each actor's answers."""
    out = []
    by_actor = {}
    for r in rows:
        by_actor.setdefault(r[1], []).append(r)
    for actor, rs in by_actor.items():
        rs.sort(key=lambda r: (r[6], str(r[0]), r[0]))
        idx, start, prev, n = 0, rs[0][6], rs[0][6], 0
        for r in rs:
            if r[6] - prev > timeout:
                out.append((actor, idx, start, prev, prev - start, n))
                idx, start, n = idx + 1, r[6], 0
            prev, n = r[6], n + 1
        out.append((actor, idx, start, prev, prev - start, n))
    return out


def _random_rows(seed, n=300):
    rnd = random.Random(seed)
    rows, t = [], {a: 1_700_000_000_000 for a in "abc"}
    for seq in range(1, n + 1):
        a = rnd.choice("abc")
        step = rnd.choice([0, 1, TIMEOUT, TIMEOUT + 1, 1000, 50_000, 10 * TIMEOUT])
        t[a] += step
        rows.append((seq, a, "L", "R", True, None, t[a]))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("bucket_ms", [1, 600_000, SCAN_BUCKET_MS])
@pytest.mark.parametrize("seed", [1, 2])
def test_durations_match_brute_force(spark, seed, bucket_ms):
    rows = _random_rows(seed)
    got = sessions.session_durations(answers_df(spark, rows), TIMEOUT, bucket_ms).collect()
    assert_same_rows(got, brute_sessions(rows, TIMEOUT))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=2_000_000), min_size=1, max_size=40))
def test_gaps_law(spark, stamps):
    rows = [(i + 1, "a", "L", "R", True, None, ts) for i, ts in enumerate(stamps)]
    got = sessions.sessionize(answers_df(spark, rows), TIMEOUT, 250_000).collect()
    ordered = sorted(got, key=lambda r: (r.ts_ms, str(r.seq), r.seq))
    assert ordered[0].session_idx == 0
    for prev, cur in zip(ordered, ordered[1:]):
        same = cur.ts_ms - prev.ts_ms <= TIMEOUT
        assert (cur.session_idx == prev.session_idx) == same
        assert cur.session_id == f"a{cur.session_idx}"


def test_larger_timeout_never_more_sessions(spark):
    rows = _random_rows(3)
    got = sessions.session_summary_by_timeout(answers_df(spark, rows), [TIMEOUT, 21_600_000]).collect()
    by = {}
    for r in got:
        by.setdefault(r.actor_id, {})[r.timeout_ms] = r
    for actor, t in by.items():
        assert t[21_600_000].session_count <= t[TIMEOUT].session_count
        assert t[21_600_000].total_session_ms >= t[TIMEOUT].total_session_ms


def test_partitioning_changes_nothing(spark):
    rows = _random_rows(4)
    df = answers_df(spark, rows)
    a = sessions.session_summary(df.repartition(1)).collect()
    b = sessions.session_summary(df.repartition(7), TIMEOUT, 60_000).collect()
    assert_same_rows(a, b)


@pytest.mark.parametrize("seed", [5, 6])
def test_bounds_equal_spark_session_window(spark, seed):
    from pyspark.sql import functions as F
    rows = _random_rows(seed)
    df = answers_df(spark, rows)
    ours = sessions.session_durations(df, TIMEOUT).select("actor_id", "start_ms", "end_ms", "answers").collect()
    windows = (
        df.withColumn("t", F.timestamp_millis("ts_ms"))
        .groupBy("actor_id", F.session_window("t", f"{TIMEOUT // 1000} seconds").alias("w"))
        .agg(F.min("ts_ms").alias("start_ms"), F.max("ts_ms").alias("end_ms"), F.count(F.lit(1)).alias("answers"))
        .select("actor_id", "start_ms", "end_ms", "answers")
        .collect()
    )
    assert_same_rows(ours, windows)


def test_length_histogram_counts_every_session(spark, data_dir):
    answers = inputs.answers(spark, f"{data_dir}/sf0.001", reuse=False)
    expected = Counter()
    for r in sessions.session_durations(answers, TIMEOUT).collect():
        day = (datetime.datetime(1970, 1, 1) + datetime.timedelta(milliseconds=r.start_ms)).date()
        for tenant in TENANTS:
            if r.actor_id.endswith(tenant):
                expected[TIMEOUT, tenant, day, r.duration_ms // 60_000] += 1
    got = sessions.session_length_histogram(answers, [TIMEOUT]).collect()
    assert_same_rows(got, [(*key, n) for key, n in expected.items()])
