"""The hand-worked daily report example: sessions, day bounds, ties, tenants and catalog."""

import pytest

from learnlog.operators import cohorts, report, sessions
from learnlog.defaults import SCAN_BUCKET_MS
from tests.compare import assert_same_rows
from tests.fixtures import DAY, WORKED, answers_df, catalog_df


def _metrics(spark, **kw):
    answers = answers_df(spark, WORKED)
    return report.cohort_metrics(answers, catalog_df(spark, ["1", "2", "3"]), DAY, tenant="@edu", reuse=False, **kw)


def test_cohort_excludes_midnight_and_other_tenants(spark):
    answers = answers_df(spark, WORKED)
    got = cohorts.daily_active_actors(answers, DAY, "UTC", "@edu").collect()
    assert sorted(r.actor_id for r in got) == ["a@edu", "d@edu"]
    everyone = cohorts.daily_active_actors(answers, DAY, "UTC", None).collect()
    assert sorted(r.actor_id for r in everyone) == ["a@edu", "c@partner", "d@edu"]


@pytest.mark.parametrize("bucket_ms", [1_000, SCAN_BUCKET_MS])
def test_flat_report(spark, bucket_ms):
    got = _metrics(spark, bucket_ms=bucket_ms).flat().collect()
    assert_same_rows(got, [
        ("a@edu", 300000, 1705449600, 0.5, 1, 3),
        ("d@edu", 0, 1705363205, 0.0, 0, 1),
    ])


@pytest.mark.parametrize("bucket_ms", [1_000, SCAN_BUCKET_MS])
def test_level_rows(spark, bucket_ms):
    got = _metrics(spark, bucket_ms=bucket_ms).level_rows().collect()
    assert_same_rows(got, [
        ("a@edu", "1", "r1", 1.0, 1705363801001, True),
        ("a@edu", "2", "r2", 0.5, None, False),
        ("a@edu", "9", "r3", 1.0, 1705449600005, False),
        ("d@edu", "3", "r4", 0.0, None, False),
    ])


def test_levels_map_matches_level_rows(spark):
    rows = {r.actor_id: r.levels for r in _metrics(spark).report().collect()}
    assert rows["a@edu"]["1"]["rules"] == {"r1": True}
    assert rows["a@edu"]["2"]["completed_ms"] is None
    assert rows["d@edu"]["3"]["progress"] == 0.0


def test_session_totals_keep_truncation(spark):
    answers = answers_df(spark, WORKED)
    s = {r.actor_id: r for r in sessions.session_summary(answers).collect()}
    a = s["a@edu"]
    assert (a.session_count, a.total_session_ms, a.training_ms) == (3, 300001, 300000)
    d = sessions.session_durations(answers).where("actor_id = 'a@edu'").orderBy("session_idx").collect()
    assert [r.duration_ms for r in d] == [300000, 1, 0]


def test_event_gap_flags(spark):
    answers = answers_df(spark, WORKED)
    g = {r.seq: r for r in sessions.event_gaps(answers).collect()}
    assert g[1].gap_ms is None and g[1].new_session == 0 and g[1].marker == str(WORKED[0][6])
    assert (g[2].gap_ms, g[2].new_session) == (300000, 0)
    assert (g[3].gap_ms, g[3].new_session) == (300001, 1)
    assert g[3].marker.endswith(";")
    assert g[5].gap_ms == 0


def test_row_order_and_partitioning_change_nothing(spark, data_dir):
    from pyspark.sql import functions as F

    from learnlog.plans import inputs
    tables = f"{data_dir}/sf0.001"
    answers = inputs.answers(spark, tables, reuse=False)
    catalog = inputs.catalog(spark, tables)
    base = report.cohort_metrics(answers, catalog, DAY, reuse=False).flat().collect()
    shuffled = answers.orderBy(F.rand(7)).repartition(5)
    again = report.cohort_metrics(shuffled, catalog, DAY, reuse=False).flat().collect()
    assert_same_rows(again, base)
