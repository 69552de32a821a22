"""Active-actor counts: the HyperLogLog estimate stays within 5% of the exact
count, and every log row lands in exactly one of answers and quarantine."""

from learnlog.operators import cohorts, ingest
from learnlog.plans import inputs


def test_approx_counts_within_five_percent(spark, data_dir):
    answers = inputs.answers(spark, f"{data_dir}/sf0.01", reuse=False)
    exact = {(r.day, r.tenant): r.active_actors for r in cohorts.daily_active_counts(answers).collect()}
    approx = {(r.day, r.tenant): r.approx_active_actors for r in cohorts.approx_daily_active_counts(answers).collect()}
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert approx[key] >= 1
        assert abs(approx[key] - n) <= 0.05 * n


def test_approx_counts_of_many_small_groups(spark):
    # Made-up actors: 10 to 20 on each of 80 days.
    answers = spark.range(80).selectExpr("id AS d", "explode(sequence(1, 10 + id % 11)) AS n").selectExpr(
        "concat('a', d, '-', n, '@lsf') AS actor_id", "1704067200000 + d * 86400000 + 1000 AS ts_ms")
    found = cohorts.approx_daily_active_counts(answers).orderBy("day").collect()
    assert [r.approx_active_actors for r in found] == [10 + d % 11 for d in range(80)]


def test_each_odd_row_lands_once(spark, data_dir):
    log = inputs.answer_log(spark, f"{data_dir}/odd")
    valid = ingest.canonical_answers(log, ingest.QUARANTINE).select("seq")
    rejected = ingest.validate_interactions(log).select("seq")
    ids = [r.seq for r in valid.union(rejected).collect()]
    assert len(ids) == len(set(ids)) == log.count()
