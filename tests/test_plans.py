"""Plan checks: no Python evaluation, no cartesian product, no window over a
whole key, and day filters pushed into the scan of a stored answer table."""

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq

from learnlog import schema
from learnlog.operators import mastery, report, sessions
from learnlog.plans import inputs, streams
from learnlog.runtime import checkpoint_dir
from learnlog.streaming import common, jobs
from tests.fixtures import DAY, answers_df


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_plan_has_no_python_and_no_cartesian(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    answers = inputs.answers(spark, tables, reuse=False)
    rep = report.daily_learner_report(answers, inputs.catalog(spark, tables), DAY, reuse=False)
    plan = _plan(rep)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_ordered_scans_run_in_buckets(spark, data_dir):
    answers = inputs.answers(spark, f"{data_dir}/sf0.001", reuse=False)
    for df in (sessions.sessionize(answers), mastery.rule_mastery(answers)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        windows = [line for line in plan.splitlines() if "windowspecdefinition" in line and "ts_ms" in line]
        assert windows
        for line in windows:
            assert "_scan_bucket" in line, line


def test_a_log_of_one_file_is_streamed_as_small_files_in_id_order(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streams, "FILE_ROWS", 10)
    log = spark.range(1000).selectExpr("id * 7 AS id", "string(id) AS guid", "'a@lsf' AS actorguid", "'L' AS levelguid", "'{}' AS interaction")
    streams.write_arrivals(log.coalesce(1), f"{scratch_dir}/arrivals")
    files = glob.glob(f"{scratch_dir}/arrivals/part-*")
    ids = [pq.read_table(f, partitioning=None)["id"].to_pylist() for f in sorted(files, key=os.path.getmtime)]
    assert max(map(len, ids)) <= 10
    assert sorted(i for part in ids for i in part) == [n * 7 for n in range(1000)]
    half = len(ids) // 2
    assert max(max(part) for part in ids[:half - 2]) < min(min(part) for part in ids[half + 2:])
    streams.write_arrivals(log.limit(0), f"{scratch_dir}/empty")
    assert spark.read.schema(log.schema).parquet(f"{scratch_dir}/empty").count() == 0


def test_ingest_stream_takes_every_small_file_once(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(streams, "FILE_ROWS", 20)
    # Payloads made up for this test; every tenth is not an answer.
    answer = '{"ruleId": "r", "exerciseId": "e", "correct": true, "timestamp": 1704067200000}'
    rows = [{"id": n, "guid": f"g{n}", "actorguid": "a@lsf", "levelguid": "L", "interaction": answer if n % 10 else "{"} for n in range(300)]
    pq.write_table(pa.Table.from_pylist(rows), f"{scratch_dir}/answer_log.parquet")
    for _ in range(2):
        got = [r.seq for r in streams.streaming_answer_ingest(spark, scratch_dir).collect()]
        assert sorted(got) == [n for n in range(300) if n % 10]
    assert len(glob.glob(f"{inputs.output_root(spark, scratch_dir, 'arrivals').removeprefix('file:')}/*/part-*")) >= 15


def test_streams_store_only_what_they_recount_from(spark, scratch_dir):
    common.store_batch(answers_df(spark, [(1, "a@lsf", "L", "r", True, None, 1)]), f"{scratch_dir}/store", 0)
    stored = spark.read.parquet(f"{scratch_dir}/store")
    assert set(stored.columns) == {"seq", "actor_id", "level_id", "rule_id", "correct", "ts_ms", "answer_day", "batch_id"}


def test_recall_finds_pauses_in_the_scan_that_counts_wrong_answers(spark, scratch_dir):
    answers_df(spark, [(1, "a@lsf", "L", "r", True, None, 1)]).write.parquet(f"{scratch_dir}/answers")
    plan = _plan(mastery.boxes_before(spark.read.parquet(f"{scratch_dir}/answers")))
    # Each of the three ordered scans joins its rows with their buckets; a fourth would double this.
    assert plan.count("FileScan parquet") <= 8


def test_ordered_scans_shuffle_their_answers_once(spark, scratch_dir):
    answers_df(spark, [(1, "a@lsf", "L", "r", True, None, 1)]).write.parquet(f"{scratch_dir}/answers")
    answers = spark.read.schema(schema.ANSWERS).parquet(f"{scratch_dir}/answers")
    # Adaptive execution shows what it reuses only after a run.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for df in (sessions.session_summary(answers), mastery.rule_mastery(answers), mastery.mastery_times(answers)):
            assert _plan(df).count("FileScan parquet") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_mastery_times_hold_no_table_of_answers(spark, scratch_dir):
    answers_df(spark, [(1, "a@lsf", "L", "r", True, None, 1)]).write.parquet(f"{scratch_dir}/answers")
    plan = _plan(mastery.mastery_times(spark.read.schema(schema.ANSWERS).parquet(f"{scratch_dir}/answers")))
    # Only the rows of time buckets are aggregated, and no join sorts the answers again.
    assert plan.count("HashAggregate(") <= 2 and "Join" not in plan


def test_backfill_removes_the_histories_it_stages(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    staged = lambda: set(glob.glob(f"{checkpoint_dir(spark).removeprefix('file:')}/backfill_history-*"))
    before = staged()
    assert report.backfill_rows(inputs.answers(spark, tables), inputs.catalog(spark, tables), DAY, DAY).count()
    assert staged() == before


def test_a_stream_batch_keeps_the_payloads_of_rejects_only(spark):
    # Payloads made up for this test.
    answer = '{"ruleId": "r", "exerciseId": "e", "correct": true, "timestamp": 1704067200000}'
    log = spark.createDataFrame([(1, "g", "a@lsf", "L", answer), (2, "g", "a@lsf", "L", "{")], schema.ANSWER_LOG)
    rows = common.parsed_batch(log)
    try:
        assert {(r.seq, r.raw, r.reason) for r in rows.collect()} == {(1, None, None), (2, "{", "malformed_json")}
    finally:
        rows.unpersist()


def test_ingest_stream_writes_answers_where_they_are_parsed(spark, scratch_dir):
    # A payload made up for this test.
    answer = '{"ruleId": "r", "exerciseId": "e", "correct": true, "timestamp": 1704067200000}'
    log = spark.range(40).selectExpr("id", "string(id) AS guid", "'a@lsf' AS actorguid", "'L' AS levelguid", f"'{answer}' AS interaction")
    log.repartition(40).write.parquet(f"{scratch_dir}/log")
    jobs.start_answer_ingest(common.answer_log_stream(spark, f"{scratch_dir}/log"), f"{scratch_dir}/out", f"{scratch_dir}/checkpoint")
    assert len(glob.glob(f"{scratch_dir}/out/answers/batch_id=0/part-*")) > 1
    assert jobs.read_ingested(spark, f"{scratch_dir}/out").count() == 40
