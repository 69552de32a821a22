"""Erasing a learner from stored tables, and the answer table laid out by learner and hour."""

from collections import Counter

import pytest

from learnlog import schema
from learnlog.defaults import TENANTS
from learnlog.operators import cohorts, sessions
from learnlog.sinks import by_actor
from learnlog.sinks.erasure import Store, erase
from tests.fixtures import T0, answers_df

LOGIN = "loadprobe.bot@qa-probe.example"


def test_every_spelling_goes_and_others_stay(spark, scratch_dir):
    names = ["x@lsf", " X @demo", "x", "x@lsf", "xy@lsf", "y@lsf", "x@other"]
    rows = [(i, a, i % 3) for i, a in enumerate(names)] + [(8, None, 0), (9, "X@LSF", 7)]
    spark.createDataFrame(rows, "seq long, actor_id string, part int").write.partitionBy("part").parquet(f"{scratch_dir}/t")
    store = Store("t", f"{scratch_dir}/t", spark.createDataFrame([], "seq long, actor_id string, part int").schema, "part")
    assert erase(spark, store, " X") == ("t", 5, 4, 4)
    kept = spark.read.schema(store.schema).parquet(store.path).collect()
    assert Counter(tuple(r) for r in kept) == Counter([rows[4], rows[5], rows[6], rows[7]])
    assert erase(spark, store, "x") == ("t", 0, 0, 4)


def test_answers_by_actor_serve_sessions_in_place(spark, scratch_dir):
    rows = [(i, a, "L", "r", True, None, T0 + i * step) for i in range(40) for a, step in (("bot@lsf", 299_000), ("b@lsf", 3_000_000))]
    rows = [(n, *r[1:]) for n, r in enumerate(rows)] + [(900, "b@LSF", "L", "r", True, None, -5), (901, "b@lsf ", "L", "r", True, None, 0)]
    answers = answers_df(spark, rows)
    stored = by_actor.store_by_actor(answers, "answers_in_place", f"{scratch_dir}/answers", 4)
    assert stored.where("seq = 900").first().hour_ms == -3_600_000
    summary = sessions.session_summary(stored)
    assert Counter(tuple(r) for r in summary.collect()) == Counter(tuple(r) for r in sessions.session_summary(answers).collect())
    formatted = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = summary._jdf.queryExecution().explainString(formatted)
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part]
    # Answers carry an event id; no exchange may move it.
    assert exchanges and not any("event_id" in part for part in exchanges)
    one = by_actor.read_actor(stored, "b@lsf")
    assert Counter(tuple(r) for r in one.collect()) == Counter(tuple(r) for r in cohorts.actor_history(answers, "b@lsf").collect())
    assert "PartitionFilters: [isnotnull(actor_group" in one._jdf.queryExecution().executedPlan().toString()
