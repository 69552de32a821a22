"""Valid answers with unusual values: times in seconds, micro- and nanoseconds,
and a huge progress. No job fails on them or loses a row."""

import datetime
import json
import os

import pytest

from learnlog import schema
from learnlog.operators import  progress, sessions
from learnlog.streaming import common, jobs
from tests.fixtures import T0, catalog_df

TIMES = [T0 + 1000, T0 // 1000, T0 * 1000, T0 * 1_000_000]


@pytest.fixture()
def log(spark):
    # Invented answers, one for each unit of time.
    rows = [(i, f"g{i}", f"a{i}@lsf", "L", json.dumps(
        {"ruleId": "r", "exerciseId": "x", "correct": True, "progress": 1e25, "timestamp": ts})) for i, ts in enumerate(TIMES)]
    return spark.createDataFrame(rows, schema.ANSWER_LOG)


def test_streams_keep_every_row(spark, log, scratch_dir):
    source = os.path.join(scratch_dir, "log")
    log.write.parquet(source)

    def stream():
        return common.answer_log_stream(spark, source)

    jobs.start_report_upsert(stream(), catalog_df(spark, ["L"]), f"{scratch_dir}/r", f"{scratch_dir}/rc")
    assert jobs.read_sessions(spark, f"{scratch_dir}/r").count() == 4
    assert jobs.read_mastery(spark, f"{scratch_dir}/r").count() == 4
    assert {r.actor_id for r in jobs.read_report(spark, f"{scratch_dir}/r").collect()} == {"a0@lsf"}
    jobs.start_daily_active(stream(), f"{scratch_dir}/d", f"{scratch_dir}/dc")
    assert jobs.read_daily_active(spark, f"{scratch_dir}/d").count() == 2
