"""State tables of the streams: what a batch writes, replays after a lost write,
and streams that go on where they ended."""

import os

import pytest

from learnlog.plans import streams
from learnlog.sinks import state
from tests.compare import assert_same_rows

SCHEMA, KEYS = "k string, v bigint", ["k"]


def _write(spark, path, batch_id, rows):
    state.write_state(spark.createDataFrame(rows, SCHEMA), path, SCHEMA, KEYS, batch_id)


def _read(spark, path, end=None):
    return [tuple(r) for r in state.read_state(spark, path, SCHEMA, KEYS, end).collect()]


@pytest.mark.parametrize("whole_after", [1, 20])
def test_last_batch_of_a_key_counts(spark, scratch_dir, monkeypatch, whole_after):
    monkeypatch.setattr(state, "WHOLE_AFTER", whole_after)
    assert _read(spark, scratch_dir) == []
    _write(spark, scratch_dir, 0, [("a", 1), ("a", 2), ("b", 3)])
    _write(spark, scratch_dir, 2, [("a", 4)])
    _write(spark, scratch_dir, 3, [("c", 5)])
    assert_same_rows(_read(spark, scratch_dir), [("a", 4), ("b", 3), ("c", 5)])
    assert_same_rows(_read(spark, scratch_dir, 2), [("a", 1), ("a", 2), ("b", 3)])
    assert os.path.exists(f"{scratch_dir}/whole") == (whole_after == 1)


def test_replay_after_a_write_that_was_cut_off(spark, scratch_dir):
    _write(spark, scratch_dir, 0, [("a", 1), ("b", 2)])
    _write(spark, scratch_dir, 1, [("a", 3), ("b", 4)])
    # The files of batch 1 are lost before it is marked as written.
    folder = f"{scratch_dir}/changes/1"
    for name in os.listdir(folder):
        os.unlink(f"{folder}/{name}")
    assert_same_rows(_read(spark, scratch_dir), [("a", 1), ("b", 2)])
    _write(spark, scratch_dir, 1, [("a", 3), ("b", 4)])
    assert_same_rows(_read(spark, scratch_dir), [("a", 3), ("b", 4)])


def test_second_call_goes_on(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    first = streams.level_progress_upsert(spark, tables)
    rows, files = first.collect(), first.inputFiles()
    assert len({f.rsplit("/", 2)[1] for f in files}) > 1
    again = streams.level_progress_upsert(spark, tables)
    assert_same_rows(again.collect(), rows)
    assert sorted(again.inputFiles()) == sorted(files)
