"""Report table, JSON Lines and CSV exports, backfill upserts and the JDBC import."""

import datetime
import json
import os

import pytest

from learnlog import schema
from learnlog.operators import report
from learnlog.sinks import exports
from tests.compare import assert_same_rows
from tests.fixtures import DAY, WORKED, answers_df, catalog_df


@pytest.fixture()
def worked_report(spark):
    answers = answers_df(spark, WORKED)
    return report.cohort_metrics(answers, catalog_df(spark, ["1", "2", "3"]), DAY, tenant="@edu", reuse=False)


def test_json_lines_leave_out_nulls_and_rerun_replaces(spark, worked_report, scratch_dir):
    path = os.path.join(scratch_dir, "json")
    day_path = exports.write_report_json(worked_report.report(), path, DAY)
    exports.write_report_json(worked_report.report(), path, DAY)
    lines = []
    for name in os.listdir(day_path):
        if name.endswith(".json"):
            with open(os.path.join(day_path, name), encoding="utf-8") as fh:
                lines += [json.loads(x) for x in fh if x.strip()]
    by_user = {x["userId"]: x for x in lines}
    assert set(by_user) == {"a@edu", "d@edu"}
    a = by_user["a@edu"]
    assert a["trainingDuration"] == 300000 and a["lastUseDate"] == 1705449600
    assert "completionDate" not in a["levelsProgress"]["2"]
    assert a["levelsProgress"]["1"] == {"completionPercentage": 1.0, "completionDate": 1705363801001, "rules": {"r1": True}}
    back = exports.read_report_json(spark, day_path).collect()
    assert len(back) == 2


def test_csv_round_trip_keeps_text(spark, scratch_dir):
    # Invented actor ids with a comma, a quote, a trailing space and a line break.
    rows = [("x,y@lsf", 1, 2, 0.5, 1, 2), ('say "hi"@lsf', 3, 4, None, 0, 0), ("pad @lsf ", 5, 6, 1.0, 2, 2),
            ("two\nlines@lsf", 7, 8, 0.25, 0, 1)]
    flat = spark.createDataFrame(rows, "actor_id string, training_ms bigint, last_use_s bigint, "
                                       "global_progress double, known_rules bigint, total_rules bigint")
    path = os.path.join(scratch_dir, "csv")
    exports.write_report_csv(flat, path, DAY)
    other = datetime.date(2024, 1, 17)
    exports.write_report_csv(flat.limit(1), path, other)
    exports.write_report_csv(flat, path, DAY)
    back = exports.read_report_csv(spark, path, DAY).collect()
    assert_same_rows([tuple(r)[:6] for r in back], rows)
    assert exports.read_report_csv(spark, path, other).count() == 1
