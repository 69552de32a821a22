"""Small invented inputs built by the tests."""

import datetime

from pyspark.sql import types as T

from learnlog import schema

T0 = 1705363200000  # 2024-01-16 00:00 UTC
DAY = datetime.date(2024, 1, 16)


def answers_df(spark, rows):
    """rows: (seq, actor, level, rule, correct, progress, ts_ms); event_id is str(seq)."""
    data = [(s, str(s), a, lv, r, f"x{s}", c, p, ts) for (s, a, lv, r, c, p, ts) in rows]
    return spark.createDataFrame(data, schema.ANSWERS)


def catalog_df(spark, levels):
    s = T.StructType([T.StructField("export_name", T.StringType()), T.StructField("position", T.IntegerType()),
                      T.StructField("level_id", T.StringType())])
    return spark.createDataFrame([("export.json", i, lv) for i, lv in enumerate(levels)], s)


# The worked example: a 300,000 ms gap stays in a session, 300,001 ms opens one,
# two answers share a millisecond, one answer falls after the day, one exactly
# on midnight, one in another tenant.
WORKED = [
    (1, "a@edu", "1", "r1", True, None, T0 + 1000),
    (2, "a@edu", "1", "r1", True, 0.5, T0 + 301000),
    (3, "a@edu", "1", "r1", True, 1.0, T0 + 601001),
    (4, "a@edu", "2", "r2", True, 0.5, T0 + 601002),
    (5, "a@edu", "2", "r2", False, 0.25, T0 + 601002),
    (6, "a@edu", "9", "r3", True, 1.0, T0 + 86400005),
    (7, "b@edu", "1", "r1", True, 0.5, T0),
    (8, "c@partner", "1", "r1", True, 0.5, T0 + 5000),
    (9, "d@edu", "3", "r4", False, None, T0 + 5000),
]


def automaton(answers):
    """Plain-Python run of the eight-box automaton over (correct, ...) in order."""
    box, errors = 0, 0
    for ok in answers:
        if box == 7:
            continue
        if not ok:
            box, errors = 1, errors + 1
        elif box == 0:
            box = 5
        elif box == 1:
            box = max(2, 7 - errors)
        else:
            box = min(box + 1, 7)
    return box, errors
