"""Day windows: exclusive bounds, and zones with clock changes."""

import datetime

from pyspark.sql import functions as F

from learnlog.functions.days import active_days, day_start_ms


def _days(spark, ts, zone):
    df = spark.createDataFrame([(t,) for t in ts], "ts_ms bigint")
    return [r.d for r in df.select(active_days(F.col("ts_ms"), zone).alias("d")).collect()]


def test_utc_midnight_belongs_to_no_day(spark):
    t0 = day_start_ms(datetime.date(2024, 1, 16), "UTC")
    got = _days(spark, [t0, t0 + 1, t0 + 86_399_999], "UTC")
    assert got == [[], [datetime.date(2024, 1, 16)], [datetime.date(2024, 1, 16)]]


def test_short_day_overlaps_next_in_dst_zone(spark):
    zone = "Europe/Paris"
    # 2024-03-31 lasts 23 hours in Paris: its 24-hour window reaches one hour into April 1.
    t1 = day_start_ms(datetime.date(2024, 4, 1), zone)
    got = _days(spark, [t1 + 1800_000, t1 - 1800_000], zone)
    assert got[0] == [datetime.date(2024, 3, 31), datetime.date(2024, 4, 1)]
    assert got[1] == [datetime.date(2024, 3, 31)]
    # 2024-10-27 lasts 25 hours: its last hour is in no day's window.
    t2 = day_start_ms(datetime.date(2024, 10, 28), zone)
    assert _days(spark, [t2 - 1800_000], zone) == [[]]
