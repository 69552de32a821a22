"""Report days: a day D in a zone covers the instants strictly between its local
midnight T0 and T0 + 86,400,000 ms. An answer at exactly midnight belongs to no
day, and in a zone with clock changes an answer can belong to two days."""

import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

from learnlog.defaults import DAY_MS

# 0001-01-01 and 9999-12-31 as days since 1970-01-01.
FIRST_DATE, LAST_DATE = -719_162, 2_932_896

_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "UCT"}


def day_start_ms(day: datetime.date, zone: str) -> int:
    """Epoch milliseconds of the local midnight that starts `day` in `zone`."""
    midnight = datetime.datetime.combine(day, datetime.time(0), tzinfo=ZoneInfo(zone))
    return int(midnight.timestamp()) * 1000


def inside_day(ts_ms: Column, day: datetime.date, zone: str) -> Column:
    """True when the answer time falls strictly inside `day`; both bounds exclusive."""
    t0 = day_start_ms(day, zone)
    return (ts_ms > F.lit(t0)) & (ts_ms < F.lit(t0 + DAY_MS))


def answer_days_of(day: datetime.date, zone: str) -> tuple[datetime.date, datetime.date]:
    """The UTC answer dates that can hold answers of `day` in `zone`.

    A stored answer table partitioned by UTC answer date is pruned to these
    folders before the exact time filter runs.
    """
    if zone in _UTC_NAMES:
        return day, day
    return day - datetime.timedelta(days=1), day + datetime.timedelta(days=1)


def utc_date(ts_ms: Column) -> Column:
    """UTC date of an instant, NULL outside the years 1 to 9999, which a date can name.

    Log times are any integer: one in micro- or nanoseconds lies far outside."""
    day = F.floor(ts_ms / DAY_MS)
    return F.when(day.between(FIRST_DATE, LAST_DATE), F.date_from_unix_date(day.try_cast("int")))


def stored_day(ts_ms: Column) -> Column:
    """The partition of a stored answer table that holds an answer: its UTC date,
    or 9999-12-31 for a time that no date names."""
    return F.coalesce(utc_date(ts_ms), F.lit(datetime.date.max))


def _epoch_ntz() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def _local_midnight_ms(d: Column, zone: str) -> Column:
    utc_ntz = F.convert_timezone(F.lit(zone), F.lit("UTC"), d.cast("timestamp_ntz"))
    return F.timestamp_diff("MILLISECOND", _epoch_ntz(), utc_ntz)


def active_days(ts_ms: Column, zone: str) -> Column:
    """Array of the days (DATE) whose window strictly contains the answer time.

    In UTC this is the answer's date, or nothing at exact midnight. In other
    zones the local date and the day before are both candidates. A time outside
    the years 1 to 9999 lies in no day.
    """
    date = utc_date(ts_ms)
    if zone in _UTC_NAMES:
        return F.when(date.isNotNull() & (F.pmod(ts_ms, F.lit(DAY_MS)) != 0), F.array(date)).otherwise(F.array().cast("array<date>"))
    utc_ntz = F.timestamp_add("MILLISECOND", F.when(date.isNotNull(), ts_ms), _epoch_ntz())
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz))
    candidates = F.array(F.date_sub(local, 1), local)
    return F.filter(
        candidates,
        lambda d: (ts_ms > _local_midnight_ms(d, zone)) & (ts_ms < _local_midnight_ms(d, zone) + DAY_MS),
    )

