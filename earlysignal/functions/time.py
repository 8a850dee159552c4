"""Epoch and calendar helpers that do not depend on the session time zone.

Review times arrive as epoch milliseconds. All calendar logic is done on
integer epoch seconds and epoch days (UTC), so a job gives the same answer
whatever ``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_DAY = 86_400_000
SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(c: Column | str, n: int) -> Column:
    """Exact integer floor division of a bigint column by a positive constant."""
    c = _col(c)
    return F.call_function("div", c - F.pmod(c, F.lit(n)), F.lit(n))


def epoch_seconds(ms: Column | str) -> Column:
    """Epoch milliseconds truncated to whole seconds."""
    return floor_div(ms, MS_PER_SECOND)


def epoch_day(ms: Column | str) -> Column:
    """UTC calendar day number (days since 1970-01-01) of epoch milliseconds."""
    return floor_div(ms, MS_PER_DAY)


def seconds_to_day(sec: Column | str) -> Column:
    """UTC calendar day number of epoch seconds."""
    return floor_div(sec, SECONDS_PER_DAY)


def to_timestamp_seconds(sec: Column | str) -> Column:
    """Epoch seconds as a Spark timestamp."""
    return F.timestamp_seconds(_col(sec))


def to_timestamp_millis(ms: Column | str) -> Column:
    """Epoch milliseconds as a Spark timestamp (millisecond precision kept)."""
    return F.timestamp_millis(_col(ms))


def day_to_date(day: Column | str) -> Column:
    """Epoch day number as a DateType value."""
    return F.date_from_unix_date(_col(day).cast("int"))


def utc_year_of_day(day: Column | str) -> Column:
    """Calendar year of an epoch day number."""
    return F.year(day_to_date(day))


def elapsed_days(later_ms: Column | str, earlier_ms: Column | str) -> Column:
    """Whole elapsed 24-hour periods between two epoch-millisecond values."""
    return floor_div(_col(later_ms) - _col(earlier_ms), MS_PER_DAY)


UNITS_PER_MS = {"us": 1_000, "ns": 1_000_000}


def to_epoch_ms(value: Column | str, unit: str) -> Column:
    """Epoch milliseconds of a whole number of seconds, milli-, micro- or nanoseconds (``s``, ``ms``, ``us``, ``ns``)."""
    if unit == "ms":
        return _col(value)
    return _col(value) * MS_PER_SECOND if unit == "s" else floor_div(value, UNITS_PER_MS[unit])
