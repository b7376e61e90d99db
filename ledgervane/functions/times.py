"""Date and TIMESTAMP_NTZ helpers, independent of the session and system time zones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_ntz_lit(value: datetime) -> Column:
    """Return `value` as a TIMESTAMP_NTZ literal. A plain `lit` would interpret it in the system time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert `timestamp` to a TIMESTAMP_NTZ holding its UTC wall-clock time."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), timestamp_ntz_lit(datetime(1970, 1, 1))
    )


def add_years(timestamp: Column, years: int) -> Column:
    return F.timestamp_add("YEAR", F.lit(years), timestamp)


def month_start(date: Column | str) -> Column:
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before `date`."""
    return F.trunc(date, "week")
