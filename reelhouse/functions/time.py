"""Time expressions over ``timestamp_ntz`` values.

All arithmetic here is free of the session time zone: differences use
``timestamp_diff`` and additions use day-time intervals, both of which treat
a ``timestamp_ntz`` value as a wall-clock reading.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(c: Column | str) -> Column:
    """First day (a date) of the calendar month of a timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def day_of(c: Column | str) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(c))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when end is earlier)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def plus_days(c: Column | str, days: Column | int) -> Column:
    """A timestamp moved forward by whole 24-hour days."""
    d = F.lit(days) if isinstance(days, int) else days
    return _col(c) + F.make_dt_interval(d)


def ntz_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal from text such as '2025-06-30 12:00:00'."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(value).cast("timestamp_ntz")


def now_seconds() -> dt.datetime:
    """Wall-clock now on the driver, truncated to the second (for stamping a batch)."""
    return dt.datetime.now().replace(microsecond=0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
