"""Date and time expressions for ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and ``timestamp_diff`` convert their argument using the
session time zone, which shifts timestamps that fall in a daylight-saving gap. These expressions
apply no time zone conversion.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    datediff,
    extract,
    get,
    lit,
    month,
    trunc,
    weekday,
    weekofyear,
    year,
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def to_ticks(timestamp: Column, interval: timedelta) -> Column:
    """Count the whole intervals from midnight on Monday, 0001-01-01, to ``timestamp``."""
    return call_function(
        "div", timestamp - timestamp_ntz_lit(datetime.min), lit(interval)
    )


def from_ticks(ticks: Column, interval: timedelta) -> Column:
    """Convert a tick count to the start of its interval. Inverse of :func:`to_ticks`."""
    return timestamp_ntz_lit(datetime.min) + lit(interval) * ticks


def elapsed_days(start: Column, end: Column) -> Column:
    """Count the 24-hour periods from ``start`` to ``end``, rounding toward negative infinity."""
    calendar_days = datediff(end.cast("date"), start.cast("date")).cast("long")
    return calendar_days - (start + lit(DAY) * calendar_days > end).cast("long")


def iso_year(day: Column) -> Column:
    """Return the ISO 8601 week-numbering year, e.g. 2025 for 2024-12-30."""
    return extract(lit("YEAROFWEEK"), day.cast("date"))


def iso_week(day: Column) -> Column:
    """Return the ISO 8601 week number."""
    return weekofyear(day.cast("date"))


def day_index(day: Column) -> Column:
    """Return the weekday index, from 0 (Monday) to 6 (Sunday)."""
    return weekday(day.cast("date"))


def day_name(index: Column) -> Column:
    """Return the full English weekday name for a :func:`day_index`."""
    return get(lit(list(DAY_NAMES)), index)


def week_start(day: Column) -> Column:
    """Return the Monday of the ISO week."""
    return trunc(day.cast("date"), "week")


def month_start(day: Column) -> Column:
    """Return the first day of the month."""
    return trunc(day.cast("date"), "month")


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the calendar months between two dates, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)
