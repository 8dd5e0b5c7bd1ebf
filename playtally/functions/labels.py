"""Display formatting for reports and charts. Null input always yields a null label."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    length,
    lit,
    lpad,
    substring,
    substring_index,
    when,
)


def fixed(value: Column, digits: int) -> Column:
    """Format to ``digits`` decimals without grouping, rounding the exact binary value half-even."""
    return call_function("format_number", value, lit(f"{0:.{digits}f}"))


def format_percent(percent: Column) -> Column:
    """Format a percentage, e.g. ``72.6%``."""
    return concat(fixed(percent, 1), lit("%"))


def format_hour(hour: Column) -> Column:
    """Format an hour of the day, e.g. ``9:00``."""
    return concat(hour.cast("string"), lit(":00"))


def week_label(year: Column, week: Column) -> Column:
    """Format an ISO week, e.g. ``2025-W01``."""
    return concat(year.cast("string"), lit("-W"), lpad(week.cast("string"), 2, "0"))


def month_label(day: Column) -> Column:
    """Format a date as year and month, e.g. ``2025-01``."""
    return substring_index(day.cast("date").cast("string"), "-", 2)


def short_title(title: Column) -> Column:
    """Truncate titles of 15 or more characters to 12 plus ``...`` to fit a chart axis."""
    truncated = concat(substring(title, 1, 12), lit("..."))
    return when(length(title) < 15, title).otherwise(truncated)
