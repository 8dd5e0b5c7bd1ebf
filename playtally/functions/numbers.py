"""Null-preserving arithmetic that never raises on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, signum, try_divide, when

DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Use before comparisons, as Spark orders NaN above every number."""
    return nanvl(value, lit(None).cast("double"))


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double, or null if invalid. A plain cast would accept ``90d``."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning infinity with the sign of x for x/0 and null for 0/0."""
    signed_infinity = signum(numerator) * float("inf")
    return nan_to_null(
        when(denominator == 0, signed_infinity).otherwise(
            try_divide(numerator, denominator)
        )
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clip the value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value <= low, low).when(value >= high, high).otherwise(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_if(condition: Column, value: Column) -> Column:
    """Sum over the rows that match the condition, returning 0 if none match."""
    return sum_or_zero(when(condition, value))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Compute the weighted mean of the non-null values."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))
