"""Ranks, top-N and shares of totals. End each ordering with a key for deterministic tie-breaks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct, try_divide, when


def rank_by(*order_by: Column | str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based row number. Without ``within``, use only on small aggregates."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order_by))


def total(column: str, within: Sequence[str] = ()) -> Column:
    """Sum the column over a window partition. Without ``within``, use only on small aggregates."""
    return F.sum(column).over(Window.partitionBy(*within))


def share(column: str, within: Sequence[str] = ()) -> Column:
    """Return the column as a fraction of its :func:`total`, or null if the total is 0."""
    return try_divide(col(column), total(column, within))


def percent(column: str) -> Column:
    """Return the column as a percentage of its overall :func:`total`."""
    return try_divide(col(column) * 100.0, total(column))


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per group, with their ``rank``.

    Spark also applies the limit map-side, so even a large group shuffles few rows.
    """
    return df.withColumn("rank", rank_by(*order_by, within=group_by)).filter(
        col("rank") <= n
    )


def top_overall(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``, without a full sort."""
    return df.orderBy(*order_by).limit(n).withColumn("rank", rank_by(*order_by))


def most_frequent_value(value: str, count: str) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by lowest value."""
    sort_key = struct((-col(count)).alias("behind"), col(value).alias("value"))
    return F.min(when(col(value).isNotNull(), sort_key))["value"]
