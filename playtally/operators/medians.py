"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit

from playtally.operators.joins import weighed_lookup
from playtally.operators.ranking import total


def grouped_median(
    df: DataFrame, key: str, value: str, count: str, band: Column
) -> DataFrame:
    """Compute the exact ``median`` per key, averaging the two middle values for an even count.

    ``df`` has one row per key and value, with the value's ``count``; it is read twice.
    ``band`` maps values to a bounded number of buckets, preserving order. A histogram of the
    buckets identifies those containing the median, and only their values are sorted.
    """
    banded = df.select(key, value, count, band.alias("band"))
    histogram = banded.groupBy(key, "band").agg(F.sum(count).alias(count))
    median_bands = _middle_rows(
        histogram.withColumns({"size": total(count, [key]), "before": lit(0)}),
        Window.partitionBy(key).orderBy("band"),
        count,
    )
    middle_values = _middle_rows(
        banded.join(weighed_lookup(median_bands.drop(count)), [key, "band"]),
        Window.partitionBy(key, "band").orderBy(value),
        count,
    )
    return middle_values.groupBy(key).agg(avg(value).alias("median"))


def _middle_rows(df: DataFrame, window: WindowSpec, count: str) -> DataFrame:
    """Return the one or two rows whose cumulative counts span the midpoint of a group's ``size``."""
    offset = col("before") + F.sum(count).over(window) - col(count)
    spans_median = col("size").between(
        2 * col("before"), 2 * (col("before") + col(count))
    )
    return df.withColumn("before", offset).filter(spans_median)
