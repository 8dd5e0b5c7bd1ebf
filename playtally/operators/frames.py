"""Helpers for combining DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, explode


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def expand_along_axis(df: DataFrame, axis: DataFrame, column: str) -> DataFrame:
    """Repeat each row for every distinct value of ``axis[column]`` to densify a report.

    The values are collected into one array, so use a low-cardinality axis such as dates or genres,
    never users.
    """
    values = axis.agg(collect_set(column)).scalar()
    return df.withColumn(column, explode(values))
