"""Approximate top-k values and hot key detection, in a single scan and constant memory."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
)

from playtally import settings

logger = logging.getLogger(__name__)

# A sketch of this size has a count error of at most 0.03% of the total row count.
MAX_TRACKED_VALUES = 10_000
# Merge per-task sketches in this many groups first, so no single task has to merge them all.
MERGE_GROUPS = 256
# Keys beyond this limit each account for under 0.1% of rows and get no skew handling.
MAX_HOT_KEYS = 1000


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], k: int
) -> DataFrame:
    """Return one row: the exact row ``total`` and up to ``k`` (item, count) estimates per column."""

    def call_top_k(suffix: str, *args: Column | int) -> Column:
        return call_function(f"approx_top_k_{suffix}", *map(lit, args))

    partial_sketches = df.groupBy(
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group")
    ).agg(
        count("*").alias("total"),
        *(
            call_top_k("accumulate", col(name), MAX_TRACKED_VALUES).alias(name)
            for name in columns
        ),
    )
    estimates = (
        call_top_k(
            "estimate", call_top_k("combine", col(name), MAX_TRACKED_VALUES), k
        ).alias(name)
        for name in columns
    )
    # Unlike a global aggregate, grouping by a constant returns no row when there are no sketches.
    merged = partial_sketches.groupBy(lit(True)).agg(
        F.sum("total").alias("total"), *estimates
    )
    return merged.select("total", *columns)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return keys with too many rows for one task, largest first. They only affect performance."""
    return count_and_find_hot_keys(df, key)[1]


def count_and_find_hot_keys(df: DataFrame, key: str) -> tuple[int, list]:
    """Count rows with a non-null key and find hot keys (see :func:`find_hot_keys`) in one scan."""
    threshold = settings.get_hot_key_rows(df.sparkSession)
    stats = estimate_frequent_values(
        df.filter(col(key).isNotNull()), [key], MAX_HOT_KEYS
    ).first()
    hot_keys = (
        [entry["item"] for entry in stats[key] if entry["count"] > threshold]
        if stats
        else []
    )
    logger.info("%d values of %s have more than %d rows", len(hot_keys), key, threshold)
    return (stats["total"] if stats else 0), hot_keys


def find_hot_keys_from_counts(counts: DataFrame) -> list:
    """Return hot keys as in :func:`find_hot_keys`, given rows of (key, exact count)."""
    counts = counts.toDF("key", "rows")
    hot_key_counts = counts.filter(
        col("rows") > settings.get_hot_key_rows(counts.sparkSession)
    )
    return [
        row.key
        for row in hot_key_counts.orderBy(desc("rows"), "key").take(MAX_HOT_KEYS)
    ]
