"""Resolving a versioned table to the latest records for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version: str, oldest: str
) -> DataFrame:
    """Return all rows from each key's latest version. Rows with a null key are always kept.

    Only keys written after the ``oldest`` version are aggregated, so a large initial version
    with small updates is filtered in place. Grouping by a struct gives the join its own shuffle,
    which AQE can split when a key is heavily skewed.
    """
    updated_keys = (
        df.filter(col(version) > oldest)
        .groupBy(struct(*keys).alias("rewritten_key"))
        .agg(F.max(version).alias("rewritten_in"))
    )
    key_conditions = [col(name) == col("rewritten_key")[name] for name in keys]
    return df.join(
        updated_keys, [*key_conditions, col(version) < col("rewritten_in")], "anti"
    )
