"""Repartitioning by key, with partition sizes that stay bounded as the input grows."""

from collections.abc import Sequence
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally import settings
from playtally.operators.frames import union_all
from playtally.operators.frequent import count_and_find_hot_keys


class KeyLayout(NamedTuple):
    """The partition count (``tasks``) and ``hot`` keys for tables that share a key column.

    AQE sizes partitions by compressed shuffle bytes, which is too coarse for a stage that
    explodes its rows and then groups or sorts them. This layout sizes them by row count.
    """

    key: str
    tasks: int
    hot: list

    @classmethod
    def of(cls, key: str, *dfs: DataFrame) -> "KeyLayout":
        """Compute the layout in one scan of the key column. The layout never affects results."""
        spark = dfs[0].sparkSession
        num_rows, hot_keys = count_and_find_hot_keys(
            union_all(df.select(key) for df in dfs), key
        )
        tasks = max(
            spark.sparkContext.defaultParallelism,
            ceil(num_rows / settings.get_task_rows(spark)),
        )
        return cls(key, tasks, hot_keys)

    def gather(self, df: DataFrame, measures: Sequence[str]) -> DataFrame:
        """Drop null keys and repartition so that grouping or joining by key needs no extra shuffle.

        Hot-key rows are pre-aggregated by grouping on all other columns and summing ``measures``.
        """
        df = df.filter(col(self.key).isNotNull())
        if self.hot:
            is_hot = col(self.key).isin(self.hot)
            grouped = df.filter(is_hot).groupBy(df.drop(*measures).columns)
            aggregated = grouped.agg(*(F.sum(name).alias(name) for name in measures))
            df = df.filter(~is_hot).unionByName(aggregated)
        return df.repartition(self.tasks, self.key)
