"""Skew-tolerant window functions over each key's rows in time order."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    desc,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from playtally.functions.times import MINUTE, to_ticks


@dataclass(frozen=True)
class Timeline:
    """A window partitioned by ``key`` and ordered by ``time`` (nulls first), then by ``ties``.

    A non-skewed key is one window partition. A ``hot`` key is split into one-minute slices that are
    scanned in parallel. Each slice then joins the running aggregate of the preceding slices from a
    table with only one row per hot key and minute.
    """

    key: str
    time: str
    ties: Sequence[str] = ()
    hot: Sequence = ()

    def fold_copies(self, df: DataFrame, count: str) -> DataFrame:
        """Collapse duplicate hot-key rows into a ``count``, as time slicing cannot split them."""
        with_count = df.withColumn(count, lit(1).cast("long"))
        if not self.hot:
            return with_count
        deduplicated = (
            df.filter(self._is_hot).groupBy(*df.columns).agg(F.count("*").alias(count))
        )
        return with_count.filter(~self._is_hot).unionByName(deduplicated)

    def with_previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the last non-null value from the preceding rows."""
        return self._with_nearest(df, name, value, asc, max_by)

    def with_next(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the first non-null value from the following rows."""
        return self._with_nearest(df, name, value, desc, min_by)

    def with_total_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add a column with the running total of ``value``, excluding the current row."""
        scanned = self._scan(df, value, asc, F.sum, closing=F.sum(value))
        running_total = zeroifnull("_inside") + zeroifnull("_carried")
        return scanned.select(*df.columns, running_total.alias(name))

    @property
    def _is_hot(self) -> Column:
        return F.col(self.key).isin(*self.hot)

    def _with_nearest(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        direction: Callable,
        select_fn: Callable,
    ) -> DataFrame:
        sort_key = when(value.isNotNull(), struct(self.time, *self.ties))
        scanned = self._scan(
            df,
            value,
            direction,
            lambda col: last(col, True),
            closing=select_fn(value, sort_key),
        )
        return scanned.select(*df.columns, coalesce("_inside", "_carried").alias(name))

    def _scan(
        self,
        df: DataFrame,
        value: Column,
        direction: Callable,
        agg_fn: Callable,
        closing: Column,
    ) -> DataFrame:
        """Aggregate the preceding rows in a slice (``_inside``) and in prior slices (``_carried``).

        ``closing`` is the equivalent of ``agg_fn`` as a group aggregate over an entire slice.
        """

        def build_window(partition_by: list[str], order_by: list[str]) -> WindowSpec:
            window = Window.partitionBy(*partition_by).orderBy(
                *map(direction, order_by)
            )
            return window.rowsBetween(Window.unboundedPreceding, -1)

        order_by = [self.time, *self.ties]
        if not self.hot:
            running_agg = agg_fn(value).over(build_window([self.key], order_by))
            return df.withColumns({"_inside": running_agg, "_carried": lit(None)})

        minute = when(self._is_hot, to_ticks(F.col(self.time), MINUTE))
        sliced = df.withColumn("_slice", coalesce(minute, lit(-1)))
        keys = [self.key, "_slice"]
        prior_slice_aggs = (
            sliced.filter(self._is_hot)
            .groupBy(*keys)
            .agg(closing.alias("_closing"))
            .select(
                *keys,
                agg_fn("_closing")
                .over(build_window([self.key], ["_slice"]))
                .alias("_carried")
            )
        )
        running_agg = agg_fn(value).over(build_window(keys, order_by))
        return sliced.withColumn("_inside", running_agg).join(
            prior_slice_aggs, keys, "left"
        )
