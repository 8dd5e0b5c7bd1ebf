"""Base class and helpers for tables maintained incrementally by scheduled or streaming loads."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, unix_date

from playtally.functions.times import timestamp_ntz_lit, week_start
from playtally.operators.frames import union_all
from playtally.sources.store import Commit, Store, Table

logger = logging.getLogger(__name__)

Reader = Callable[[SparkSession, str, str], DataFrame]

AS_OF = Table("as_of", {"as_of": "timestamp_ntz"}, snapshot=True)
# Keyed tables are merge-on-read, so they are compacted once they exceed this many loads.
KEYED_LOADS = 24


class MaintainedTable(ABC):
    """Incremental table that applies each load exactly once, despite retries or interruptions."""

    tables: tuple[Table, ...]
    """The underlying tables. The first is the one exposed to readers."""

    sources: tuple[str, ...] = ("watch_logs",)
    """The raw source tables that each batch is read from."""

    compact_after: int | None = None
    """Compact automatically above this many live commits. ``None`` disables auto-compaction."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def gather(self, reader: Reader, data_dir: str) -> DataFrame:
        """Read and union all source tables in ``data_dir`` using a batch or streaming reader."""
        return union_all(
            reader(self.store.spark, data_dir, name) for name in self.sources
        )

    def from_stream(self, stream_df: DataFrame) -> DataFrame:
        """Return the stream to load micro-batches from. Override to add a stateful operation."""
        return stream_df

    def load(self, batch_df: DataFrame, load_id: str) -> bool:
        """Merge a batch of raw rows. Skip it and return False if its id is already committed."""
        if self.store.has(load_id):
            logger.info("skipped %s, which %s already holds", load_id, self.store.path)
            return False
        with self.store.commit(load_id) as commit:
            self.merge(batch_df, commit)
        if self.compact_after and len(self.store.live_commits()) > self.compact_after:
            self.compact()
        return True

    @abstractmethod
    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        """Write the batch's changes to each table. Store reads still see the pre-commit state."""

    def read(self) -> DataFrame:
        """Return a snapshot of the current table, unaffected by later loads."""
        return self.store.read(self.tables[0])

    def compact(self) -> None:
        """Compact all loads into one commit to keep reads fast. Their load ids are retained."""
        if self.is_new:
            return
        with self.store.commit("(compaction)", replace=True) as commit:
            for table in self.tables:
                commit.write(table, self.store.read(table))

    @property
    def is_new(self) -> bool:
        """Whether the store has no commits yet."""
        return not self.store.history()


def resolve_as_of(store: Store, requested: datetime | None) -> datetime:
    """Return the store's as-of time for tenure, which is fixed permanently by the first load."""
    if not store.history():
        return requested or datetime.now()
    stored = store.read(AS_OF).first()["as_of"]
    if requested not in (None, stored):
        raise ValueError(
            f"{store.path} measures tenure up to {stored}, not {requested}"
        )
    return stored


def build_as_of_row(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Build the single-row DataFrame stored in :data:`AS_OF`."""
    return spark.range(0, 1, 1, 1).select(timestamp_ntz_lit(as_of).alias("as_of"))


def collect_affected_weeks(df: DataFrame, time_col: Column | str) -> list[int | None]:
    """Collect a batch's distinct week starts for partition pruning. One per week keeps this small.

    Values are days since the Unix epoch, because Python dates cannot exceed the year 9999.
    """
    week_starts = (
        df.select(time_col).toDF("time").select(unix_date(week_start(col("time"))))
    )
    return [row[0] for row in week_starts.distinct().collect()]


def in_weeks(week_col: str, df: DataFrame) -> Column:
    """Build a null-safe filter matching the ``week_col`` values present in ``df``."""
    week_starts = collect_affected_weeks(df, week_col)
    return unix_date(week_col).isin(week_starts) | (
        isnull(week_col) & lit(None in week_starts)
    )
