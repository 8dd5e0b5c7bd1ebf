"""Rank the most-viewed titles over a 24-hour sliding window."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, sequence

from playtally.concurrency import run_concurrently
from playtally.functions.times import DAY, from_ticks, to_ticks, week_start
from playtally.jobs.maintained import MaintainedTable, in_weeks
from playtally.operators.ranking import top_per_group
from playtally.plans.cleaning import clean_watch_logs, drop_null_timestamps
from playtally.plans.quality import is_late
from playtally.schemas import RECEIVED_WATCH_LOGS_SCHEMA
from playtally.sources.store import Commit, Table

SLIDE = timedelta(hours=6)
PANES_PER_WINDOW = DAY // SLIDE


class TrendingTitles(MaintainedTable):
    """The top titles per 24-hour window, sliding every six hours, updated from watch log batches.

    Viewings are pre-aggregated into six-hour panes, and each batch re-ranks only the windows that
    cover its panes. A viewing received more than a day after it started goes to a late-data table.
    Lateness is determined from the row itself, so unlike a watermark it is independent of arrival order.
    """

    RANKINGS = Table(
        "rankings",
        {
            "window_start": "timestamp_ntz",
            "rank": "int",
            "movie_id": "string",
            "views": "bigint",
        },
        key=("window_start",),
    )
    PANES = Table(
        "pane_counts",
        {"pane": "bigint", "movie_id": "string", "views": "bigint", "week": "date"},
        partition_by=("week",),
    )
    TOO_LATE = Table("too_late", RECEIVED_WATCH_LOGS_SCHEMA)
    tables = (RANKINGS, PANES, TOO_LATE)

    def __init__(self, spark: SparkSession, path: str, n: int = 5) -> None:
        super().__init__(spark, path)
        self.n = n

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        viewings_df = drop_null_timestamps(clean_watch_logs(batch_df))
        pane_counts_df = (
            viewings_df.filter(~is_late())
            .groupBy(to_ticks(col("timestamp"), SLIDE).alias("pane"), "movie_id")
            .agg(count("*").alias("views"))
        )
        run_concurrently(
            self.store.spark,
            [
                lambda: commit.write(self.TOO_LATE, viewings_df.filter(is_late())),
                lambda: commit.write(self.PANES, _with_week(pane_counts_df)),
            ],
        )
        commit.write(self.RANKINGS, self._rank_again(commit.read(self.PANES)))

    def set_aside(self) -> DataFrame:
        """Return the viewings excluded from the rankings for arriving too late."""
        return self.store.read(self.TOO_LATE)

    def _rank_again(self, new_counts_df: DataFrame) -> DataFrame:
        if self.is_new:
            counts_df = _with_windows(new_counts_df)
        else:
            affected_windows_df = (
                _with_windows(new_counts_df.select("pane").distinct())
                .select("window")
                .distinct()
            )
            pane_ids = sequence("window", col("window") + PANES_PER_WINDOW - 1)
            required_panes_df = _with_week(
                affected_windows_df.withColumn("pane", explode(pane_ids))
            )
            stored_df = self.store.read(self.PANES, in_weeks("week", required_panes_df))
            counts_df = _with_windows(stored_df.unionByName(new_counts_df)).join(
                affected_windows_df, "window", "semi"
            )
        totals_df = counts_df.groupBy("window", "movie_id").agg(
            F.sum("views").alias("views")
        )
        top_titles_df = top_per_group(
            totals_df, ["window"], [desc("views"), "movie_id"], self.n
        )
        return top_titles_df.withColumn(
            "window_start", from_ticks(col("window"), SLIDE)
        )


def _with_week(panes_df: DataFrame) -> DataFrame:
    return panes_df.withColumn("week", week_start(from_ticks(col("pane"), SLIDE)))


def _with_windows(panes_df: DataFrame) -> DataFrame:
    """Explode each pane into one row per window covering it. A window's ID is that of its first pane."""
    window_ids = sequence(col("pane") - PANES_PER_WINDOW + 1, "pane")
    return panes_df.withColumn("window", explode(window_ids))
