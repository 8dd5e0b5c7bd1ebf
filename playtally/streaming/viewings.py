"""Incrementally maintained tables of deduplicated viewings and viewing sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    explode,
    isnull,
    lit,
    sequence,
    unix_date,
)

from playtally.functions.times import week_start
from playtally.jobs.maintained import MaintainedTable, in_weeks, collect_affected_weeks
from playtally.operators.frames import union_all
from playtally.operators.spans import merge_spans
from playtally.plans.cleaning import clean_watch_logs
from playtally.plans.sessions import SESSION_BOUNDS, SESSION_GAP, build_play_intervals
from playtally.schemas import WATCH_LOGS_SCHEMA
from playtally.sources.store import Commit, Table
from playtally.sources.workspace import materialize


class DistinctViewings(MaintainedTable):
    """Viewings deduplicated across watch log batches, no matter how late a duplicate arrives.

    Duplicates share a timestamp, so each batch is only checked against the week partitions it
    affects.
    """

    VIEWINGS = Table(
        "viewings", WATCH_LOGS_SCHEMA | {"week": "date"}, partition_by=("week",)
    )
    LOOKUP = ("user_id", "movie_id", "timestamp")
    tables = (VIEWINGS,)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        incoming_df = clean_watch_logs(batch_df).select(
            *WATCH_LOGS_SCHEMA, week_start(col("timestamp")).alias("week")
        )
        new_df = incoming_df.distinct()
        if not self.is_new:
            new_df = materialize(new_df)
            partition_filter = in_weeks("week", new_df)
            existing_df = self.store.read(
                self.VIEWINGS, partition_filter, new_df.select(*self.LOOKUP)
            )
            join_condition = [
                new_df[name].eqNullSafe(existing_df[name]) for name in WATCH_LOGS_SCHEMA
            ]
            new_df = new_df.join(existing_df, join_condition, "anti")
        commit.write(self.VIEWINGS, new_df)

    def read(self) -> DataFrame:
        """Return the distinct viewings ingested so far."""
        return super().read().select(*WATCH_LOGS_SCHEMA)


class ViewingSessions(MaintainedTable):
    """Per-user sessions built from watch log batches. Late viewings may extend or merge sessions.

    Stored sessions and viewings are both time intervals, so each batch is merged with its users'
    nearby sessions using the same sessionization rule. New and extended sessions are upserted,
    and sessions that were merged into another are marked as ``retired``.
    """

    SESSIONS = Table(
        "sessions",
        {
            "user_id": "string",
            "start": "timestamp_ntz",
            "end": "timestamp_ntz",
            "viewings": "bigint",
            "watch_seconds": "bigint",
            "retired": "boolean",
            "first_week": "date",
            "last_week": "date",
        },
        key=("user_id", "start"),
        partition_by=("first_week", "last_week"),
    )
    SPAN = ("user_id", "start", "end", "viewings", "watch_seconds")
    tables = (SESSIONS,)

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = SESSION_GAP
    ) -> None:
        super().__init__(spark, path)
        self.gap = gap

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        initial_columns = {"viewings": lit(1), "grew": lit(True)}
        incoming_df = build_play_intervals(clean_watch_logs(batch_df)).withColumns(
            initial_columns
        )
        if self.is_new:
            changes_df = self._sittings(incoming_df)
        else:
            existing_df = materialize(self._nearby(incoming_df))
            merged_df = materialize(
                self._sittings(union_all([incoming_df, existing_df]))
            )
            retired_df = existing_df.join(merged_df, list(self.SESSIONS.key), "anti")
            changes_df = union_all([merged_df.filter("grew"), retired_df])
        metadata_columns = {
            "retired": isnull("grew"),
            "first_week": week_start(col("start")),
            "last_week": week_start(col("end")),
        }
        commit.write(self.SESSIONS, changes_df.withColumns(metadata_columns))

    def read(self) -> DataFrame:
        """Return the current sessions, including those that are still open."""
        current_df = super().read().filter(~col("retired"))
        return current_df.select(*self.SPAN).withColumnsRenamed(SESSION_BOUNDS)

    def _sittings(self, spans_df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("viewings", "watch_seconds")]
        return merge_spans(
            spans_df, "user_id", self.gap, [*sum_exprs, F.max("grew").alias("grew")]
        )

    def _nearby(self, incoming_df: DataFrame) -> DataFrame:
        """Read the batch's users' stored sessions in the weeks within ``gap`` of its viewings."""
        gap = lit(self.gap)
        padded_dates = sequence(
            (col("start") - gap).cast("date"), (col("end") + gap).cast("date")
        )
        weeks = collect_affected_weeks(incoming_df, explode(padded_dates))
        first_week = unix_date("first_week")
        last_week = unix_date("last_week")
        overlaps = [lit(week).between(first_week, last_week) for week in weeks]
        partition_filter = array_contains(array(lit(False), *overlaps), True)
        existing_df = self.store.read(
            self.SESSIONS, partition_filter, among=incoming_df.select("user_id")
        )
        return existing_df.filter(~col("retired")).select(*self.SPAN)
