"""Store the inputs and all five marts, and update them incrementally to match a full rebuild.

Each watch event contributes independently to the genre trends, as does each user-week to the active
user counts. Changes can therefore be applied as deltas: subtract the previous contribution of the
affected rows and add their new contribution.
"""

import logging
from collections.abc import Iterable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playtally.concurrency import run_concurrently
from playtally.functions.numbers import sum_or_zero
from playtally.jobs.maintained import (
    AS_OF,
    MaintainedTable,
    build_as_of_row,
    resolve_as_of,
)
from playtally.operators.frames import union_all
from playtally.operators.joins import (
    Weighed,
    null_safe_semi_join,
    split_by_key_bitmap,
    weighed_lookup,
)
from playtally.plans import marts
from playtally.plans.catalogue import find_changed_titles
from playtally.plans.cleaning import clean_inputs, clean_movies
from playtally.plans.profiles import get_latest_changes
from playtally.schemas import FEED_SCHEMAS, Inputs
from playtally.sources.csv_lines import parse_feed, validate_files
from playtally.sources.marts import TABLES as MART_TABLES
from playtally.sources.store import Commit, Table
from playtally.sources.workspace import materialize

logger = logging.getLogger(__name__)

FILES = Table(
    "delivered_files",
    {"file_id": "bigint", "feed": "string", "records": "bigint", "accepted": "boolean"},
)
TABLES = {
    table.name: table
    for table in (
        FILES,
        AS_OF,
        *map(Table, FEED_SCHEMAS, FEED_SCHEMAS.values()),
        *MART_TABLES.values(),
    )
}
# The measure column of each mart, summed as a control total to detect changes.
MEASURES = {
    "watch_summary": "watch_completion",
    "user_engagement": "watch_time",
    "genre_trends": "watch_count",
    "daily_active_users": "daily_active_users",
    "weekly_active_users": "weekly_active_users",
}
AGGREGATES = "genre_trends", "daily_active_users", "weekly_active_users"


class Warehouse(MaintainedTable):
    """A warehouse loaded from batches of raw CSV lines; ``read`` lists accepted and rejected files.

    Reports read its marts the same way as those of a full load. The inputs, marts and file manifest
    are updated in one atomic commit, so they stay consistent if a run is interrupted.
    """

    tables = tuple(TABLES.values())
    sources = ("csv_lines",)

    def __init__(
        self, spark: SparkSession, path: str, as_of: datetime | None = None
    ) -> None:
        super().__init__(spark, path)
        self.as_of = resolve_as_of(self.store, as_of)

    def start(self, raw_inputs: Inputs) -> "Warehouse":
        """Write the initial inputs and their marts if the store is empty."""
        if self.is_new:
            initial_marts = marts.build_marts(clean_inputs(raw_inputs), self.as_of)
            with self.store.commit("(starting tables)") as commit:
                self._write(
                    commit,
                    raw_inputs._asdict()
                    | initial_marts._asdict()
                    | {FILES.name: self.read()},
                )
        return self

    def table(self, name: str) -> DataFrame:
        """Read the current version of an input table or mart."""
        return self.store.read(TABLES[name])

    def totals(self, names: Iterable[str]) -> DataFrame:
        """Return each table's row count (``rows``) and, for marts, the measure's sum (``total``)."""

        def summarise_table(name: str) -> DataFrame:
            total = sum_or_zero(MEASURES[name]) if name in MEASURES else lit(None)
            metrics = count("*").alias("rows"), total.cast("double").alias("total")
            return self.table(name).agg(lit(name).alias("table_name"), *metrics)

        return materialize(union_all(map(summarise_table, names)))

    def merge(self, lines_df: DataFrame, commit: Commit) -> None:
        """Ingest new files that pass validation and update only the affected mart rows."""
        commit.write(
            FILES, validate_files(lines_df).join(self.read(), "file_id", "anti")
        )
        accepted_df = null_safe_semi_join(
            lines_df, commit.read(FILES).filter("accepted").select("file_id", "feed")
        )

        def append_feed(feed: str) -> DataFrame:
            commit.write(TABLES[feed], parse_feed(accepted_df, feed))
            return commit.read(TABLES[feed])

        appended = Inputs(
            *run_concurrently(
                self.store.spark, (partial(append_feed, feed) for feed in FEED_SCHEMAS)
            )
        )
        existing = clean_inputs(self._inputs())
        incoming = clean_inputs(appended)
        tasks = (
            partial(
                self._rewritten_rows,
                existing,
                incoming,
                self.table("movies").union(appended.movies),
            ),
            partial(marts.active_user_gains, existing.watch_logs, incoming.watch_logs),
        )
        (upserts, genre_delta_df), active_user_deltas = run_concurrently(
            self.store.spark, tasks
        )
        self._write(
            commit,
            upserts | self._corrected_aggregates([genre_delta_df, *active_user_deltas]),
        )

    def erase_closed_accounts(self, updates_df: DataFrame) -> list[str]:
        """Delete all rows of accounts whose latest change is a deletion and adjust the aggregates.

        The tables are rewritten without these accounts, and earlier versions written by this
        instance are deleted. Versions from other runs are not deleted; their folders are returned.
        To complete the erasure, remove those folders and the shared folder's intermediate results.
        """
        if self.is_new:
            raise FileNotFoundError(f"nothing is stored in {self.store.path}")
        closed_users_df = weighed_lookup(
            get_latest_changes(updates_df).filter("deleted").select("user_id")
        )
        user_tables = "watch_logs", "users", "watch_summary", "user_engagement"
        retained = {
            name: self.table(name).join(closed_users_df, "user_id", "anti")
            for name in user_tables
        }
        unchanged = {name: self.table(name) for name in ("movies", FILES.name)}
        erased_counts = _compute_aggregates(
            _filter_by_users(clean_inputs(self._inputs()), closed_users_df)
        )
        updated_aggregates = self._corrected_aggregates(
            map(_negate_counts, erased_counts)
        )
        with self.store.commit("(erasure)", replace=True) as commit:
            self._write(commit, retained | unchanged | updated_aggregates)
        self.store.discard_own_versions()
        if obsolete_folders := self.store.obsolete_folders():
            logger.warning(
                "%d folders of earlier runs may still hold erased rows",
                len(obsolete_folders),
            )
        return obsolete_folders

    def _inputs(self) -> Inputs:
        return Inputs(*map(self.table, Inputs._fields))

    def _rewritten_rows(
        self, existing: Inputs, incoming: Inputs, raw_movies_df: DataFrame
    ) -> tuple[dict[str, DataFrame], DataFrame]:
        """Return a batch's upserts for the two keyed marts and its delta to the genre counts.

        A large batch affects most users but few of their watch events. Only events for the affected
        (user, movie) pairs are therefore materialized; the rest are just aggregated.
        """
        spark = self.store.spark
        all_logs_df = existing.watch_logs.union(incoming.watch_logs)

        # Unwatched titles count towards the medians, but can then be dropped to keep joins small.
        watched_ids_df = weighed_lookup(all_logs_df.select("movie_id").distinct())
        movie_versions = existing.movies, clean_movies(raw_movies_df)
        watched_dfs = (
            df.join(watched_ids_df, "movie_id", "semi") for df in movie_versions
        )
        old_movies_df, new_movies_df = run_concurrently(
            spark, (partial(materialize, df) for df in watched_dfs)
        )

        join_keys = ["user_id", "movie_id"]
        incoming_users_df = incoming.users.select("user_id")
        changed_dfs = (
            incoming.watch_logs,
            null_safe_semi_join(
                existing.watch_logs, find_changed_titles(old_movies_df, new_movies_df)
            ),
            null_safe_semi_join(
                split_by_key_bitmap(existing.watch_logs, incoming_users_df)[0],
                incoming_users_df,
            ),
        )
        changed_keys = Weighed.of(union_all(changed_dfs).select(join_keys).distinct())
        affected_users_df = weighed_lookup(
            changed_keys.rows.select("user_id").distinct()
        )
        affected_dfs = (
            split_by_key_bitmap(existing.watch_logs, changed_keys.rows)[0].join(
                changed_keys.lookup, join_keys, "semi"
            ),
            existing.users.join(affected_users_df, "user_id", "semi"),
        )
        logs_df, profiles_df = run_concurrently(
            spark, (partial(materialize, df) for df in affected_dfs)
        )

        updated = Inputs(
            logs_df.union(incoming.watch_logs),
            new_movies_df,
            profiles_df.union(incoming.users),
        )
        full_history = updated._replace(watch_logs=all_logs_df)
        tasks = (
            partial(marts.watch_summary, updated),
            partial(
                marts.user_engagement, full_history, self.as_of, among=affected_users_df
            ),
            partial(
                marts.genre_counts,
                Inputs(logs_df, old_movies_df, profiles_df),
                "country",
            ),
            partial(marts.genre_counts, updated, "country"),
        )
        summary_df, engagement_df, genres_before_df, genres_after_df = run_concurrently(
            spark, tasks
        )
        upserts = {"watch_summary": summary_df, "user_engagement": engagement_df}
        return upserts, genres_after_df.union(_negate_counts(genres_before_df))

    def _corrected_aggregates(
        self, deltas: Iterable[DataFrame]
    ) -> dict[str, DataFrame]:
        """Apply a delta (key columns followed by the measure) to each of the :data:`AGGREGATES`."""
        updated = {}
        for name, delta_df in zip(AGGREGATES, deltas, strict=True):
            *keys, measure = delta_df.columns
            updated[name] = (
                union_all([self.table(name), delta_df])
                .groupBy(keys)
                .agg(F.sum(measure).alias(measure))
                .filter(col(measure) > 0)
            )
        return updated | {
            "genre_trends": marts.with_popularity(updated["genre_trends"])
        }

    def _write(self, commit: Commit, table_dfs: dict[str, DataFrame]) -> None:
        spark = self.store.spark
        table_dfs = table_dfs | {AS_OF.name: build_as_of_row(spark, self.as_of)}
        writes = (
            partial(commit.write, TABLES[name], df) for name, df in table_dfs.items()
        )
        run_concurrently(spark, writes)


def _filter_by_users(inputs: Inputs, users_df: DataFrame) -> Inputs:
    return inputs._replace(
        watch_logs=inputs.watch_logs.join(users_df, "user_id", "semi"),
        users=inputs.users.join(users_df, "user_id", "semi"),
    )


def _compute_aggregates(inputs: Inputs) -> tuple[DataFrame, ...]:
    """Compute the contribution of cleaned inputs to each of the :data:`AGGREGATES`."""
    return marts.genre_counts(inputs, "country"), *marts.active_user_marts(
        inputs.watch_logs
    )


def _negate_counts(counts: DataFrame) -> DataFrame:
    measure = counts.columns[-1]
    return counts.withColumn(measure, -col(measure))
