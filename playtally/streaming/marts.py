"""Incrementally update the marts from a watch log stream. The movies and users tables are static.

For active users, stream the watch logs into :class:`playtally.jobs.incremental.ActiveUsers`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playtally.jobs.maintained import (
    AS_OF,
    KEYED_LOADS,
    MaintainedTable,
    build_as_of_row,
    resolve_as_of,
)
from playtally.operators.joins import null_safe_semi_join
from playtally.plans import marts
from playtally.plans.cleaning import (
    clean_inputs,
    clean_movies,
    clean_users,
    clean_watch_logs,
)
from playtally.plans.regional import with_top_genre
from playtally.schemas import MART_SCHEMAS, Inputs, to_ddl
from playtally.sources.store import Commit, Table
from playtally.sources.workspace import materialize
from playtally.streaming.runner import start


def start_watch_summary(
    raw_inputs: Inputs, target_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a query that appends watch summary rows to ``target_dir`` via Spark's exactly-once file sink."""
    writer = marts.watch_summary(clean_inputs(raw_inputs)).writeStream.format("parquet")
    return start(
        writer.option("path", f"{target_dir}/watch_summary"),
        target_dir,
        trigger_interval,
    )


def read_watch_summary(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the rows committed by :func:`start_watch_summary`."""
    return spark.read.schema(to_ddl(MART_SCHEMAS["watch_summary"])).parquet(
        f"{target_dir}/watch_summary"
    )


class GenreTrends(MaintainedTable):
    """The genre trends mart with each country's top genre flagged, updated from watch log batches."""

    TRENDS = Table(
        "genre_trends",
        MART_SCHEMAS["genre_trends"] | {"is_top": "boolean"},
        snapshot=True,
    )
    tables = (TRENDS,)

    def __init__(
        self, spark: SparkSession, path: str, movies: DataFrame, users: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self.movies = clean_movies(movies)
        self.users = clean_users(users)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        user_genre_views_df = materialize(
            marts.count_user_genre_views(clean_watch_logs(batch_df), self.movies)
        )
        viewers_df = null_safe_semi_join(
            self.users, user_genre_views_df.select("user_id")
        )
        batch_counts_df = marts.count_genre_views_by_profile(
            user_genre_views_df, viewers_df, "country"
        )
        total_counts_df = (
            batch_counts_df.unionByName(self.read().select(batch_counts_df.columns))
            .groupBy("country", "genre")
            .agg(F.sum("watch_count").alias("watch_count"))
        )
        commit.write(
            self.TRENDS, with_top_genre(marts.with_popularity(total_counts_df))
        )


class UserEngagement(MaintainedTable):
    """The user engagement mart, updated from a watch log stream.

    Running totals need constant space per user, so they are kept in Spark's state store. Each batch
    holds the updated totals of the users who watched in it and is joined to only their profiles.
    Tenure is measured up to the ``as_of`` of the first load, which is stored with the table.
    """

    ENGAGEMENT = Table(
        "user_engagement", MART_SCHEMAS["user_engagement"], key=("user_id",)
    )
    TOTALS = Table(
        "user_totals",
        {"user_id": "string", "watch_time": "double", "watch_count": "bigint"},
        key=("user_id",),
    )
    tables = (ENGAGEMENT, TOTALS, AS_OF)
    compact_after = KEYED_LOADS

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        movies: DataFrame,
        users: DataFrame,
        as_of: datetime | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.movies = movies
        self.users = clean_users(users)
        self.as_of = resolve_as_of(self.store, as_of)

    def from_stream(self, stream_df: DataFrame) -> DataFrame:
        return marts.user_totals(clean_watch_logs(stream_df), self.movies)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        # Write the stateful batch first so it runs only once and the join can use adaptive execution.
        commit.write(self.TOTALS, batch_df)
        totals_df = commit.read(self.TOTALS)
        viewers_df = materialize(
            null_safe_semi_join(self.users, totals_df.select("user_id"))
        )
        commit.write(
            self.ENGAGEMENT, marts.with_engagement(totals_df, viewers_df, self.as_of)
        )
        commit.write(AS_OF, build_as_of_row(self.store.spark, self.as_of))
