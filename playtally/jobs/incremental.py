"""Incremental tables that merge new batches, including late-arriving rows, without a rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    greatest,
    hll_union,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    zeroifnull,
)

from playtally.jobs.maintained import KEYED_LOADS, MaintainedTable, in_weeks
from playtally.operators.joins import null_safe_semi_join, weighed_lookup
from playtally.plans import estimates, marts
from playtally.plans.catalogue import find_changed_titles, apply_catalogue_updates
from playtally.plans.cleaning import (
    clean_inputs,
    clean_movies,
    clean_users,
    clean_watch_logs,
)
from playtally.plans.profiles import get_latest_changes
from playtally.schemas import (
    MART_SCHEMAS,
    MOVIE_UPDATES_SCHEMA,
    USER_UPDATES_SCHEMA,
    USERS_SCHEMA,
    Inputs,
)
from playtally.sources.store import Commit, Table
from playtally.sources.workspace import materialize


class ActiveUsers(MaintainedTable):
    """Exact daily and weekly active user counts, updated from watch log batches.

    Distinct counts are not additive, so each user's active days are stored as a weekly bitmask. A
    load reads only the users and weeks in its batch, writes the new days and increments the counts.
    """

    COUNTS = Table(
        "active_users",
        {"grain": "string", "period_start": "date", "active_users": "bigint"},
        key=("grain", "period_start"),
    )
    SEEN = Table(
        "user_weeks",
        {
            "user_id": "string",
            "days": "int",
            "opens_week": "boolean",
            "week_start": "date",
        },
        partition_by=("week_start",),
    )
    tables = (COUNTS, SEEN)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        commit.write(
            self.SEEN,
            self._unseen_days(marts.get_user_active_weeks(clean_watch_logs(batch_df))),
        )
        new_activity = commit.read(self.SEEN)

        daily = marts.daily_active_users(
            marts.count_weekly_activity_patterns(new_activity)
        ).select(lit("day"), "*")
        weekly = (
            new_activity.filter("opens_week").groupBy(lit("week"), "week_start").count()
        )
        increments = daily.union(weekly).toDF(*self.COUNTS.key, "gain")
        updated_counts = increments.join(
            self.read(), list(self.COUNTS.key), "left"
        ).withColumn("active_users", zeroifnull("active_users") + col("gain"))
        commit.write(self.COUNTS, updated_counts)

    def _unseen_days(self, user_weeks: DataFrame) -> DataFrame:
        if self.is_new:
            return user_weeks.withColumn("opens_week", lit(True))
        user_weeks = materialize(user_weeks)
        partition_filter = in_weeks("week_start", user_weeks)
        existing = (
            self.store.read(
                self.SEEN,
                partition_filter,
                among=user_weeks.select("user_id", "week_start"),
            )
            .groupBy("user_id", "week_start")
            .agg(bit_or("days").alias("known"))
        )
        new_days_mask = col("days").bitwiseAND(bitwise_not(zeroifnull("known")))
        return (
            user_weeks.join(existing, ["user_id", "week_start"], "left")
            .withColumns({"days": new_days_mask, "opens_week": isnull("known")})
            .filter(col("days") != 0)
        )


class ActiveUserSketches(MaintainedTable):
    """Approximate active user counts from daily HLL sketches, updated from watch log batches."""

    SKETCHES = Table(
        "daily_sketches", {"date": "date", "sketch": "binary"}, key=("date",)
    )
    tables = (SKETCHES,)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        existing = self.store.read(self.SKETCHES).toDF("date", "stored")
        merged = (
            estimates.build_daily_user_sketches(clean_watch_logs(batch_df))
            .join(existing, "date", "left")
            .withColumn("sketch", coalesce(hll_union("sketch", "stored"), "sketch"))
        )
        commit.write(self.SKETCHES, merged)

    def read(self) -> DataFrame:
        """Return daily, weekly and monthly estimates computed from the stored sketches alone."""
        return estimates.estimate_active_users(super().read())


class UserTotals(MaintainedTable):
    """Per-user watch count, watch time and first and last viewing, updated from watch log batches."""

    TOTALS = Table(
        "user_totals",
        {
            "user_id": "string",
            "watch_count": "bigint",
            "watch_time": "double",
            "first_viewing": "timestamp_ntz",
            "last_viewing": "timestamp_ntz",
        },
        key=("user_id",),
    )
    tables = (TOTALS,)
    compact_after = KEYED_LOADS

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        batch_totals = (
            clean_watch_logs(batch_df)
            .groupBy("user_id")
            .agg(
                count("*").alias("viewings"),
                F.sum("watch_time").alias("minutes"),
                F.min("timestamp").alias("earliest"),
                F.max("timestamp").alias("latest"),
            )
        )
        merge_exprs = {
            "watch_count": zeroifnull("watch_count") + col("viewings"),
            "watch_time": zeroifnull("watch_time") + col("minutes"),
            "first_viewing": least("first_viewing", "earliest"),
            "last_viewing": greatest("last_viewing", "latest"),
        }
        if not self.is_new:
            batch_totals = materialize(batch_totals)
        existing = self.store.read(self.TOTALS, among=batch_totals.select("user_id"))
        commit.write(
            self.TOTALS,
            batch_totals.join(existing, "user_id", "left").withColumns(merge_exprs),
        )


class DatedWatchSummary(MaintainedTable):
    """Watch summary mart partitioned by viewing ``date``, updated from watch log batches.

    Mart rows are independent, so a late-arriving viewing only appends a file to its partition.
    """

    ROWS = Table(
        "watch_summary",
        MART_SCHEMAS["watch_summary"] | {"date": "date"},
        partition_by=("date",),
    )
    tables = (ROWS,)

    def __init__(
        self, spark: SparkSession, path: str, movies: DataFrame, users: DataFrame
    ) -> None:
        super().__init__(spark, path)
        self.movies = clean_movies(movies)
        self.users = clean_users(users)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        summary = marts.watch_summary(
            Inputs(clean_watch_logs(batch_df), self.movies, self.users)
        )
        commit.write(
            self.ROWS, summary.withColumn("date", col("timestamp").cast("date"))
        )


class CorrectedWatchSummary(MaintainedTable):
    """Watch summary mart, updated from batches of catalogue corrections.

    Rows are rewritten only for titles whose cleaned entries change. ``rewritten`` flags titles
    that differ from the initial catalogue. The latest correction per title is stored, so duplicate
    or stale corrections have no effect.
    """

    ROWS = Table(
        "watch_summary",
        MART_SCHEMAS["watch_summary"] | {"rewritten": "boolean"},
        ("movie_id",),
    )
    CORRECTIONS = Table("corrections", MOVIE_UPDATES_SCHEMA, snapshot=True)
    tables = (ROWS, CORRECTIONS)
    sources = ("movie_updates",)

    def __init__(self, spark: SparkSession, path: str, raw_inputs: Inputs) -> None:
        super().__init__(spark, path)
        self.movies = raw_inputs.movies
        self.starting = clean_inputs(raw_inputs)

    def load(self, batch_df: DataFrame, load_id: str) -> bool:
        """Merge a batch of corrections, first seeding a new table with the uncorrected mart."""
        if self.is_new:
            uncorrected = marts.watch_summary(self.starting).withColumn(
                "rewritten", lit(False)
            )
            with self.store.commit("(uncorrected mart)") as commit:
                commit.write(self.ROWS, uncorrected)
                commit.write(self.CORRECTIONS, batch_df.limit(0))
        return super().load(batch_df, load_id)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        existing = self.store.read(self.CORRECTIONS)
        commit.write(
            self.CORRECTIONS,
            get_latest_changes(existing.unionByName(batch_df), "movie_id"),
        )
        old_movies, new_movies = (
            materialize(clean_movies(apply_catalogue_updates(self.movies, corrections)))
            for corrections in (existing, commit.read(self.CORRECTIONS))
        )
        affected_logs = null_safe_semi_join(
            self.starting.watch_logs, find_changed_titles(old_movies, new_movies)
        )
        corrected_titles = find_changed_titles(
            self.starting.movies, new_movies
        ).withColumn("rewritten", lit(True))
        summary = marts.watch_summary(
            Inputs(affected_logs, new_movies, self.starting.users)
        )
        flagged_summary = summary.join(
            weighed_lookup(corrected_titles), "movie_id", "left"
        )
        commit.write(self.ROWS, flagged_summary.fillna({"rewritten": False}))


class UserProfiles(MaintainedTable):
    """Users table, upserted from batches of the profile change feed.

    The latest change per user is stored, including tombstones for deletes, so a stale change that
    arrives out of order has no effect.
    """

    PROFILES = Table("users", USER_UPDATES_SCHEMA, key=("user_id",))
    tables = (PROFILES,)
    sources = ("user_updates",)
    compact_after = KEYED_LOADS

    def __init__(
        self, spark: SparkSession, path: str, initial_users: DataFrame
    ) -> None:
        super().__init__(spark, path)
        cdc_defaults = {
            "update_id": lit(None),
            "changed_at": lit(None),
            "deleted": lit(False),
        }
        self.starting = clean_users(initial_users).withColumns(cdc_defaults)

    def load(self, batch_df: DataFrame, load_id: str) -> bool:
        """Merge a batch of changes, first seeding a new table with the initial profiles."""
        if self.is_new:
            with self.store.commit("(starting profiles)") as commit:
                commit.write(self.PROFILES, self.starting)
        return super().load(batch_df, load_id)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        version = struct("changed_at", "update_id")
        changes = materialize(get_latest_changes(batch_df))
        user_ids = changes.select("user_id")
        existing = self.store.read(
            self.PROFILES, isnotnull("changed_at"), among=user_ids
        )
        applied_versions = existing.select("user_id", version.alias("applied"))
        newer_changes = changes.join(applied_versions, "user_id", "left").filter(
            isnull("applied") | (version > col("applied"))
        )
        commit.write(self.PROFILES, clean_users(newer_changes))

    def read(self) -> DataFrame:
        """Return non-deleted profiles. ``changed_at`` is null for those never updated."""
        return (
            super().read().filter(~col("deleted")).select(*USERS_SCHEMA, "changed_at")
        )
