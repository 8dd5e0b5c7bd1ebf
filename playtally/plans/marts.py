"""Build the five marts from cleaned inputs.

Each viewing is counted once per combination of matching catalogue row and profile row. Unmatched
viewings are kept with null attributes, except in the genre trends mart, which drops them.
"""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    zeroifnull,
)

from playtally.concurrency import run_concurrently
from playtally.functions.numbers import ratio
from playtally.functions.times import (
    day_index,
    elapsed_days,
    iso_week,
    iso_year,
    timestamp_ntz_lit,
    week_start,
)
from playtally.functions.viewing import (
    ENGAGEMENT_LEVELS,
    completion_ratio,
    engagement_level,
)
from playtally.operators.frequent import find_hot_keys_from_counts
from playtally.operators.joins import (
    Weighed,
    left_join_many,
    salted_join,
    split_by_key_bitmap,
    sparse_left_join,
    weighed_lookup,
)
from playtally.operators.ranking import share
from playtally.plans.catalogue import DISPLAY_COLUMNS
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.dimensions import (
    count_listings,
    count_profiles,
    find_duplicate_profiles,
)
from playtally.schemas import (
    MART_SCHEMAS,
    MOVIES_SCHEMA,
    USERS_SCHEMA,
    WATCH_LOGS_SCHEMA,
    Inputs,
    Marts,
)
from playtally.sources.workspace import materialize


def build_marts(inputs: Inputs, as_of: datetime) -> Marts:
    """Build all five marts in three scans of the watch log, measuring tenure up to ``as_of``.

    The user engagement and genre trends marts share a single aggregation by user and genre.
    """
    logs, movies, users = inputs

    def build_summary() -> tuple[Weighed, DataFrame]:
        duplicate_ids = Weighed.of(find_duplicate_profiles(users))
        return duplicate_ids, watch_summary(inputs, duplicate_ids)

    tasks = (
        build_summary,
        lambda: materialize(user_totals(logs, movies, "genre")),
        partial(active_user_marts, logs),
    )
    (duplicate_ids, summary), user_genre_totals, active_users = run_concurrently(
        logs.sparkSession, tasks
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("watch_time", "watch_count"))
    totals = user_genre_totals.groupBy("user_id").agg(*sum_exprs)
    engagement = with_engagement(totals, users, as_of, repeated=duplicate_ids)
    trends = with_popularity(
        count_genre_views_by_profile(
            user_genre_totals.dropna(subset="genre"), users, "country"
        )
    )
    return Marts(
        summary,
        engagement.select(*MART_SCHEMAS["user_engagement"]),
        trends,
        *active_users
    )


def enrich_viewings(inputs: Inputs) -> DataFrame:
    """Enrich each viewing with all movie and user attributes.

    The profile join requires a shuffle, so it runs first, while the rows are still narrow.
    """
    return (
        salted_join(
            inputs.watch_logs.select(*WATCH_LOGS_SCHEMA),
            inputs.users,
            ["user_id"],
            "left",
        )
        .join(weighed_lookup(inputs.movies.select(*MOVIES_SCHEMA)), "movie_id", "left")
        .select(*(WATCH_LOGS_SCHEMA | MOVIES_SCHEMA | USERS_SCHEMA))
    )


def watch_summary(inputs: Inputs, repeated: Weighed | None = None) -> DataFrame:
    """Return each viewing with its title, genre and completion ratio. Supports a streaming log.

    No profile columns are selected, so only user ids with multiple profiles affect the result. If
    those can be broadcast, the log is not shuffled; otherwise the shuffle is mostly limited to
    their viewings. Pass those ids as ``repeated`` if they have already been computed.
    """

    def get_duplicate_profile_rows() -> Weighed:
        duplicate_ids = repeated or Weighed.of(find_duplicate_profiles(inputs.users))
        return Weighed.of(
            inputs.users.select("user_id").join(duplicate_ids.lookup, "user_id", "semi")
        )

    lookup_tasks = get_duplicate_profile_rows, partial(
        weighed_lookup, inputs.movies.select(*DISPLAY_COLUMNS)
    )
    duplicate_profiles, catalogue = run_concurrently(
        inputs.users.sparkSession, lookup_tasks
    )
    return (
        sparse_left_join(inputs.watch_logs, duplicate_profiles, "user_id")
        .join(catalogue, "movie_id", "left")
        .transform(with_completion)
        .select(*MART_SCHEMAS["watch_summary"])
    )


def build_weighted_summary(inputs: Inputs, *movie_columns: str) -> DataFrame:
    """Build a cheaper alternative to :func:`watch_summary`, accepted by all analyses of that mart.

    Includes only the requested catalogue columns, plus the completion ratio if ``duration`` is
    requested. To avoid join fan-out, ``weight`` holds the number of mart rows each row represents.
    """
    lookups = find_duplicate_profiles(inputs.users), count_listings(
        inputs.movies, *movie_columns
    )
    duplicate_ids, listing_counts = run_concurrently(
        inputs.users.sparkSession, (partial(Weighed.of, df) for df in lookups)
    )
    weighted = (
        sparse_left_join(inputs.watch_logs, duplicate_ids, "user_id")
        .join(listing_counts.lookup, "movie_id", "left")
        .withColumn(
            "weight",
            left_join_multiplicity("profiles") * left_join_multiplicity("listings"),
        )
    )
    return with_completion(weighted) if "duration" in movie_columns else weighted


def get_row_weight(summary: DataFrame) -> Column:
    """Return the row weight: ``weight`` for :func:`build_weighted_summary`, 1 for :func:`watch_summary`."""
    return col("weight") if "weight" in summary.columns else lit(1)


def left_join_multiplicity(match_count_column: str) -> Column:
    """Return a left join's output rows per input row: the match count, or 1 if unmatched."""
    return coalesce(col(match_count_column), lit(1))


def with_completion(viewings: DataFrame) -> DataFrame:
    """Add ``watch_completion``, the fraction of the movie that was watched."""
    return viewings.withColumn(
        "watch_completion", completion_ratio(col("watch_time"), col("duration"))
    )


def user_engagement(
    inputs: Inputs,
    as_of: datetime,
    levels: Mapping[str, float] = ENGAGEMENT_LEVELS,
    among: DataFrame | None = None,
) -> DataFrame:
    """Return each viewer's totals, profile, tenure, minutes per day and engagement level.

    ``among`` is an optional lookup of user ids to filter by. It is joined after aggregation to
    avoid shuffling viewings; if it is broadcast, Spark pushes the join down to the scan.
    """
    logs, movies, users = inputs
    tasks = partial(user_totals, logs, movies), partial(
        Weighed.of, find_duplicate_profiles(users)
    )
    totals, duplicate_ids = run_concurrently(logs.sparkSession, tasks)
    if among is not None:
        totals = totals.join(among, "user_id", "semi")
    return with_engagement(totals, users, as_of, levels, duplicate_ids).select(
        *MART_SCHEMAS["user_engagement"]
    )


def user_totals(
    viewings: DataFrame, movies: DataFrame, *movie_columns: str
) -> DataFrame:
    """Aggregate minutes watched and viewing counts by user and ``movie_columns``.

    Each viewing is counted once per matching catalogue row. Supports a streaming log.
    """
    weight = left_join_multiplicity("listings")
    return (
        viewings.join(
            weighed_lookup(count_listings(movies, *movie_columns)), "movie_id", "left"
        )
        .groupBy("user_id", *movie_columns)
        .agg(
            F.sum(col("watch_time") * weight).alias("watch_time"),
            F.sum(weight).alias("watch_count"),
        )
    )


def with_engagement(
    totals: DataFrame,
    users: DataFrame,
    as_of: datetime,
    levels: Mapping[str, float] = ENGAGEMENT_LEVELS,
    repeated: Weighed | None = None,
) -> DataFrame:
    """Expand :func:`user_totals` to one row per profile with tenure, daily rate and engagement level.

    A user with watch time but less than a day of tenure gets an infinite rate and the highest level.
    """
    repeated = repeated or Weighed.of(find_duplicate_profiles(users))
    weighted = (
        totals.join(repeated.lookup, "user_id", "left")
        .withColumn(
            "watch_time", col("watch_time") * left_join_multiplicity("profiles")
        )
        .withColumn(
            "watch_count", col("watch_count") * left_join_multiplicity("profiles")
        )
        .drop("profiles")
    )
    daily_rate = ratio(col("watch_time"), col("days_since_signup"))
    return (
        left_join_many(
            weighted, users, "user_id", find_hot_keys_from_counts(repeated.rows)
        )
        .withColumn(
            "days_since_signup",
            elapsed_days(col("signup_date"), timestamp_ntz_lit(as_of)),
        )
        .withColumn("avg_daily_watch", coalesce(daily_rate, lit(0.0)))
        .withColumn(
            "engagement_level", engagement_level(col("avg_daily_watch"), levels)
        )
    )


def genre_trends(inputs: Inputs) -> DataFrame:
    """Count viewings by country and genre, with each genre's share of the country total."""
    return with_popularity(genre_counts(inputs, "country"))


def genre_counts(inputs: Inputs, by: str) -> DataFrame:
    """Count viewings by genre and the profile column ``by``, dropping unmatched viewings.

    The log is pre-aggregated by user and genre before the profile join.
    """
    return count_genre_views_by_profile(
        count_user_genre_views(inputs.watch_logs, inputs.movies), inputs.users, by
    )


def count_genre_views_by_profile(
    user_genre_views: DataFrame, users: DataFrame, by: str
) -> DataFrame:
    """Roll up :func:`count_user_genre_views` output by genre and the profile column ``by``."""
    return (
        user_genre_views.join(count_profiles(users, by), "user_id")
        .groupBy(by, "genre")
        .agg(F.sum(col("watch_count") * col("profiles")).alias("watch_count"))
    )


def count_user_genre_views(viewings: DataFrame, movies: DataFrame) -> DataFrame:
    """Count viewings by user and genre, once per matching catalogue row."""
    return (
        viewings.join(weighed_lookup(count_listings(movies, "genre")), "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("listings").alias("watch_count"))
    )


def with_popularity(counts: DataFrame) -> DataFrame:
    """Add ``popularity_score``, each genre's share of the viewings in a country."""
    return counts.withColumn("popularity_score", share("watch_count", ["country"]))


def get_user_active_weeks(viewings: DataFrame) -> DataFrame:
    """Return one row per user and active ISO week. ``days`` is a bitmask with Monday at bit 0.

    Exact daily and weekly active users can be derived from this table without a distinct count.
    """
    timestamp = col("timestamp")
    day_bit = call_function("shiftleft", lit(1), day_index(timestamp))
    return (
        drop_null_timestamps(viewings)
        .groupBy("user_id", week_start(timestamp).alias("week_start"))
        .agg(bit_or(day_bit).alias("days"))
    )


def count_weekly_activity_patterns(active_weeks: DataFrame) -> DataFrame:
    """Count users in :func:`get_user_active_weeks` by week and day bitmask (at most 127 rows a week)."""
    return active_weeks.groupBy("week_start", "days").agg(count("*").alias("users"))


def active_user_marts(viewings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build the daily and weekly active user marts in a single scan of the log."""
    patterns = materialize(
        count_weekly_activity_patterns(get_user_active_weeks(viewings))
    )
    return daily_active_users(patterns), weekly_active_users(patterns)


def active_user_gains(stored: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the deltas to :func:`active_user_marts` from appending ``new`` viewings to ``stored``.

    Only stored viewings with the same user and week as a new viewing affect the result, and the
    shuffle is mostly limited to those.
    """
    join_keys = ["user_id", "week_start"]
    new_weeks = materialize(get_user_active_weeks(new))
    stored_with_week = drop_null_timestamps(stored).withColumn(
        "week_start", week_start(col("timestamp"))
    )
    candidates, _ = split_by_key_bitmap(stored_with_week, new_weeks.select(join_keys))
    transitions = materialize(
        new_weeks.join(
            get_user_active_weeks(candidates).withColumnRenamed("days", "known"),
            join_keys,
            "left",
        )
        .groupBy("week_start", "days", "known")
        .agg(count("*").alias("users"))
    )
    additions = transitions.withColumn(
        "days", col("days").bitwiseOR(zeroifnull("known"))
    )
    retractions = transitions.withColumns(
        {"days": col("known"), "users": -col("users")}
    )
    pattern_deltas = additions.union(retractions.dropna(subset="days"))
    return daily_active_users(pattern_deltas), weekly_active_users(pattern_deltas)


def daily_active_users(patterns: DataFrame) -> DataFrame:
    """Count distinct viewers per date from :func:`count_weekly_activity_patterns`.

    Dates without viewings are omitted.
    """
    return (
        patterns.withColumn("day", explode(lit(list(range(7)))))
        .filter(bit_get("days", "day") == 1)
        .groupBy(date_add("week_start", "day").alias("date"))
        .agg(F.sum("users").alias("daily_active_users"))
    )


def weekly_active_users(patterns: DataFrame) -> DataFrame:
    """Count distinct viewers per ISO year and week from :func:`count_weekly_activity_patterns`."""
    monday = col("week_start")
    return patterns.groupBy(
        iso_year(monday).alias("year"), iso_week(monday).alias("week")
    ).agg(F.sum("users").alias("weekly_active_users"))
