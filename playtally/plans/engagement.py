"""User engagement metrics: levels, watch time by age group, viewing habits and win-back lists."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    hour,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)

from playtally.functions.times import day_index, day_name, timestamp_ntz_lit, week_start
from playtally.functions.viewing import engagement_level
from playtally.operators.joins import weighed_lookup
from playtally.operators.partitions import KeyLayout
from playtally.operators.ranking import (
    most_frequent_value,
    percent,
    rank_by,
    share,
    total,
)
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.dimensions import count_listings
from playtally.plans.marts import left_join_multiplicity, with_engagement
from playtally.schemas import Inputs

IDLE = "Idle"


def engagement_distribution(engagement: DataFrame) -> DataFrame:
    """Count users per engagement level, with percentages of all and of labelled viewers."""
    return (
        engagement.groupBy("engagement_level")
        .agg(count("*").alias("user_count"))
        .withColumn("percent_of_all", percent("user_count"))
        .filter(col("engagement_level").isNotNull())
        .withColumn("percent_of_labelled", percent("user_count"))
        .withColumn("rank", rank_by(desc("user_count"), "engagement_level"))
    )


def compute_watch_time_by_age(engagement: DataFrame) -> DataFrame:
    """Rank age groups by mean total watch time per viewer."""
    return (
        engagement.filter(col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(count("*").alias("user_count"), avg("watch_time").alias("avg_watch_time"))
        .withColumn("rank", rank_by(desc("avg_watch_time"), "age_group"))
    )


def count_level_transitions(viewings: DataFrame) -> DataFrame:
    """Count user transitions between engagement levels across consecutive calendar weeks.

    The weekly level is based on average minutes per day; users with no watch time are ``Idle``.
    Weeks with no viewings and idle-to-idle transitions are excluded.
    """
    level = coalesce(engagement_level(F.sum("watch_time") / 7), lit(IDLE))
    weekly_levels = (
        drop_null_timestamps(viewings)
        .groupBy("user_id", week_start(col("timestamp")).alias("week"))
        .agg(level.alias("level"))
    )

    user_window = Window.partitionBy("user_id").orderBy("week")
    has_previous_week = lag("week").over(user_window) == date_sub("week", 7)
    has_next_week = lead("week").over(user_window).eqNullSafe(date_add("week", 7))
    previous_level = when(has_previous_week, lag("level").over(user_window)).otherwise(
        IDLE
    )
    transition_counts = (
        weekly_levels.withColumns(
            {"previous": previous_level, "continues": has_next_week}
        )
        .groupBy("week", "previous", "level")
        .agg(count("*").alias("arrived"), count_if(~col("continues")).alias("left"))
    )

    # Users with no row in the following week transition to idle in that week.
    to_current = struct("week", "previous", "level", "arrived", lit(True))
    to_idle = struct(date_add("week", 7), "level", lit(IDLE), "left", lit(False))
    schema = "struct<week_start:date, from_level:string, to_level:string, users:long, seen:boolean>"
    return (
        transition_counts.select(
            inline(array(to_current.cast(schema), to_idle.cast(schema)))
        )
        .withColumn("seen", F.max("seen").over(Window.partitionBy("week_start")))
        .filter(col("seen") & (col("users") > 0))
        .filter((col("from_level") != IDLE) | (col("to_level") != IDLE))
        .groupBy("week_start", "from_level", "to_level")
        .agg(F.sum("users").alias("user_count"))
        .withColumn("share", share("user_count", ["week_start", "from_level"]))
    )


def compute_viewing_habits(viewings: DataFrame) -> DataFrame:
    """Compute each user's peak hour and weekday, main device, active days and longest daily streak.

    Viewings are pre-aggregated per user by date, by hour and by device, so the per-user sort is
    bounded by the cardinality of those dimensions rather than the number of viewings. Task count,
    rather than task size, grows with the log.
    """
    dimensions = {
        "date": col("timestamp").cast("date"),
        "hour": hour("timestamp"),
        "device": col("device"),
    }
    events = (
        drop_null_timestamps(viewings)
        .withColumns(dimensions)
        .select("user_id", *dimensions, lit(1).alias("views"))
    )

    def build_grouping_key(dimension: str) -> Column:
        return struct(
            *(
                when(lit(name == dimension), col(name)).alias(name)
                for name in dimensions
            )
        )

    # Unlike grouping sets, the inline generator preserves partitioning by user.
    counts = (
        KeyLayout.of("user_id", events)
        .gather(events, ["views"])
        .select("user_id", "views", inline(array(*map(build_grouping_key, dimensions))))
        .groupBy("user_id", *dimensions)
        .agg(F.sum("views").alias("views"))
    )

    user_window = Window.partitionBy("user_id").orderBy("date")
    is_streak_start = ~lag("date").over(user_window).eqNullSafe(date_sub("date", 1))
    return (
        counts.withColumn("run_start", when(is_streak_start, col("date")))
        .withColumn("run_start", F.max("run_start").over(user_window))
        .withColumn("streak", datediff("date", "run_start").cast("long") + 1)
        .withColumn("day", day_index(col("date")))
        .withColumn("day_views", total("views", ["user_id", "day"]))
        .groupBy("user_id")
        .agg(
            most_frequent_value("hour", "views").alias("prime_hour"),
            day_name(most_frequent_value("day", "day_views")).alias("prime_day"),
            most_frequent_value("device", "views").alias("main_device"),
            count("date").alias("active_days"),
            F.max("streak").alias("longest_streak"),
            most_frequent_value("run_start", "streak").alias("streak_start"),
        )
    )


def build_campaign_list(
    inputs: Inputs,
    as_of: datetime,
    level: str = "Light",
    min_inactivity: timedelta = timedelta(days=14),
) -> DataFrame:
    """Return inactive users at the given engagement level, with their most-watched genre."""
    weight = left_join_multiplicity("listings")
    catalogue = weighed_lookup(count_listings(inputs.movies, "genre"))
    inactive_users = (
        inputs.watch_logs.join(catalogue, "movie_id", "left")
        .groupBy("user_id", "genre")
        .agg(
            F.sum(col("watch_time") * weight).alias("watch_time"),
            F.sum(weight).alias("watch_count"),
            F.sum("listings").alias("genre_viewings"),
            F.max("timestamp").alias("last_viewing"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("watch_time").alias("watch_time"),
            F.sum("watch_count").alias("watch_count"),
            F.max("last_viewing").alias("last_viewing"),
            most_frequent_value("genre", "genre_viewings").alias("favourite_genre"),
            zeroifnull(F.max("genre_viewings")).alias("genre_viewings"),
        )
        .filter(col("last_viewing") < timestamp_ntz_lit(as_of - min_inactivity))
    )
    return (
        with_engagement(inactive_users, inputs.users, as_of)
        .filter(col("engagement_level") == level)
        .select("user_id", "last_viewing", "favourite_genre", "genre_viewings")
        .distinct()
    )
