"""Viewing activity metrics: active users, stickiness, and peak hours and weekdays.

``dau`` and ``wau`` are the active-user marts; ``summary`` is the watch summary mart or its
weighted equivalent.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    desc,
    desc_nulls_last,
    explode,
    hour,
    lead,
    least,
    lit,
    sequence,
)

from playtally.functions.labels import format_hour, week_label
from playtally.functions.numbers import sum_if
from playtally.functions.times import day_index, day_name, iso_week, iso_year
from playtally.operators.frames import union_all
from playtally.operators.ranking import rank_by
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.marts import get_row_weight

ROLLING_WINDOW_DAYS = (1, 7, 28)


def compute_weekly_mean_dau(dau: DataFrame) -> DataFrame:
    """Compute mean daily active users per ISO week, excluding days with no activity."""
    date = col("date")
    return dau.groupBy(iso_year(date).alias("year"), iso_week(date).alias("week")).agg(
        avg("daily_active_users").alias("avg_dau")
    )


def compute_weekly_stickiness(dau: DataFrame, wau: DataFrame) -> DataFrame:
    """Compute stickiness (mean DAU / WAU) per ISO week."""
    return (
        compute_weekly_mean_dau(dau)
        .join(wau, ["year", "week"])
        .select(
            "year",
            "week",
            week_label(col("year"), col("week")).alias("week_label"),
            "avg_dau",
            "weekly_active_users",
            (col("avg_dau") / col("weekly_active_users")).alias("stickiness"),
        )
    )


def hourly_views(summary: DataFrame) -> DataFrame:
    """Count views per hour of day and flag the peak, breaking ties by earliest hour."""
    return (
        _count_views_by_hour_of_week(summary)
        .groupBy("hour")
        .agg(
            format_hour(col("hour")).alias("hour_label"), F.sum("views").alias("views")
        )
        .withColumn("is_peak", rank_by(desc("views"), "hour") == 1)
    )


def count_views_by_weekday(summary: DataFrame) -> DataFrame:
    """Count views for all seven weekdays (null if none) and flag the peak, Monday first on ties."""
    days = summary.sparkSession.range(0, 7, 1, 1).select(
        col("id").cast("int").alias("day_index")
    )
    is_top_ranked = rank_by(desc_nulls_last("views"), "day_index") == 1
    return (
        union_all([days, _count_views_by_hour_of_week(summary)])
        .groupBy("day_index")
        .agg(
            day_name(col("day_index")).alias("day_of_week"),
            F.sum("views").alias("views"),
        )
        .withColumn("is_peak", is_top_ranked & col("views").isNotNull())
    )


def _count_views_by_hour_of_week(summary: DataFrame) -> DataFrame:
    """Pre-aggregate to at most 168 rows so hourly and weekday counts share one summary scan."""
    timestamp = col("timestamp")
    return (
        drop_null_timestamps(summary)
        .groupBy(day_index(timestamp).alias("day_index"), hour(timestamp).alias("hour"))
        .agg(F.sum(get_row_weight(summary)).alias("views"))
    )


def peak_hour(summary: DataFrame) -> DataFrame:
    """Return the peak hour of day and its view count, or no rows if there are no views."""
    peak = hourly_views(summary).filter("is_peak")
    return peak.select(
        col("hour").alias("peak_hour"), col("views").alias("peak_hour_views")
    )


def get_peak_day(summary: DataFrame) -> DataFrame:
    """Return the peak weekday and its view count, or no rows if there are no views."""
    peak = count_views_by_weekday(summary).filter("is_peak")
    return peak.select(
        col("day_of_week").alias("peak_day"), col("views").alias("peak_day_views")
    )


def build_activity_summary(
    summary: DataFrame, dau: DataFrame, wau: DataFrame
) -> DataFrame:
    """Return exactly one row with mean DAU, WAU and weekly stickiness, and the peak hour and day."""
    parts = [
        dau,
        compute_weekly_stickiness(dau, wau),
        peak_hour(summary),
        get_peak_day(summary),
    ]
    peak_cols = ("peak_hour", "peak_hour_views", "peak_day", "peak_day_views")
    return union_all(parts).agg(
        avg("daily_active_users").alias("avg_dau"),
        avg("weekly_active_users").alias("avg_wau"),
        avg("stickiness").alias("stickiness"),
        *(F.max(name).alias(name) for name in peak_cols),
    )


def get_user_active_days(views: DataFrame) -> DataFrame:
    """Return one row per user and ``date`` with at least one view."""
    return (
        drop_null_timestamps(views)
        .select("user_id", col("timestamp").cast("date").alias("date"))
        .distinct()
    )


def rolling_active_users(views: DataFrame) -> DataFrame:
    """Count exact distinct users in trailing 1-, 7- and 28-day windows for each date with views.

    Each user is attributed to their most recent active day until their next one. Active days are
    first aggregated by date and days until the next activity, so only those counts are exploded
    across the windows.
    """
    max_window_days = max(ROLLING_WINDOW_DAYS)
    next_active_date = lead("date").over(Window.partitionBy("user_id").orderBy("date"))
    interval_counts = (
        get_user_active_days(views)
        .withColumn(
            "stands", least(datediff(next_active_date, "date"), lit(max_window_days))
        )
        .groupBy("date", "stands")
        .agg(count("*").alias("users"))
    )
    age, users = col("age"), col("users")
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("stands") - 1)))
        .groupBy(date_add("date", "age").alias("date"))
        .agg(
            *(
                sum_if(age < days, users).alias(f"active_{days}d")
                for days in ROLLING_WINDOW_DAYS
            )
        )
        .filter(col("active_1d") > 0)
        .withColumns(
            {
                f"stickiness_{days}d": col("active_1d") / col(f"active_{days}d")
                for days in ROLLING_WINDOW_DAYS[1:]
            }
        )
    )
