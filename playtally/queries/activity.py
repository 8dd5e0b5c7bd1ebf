"""Queries for user activity over time."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import activity, sessions
from playtally.plans.marts import active_user_marts, build_weighted_summary
from playtally.queries import data


def weekly_stickiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ratio of mean daily active users to weekly active users per ISO week."""
    return activity.compute_weekly_stickiness(
        *active_user_marts(data.load_viewings(spark, data_dir))
    )


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean daily and weekly active users, stickiness, peak hour and busiest weekday."""
    inputs = data.load_clean_inputs(spark, data_dir)
    dau, wau = active_user_marts(inputs.watch_logs)
    return activity.build_activity_summary(build_weighted_summary(inputs), dau, wau)


def hourly_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Viewings by hour of day, with the peak marked."""
    return activity.hourly_views(
        build_weighted_summary(data.load_clean_inputs(spark, data_dir))
    )


def weekday_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewings by day of week (Monday to Sunday) and flag the busiest day."""
    return activity.count_views_by_weekday(
        build_weighted_summary(data.load_clean_inputs(spark, data_dir))
    )


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact active user counts for the trailing 1, 7 and 28 days, with daily stickiness."""
    return activity.rolling_active_users(data.load_viewings(spark, data_dir))


def viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's viewings into sessions."""
    return sessions.viewing_sessions(data.load_viewings(spark, data_dir))


def peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent plays per hour, for content delivery capacity planning."""
    return sessions.peak_concurrency(data.load_viewings(spark, data_dir))
