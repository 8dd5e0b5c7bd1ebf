"""Queries that clean the inputs and build the marts."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import marts
from playtally.queries import data
from playtally.schemas import WATCH_LOGS_SCHEMA


def clean_watch_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop watch log rows with no user or movie ID and fill missing watch time with 0."""
    return data.load_viewings(spark, data_dir).select(*WATCH_LOGS_SCHEMA)


def clean_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing genres, parse durations as numbers and impute missing durations with medians."""
    return data.movies(spark, data_dir)


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing countries and age groups in the user profiles with a default label."""
    return data.users(spark, data_dir)


def enriched_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each viewing with movie and user attributes."""
    return marts.enrich_viewings(data.load_clean_inputs(spark, data_dir))


def mart_watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewing with its title, genre and completion rate."""
    return marts.watch_summary(data.load_clean_inputs(spark, data_dir))


def mart_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's totals, profile, tenure, mean daily watch time and engagement level."""
    return marts.user_engagement(data.load_clean_inputs(spark, data_dir), data.AS_OF)


def mart_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count viewings per country and genre, with each genre's share of the country total."""
    return marts.genre_trends(data.load_clean_inputs(spark, data_dir))


def mart_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per calendar day."""
    active_weeks = marts.get_user_active_weeks(data.load_viewings(spark, data_dir))
    return marts.daily_active_users(marts.count_weekly_activity_patterns(active_weeks))


def mart_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct viewers per ISO week."""
    active_weeks = marts.get_user_active_weeks(data.load_viewings(spark, data_dir))
    return marts.weekly_active_users(marts.count_weekly_activity_patterns(active_weeks))
