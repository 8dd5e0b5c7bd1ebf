"""Queries for approximate metrics computed from sketches."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.incremental import ActiveUserSketches
from playtally.plans import estimates
from playtally.queries import data
from playtally.sources.tables import read_table
from playtally.sources.workspace import new_scratch_path


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users from stored daily sketches."""
    sketches = ActiveUserSketches(spark, new_scratch_path(spark, "sketches"))
    sketches.load(read_table(spark, data_dir, "watch_logs"), "whole log")
    return sketches.read()


def approx_title_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each title's distinct viewers, per country and overall."""
    return estimates.estimate_title_reach(
        data.load_viewings(spark, data_dir), data.users(spark, data_dir)
    )


def approx_watch_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of minutes per viewing for each genre and device."""
    viewings = data.load_viewings(spark, data_dir)
    movies = data.movies(spark, data_dir)
    return estimates.estimate_watch_time_quantiles(viewings, movies)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and titles that account for more than 0.5% of all viewings."""
    return estimates.find_heavy_hitters(data.load_viewings(spark, data_dir))


def approx_genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of viewers shared by each pair of genres."""
    viewings = data.load_viewings(spark, data_dir)
    movies = data.movies(spark, data_dir)
    return estimates.estimate_genre_audience_overlap(viewings, movies)
