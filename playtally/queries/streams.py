"""Streaming queries that run until all available input in the data directory is processed."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs.incremental import ActiveUsers
from playtally.jobs.maintained import MaintainedTable
from playtally.queries import data
from playtally.schemas import PROFILE_SCHEMA
from playtally.sources.tables import read_inputs, stream_table
from playtally.sources.workspace import new_scratch_path
from playtally.streaming import marts
from playtally.streaming.experiments import ExperimentViewings
from playtally.streaming.runner import start_merge_stream
from playtally.streaming.trending import TrendingTitles
from playtally.streaming.viewings import DistinctViewings, ViewingSessions


def stream_watch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming viewings to the watch summary mart and return the mart."""
    logs = stream_table(spark, data_dir, "watch_logs")
    output_path = new_scratch_path(spark, "live-summary")
    raw = read_inputs(spark, data_dir)._replace(watch_logs=logs)
    marts.start_watch_summary(raw, output_path).awaitTermination()
    return marts.read_watch_summary(spark, output_path)


def stream_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update exact daily and weekly active user counts as viewings arrive."""
    return _run_stream_to_completion(
        ActiveUsers(spark, new_scratch_path(spark, "live-active-users")), data_dir
    )


def stream_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update genre counts, shares and the top genre per country as viewings arrive."""
    raw = read_inputs(spark, data_dir)
    trends = marts.GenreTrends(
        spark, new_scratch_path(spark, "live-trends"), raw.movies, raw.users
    )
    return _run_stream_to_completion(trends, data_dir)


def stream_user_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each viewer's running totals and engagement level as viewings arrive."""
    raw = read_inputs(spark, data_dir)
    output_path = new_scratch_path(spark, "live-engagement")
    engagement = marts.UserEngagement(
        spark, output_path, raw.movies, raw.users, data.AS_OF
    )
    return _run_stream_to_completion(engagement, data_dir).drop(*PROFILE_SCHEMA)


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the five most-played titles in a 24-hour sliding window, excluding very late events."""
    return _run_stream_to_completion(
        TrendingTitles(spark, new_scratch_path(spark, "live-trending")), data_dir
    )


def stream_viewing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize incoming viewings, merging sessions when a late viewing closes their gap."""
    return _run_stream_to_completion(
        ViewingSessions(spark, new_scratch_path(spark, "live-sessions")), data_dir
    )


def stream_distinct_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate incoming viewings, since devices may resend events."""
    return _run_stream_to_completion(
        DistinctViewings(spark, new_scratch_path(spark, "live-viewings")), data_dir
    )


def stream_experiment_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute viewings to A/B test arms using the assignment and viewing streams."""
    return _run_stream_to_completion(
        ExperimentViewings(spark, new_scratch_path(spark, "live-experiments")), data_dir
    )


def _run_stream_to_completion(table: MaintainedTable, data_dir: str) -> DataFrame:
    start_merge_stream(table.gather(stream_table, data_dir), table).awaitTermination()
    return table.read()
