"""Queries for genre and title performance."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import content
from playtally.plans.marts import build_weighted_summary
from playtally.queries import data


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by viewing count, with each genre's percentage of all viewings."""
    return content.genre_popularity(
        build_weighted_summary(data.load_clean_inputs(spark, data_dir), "genre")
    )


def top_genres_with_others(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-watched genres, with the rest aggregated into one row."""
    return content.get_top_genres_with_others(
        build_weighted_summary(data.load_clean_inputs(spark, data_dir), "genre")
    )


def genre_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by mean completion rate."""
    summary = build_weighted_summary(
        data.load_clean_inputs(spark, data_dir), "genre", "duration"
    )
    return content.genre_completion(summary)


def genre_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most-watched genres with their completion rates."""
    summary = build_weighted_summary(
        data.load_clean_inputs(spark, data_dir), "genre", "duration"
    )
    return content.build_genre_scorecard(summary)


def content_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total minutes watched for each catalogue movie that was played."""
    return content.compute_content_watch_time(
        build_weighted_summary(data.load_clean_inputs(spark, data_dir), "title")
    )


def top_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten movies by watch time, with titles truncated for display."""
    return content.top_content(
        build_weighted_summary(data.load_clean_inputs(spark, data_dir), "title")
    )


def title_completion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays of each title that reach 25%, 50%, 75% and completion."""
    return content.compute_completion_funnel(
        build_weighted_summary(data.load_clean_inputs(spark, data_dir), "duration")
    )


def genre_affinity_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each age group's genre preferences with those of the overall audience."""
    return content.compute_genre_affinity(
        data.load_clean_inputs(spark, data_dir), by="age_group"
    )


def genre_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's shares of watch time and of titles, to guide content investment."""
    return content.genre_supply_demand(
        data.load_viewings(spark, data_dir), data.movies(spark, data_dir)
    )


def weekly_title_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten titles by watch time, with their rank in the previous week."""
    return content.rank_weekly_top_titles(
        data.load_viewings(spark, data_dir), data.movies(spark, data_dir)
    )
