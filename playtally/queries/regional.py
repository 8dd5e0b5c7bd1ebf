"""Queries for viewing metrics by country."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import profiles, regional
from playtally.queries import data
from playtally.queries.marts import mart_genre_trends
from playtally.sources.tables import read_table


def top_genre_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most-watched genre in each country, with its viewing count and share."""
    return regional.top_genre_by_country(mart_genre_trends(spark, data_dir))


def genre_country_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-by-genre matrix of popularity scores."""
    return regional.build_genre_country_matrix(mart_genre_trends(spark, data_dir))


def countries_by_top_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries by their most-watched genre."""
    return regional.group_countries_by_top_genre(mart_genre_trends(spark, data_dir))


def genre_trends_at_viewing_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return genre shares per country, using each user's country as of the viewing time."""
    updates = read_table(spark, data_dir, "user_updates")
    return profiles.genre_trends_at_viewing_time(
        data.load_clean_inputs(spark, data_dir), updates
    )


def featured_titles_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten titles by reach in each country."""
    return regional.get_top_titles_by_country(*data.load_clean_inputs(spark, data_dir))


def weekend_lift_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare viewings per day on weekends and weekdays in each country."""
    return regional.compute_weekend_lift(
        data.load_viewings(spark, data_dir), data.users(spark, data_dir)
    )


def active_user_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each country's daily active users against a baseline of the previous four weeks."""
    viewings = data.load_viewings(spark, data_dir)
    users = data.users(spark, data_dir)
    return regional.active_user_anomalies(viewings, users)
