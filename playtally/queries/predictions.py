"""Machine learning queries that return model predictions alongside actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from playtally.models import churn, completion, forecast, recommender, segments
from playtally.queries import data
from playtally.queries.marts import mart_watch_summary


def churn_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each recent viewer's probability of watching nothing in the next four weeks."""
    viewings = data.load_viewings(spark, data_dir)
    users = data.users(spark, data_dir)
    return churn.predict_churn(viewings, users, data.MODEL_CUTOFF.date())


def learned_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen catalogue titles per viewer using a model trained on viewing history."""
    viewings = data.load_viewings(spark, data_dir)
    movies = data.movies(spark, data_dir)
    return recommender.recommend(viewings, movies, data.MODEL_CUTOFF)


def completion_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each play's completion rate as of its start time."""
    return completion.predict_completion(
        mart_watch_summary(spark, data_dir), data.MODEL_CUTOFF
    )


def active_user_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily active users per country over a two-week horizon."""
    viewings = data.load_viewings(spark, data_dir)
    users = data.users(spark, data_dir)
    return forecast.forecast_active_users(viewings, users, data.FORECAST_START)


def taste_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster viewers into eight segments by their genre distribution."""
    return segments.cluster_viewers_by_genre(
        data.load_viewings(spark, data_dir), data.movies(spark, data_dir)
    )
