"""Reference dates and cleaned-table loaders shared by the built-in queries."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import cleaning
from playtally.schemas import Inputs
from playtally.sources.tables import read_inputs, read_table

AS_OF = datetime(2025, 4, 1)
"""The reference timestamp for computing tenure."""

SECOND_LOAD_START = AS_OF - timedelta(days=20)
"""Log rows received at or after this timestamp form the batch that incremental jobs merge."""

MODEL_CUTOFF = AS_OF - timedelta(days=28)
"""The train/test cutoff: models train on earlier data and are compared with later actuals."""

FORECAST_START = (AS_OF - timedelta(days=14)).date()


def load_clean_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read and clean the watch logs, movies and users."""
    return cleaning.clean_inputs(read_inputs(spark, data_dir))


def load_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the watch logs."""
    return cleaning.clean_watch_logs(read_table(spark, data_dir, "watch_logs"))


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the movie catalogue."""
    return cleaning.clean_movies(read_table(spark, data_dir, "movies"))


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the user profiles."""
    return cleaning.clean_users(read_table(spark, data_dir, "users"))
