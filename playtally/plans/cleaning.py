"""Clean the three input tables. No trimming, case normalization or deduplication is applied."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, median, when

from playtally.functions.numbers import decimal_number
from playtally.functions.viewing import UNKNOWN, fill_unknown
from playtally.schemas import MOVIES_SCHEMA, Inputs


def clean_inputs(inputs: Inputs) -> Inputs:
    """Clean the watch logs, movies and users."""
    return Inputs(
        clean_watch_logs(inputs.watch_logs),
        clean_movies(inputs.movies),
        clean_users(inputs.users),
    )


def clean_watch_logs(logs: DataFrame) -> DataFrame:
    """Drop rows with a null user or movie id and fill missing ``watch_time`` with 0."""
    has_required_ids = col("user_id").isNotNull() & col("movie_id").isNotNull()
    return logs.filter(has_required_ids).fillna({"watch_time": 0.0})


def drop_null_timestamps(viewings: DataFrame) -> DataFrame:
    """Drop viewings with a null timestamp."""
    return viewings.filter(col("timestamp").isNotNull())


def clean_users(users: DataFrame) -> DataFrame:
    """Fill null countries and age groups with ``UNKNOWN``."""
    return users.fillna(UNKNOWN, ["country", "age_group"])


def clean_movies(movies: DataFrame) -> DataFrame:
    """Fill missing genres with ``UNKNOWN`` and parse or impute each title's duration.

    Missing or unparseable durations are imputed with the exact genre median, falling back to the
    overall median computed after genre imputation. ``duration_source`` records which was used.
    """
    parsed = movies.withColumns(
        {"genre": fill_unknown("genre"), "given": decimal_number(col("duration"))}
    )
    genre_medians = parsed.groupBy("genre").agg(median("given").alias("genre_median"))
    with_medians = parsed.join(genre_medians, "genre", "left")
    overall_median = with_medians.agg(
        median(coalesce("given", "genre_median"))
    ).scalar()

    source_cols = ("given", "genre_median", "overall_median")
    source = coalesce(
        *(when(col(name).isNotNull(), name) for name in source_cols), lit("none")
    )
    return (
        with_medians.withColumn("overall_median", overall_median)
        .withColumn("duration", coalesce(*source_cols))
        .select(*MOVIES_SCHEMA, source.alias("duration_source"))
    )
