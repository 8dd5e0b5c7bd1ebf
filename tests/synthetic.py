"""Synthetic test inputs of configurable size."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import format_string, get, lit, pmod, xxhash64

from playtally.functions.times import DAY, MICROSECOND, timestamp_ntz_lit
from playtally.schemas import Inputs

# Values to sample for the categorical columns.
GENRES = ("Action", "Comedy", "Drama", "Sci-Fi", "Horror", "Documentary", "Animation")
COUNTRIES = (
    "USA",
    "UK",
    "Canada",
    "Australia",
    "Germany",
    "France",
    "Japan",
    "Brazil",
    "India",
)
AGE_GROUPS = ("13-17", "18-24", "25-34", "35-44", "45-54", "55+")
DEVICES = ("Mobile", "Tablet", "Smart TV", "Desktop", "Laptop", "Console")


def generate_synthetic_inputs(
    spark: SparkSession,
    as_of: datetime,
    n_users: int = 1000,
    n_movies: int = 200,
    n_events: int = 10_000,
    seed: int = 0,
) -> Inputs:
    """Generate clean, uniformly distributed inputs with three years of signups and 30 days of watch logs.

    Sampled values are derived from a hash of the row ID and seed, so task retries produce identical rows.
    """

    def sample_int(name: str, values: range) -> Column:
        return pmod(xxhash64("id", lit(seed), lit(name)), len(values)) + values.start

    def sample_category(name: str, values: Sequence[str]) -> Column:
        return get(
            lit(list(values)), sample_int(name, range(len(values))).cast("int")
        ).alias(name)

    user_id_range = range(1, n_users + 1)
    movie_id_range = range(1, n_movies + 1)
    event_age = lit(MICROSECOND) * sample_int(
        "timestamp", range(30 * DAY // MICROSECOND)
    )
    return Inputs(
        watch_logs=spark.range(n_events).select(
            format_string("U%04d", sample_int("user_id", user_id_range)).alias(
                "user_id"
            ),
            format_string("M%04d", sample_int("movie_id", movie_id_range)).alias(
                "movie_id"
            ),
            sample_int("watch_time", range(5, 180)).cast("double").alias("watch_time"),
            sample_category("device", DEVICES),
            (timestamp_ntz_lit(as_of) - event_age).alias("timestamp"),
        ),
        movies=spark.range(1, n_movies + 1).select(
            format_string("M%04d", "id").alias("movie_id"),
            format_string("Movie Title %d", "id").alias("title"),
            sample_category("genre", GENRES),
            sample_int("duration", range(60, 180)).cast("string").alias("duration"),
            sample_int("release_year", range(2000, 2025))
            .cast("int")
            .alias("release_year"),
        ),
        users=spark.range(1, n_users + 1).select(
            format_string("U%04d", "id").alias("user_id"),
            format_string("User %d", "id").alias("name"),
            (
                timestamp_ntz_lit(as_of)
                - lit(DAY) * sample_int("tenure", range(1, 1096))
            ).alias("signup_date"),
            sample_category("country", COUNTRIES),
            sample_category("age_group", AGE_GROUPS),
        ),
    )
