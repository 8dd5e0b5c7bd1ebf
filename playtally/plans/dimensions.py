"""Dimension lookups built from the cleaned catalogue and profiles, for joining to the watch log.

Neither table's join key is guaranteed to be unique. Analyses that count a viewing once per
matching row use the row count as a weight to avoid join fan-out.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count


def count_listings(movies: DataFrame, *columns: str) -> DataFrame:
    """Count catalogue rows as ``listings``, grouped by movie id and the given columns."""
    valid_movies = movies.filter(col("movie_id").isNotNull())
    return valid_movies.groupBy("movie_id", *columns).agg(count("*").alias("listings"))


def count_profiles(users: DataFrame, *columns: str) -> DataFrame:
    """Count profile rows as ``profiles``, grouped by user id and the given columns."""
    valid_users = users.filter(col("user_id").isNotNull())
    return valid_users.groupBy("user_id", *columns).agg(count("*").alias("profiles"))


def find_duplicate_profiles(users: DataFrame) -> DataFrame:
    """Return profile counts for duplicated user ids, the small subset needed to weight viewings."""
    return count_profiles(users).filter(col("profiles") > 1)


def get_user_countries(users: DataFrame) -> DataFrame:
    """Return distinct (user id, country) pairs."""
    return count_profiles(users, "country").drop("profiles")


def get_title_genres(movies: DataFrame) -> DataFrame:
    """Return distinct (movie id, genre) pairs."""
    return count_listings(movies, "genre").drop("listings")


def get_title_names(movies: DataFrame) -> DataFrame:
    """Return one row per movie id, keeping the lexicographically first title."""
    valid_movies = movies.filter(col("movie_id").isNotNull())
    return valid_movies.groupBy("movie_id").agg(F.min("title").alias("title"))
