"""Apply the change feed to the catalogue and detect changed titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playtally.schemas import MOVIES_SCHEMA

# Catalogue columns included in the watch summary.
DISPLAY_COLUMNS = ("movie_id", "title", "genre", "duration")


def apply_catalogue_updates(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` (one row per id) into the raw catalogue, replacing all matching rows."""
    unchanged = movies.join(changes, "movie_id", "anti")
    return unchanged.select(*MOVIES_SCHEMA).union(changes.select(*MOVIES_SCHEMA))


def find_changed_titles(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return movie ids whose display columns or row counts differ between two cleaned catalogues.

    This includes titles that were not updated but whose imputed median duration changed.
    """
    return (
        before.select(*DISPLAY_COLUMNS, lit(-1).alias("sign"))
        .union(after.select(*DISPLAY_COLUMNS, lit(1)))
        .groupBy(*DISPLAY_COLUMNS)
        .agg(F.sum("sign").alias("surplus"))
        .filter(col("surplus") != 0)
        .select("movie_id")
        .distinct()
    )
