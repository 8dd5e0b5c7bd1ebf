"""Pre-aggregated OLAP cube for the dashboard filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from playtally.functions.viewing import fill_unknown
from playtally.operators.joins import weighed_lookup
from playtally.operators.partitions import KeyLayout
from playtally.plans.dimensions import count_listings
from playtally.schemas import Inputs


def viewing_cube(inputs: Inputs) -> DataFrame:
    """Cube views, watch time and exact distinct viewers by country, age group, genre and device.

    A null dimension means all values. Viewings and profiles are each cubed per user before the
    join. Each user then appears once per cell, so distinct viewers are a plain row count and the
    16 grouping sets are not shuffled at user grain. Task count, rather than task size, grows with
    the log.
    """
    user_layout = KeyLayout.of("user_id", inputs.watch_logs, inputs.users)
    catalogue = weighed_lookup(count_listings(inputs.movies, "genre"))
    viewings = inputs.watch_logs.join(catalogue, "movie_id").select(
        "user_id",
        "genre",
        fill_unknown("device").alias("device"),
        col("listings").alias("views"),
        (col("watch_time") * col("listings")).alias("minutes"),
    )
    usage = (
        user_layout.gather(viewings, ["views", "minutes"])
        .groupBy("user_id", "genre", "device")
        .agg(F.sum("views").alias("views"), F.sum("minutes").alias("minutes"))
    )
    profile_rows = inputs.users.select(
        "user_id", "country", "age_group", lit(1).alias("profiles")
    )
    profiles = user_layout.gather(profile_rows, ["profiles"])
    return (
        _cube_user_totals(usage, ["genre", "device"], ["views", "minutes"])
        .join(
            _cube_user_totals(profiles, ["country", "age_group"], ["profiles"]),
            "user_id",
        )
        .groupBy("country", "age_group", "genre", "device")
        .agg(
            F.sum(col("views") * col("profiles")).alias("watch_count"),
            F.sum(col("minutes") * col("profiles")).alias("watch_time"),
            count("*").alias("viewers"),
        )
    )


def _cube_user_totals(
    totals: DataFrame, dimensions: list[str], measures: list[str]
) -> DataFrame:
    """Sum each user's ``measures`` over every subset of ``dimensions``, within each partition."""
    expanded = totals
    for dimension in dimensions:
        expanded = expanded.withColumn(dimension, explode(array(dimension, lit(None))))
    return expanded.groupBy("user_id", *dimensions).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
