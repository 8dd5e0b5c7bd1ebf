"""Approximate metrics from mergeable sketches, avoiding a costly shuffle of all distinct users."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    map_from_arrays,
    percentile_approx,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    xxhash64,
)

from playtally.functions.times import month_start, week_start
from playtally.functions.viewing import fill_unknown
from playtally.operators.frames import expand_along_axis
from playtally.operators.frequent import estimate_frequent_values
from playtally.operators.joins import salted_join, weighed_lookup
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.dimensions import get_title_genres, get_user_countries
from playtally.sources.workspace import materialize

# Log2 of the sketch sizes. The standard errors are about 0.8%, 1.2% and 0.8%, respectively.
DAILY_SKETCH_BITS = 14
REACH_SKETCH_BITS = 13
AUDIENCE_SKETCH_BITS = 14

PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of an approximate percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 1000


def _hash_user_id() -> Column:
    """Hash ``user_id``, because sketches ignore empty strings, which are valid ids here."""
    return xxhash64("user_id")


def build_daily_user_sketches(viewings: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of viewers per date, at most 17 KB each."""
    return (
        drop_null_timestamps(viewings)
        .groupBy(col("timestamp").cast("date").alias("date"))
        .agg(hll_sketch_agg(_hash_user_id(), DAILY_SKETCH_BITS).alias("sketch"))
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users from :func:`build_daily_user_sketches`."""
    date = col("date")
    periods = {"day": date, "week": week_start(date), "month": month_start(date)}
    return (
        sketches.withColumns(periods)
        .unpivot("sketch", list(periods), "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("active_users"))
    )


def estimate_title_reach(viewings: DataFrame, users: DataFrame) -> DataFrame:
    """Estimate distinct viewers per title and country. A null country marks the title's total."""
    plays = viewings.select("user_id", "movie_id")
    sketches = (
        salted_join(plays, get_user_countries(users), ["user_id"], "left")
        .groupBy("movie_id", "country")
        .agg(hll_sketch_agg(_hash_user_id(), REACH_SKETCH_BITS).alias("sketch"))
    )
    # Viewers without a profile have a null country, so they count only toward the total row.
    rollup_keys = array_distinct(array("country", lit(None)))
    return (
        sketches.withColumn("country", explode(rollup_keys))
        .groupBy("movie_id", "country")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("viewers"))
    )


def estimate_watch_time_quantiles(
    viewings: DataFrame, movies: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of minutes per viewing for each genre and device."""
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        viewings.join(weighed_lookup(movies.select("movie_id", "genre")), "movie_id")
        .groupBy("genre", fill_unknown("device").alias("device"))
        .agg(
            count("*").alias("watch_count"),
            percentile_approx("watch_time", probabilities, RANK_ACCURACY).alias(
                "values"
            ),
        )
        .select(
            "*",
            explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
                "percentile", "minutes"
            ),
        )
        .select("genre", "device", "percentile", "watch_count", "minutes")
    )


def find_heavy_hitters(viewings: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find users and titles that account for more than ``min_share`` of all viewings.

    The threshold is lowered by 10% to allow for the sketch's error of 0.03% of all viewings.
    """
    threshold = 0.9 * min_share
    dimensions = ["user_id", "movie_id"]
    return (
        estimate_frequent_values(viewings, dimensions, k=int(2 / threshold))
        .unpivot("total", dimensions, "dimension", "frequent")
        .select("dimension", inline("frequent"), "total")
        .toDF("dimension", "id", "views", "total_views")
        .filter(col("views") >= threshold * col("total_views"))
    )


def estimate_genre_audience_overlap(
    viewings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Estimate audience union and intersection sizes per genre pair using theta sketches."""
    genre_sketches = materialize(
        viewings.join(weighed_lookup(get_title_genres(movies)), "movie_id")
        .groupBy("genre")
        .agg(theta_sketch_agg(_hash_user_id(), AUDIENCE_SKETCH_BITS))
    )
    left = genre_sketches.toDF("genre_a", "a")
    right = genre_sketches.toDF("genre_b", "b")
    union_size = theta_sketch_estimate(theta_union("a", "b", AUDIENCE_SKETCH_BITS))
    intersection_size = theta_sketch_estimate(theta_intersection("a", "b"))
    return (
        expand_along_axis(left, right, "genre_b")
        .filter(col("genre_a") < col("genre_b"))
        .join(right, "genre_b")
        .withColumn("either_viewers", union_size)
        .withColumn("both_viewers", least(intersection_size, "either_viewers"))
        .withColumn("overlap", col("both_viewers") / col("either_viewers"))
        .select("genre_a", "genre_b", "either_viewers", "both_viewers", "overlap")
    )
