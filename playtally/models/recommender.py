"""Title recommendations using item-based collaborative filtering."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    lit,
    size,
    sqrt,
    try_divide,
)

from playtally.functions.times import timestamp_ntz_lit
from playtally.operators.joins import weighed_lookup
from playtally.operators.overlaps import compute_item_overlaps
from playtally.operators.voting import recommend_top_n
from playtally.plans.dimensions import count_listings
from playtally.plans.discovery import MIN_SHARED_VIEWERS, get_user_item_pairs
from playtally.sources.workspace import materialize

# Shared viewers count only beyond this many standard deviations above the expected overlap.
SIGNIFICANCE = 4.0
# Weight of the viewer's own history relative to a title's popularity.
AFFINITY_WEIGHT = 0.3
# Fixed-point precision: scores are summed as integer multiples of this value.
SCORE_UNIT = 1e-12


def recommend(
    viewings: DataFrame, movies: DataFrame, cutoff: datetime, n: int = 10
) -> DataFrame:
    """Return the top ``n`` unseen catalogue titles for each user who watched one before ``cutoff``.

    A title's score is its audience share plus its scaled mean affinity to the user's watched
    titles. ``watched_later`` is true if the user watched it at or after the cutoff.
    """
    catalogue_viewings = viewings.join(
        weighed_lookup(count_listings(movies)), "movie_id", "semi"
    )
    before_cutoff = col("timestamp") < timestamp_ntz_lit(cutoff)
    history = materialize(
        get_user_item_pairs(catalogue_viewings.filter(before_cutoff)).distinct()
    )

    title_stats = weighed_lookup(_compute_title_statistics(history))
    priors = title_stats.select(
        col("item").alias("candidate"),
        ceil(col("popularity") / SCORE_UNIT).alias("prior"),
    )
    affinities = _compute_item_affinities(history, title_stats).withColumn(
        "points", ceil(AFFINITY_WEIGHT * col("pull") / SCORE_UNIT)
    )
    recommendations = recommend_top_n(history, affinities, n, priors).select(
        col("member").alias("user_id"),
        "rank",
        col("candidate").alias("movie_id"),
        (col("score") * SCORE_UNIT / col("held")).alias("score"),
    )

    holdout = catalogue_viewings.filter(~before_cutoff).select(
        "user_id", "movie_id", lit(True).alias("hit")
    )
    return recommendations.join(
        holdout.distinct(), ["user_id", "movie_id"], "left"
    ).select(*recommendations.columns, isnotnull("hit").alias("watched_later"))


def _compute_title_statistics(history: DataFrame) -> DataFrame:
    """Compute each title's ``popularity`` and ``company`` (total co-occurrences with other titles).

    Only catalogue titles are included, so the catalogue size bounds each user's set and the result.
    """
    title_stats = materialize(
        history.groupBy("member")
        .agg(collect_set("item").alias("seen"))
        .select(explode("seen").alias("item"), (size("seen") - 1).alias("others"))
        .groupBy("item")
        .agg(count("*").alias("viewers"), F.sum("others").alias("company"))
    )

    def normalize(column: str) -> Column:
        return try_divide(column, title_stats.agg(F.sum(column)).scalar())

    return title_stats.withColumns(
        {"popularity": normalize("viewers"), "company_share": normalize("company")}
    )


def _compute_item_affinities(history: DataFrame, title_stats: DataFrame) -> DataFrame:
    """Compute the affinity (``pull``) of an ``item`` to a ``candidate`` from excess viewer overlap.

    The expected overlap accounts for both titles' popularity and their viewers' overall activity.
    """
    expected = col("company") * col("company_share")
    excess = col("shared") - expected - SIGNIFICANCE * sqrt(expected + 0.25)
    return (
        compute_item_overlaps(history, MIN_SHARED_VIEWERS)
        .join(title_stats.select("item", "company"), "item")
        .join(
            title_stats.select(col("item").alias("partner"), "company_share"), "partner"
        )
        .filter(excess > 0)
        .select(
            "item",
            col("partner").alias("candidate"),
            (excess / col("item_size")).alias("pull"),
        )
    )
