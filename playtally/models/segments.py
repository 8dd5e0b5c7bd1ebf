"""Viewer segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from playtally.plans.marts import count_user_genre_views
from playtally.sources.workspace import materialize


def compute_genre_shares(viewings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return each viewer's ``watch_count`` and ``mix`` (catalogue genre shares, in name order)."""
    genres = movies.agg(sort_array(collect_set("genre"))).scalar()
    counts = map_from_entries(collect_list(struct("genre", "watch_count")))
    genre_shares = transform(
        "genres", lambda genre: zeroifnull(col("counts")[genre]) / col("watch_count")
    )
    return (
        count_user_genre_views(viewings, movies)
        .groupBy("user_id")
        .agg(counts.alias("counts"), F.sum("watch_count").alias("watch_count"))
        .withColumn("genres", genres)
        .select("user_id", "watch_count", genre_shares.alias("mix"))
    )


def cluster_viewers_by_genre(
    viewings: DataFrame, movies: DataFrame, k: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each viewer a ``segment`` from 0 to ``k`` - 1 using k-means on genre shares."""
    features = materialize(
        compute_genre_shares(viewings, movies).withColumn("mix", array_to_vector("mix"))
    )
    if features.isEmpty():
        return features.select("user_id", "watch_count", lit(0).alias("segment"))
    # The default block solver fails when there are fewer distinct feature vectors than clusters.
    kmeans = KMeans(k=k, seed=seed, solver="row", maxIter=60, tol=3e-3)
    kmeans.setParams(featuresCol="mix", predictionCol="segment")
    return kmeans.fit(features).transform(features).drop("mix")
