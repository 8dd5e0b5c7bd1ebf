"""Co-viewing analysis: title similarity, transitions, clusters and association rules.

A title is any viewed movie id, whether or not it is in the catalogue. No accounts are filtered
out by activity level.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    count,
    desc,
    explode,
    zeroifnull,
)

from playtally.operators.frames import union_all
from playtally.operators.frequent import find_hot_keys
from playtally.operators.graphs import connected_components, pagerank
from playtally.operators.overlaps import find_frequent_triples, compute_item_overlaps
from playtally.operators.ranking import share, top_per_group
from playtally.operators.timeline import Timeline
from playtally.operators.voting import recommend_top_n
from playtally.plans.cleaning import drop_null_timestamps
from playtally.sources.workspace import materialize

MIN_SHARED_VIEWERS = 3


def get_user_item_pairs(viewings: DataFrame) -> DataFrame:
    """Select user and movie ids as the ``member`` and ``item`` the overlap operators expect."""
    return viewings.select(
        col("user_id").alias("member"), col("movie_id").alias("item")
    )


def _audience_union_size() -> Column:
    return col("item_size") + col("partner_size") - col("shared")


def find_similar_titles(
    viewings: DataFrame, n: int = 10, min_shared: int = MIN_SHARED_VIEWERS
) -> DataFrame:
    """Return each title's ``n`` nearest neighbours by Jaccard similarity of their viewer sets."""
    pairs = compute_item_overlaps(get_user_item_pairs(viewings), min_shared).select(
        col("item").alias("movie_id"),
        col("partner").alias("similar_id"),
        col("shared").alias("shared_viewers"),
        (col("shared") / _audience_union_size()).alias("similarity"),
    )
    top = top_per_group(pairs, ["movie_id"], [desc("similarity"), "similar_id"], n)
    return top.select("movie_id", "rank", "similar_id", "shared_viewers", "similarity")


def build_cowatch_recommendations(
    viewings: DataFrame, n: int = 10, num_neighbours: int = 10
) -> DataFrame:
    """Recommend the top ``n`` unwatched titles per user with item-based collaborative filtering.

    Each watched title adds ``num_neighbours + 1 - rank`` to the score of each of its
    ``num_neighbours`` nearest neighbours.
    """
    neighbour_scores = find_similar_titles(viewings, num_neighbours).select(
        col("movie_id").alias("item"),
        col("similar_id").alias("candidate"),
        (num_neighbours + 1 - col("rank")).alias("points"),
    )
    top = recommend_top_n(get_user_item_pairs(viewings), neighbour_scores, n)
    return top.drop("held").toDF("user_id", "rank", "movie_id", "score")


def title_transitions(viewings: DataFrame) -> DataFrame:
    """Count how often users watched a different title, ``next_id``, directly after ``movie_id``."""
    events = drop_null_timestamps(viewings).select(
        "user_id", "timestamp", col("movie_id").alias("next_id")
    )
    timeline = Timeline(
        "user_id", "timestamp", ties=["next_id"], hot=find_hot_keys(events, "user_id")
    )
    events = timeline.fold_copies(events, "copies").drop("copies")
    return (
        timeline.with_previous(events, "movie_id", col("next_id"))
        .filter(col("movie_id") != col("next_id"))
        .groupBy("movie_id", "next_id")
        .agg(count("*").alias("transitions"))
    )


def get_top_next_titles(viewings: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` next titles per title, with their share of its outgoing transitions."""
    shares = title_transitions(viewings).withColumn(
        "share", share("transitions", ["movie_id"])
    )
    top = top_per_group(shares, ["movie_id"], [desc("transitions"), "next_id"], n)
    return top.select("movie_id", "rank", "next_id", "transitions", "share")


def compute_title_pagerank(viewings: DataFrame) -> DataFrame:
    """Compute each title's PageRank in the transition graph, to within 0.1%."""
    edges = title_transitions(viewings).toDF("source", "target", "weight")
    nodes = drop_null_timestamps(viewings).select(col("movie_id").alias("node"))
    return pagerank(edges, nodes).toDF(
        "movie_id", "transitions_in", "transitions_out", "score"
    )


def cluster_titles(
    viewings: DataFrame,
    min_similarity: Fraction = Fraction(1, 5),
    min_shared: int = MIN_SHARED_VIEWERS,
) -> DataFrame:
    """Cluster titles into connected components of the audience similarity graph.

    Each cluster is identified by its smallest movie id.
    """
    is_similar = (
        col("shared") * min_similarity.denominator
        >= _audience_union_size() * min_similarity.numerator
    )
    edges = materialize(
        compute_item_overlaps(get_user_item_pairs(viewings), min_shared).filter(
            is_similar
        )
    )
    components = connected_components(edges, "item", "partner").toDF(
        "movie_id", "cluster_id"
    )
    non_root_counts = components.groupBy("cluster_id").agg(
        count("*").alias("followers")
    )
    degrees = edges.groupBy(col("item").alias("movie_id")).agg(
        count("*").alias("links")
    )
    return (
        viewings.select("movie_id")
        .distinct()
        .join(degrees, "movie_id", "left")
        .join(components, "movie_id", "left")
        .withColumn("cluster_id", coalesce("cluster_id", "movie_id"))
        .join(non_root_counts, "cluster_id", "left")
        .select(
            "movie_id",
            "cluster_id",
            (zeroifnull("followers") + 1).alias("cluster_size"),
            zeroifnull("links").alias("links"),
        )
    )


def mine_association_rules(
    viewings: DataFrame,
    min_support: Fraction = Fraction(1, 100),
    min_viewers: int = 5,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Mine association rules with one or two antecedent titles, reporting confidence and lift."""
    num_users = viewings.select("user_id").distinct().count()
    min_support_count = max(min_viewers, ceil(num_users * min_support))
    pairs = materialize(
        compute_item_overlaps(get_user_item_pairs(viewings), min_support_count)
    )
    triples = find_frequent_triples(
        get_user_item_pairs(viewings), pairs, min_support_count
    )

    pair_rules = pairs.toDF("antecedent_1", "consequent", "shared", "given", "expected")
    pair_counts = pairs.select("item", "partner", "shared")
    item_counts = pairs.select("item", "item_size").distinct()
    antecedents = array_remove("items", col("consequent"))
    triple_rules = (
        triples.withColumn("consequent", explode("items"))
        .withColumns({"antecedent_1": antecedents[0], "antecedent_2": antecedents[1]})
        .join(
            pair_counts.toDF("antecedent_1", "antecedent_2", "given"),
            ["antecedent_1", "antecedent_2"],
        )
        .join(item_counts.toDF("consequent", "expected"), "consequent")
    )

    confidence = col("shared") / col("given")
    return (
        union_all([pair_rules, triple_rules])
        .filter(confidence >= min_confidence)
        .select(
            "antecedent_1",
            "antecedent_2",
            "consequent",
            col("shared").alias("viewers"),
            (col("shared") / num_users).alias("support"),
            confidence.alias("confidence"),
            (confidence / (col("expected") / num_users)).alias("lift"),
        )
    )
