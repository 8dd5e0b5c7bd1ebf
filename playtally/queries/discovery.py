"""Queries for relationships between titles and the recommendations based on them."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import discovery
from playtally.queries import data


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's ten most similar titles by audience overlap."""
    return discovery.find_similar_titles(data.load_viewings(spark, data_dir))


def watch_next_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five titles most often played next after each title."""
    return discovery.get_top_next_titles(data.load_viewings(spark, data_dir))


def cowatch_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unseen titles per viewer, based on similarity to the titles they watched."""
    return discovery.build_cowatch_recommendations(data.load_viewings(spark, data_dir))


def title_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine co-watch association rules (one or two antecedent titles) with confidence and lift."""
    return discovery.mine_association_rules(data.load_viewings(spark, data_dir))


def title_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score titles by PageRank over viewers' title-to-title transitions."""
    return discovery.compute_title_pagerank(data.load_viewings(spark, data_dir))


def title_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster titles connected by high audience overlap, such as franchises."""
    return discovery.cluster_titles(data.load_viewings(spark, data_dir))
