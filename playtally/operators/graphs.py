"""PageRank and connected components as iterative joins, truncating lineage in shared storage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from playtally.functions.numbers import sum_if
from playtally.operators.frames import union_all
from playtally.operators.joins import fits_broadcast
from playtally.sources.workspace import materialize

ITERATIONS_PER_CHECK = 5
TRANSITIONS_PER_TASK = 100_000


def pagerank(
    edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its ``weight_in``, ``weight_out`` and PageRank ``score``.

    ``edges`` has ``source``, ``target`` and a positive ``weight``, with no self-loops; ``nodes``
    adds isolated nodes. Scores sum to 1, each within the relative ``tolerance`` of its limit.

    Teleportation is routed through a virtual hub node with a null id. Each iteration is then a
    single join and aggregation, with no need to collect the total score of dangling nodes.
    """
    edges = materialize(edges)
    degrees = materialize(_compute_weighted_degrees(edges, nodes))
    num_nodes = degrees.count()
    if num_nodes == 0:
        return degrees.withColumn("score", lit(0.0))
    # Every table joined to the edges has one row per node and is no wider than the degrees table.
    maybe_broadcast = broadcast if fits_broadcast(degrees) else lambda df: df

    edge_transitions = edges.join(
        maybe_broadcast(degrees), col("source") == col("node")
    ).select(
        "source",
        "target",
        (damping * col("weight") / col("weight_out")).alias("chance"),
    )
    # Partition by target so transitions can be aggregated locally.
    num_partitions = (edges.count() + num_nodes) // TRANSITIONS_PER_TASK + 1
    transitions = edge_transitions.unionByName(
        _build_teleport_transitions(degrees, num_nodes, damping)
    ).repartition(num_partitions, "target")
    # A change below this fraction of the minimum score bounds every score's relative error.
    # The factor of 5 accounts for the hub's score and its change between iterations.
    threshold = tolerance * (1 - damping) / num_nodes / 5
    scores = _iterate_until_converged(
        transitions,
        degrees.select("node", lit(1 / num_nodes).alias("score")),
        threshold,
        maybe_broadcast,
    )

    non_hub_total = scores.dropna().agg(F.sum("score")).scalar()
    normalized = scores.select("node", (col("score") / non_hub_total).alias("score"))
    return degrees.join(normalized, "node")


def _compute_weighted_degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    incoming = edges.select(
        col("target").alias("node"), col("weight").alias("weight_in")
    )
    outgoing = edges.select(
        col("source").alias("node"), col("weight").alias("weight_out")
    )
    return (
        union_all([nodes, incoming, outgoing])
        .groupBy("node")
        .agg(
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("weight_in", "weight_out")
            )
        )
    )


def _build_teleport_transitions(
    degrees: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build transitions to and from the hub: ``source``, ``target`` and probability ``chance``.

    Each node also gets a zero-probability self-loop, which makes its previous score available to
    the next iteration.
    """

    def transition(source: Column, target: Column, prob: Column) -> Column:
        return struct(
            source.alias("source"), target.alias("target"), prob.alias("chance")
        )

    node = col("node")
    hub = lit(None).cast(degrees.schema["node"].dataType)
    to_hub_prob = when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    from_hub_prob = lit(damping / num_nodes)
    node_transitions = [
        transition(node, hub, to_hub_prob),
        transition(hub, node, from_hub_prob),
        transition(node, node, lit(0.0)),
    ]
    # A self-loop on the hub prevents scores from oscillating between it and the other nodes.
    hub_self_loop = degrees.sparkSession.range(0, 1, 1, 1).select(
        inline(array(transition(hub, hub, lit(1 - damping))))
    )
    return degrees.select(inline(array(*node_transitions))).unionByName(hub_self_loop)


def _iterate_until_converged(
    transitions: DataFrame,
    scores: DataFrame,
    threshold: float,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run power iteration until no node's score changes by more than ``threshold``."""
    try:
        transitions.persist().count()
        while True:
            for _ in range(ITERATIONS_PER_CHECK):
                scores = _update_scores(transitions, maybe_broadcast(scores))
            scores = materialize(scores)
            if scores.dropna().agg(F.max("change")).first()[0] <= threshold:
                return scores
    finally:
        transitions.unpersist()


def _update_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    source, score = col("source"), col("score")
    new_score = F.sum(score * col("chance"))
    old_score = sum_if(source == col("target"), score)
    return (
        transitions.join(scores, source.eqNullSafe(col("node")))
        .groupBy("target")
        .agg(new_score.alias("score"), F.abs(new_score - old_score).alias("change"))
        .withColumnRenamed("target", "node")
    )


def connected_components(
    links: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    """Label each linked ``node`` with the minimum node of its ``component``, omitting that root.

    Alternates the large-star and small-star operations of Kiveris et al. (2014), so a chain
    converges in a number of iterations logarithmic in its length.
    """
    edges = materialize(
        links.select(
            greatest(source_col, target_col).alias("high"),
            least(source_col, target_col).alias("low"),
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's low endpoint with that node's minimum neighbour, if it is smaller."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    new_low = coalesce("lowest", "low").alias("low")
    return edges.join(min_neighbours, "low", "left").select("high", new_low)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(leaf, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.select("high", explode(array("high", "low")).alias("node"))
        .groupBy("node")
        .agg(
            (bool_or(col("node") == col("high")) & (count("*") > 1)).alias("unsettled")
        )
        .filter("unsettled")
        .isEmpty()
    )
