"""Item-based top-N recommendations, scored by weighted votes from each member's existing items."""

from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally import settings
from playtally.functions.numbers import sum_or_zero
from playtally.operators.frames import union_all
from playtally.operators.joins import estimate_size_bytes, weighed_lookup
from playtally.operators.kernels import rank_unseen
from playtally.operators.ranking import top_per_group
from playtally.sources.workspace import materialize

RANKED_SCHEMA = "member string, rank int, candidate string, score long, held long"
SMALLEST_BLOCK_BYTES = 256 * 1024
MEMBER_BLOCK_BYTES = 256 * 1024**2


def recommend_top_n(
    memberships: DataFrame, votes: DataFrame, n: int, priors: DataFrame | None = None
) -> DataFrame:
    """Return each member's top ``n`` unseen candidates by ``score``, breaking ties by name.

    Args:
        memberships: ``member`` and ``item`` string columns. Duplicate rows count once.
        votes: The ``points`` that a member's ``item`` contributes to a ``candidate``.
        priors: The ``prior`` points that each of a member's items contributes to a ``candidate``.

    Points are positive integers, so scores do not depend on summation order.
    ``held`` counts the member's items that appear in the votes or priors.

    The model grows with the number of items, not members. If it is small enough to broadcast, each
    task scores its members locally. Otherwise, candidates are split into broadcast-sized blocks
    that are scored the same way. Neither path shuffles per-member votes.
    """
    spark = memberships.sparkSession
    model = materialize(_aggregate_votes_by_item(votes, priors))
    members = (
        memberships.join(weighed_lookup(model.select("item")), "item", "semi")
        .groupBy("member")
        .agg(collect_set("item").alias("items"))
    )
    model_bytes = estimate_size_bytes(model)
    limit = settings.broadcast_bytes(spark)
    if model_bytes > limit:
        num_blocks = ceil(model_bytes / max(limit, SMALLEST_BLOCK_BYTES))
        return _rank_by_blocks(materialize(members), model, num_blocks, n)
    model_bc = spark.sparkContext.broadcast(model.toArrow())
    return members.mapInArrow(
        lambda batches: rank_unseen(batches, model_bc.value, n), RANKED_SCHEMA
    )


def _aggregate_votes_by_item(votes: DataFrame, priors: DataFrame | None) -> DataFrame:
    vote = struct("candidate", col("points").cast("long").alias("points"))
    parts = [
        votes.select("item", vote.alias("vote")),
        votes.select(col("candidate").alias("item"), lit(0).alias("prior")).distinct(),
    ]
    if priors is not None:
        parts.append(priors.select(col("candidate").alias("item"), "prior"))
    return (
        union_all(parts)
        .groupBy("item")
        .agg(sum_or_zero("prior").alias("prior"), collect_list("vote").alias("votes"))
    )


def _rank_by_blocks(
    members: DataFrame, model: DataFrame, num_blocks: int, n: int
) -> DataFrame:
    """Score each member group against each candidate block and merge the per-block top ``n``."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_groups = max(
        ceil(estimate_size_bytes(members) / MEMBER_BLOCK_BYTES),
        ceil(num_partitions / num_blocks),
    )

    def hash_bucket(name: str, num_buckets: int) -> Column:
        return pmod(xxhash64(name), lit(num_buckets)).cast("int")

    def explode_buckets(num_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(num_buckets - 1)))

    exploded_votes = model.select("item", explode("votes").alias("vote"))
    entries = [
        exploded_votes.withColumn("block", hash_bucket("vote.candidate", num_blocks)),
        model.select("item", "prior", hash_bucket("item", num_blocks).alias("block")),
    ]
    model_blocks = (
        union_all(entries)
        .groupBy("block", "item")
        .agg(sum_or_zero("prior").alias("prior"), collect_list("vote").alias("votes"))
        .withColumn("group", explode_buckets(num_groups))
    )
    grouped = members.withColumns(
        {
            "group": hash_bucket("member", num_groups),
            "block": explode_buckets(num_blocks),
        }
    )
    schema = to_arrow_schema(StructType.fromDDL(RANKED_SCHEMA))

    def rank_block(group: pa.Table, block: pa.Table) -> pa.Table:
        ranked = (
            rank_unseen(group.to_batches(), block, n)
            if len(group) and len(block)
            else []
        )
        return pa.Table.from_batches(ranked, schema)

    cogrouped = grouped.groupBy("group", "block").cogroup(
        model_blocks.groupBy("group", "block")
    )
    top_per_block = cogrouped.applyInArrow(rank_block, RANKED_SCHEMA)
    return top_per_group(top_per_block, ["member"], [desc("score"), "candidate"], n)
