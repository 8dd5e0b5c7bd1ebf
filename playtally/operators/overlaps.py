"""Exact item co-occurrence counts, computed as a blocked sparse matrix product.

A self-join of the membership table would produce a row for every item pair of every member.
Instead, items are indexed and split into blocks, each member's items are collected into one list
per block, and each task accumulates its lists into dense tiles. A task emits one list per tile row
regardless of member count, and only cells that meet the minimum support are expanded into rows.

A hot member, such as a shared account with nearly every item, would make the matrix dense. Up to
``min_shared - 1`` members cannot form a frequent pair on their own, so that many hot members are
excluded from the product, tracked in a per-item bitmask, and added back to the nonzero cells.
"""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from playtally.operators.frequent import find_hot_keys
from playtally.operators.joins import weighed_lookup
from playtally.operators.kernels import multiply_tiles, sum_tile_rows
from playtally.operators.ranking import rank_by
from playtally.sources.workspace import materialize

# A tile of this width takes about 64 MB.
BLOCK_ITEMS = 4096
# Each hot member needs one bit of a signed 32-bit mask.
MAX_HOT_MEMBERS = 31
GIANT_ITEMS = 500
ITEMS_PER_SHARE = 16
TILE_ROW_SCHEMA = "first long, column_block long, slots array<int>, counts array<int>"
CELL_SCHEMA = "first long, second long, shared long"


def compute_item_overlaps(
    memberships: DataFrame, min_shared: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Find pairs of distinct items with at least ``min_shared`` common members, in both directions.

    ``memberships`` has ``member`` and ``item``; duplicate rows count once. Returns ``item``,
    ``partner``, ``shared``, and the member counts ``item_size`` and ``partner_size``.
    """
    hot_members = find_hot_keys(memberships, "member")[
        : min(min_shared - 1, MAX_HOT_MEMBERS)
    ]
    bits = (
        when(col("member") == member, 1 << i) for i, member in enumerate(hot_members)
    )
    flagged = memberships.withColumn("giant", coalesce(*bits, lit(0)))
    slots, num_blocks, width = _assign_item_blocks(flagged, min_shared, block_size)
    codes = slots.select(
        (col("block") * width + col("slot")).alias("first"), "item", "giants"
    )

    slot_lists = (
        flagged.filter(col("giant") == 0)
        .join(slots, "item")
        .groupBy("member", "block")
        .agg(sort_array(collect_set("slot")).alias("slots"))
    )
    min_count = max(min_shared - len(hot_members), 1)
    cells = (
        _build_tile_inputs(slot_lists, num_blocks)
        .mapInArrow(partial(multiply_tiles, width=width), TILE_ROW_SCHEMA)
        .repartition("first", "column_block")
        .sortWithinPartitions("first", "column_block")
        .mapInArrow(partial(sum_tile_rows, width=width, least=min_count), CELL_SCHEMA)
    )
    if hot_members:
        cells = _add_hot_member_counts(cells, codes.drop("item"))
    return _decode_cells(materialize(cells.filter(col("shared") >= min_shared)), codes)


def _assign_item_blocks(
    flagged: DataFrame, min_shared: int, block_size: int
) -> tuple[DataFrame, int, int]:
    """Return an item lookup (``block``, ``slot``, ``giants``), the block count and the block width.

    Items with fewer than ``min_shared`` rows cannot be part of a frequent pair and are pruned.
    """
    candidates = materialize(
        flagged.groupBy("item")
        .agg(count_if(col("giant") == 0).alias("rows"), bit_or("giant").alias("giants"))
        .filter(col("rows") + bit_count("giants") >= min_shared)
    )
    num_items = candidates.count()
    num_blocks = max(1, ceil(num_items / block_size))
    blocked = candidates.withColumn("block", pmod(xxhash64("item"), num_blocks))
    width = (
        num_items
        if num_blocks == 1
        else blocked.groupBy("block").count().agg(F.max("count")).first()[0]
    )
    slot = rank_by(desc("rows"), "item", within=["block"]) - 1
    return (
        weighed_lookup(blocked.withColumn("slot", slot).drop("rows")),
        num_blocks,
        width,
    )


def _add_hot_member_counts(cells: DataFrame, masks: DataFrame) -> DataFrame:
    """Add the number of hot members that have both items to each cell's count."""
    hot_count = bit_count(col("of_first").bitwiseAND(col("of_second")))
    return (
        cells.join(masks.toDF("first", "of_first"), "first")
        .join(masks.toDF("second", "of_second"), "second")
        .select("first", "second", (col("shared") + hot_count).alias("shared"))
    )


def _build_tile_inputs(slot_lists: DataFrame, num_blocks: int) -> DataFrame:
    """Pair each member's row and column slots for every upper-triangle tile they contribute to."""
    row_fields = [col("block").alias("row_block"), col("slots").alias("row_slots")]
    column_fields = [
        col("block").alias("column_block"),
        col("slots").alias("column_slots"),
    ]
    if num_blocks == 1:
        return slot_lists.select(*row_fields, *column_fields)
    return (
        slot_lists.select("member", *row_fields)
        .join(slot_lists.select("member", *column_fields), "member")
        .filter(col("row_block") <= col("column_block"))
        .drop("member")
        .hint("rebalance", "row_block", "column_block")
        .sortWithinPartitions("row_block", "column_block")
    )


def _decode_cells(cells: DataFrame, codes: DataFrame) -> DataFrame:
    """Mirror the upper triangle, map codes back to items, and add item sizes from the diagonal."""
    on_diagonal = col("first") == col("second")
    sizes = weighed_lookup(
        cells.filter(on_diagonal).join(codes, "first").select("first", "item", "shared")
    )
    mirrored = struct(col("second").alias("first"), col("first").alias("second"))
    return (
        cells.filter(~on_diagonal)
        .select(inline(array(struct("first", "second"), mirrored)), "shared")
        .join(sizes.toDF("first", "item", "item_size"), "first")
        .join(sizes.toDF("second", "partner", "partner_size"), "second")
        .select("item", "partner", "shared", "item_size", "partner_size")
    )


def find_frequent_triples(
    memberships: DataFrame, pairs: DataFrame, min_shared: int
) -> DataFrame:
    """Find triples with at least ``min_shared`` common members, as sorted ``items`` and ``shared``.

    ``pairs`` is the output of :func:`compute_item_overlaps` at the same threshold. A triple can
    only be frequent if it is a triangle of frequent pairs, so each member's items are traversed
    along those pairs, from less to more frequent items. No other combinations are generated.
    """
    is_rarer = struct("item_size", "item") < struct("partner_size", "partner")
    adjacency = weighed_lookup(
        pairs.groupBy("item").agg(
            collect_list(when(is_rarer, col("partner"))).alias("onward")
        )
    )
    baskets = (
        memberships.join(adjacency, "item", "semi")
        .groupBy("member")
        .agg(sort_array(collect_set("item")).alias("open"))
    )
    # Split large baskets across tasks, each traversing from a chunk of the basket's items.
    is_large = size("open") > GIANT_ITEMS
    chunk_starts = sequence(lit(1), size("open"), lit(ITEMS_PER_SHARE))
    num_partitions = int(
        memberships.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks = (
        baskets.filter(is_large)
        .withColumn("share", explode(chunk_starts))
        .repartition(num_partitions, "member", "share")
        .select("open", F.slice("open", "share", ITEMS_PER_SHARE).alias("next"))
    )
    paths = (
        baskets.filter(~is_large)
        .select("open", col("open").alias("next"))
        .union(chunks)
    )
    prefix_cols: list[str] = []
    for name in ("first", "second"):
        paths = (
            paths.filter(size("open") > 1)
            .withColumn("item", explode("next"))
            .join(adjacency, "item")
            .withColumn("open", array_intersect("open", "onward"))
            .select(
                *prefix_cols, col("item").alias(name), "open", col("open").alias("next")
            )
        )
        prefix_cols.append(name)
    return (
        paths.select(*prefix_cols, explode("open").alias("third"))
        .groupBy(*prefix_cols, "third")
        .agg(count("*").alias("shared"))
        .filter(col("shared") >= min_shared)
        .select(sort_array(array(*prefix_cols, "third")).alias("items"), "shared")
    )
