"""Trie-based self-join of 64-bit fingerprints within a maximum Hamming distance (the budget).

Nodes are traversed in pairs, and a pair is pruned once the Hamming distance between its prefixes
exceeds the budget. Matching fingerprints differ by at most half the budget in at least one of their
halves. The traversal therefore allows only half the budget in the first 32 levels and runs on two
tries: one of the original fingerprints and one with their halves swapped. This keeps the number of
pairs per node roughly linear in the trie depth rather than cubic.

Spark expands the upper levels until every node pair fits in a task; tasks traverse the rest locally.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    least,
    lit,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    when,
)

from playtally.llm.batches import Batches, find_run_starts, rebatch_by_group
from playtally.operators.frames import union_all
from playtally.operators.joins import weighed_lookup
from playtally.sources.workspace import materialize

FINGERPRINT_BITS = 64
HALF_BITS = 32
LEVELS_PER_STEP = 8
PAIRS_PER_STEP = 200_000
# A node pair is keyed by its trie, its depth, the smaller of its two prefixes, and their XOR.
NODE_PAIR_KEYS = ["swapped", "depth", "path", "differing"]


def find_spanning_edges(
    fingerprints_df: DataFrame, budget: int, max_pair_rows: int
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the components of pairs within ``budget`` bits.

    The ``fingerprint`` column must be unique. Each task processes node pairs covering at most
    ``max_pair_rows`` fingerprints and returns a spanning forest instead of all pairs in a cluster.
    """
    original = col("fingerprint")
    rotated = shiftleft(original, HALF_BITS).bitwiseOR(
        shiftrightunsigned(original, HALF_BITS)
    )
    members_df = fingerprints_df.select(
        original, explode(lit([False, True])).alias("swapped")
    ).select(
        "swapped",
        when(col("swapped"), rotated).otherwise(original).alias("code"),
        lit(0).cast("long").alias("differing"),
    )
    bounded_dfs = []
    num_fingerprints = fingerprints_df.count()
    max_pair_rows = max(max_pair_rows, 2)
    for depth in range(LEVELS_PER_STEP, FINGERPRINT_BITS + 1, LEVELS_PER_STEP):
        members_df = _expand_node_pairs(
            members_df, depth, budget // 2 if depth <= HALF_BITS else budget
        )
        if 2 * num_fingerprints >> depth > max_pair_rows:
            # Even an average pair is oversized at this depth, so skip the count and expand them all.
            continue
        sizes_df = members_df.groupBy(NODE_PAIR_KEYS).count()
        oversized_df = weighed_lookup(
            sizes_df.filter(col("count") > max_pair_rows).select(NODE_PAIR_KEYS)
        )
        if oversized_df.isEmpty():
            bounded_dfs.append(members_df)
            break
        bounded_dfs.append(members_df.join(oversized_df, NODE_PAIR_KEYS, "left_anti"))
        members_df = materialize(
            members_df.join(oversized_df, NODE_PAIR_KEYS, "left_semi")
        )
    return (
        union_all(bounded_dfs)
        .repartition(*NODE_PAIR_KEYS)
        .sortWithinPartitions("path", *NODE_PAIR_KEYS, "code")
        .mapInArrow(partial(_link_subtrees, budget), "one long, other long")
    )


def _expand_node_pairs(
    members_df: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Expand each code's node pairs to their descendants at ``depth`` within ``max_distance``."""
    suffix_bits = FINGERPRINT_BITS - depth
    flip_masks = [
        bits for bits in range(2**LEVELS_PER_STEP) if bits.bit_count() <= max_distance
    ]
    diff_bits = col("differing").bitwiseOR(
        shiftleft(col("turn").cast("long"), suffix_bits)
    )
    prefix = shiftleft(shiftright("code", suffix_bits), suffix_bits)
    return (
        members_df.withColumn("turn", explode(lit(flip_masks)))
        .filter(bit_count(diff_bits) <= max_distance)
        .select(
            "swapped",
            lit(depth).alias("depth"),
            least(prefix, prefix.bitwiseXOR(diff_bits)).alias("path"),
            diff_bits.alias("differing"),
            "code",
        )
    )


class Trie(NamedTuple):
    """Path-compressed subtrees over sorted codes, with one array entry per node."""

    row: np.ndarray
    """Index of the first code in the node's subtree, which provides the node's prefix."""
    open_bits: np.ndarray
    """Mask of the low bits not fixed by the prefix; zero for a leaf."""
    child: np.ndarray
    """Index of the 0-bit child. The 1-bit child is at the next index."""


def _link_subtrees(budget: int, batches: Batches) -> Batches:
    for batch in rebatch_by_group(batches, NODE_PAIR_KEYS):
        codes, diff_bits = (
            batch[name].to_numpy().view("u8") for name in ("code", "differing")
        )
        keys = [batch[name] for name in NODE_PAIR_KEYS]
        pair_starts = find_run_starts(*keys)
        subtree_starts = find_run_starts(*keys, pa.array(codes & diff_bits))
        left = np.searchsorted(subtree_starts, pair_starts)
        right = np.append(left[1:], len(subtree_starts)) - 1
        # One of the two nodes in a pair may not exist.
        is_complete = (left != right) | (diff_bits[pair_starts] == 0)

        is_swapped = batch["swapped"].to_numpy(zero_copy_only=False)
        original_codes = np.where(
            is_swapped, codes << HALF_BITS | codes >> HALF_BITS, codes
        ).view("i8")
        fingerprints, vertex_ids = np.unique(original_codes, return_inverse=True)
        parent = np.arange(len(fingerprints))
        trie = _build_trie(codes, subtree_starts)
        for src, dst in _find_leaf_pairs(
            trie, codes, left[is_complete], right[is_complete], budget
        ):
            _union_sets(parent, vertex_ids[src], vertex_ids[dst])
        is_non_root = parent != np.arange(len(parent))
        yield pa.record_batch(
            {
                "one": fingerprints[is_non_root],
                "other": fingerprints[parent[is_non_root]],
            }
        )


def _build_trie(codes: np.ndarray, subtree_starts: np.ndarray) -> Trie:
    """Build one subtree per row offset in ``subtree_starts``, storing the root nodes first."""
    first = subtree_starts
    last = np.append(subtree_starts[1:], len(codes)) - 1
    levels, num_nodes = [], 0
    while len(first):
        suffix_mask = codes[first] ^ codes[last]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        is_internal = suffix_mask != 0
        num_nodes += len(first)
        levels.append(
            (first, suffix_mask, num_nodes + 2 * (np.cumsum(is_internal) - 1))
        )

        first = first[is_internal]
        last = last[is_internal]
        branch_bit = (suffix_mask ^ suffix_mask >> 1)[is_internal]
        low, high = first, last
        while (high - low > 1).any():
            middle = (low + high) // 2
            is_set = codes[middle] & branch_bit != 0
            low = np.where(is_set, low, middle)
            high = np.where(is_set, middle, high)
        first = np.column_stack([first, high]).ravel()
        last = np.column_stack([low, last]).ravel()
    return Trie(*map(np.concatenate, zip(*levels)))


def _find_leaf_pairs(
    trie: Trie, codes: np.ndarray, left: np.ndarray, right: np.ndarray, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of all leaf pairs within ``budget`` bits under the given node pairs."""
    path = codes[trie.row]
    suffix_mask = trie.open_bits
    child = trie.child
    stack = [(left, right)]
    while stack:
        left, right = stack.pop()
        pair_suffix_mask = suffix_mask[left] | suffix_mask[right]
        diff_bits = (path[left] ^ path[right]) & ~pair_suffix_mask
        within_budget = np.bitwise_count(diff_bits) <= budget
        within_budget &= np.bitwise_count(diff_bits >> HALF_BITS) <= budget // 2
        is_leaf_pair, is_self_pair = pair_suffix_mask == 0, left == right
        is_match = within_budget & is_leaf_pair & ~is_self_pair
        yield trie.row[left[is_match]], trie.row[right[is_match]]

        # A self-pair expands to three child pairs. Otherwise, split the node with the shorter prefix.
        self_child = child[left[is_self_pair & ~is_leaf_pair]]
        left, right = (
            side[within_budget & ~is_leaf_pair & ~is_self_pair]
            for side in (left, right)
        )
        split_node = np.where(suffix_mask[left] >= suffix_mask[right], left, right)
        split_child = child[split_node]
        other_node = left + right - split_node
        left = np.concatenate(
            [self_child, self_child, self_child + 1, split_child, split_child + 1]
        )
        right = np.concatenate(
            [self_child, self_child + 1, self_child + 1, other_node, other_node]
        )
        for start in range(0, len(left), PAIRS_PER_STEP):
            chunk = slice(start, start + PAIRS_PER_STEP)
            stack.append((left[chunk], right[chunk]))


def _union_sets(parent: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Run union-find on the edges in place, pointing each vertex at the smallest one in its set."""
    while (is_disjoint := parent[src] != parent[dst]).any():
        src = parent[src[is_disjoint]]
        dst = parent[dst[is_disjoint]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while (parent[parent] != parent).any():
            parent[:] = parent[parent]
