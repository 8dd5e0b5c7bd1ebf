"""Approximate nearest neighbours by multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Each vector is hashed to a learned 64-bit code and indexed in four tables, one per 16-bit substring.
Spark partitions each table into cells by the substring's leading bits and routes a query only to
the cells within its search radius. In each cell, probing finds every code within a Hamming radius,
and the candidates are reranked using the original vectors.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from playtally.llm.batches import Batches, iter_slices, with_computed_columns
from playtally.llm.binary_codes import (
    CODE_BITS,
    SUBSTRING_BITS,
    TABLES,
    Block,
    Coder,
    SubstringTable,
    as_matrix,
    substring_radii,
)
from playtally.llm.columns import bounded_sample
from playtally.operators.frames import union_all
from playtally.sources.workspace import materialize

logger = logging.getLogger(__name__)

BLOCK_BYTES = 16 * 1024**2
CELL_KEYS = ["table", "cell"]
CANDIDATE_SCHEMA = "query_id long, vec_id long, score double, distance long"
NEIGHBOUR_SCHEMA = "query_id long, rank int, vec_id long, score double"


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    max_training_rows: int = 10_000,
    calibration_queries: int = 200,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` neighbours of each query by inner product.

    Both inputs need ``vec_id`` and ``embedding``. The output has ``query_id``, ``rank``, ``vec_id``
    and ``score``. The rotation is fitted on at most ``max_training_rows`` vectors, but all vectors
    are indexed. The search uses the smallest radius that achieves ``recall`` on a sample of at most
    ``calibration_queries`` queries, measured against brute force over all vectors. Queries with
    fewer than ``k`` results are retried with a larger radius. A task holds about ``block_bytes``
    each of vectors and queries at a time; this setting does not affect the result.

    Self-matches are excluded, and ties are broken by the smaller id. Rows are dropped if the id is
    null or the vector is null, empty, all zeros or has a null or non-finite component. Rows are
    deduplicated by id, keeping the lexicographically greatest vector. Shorter vectors are
    zero-padded. Other columns are ignored.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and recall in (0, 1]")
    index = MultiIndex.build(vectors, max_training_rows, block_bytes)
    if index is None:
        return vectors.sparkSession.createDataFrame([], NEIGHBOUR_SCHEMA)
    pending = index.encode(queries)
    radius = index.radius_for(
        bounded_sample(pending, calibration_queries, "vec_id"), k, recall
    )
    results, radius_step = [], TABLES
    while radius < CODE_BITS:
        neighbours = materialize(index.search(pending, k, radius))
        completed_ids = neighbours.filter(col("rank") == k).select("query_id")
        pending = materialize(
            pending.join(completed_ids.toDF("vec_id"), "vec_id", "left_anti")
        )
        if pending.isEmpty():
            return union_all([*results, neighbours])
        results.append(neighbours.join(completed_ids, "query_id", "left_semi"))
        radius = radius + radius_step
        radius_step = 4 * radius_step
    return union_all([*results, index.search(pending, k, CODE_BITS)])


@dataclass(frozen=True)
class MultiIndex:
    """An index of all valid vectors and their binary codes, materialized to shared storage."""

    coder: Coder
    rows: DataFrame
    block_rows: int
    cell_bits: int

    @classmethod
    def build(
        cls, vectors: DataFrame, max_training_rows: int, block_bytes: int
    ) -> "MultiIndex | None":
        """Fit the coder on a bounded sample and index all vectors; return None if none is valid."""
        valid_vectors = materialize(_clean_vectors(vectors))
        count, width = valid_vectors.agg(F.count("*"), F.max(size("embedding"))).first()
        if not count:
            return None
        sample = (
            bounded_sample(valid_vectors, max_training_rows, "vec_id")
            .toArrow()
            .sort_by("vec_id")
        )
        coder = Coder.fit(as_matrix(sample["embedding"], width))
        block_rows = max(block_bytes // (8 * width), 1)
        cell_bits = min(max(ceil(log2(count / block_rows)), 0), SUBSTRING_BITS)
        return cls(
            coder, _with_binary_codes(valid_vectors, coder), block_rows, cell_bits
        )

    @property
    def width(self) -> int:
        """The length of the longest indexed vector."""
        return len(self.coder.centre)

    def encode(self, queries: DataFrame) -> DataFrame:
        """Truncate the valid queries to the index dimension and add their binary ``code``."""
        truncated = _clean_vectors(queries).withColumn(
            "embedding", F.slice("embedding", 1, self.width)
        )
        return _with_binary_codes(truncated, self.coder)

    def radius_for(self, sample: DataFrame, k: int, recall: float) -> int:
        """Return the smallest radius that achieves ``recall`` on a sample of encoded queries."""
        probes = Block.of(sample.toArrow(), self.width)
        ground_truth = _top_k_per_query(
            self.rows.mapInArrow(partial(_scan, probes, k), CANDIDATE_SCHEMA), k
        )
        distances = ground_truth.select("distance").toArrow()["distance"].to_numpy()
        if not len(distances):
            return CODE_BITS
        radius = int(np.quantile(distances, recall, method="inverted_cdf"))
        logger.info(
            "radius %d has a recall of %.3f", radius, np.mean(distances <= radius)
        )
        return radius

    def search(self, queries: DataFrame, k: int, radius: int) -> DataFrame:
        """Return the top ``k`` vectors within Hamming distance ``radius`` of each encoded query.

        Skewed cells are salted into blocks of vectors and blocks of queries, so many identical
        vectors increase the number of tasks rather than their size.
        """
        entries = self._in_cells(self.rows, [0] * TABLES)
        probes = self._in_cells(queries, substring_radii(radius))
        num_blocks = F.ceil(F.count("*") / self.block_rows)
        # Small enough to broadcast: one row per cell, and at most 4 * 65,536 cells.
        block_counts = broadcast(
            materialize(
                entries.groupBy(CELL_KEYS)
                .agg(num_blocks.alias("entry_blocks"))
                .join(
                    probes.groupBy(CELL_KEYS).agg(num_blocks.alias("probe_blocks")),
                    CELL_KEYS,
                )
            )
        )

        def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
            return df.join(block_counts, CELL_KEYS).select(
                *df.columns,
                lit(side == "probe").alias("is_probe"),
                pmod(xxhash64("vec_id"), col(f"{side}_blocks")).alias(f"{side}_block"),
                explode(_index_sequence(col(f"{other_side}_blocks"))).alias(
                    f"{other_side}_block"
                ),
            )

        width = self.width
        free_bits = SUBSTRING_BITS - self.cell_bits
        candidates = (
            salt_and_replicate(entries, "entry", "probe")
            .unionByName(salt_and_replicate(probes, "probe", "entry"))
            .groupBy(*CELL_KEYS, "entry_block", "probe_block")
            .applyInArrow(
                lambda rows: _search_cell(rows, width, free_bits, radius, k),
                CANDIDATE_SCHEMA,
            )
        )
        return _top_k_per_query(candidates, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _in_cells(self, df: DataFrame, radii: list[int]) -> DataFrame:
        """For each table, replicate each row to every cell within that table's radius of the row.

        The XOR masks that map a cell to its neighbours are broadcast; there is at most one per cell.
        """
        masks = np.arange(2**self.cell_bits)
        table_mask_pairs = [
            (table, int(mask))
            for table, radius in enumerate(radii)
            for mask in masks[np.bitwise_count(masks) <= radius]
        ]
        tables, table_masks = zip(*table_mask_pairs)
        masks_df = df.sparkSession.createDataFrame(
            pa.table({"table": tables, "flip": table_masks})
        )
        substring_ends = range(SUBSTRING_BITS, CODE_BITS + 1, SUBSTRING_BITS)
        base_cells = (
            shiftrightunsigned("code", end - self.cell_bits).bitwiseAND(len(masks) - 1)
            for end in substring_ends
        )
        return (
            df.select("*", posexplode(array(*base_cells)).alias("table", "home"))
            .join(broadcast(masks_df), "table")
            .select(
                *df.columns, "table", col("home").bitwiseXOR(col("flip")).alias("cell")
            )
        )


def _index_sequence(count: Column) -> Column:
    return sequence(lit(0).cast("long"), count - 1)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_nonzero = exists("embedding", lambda x: x != 0)
    return (
        vectors.filter(col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
    )


def _with_binary_codes(df: DataFrame, coder: Coder) -> DataFrame:
    def compute_codes(vectors: pa.Array) -> list[np.ndarray]:
        return [coder.codes(as_matrix(vectors, len(coder.centre)))]

    return materialize(
        with_computed_columns(df, col("embedding"), compute_codes, "code long")
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )


def _scan(probes: Block, k: int, batches: Batches) -> Batches:
    """Yield each probe's top ``k`` matches in each batch slice, using brute-force search."""
    for batch in batches if len(probes.ids) else ():
        for batch_slice in iter_slices(batch):
            entries = Block.of(batch_slice, probes.vectors.shape[1])
            # Take k + 1 because one candidate may be a self-match.
            top_indices = np.argsort(-probes.vectors @ entries.vectors.T, axis=1)[
                :, : k + 1
            ]
            yield from _rank_candidates(probes, entries, top_indices, k).to_batches()


def _search_cell(
    rows: pa.Table, width: int, free_bits: int, radius: int, k: int
) -> pa.Table:
    is_probe = rows["is_probe"].to_numpy()
    probes, entries = (
        Block.of(rows.filter(mask), width) for mask in (is_probe, ~is_probe)
    )
    candidates = []
    if len(entries.ids):
        table = SubstringTable(entries.codes, rows["table"][0].as_py(), free_bits)
        candidates = (table.probe(code, radius) for code in probes.codes)
    return _rank_candidates(probes, entries, candidates, k)


def _rank_candidates(
    probes: Block, entries: Block, candidates: Iterable[np.ndarray], k: int
) -> pa.Table:
    """Return each probe's top ``k`` candidates from ``entries``, excluding self-matches."""
    empty_indices = np.empty(0, np.intp)
    results = [(empty_indices, empty_indices, np.empty(0))]
    for probe_index, candidate_indices in enumerate(candidates):
        non_self_indices = candidate_indices[
            entries.ids[candidate_indices] != probes.ids[probe_index]
        ]
        top_indices, scores = entries.rerank(
            non_self_indices, probes.vectors[probe_index], k
        )
        results.append((np.full(len(top_indices), probe_index), top_indices, scores))
    probe_indices, top_indices, scores = map(np.concatenate, zip(*results))
    distances = np.bitwise_count(
        probes.codes[probe_indices] ^ entries.codes[top_indices]
    ).astype(np.int64)
    columns = probes.ids[probe_indices], entries.ids[top_indices], scores, distances
    return pa.table(columns, names=["query_id", "vec_id", "score", "distance"])
