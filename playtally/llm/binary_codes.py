"""Learned 64-bit vector codes and Hamming radius search of one multi-index hashing table."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

CODE_BITS = 64
SUBSTRING_BITS = 16
TABLES = CODE_BITS // SUBSTRING_BITS
SUBSTRING_MASK = 2**SUBSTRING_BITS - 1
ROTATION_ITERATIONS = 25


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padded to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten()
    )
    return matrix


class Coder(NamedTuple):
    """Encodes a vector's direction as the sign bits of 64 learned projections."""

    centre: np.ndarray
    projection: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray) -> "Coder":
        """Fit the encoder using iterative quantisation (Gong and Lazebnik, 2011).

        The top principal components are rotated to minimise the binary quantisation error.
        """
        unit_vectors = _normalise_vectors(sample)
        centre = unit_vectors.mean(axis=0)
        centred = unit_vectors - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -CODE_BITS:]
        projected = centred @ components
        rotation = _nearest_rotation(
            np.random.default_rng(0).normal(size=(len(components.T), CODE_BITS))
        )
        for _ in range(ROTATION_ITERATIONS):
            rotation = _nearest_rotation(projected.T @ np.sign(projected @ rotation))
        return cls(centre, components @ rotation)

    def codes(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as a signed 64-bit integer."""
        signs = (_normalise_vectors(vectors) - self.centre) @ self.projection > 0
        return np.packbits(signs, axis=1).view("<i8").ravel()


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_rotation(matrix: np.ndarray) -> np.ndarray:
    u, _, vh = np.linalg.svd(matrix, full_matrices=False)
    return u @ vh


def substring_radii(radius: int) -> list[int]:
    """Return the probe radius each table needs to find all codes within ``radius``; -1 skips it.

    A code that exceeds these radii in every substring has a total Hamming distance above ``radius``.
    """
    return [(radius - table) // TABLES for table in range(TABLES)]


class Block(NamedTuple):
    """A block of vectors with their ids and binary codes, held in one task's memory."""

    ids: np.ndarray
    codes: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, width: int) -> "Block":
        """Build a block from the ``vec_id``, ``code`` and ``embedding`` columns."""
        ids = batch["vec_id"].to_numpy()
        codes = batch["code"].to_numpy().view("u8")
        return cls(ids, codes, as_matrix(batch["embedding"], width))

    def rerank(
        self, indices: np.ndarray, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` of ``indices`` by inner product with ``query``, and their scores.

        Each row is summed independently, so equal vectors tie exactly. Ties go to the smaller id.
        """
        scores = (self.vectors[indices] * query).sum(axis=1)
        if len(indices) > k:
            is_candidate = ~(scores < np.partition(scores, -k)[-k])
            indices = indices[is_candidate]
            scores = scores[is_candidate]
        top_k = np.lexsort((self.ids[indices], -scores))[:k]
        return indices[top_k], scores[top_k]


class SubstringTable:
    """A hash table partition of codes whose substrings differ only in the low ``bucket_bits``."""

    def __init__(self, codes: np.ndarray, table: int, bucket_bits: int):
        self._table, self._free_bits = table, bucket_bits
        substrings = _extract_substring(codes, table).astype(np.intp)
        self._cell = int(substrings[0]) >> bucket_bits
        buckets = substrings % 2**bucket_bits
        self._rows = np.argsort(buckets, kind="stable")
        self._codes = codes[self._rows]
        self._sizes = np.bincount(buckets, minlength=2**bucket_bits)
        self._ends = np.cumsum(self._sizes)
        popcounts = np.bitwise_count(np.arange(2**bucket_bits))
        self._flips = np.argsort(popcounts, kind="stable")
        self._flips_within = np.cumsum(
            np.bincount(popcounts, minlength=SUBSTRING_BITS + 1)
        )

    def probe(self, code: np.uint64, radius: int) -> np.ndarray:
        """Return row indices within ``radius`` bits of ``code``, excluding earlier tables' hits."""
        radii = substring_radii(radius)
        prefix, bucket = divmod(
            int(_extract_substring(code, self._table)), 2**self._free_bits
        )
        remaining_radius = radii[self._table] - (prefix ^ self._cell).bit_count()
        buckets = (
            bucket
            ^ self._flips[
                : self._flips_within[remaining_radius] if remaining_radius >= 0 else 0
            ]
        )
        sizes = self._sizes[buckets]
        hits = np.repeat(self._ends[buckets] - np.cumsum(sizes), sizes)
        hits += np.arange(len(hits))
        diff_bits = self._codes[hits] ^ code
        is_match = np.bitwise_count(diff_bits) <= radius
        for prev_table in range(self._table):
            is_match &= (
                np.bitwise_count(_extract_substring(diff_bits, prev_table))
                > radii[prev_table]
            )
        return self._rows[hits[is_match]]


def _extract_substring(codes: np.ndarray, table: int) -> np.ndarray:
    return codes >> SUBSTRING_BITS * table & SUBSTRING_MASK
