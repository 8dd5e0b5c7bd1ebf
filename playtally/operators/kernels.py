"""Executor-side kernels for two sparse matrix products over Arrow batches grouped by Spark."""

import sys
from collections.abc import Iterator
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle these functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

# Process about this many cells per chunk to bound memory use and improve cache locality.
CELLS_PER_STEP = 100_000


def multiply_tiles(batches: Batches, width: int) -> Batches:
    """Count co-occurrences per tile and yield the nonzero cells of each row as lists.

    Batches must be sorted by tile (``row_block``, ``column_block``) and hold each member's sorted
    ``row_slots`` and ``column_slots``. One ``width`` by ``width`` tile is in memory at a time.
    """
    for (row_block, column_block), parts in _iter_groups(
        batches, "row_block", "column_block"
    ):
        tile = np.zeros(width * width, np.int32)
        for part in parts:
            _accumulate(tile, width, part, on_diagonal=row_block == column_block)
        nonzero = np.flatnonzero(tile > 0)
        offsets = np.searchsorted(nonzero, np.arange(width + 1) * width)
        rows = {
            "first": np.arange(width) + row_block * width,
            "column_block": np.full(width, column_block),
            "slots": pa.ListArray.from_arrays(
                offsets, (nonzero % width).astype(np.int32)
            ),
            "counts": pa.ListArray.from_arrays(offsets, tile[nonzero]),
        }
        nonempty_rows = pa.table(rows).filter(np.diff(offsets) > 0)
        yield from nonempty_rows.to_batches(CELLS_PER_STEP // width + 1)


def sum_tile_rows(batches: Batches, width: int, least: int) -> Batches:
    """Sum partial counts per tile row and yield (first, second, shared) where ``shared >= least``.

    Expects the output of :func:`multiply_tiles`, sorted by ``first`` and ``column_block``.
    """

    def iter_filtered_rows() -> Iterator[tuple]:
        for (first, column_block), parts in _iter_groups(
            batches, "first", "column_block"
        ):
            row = np.zeros(width, np.int64)
            for part in parts:
                counts = part["counts"].flatten().to_numpy().astype(np.int64)
                np.add.at(row, part["slots"].flatten().to_numpy(), counts)
            slots = np.flatnonzero(row >= least)
            yield np.full(len(slots), first), slots + column_block * width, row[slots]

    rows = iter_filtered_rows()
    while chunk := list(islice(rows, CELLS_PER_STEP // (width + 1) + 1)):
        cells = [np.concatenate(column) for column in zip(*chunk)]
        yield pa.record_batch(cells, names=["first", "second", "shared"])


def _iter_groups(
    batches: Batches, one: str, other: str
) -> Iterator[tuple[tuple[int, int], Batches]]:
    """Group batch slices by two integer columns. The batches must be sorted by those columns."""

    def iter_parts() -> Batches:
        for batch in batches:
            key_changes = np.diff(batch[one]) | np.diff(batch[other])
            for start, stop in pairwise(
                [0, *(np.flatnonzero(key_changes) + 1), len(batch)]
            ):
                yield batch[start:stop]

    return groupby(
        iter_parts(), lambda part: (part[one][0].as_py(), part[other][0].as_py())
    )


def _accumulate(
    tile: np.ndarray, width: int, part: pa.RecordBatch, on_diagonal: bool
) -> None:
    """Add each member's slot pairs to ``tile``. Diagonal tiles fill only the upper triangle."""
    row_lists = part["row_slots"]
    column_lists = part["column_slots"]
    rows = row_lists.flatten().to_numpy()
    columns = column_lists.flatten().to_numpy()
    member_idx = np.repeat(np.arange(len(part)), row_lists.value_lengths())
    sizes = column_lists.value_lengths().to_numpy()

    stops = np.cumsum(sizes)[member_idx]
    lengths = stops - np.arange(len(rows)) if on_diagonal else sizes[member_idx]
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // CELLS_PER_STEP)) + 1
    for chunk in map(slice, [0, *boundaries], [*boundaries, None]):
        column_idx = columns[_concat_ranges(stops[chunk], lengths[chunk])]
        np.add.at(
            tile,
            np.repeat(rows[chunk] * width, lengths[chunk]) + column_idx,
            np.int32(1),
        )


def rank_unseen(batches: Batches, model: pa.Table, n: int) -> Batches:
    """Yield (member, rank, candidate, score, held) for each member's top ``n`` unseen items.

    The batches hold each ``member`` with their ``items``. The model has one row per ``item``, with
    its ``prior`` and ``votes`` of (candidate, points). Unknown items only count toward ``held``.
    """
    model = model.sort_by("item")
    names = model["item"].combine_chunks()
    votes = model["votes"].combine_chunks()
    # Append a sentinel entry with no prior or votes for items missing from the model.
    priors = np.append(model["prior"], 0)
    vote_counts = np.append(votes.value_lengths(), 0)
    candidates = pc.index_in(votes.flatten().field("candidate"), names).to_numpy()
    points = votes.flatten().field("points").to_numpy()
    stops = np.cumsum(vote_counts)
    members_per_chunk = CELLS_PER_STEP // (len(names) + 1) + 1

    def score(items: np.ndarray, item_counts: np.ndarray) -> np.ndarray:
        scores = np.outer(item_counts, priors)
        member_idx = np.repeat(np.arange(len(item_counts)), item_counts)
        vote_idx = _concat_ranges(stops[items], vote_counts[items])
        cell_idx = (
            np.repeat(member_idx * len(priors), vote_counts[items])
            + candidates[vote_idx]
        )
        np.add.at(scores.ravel(), cell_idx, points[vote_idx])
        scores[member_idx, items] = 0
        return scores

    for batch in batches:
        item_counts = batch["items"].value_lengths().to_numpy().astype(np.int64)
        items = (
            pc.index_in(batch["items"].flatten(), names)
            .fill_null(len(names))
            .to_numpy()
        )
        splits = np.arange(members_per_chunk, len(batch), members_per_chunk)
        chunks = zip(
            np.split(items, np.cumsum(item_counts)[splits - 1]),
            np.split(item_counts, splits),
        )
        top_idx, scores = np.concatenate(
            [_take_top_n(score(*chunk), n) for chunk in chunks], axis=1
        )
        member_idx, rank_idx = np.nonzero(scores)
        ranked = {
            "member": batch["member"].take(member_idx),
            "rank": rank_idx.astype(np.int32) + 1,
            "candidate": names.take(top_idx[member_idx, rank_idx]),
            "score": scores[member_idx, rank_idx],
            "held": item_counts[member_idx],
        }
        yield pa.record_batch(ranked)


def _take_top_n(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the column indices and values of each row's top ``n`` scores, lowest index on ties."""
    rows = np.arange(len(scores))
    top_n = np.empty((2, len(scores), n), np.int64)
    for rank_idx in range(n):
        columns = scores.argmax(axis=1)
        top_n[:, :, rank_idx] = columns, scores[rows, columns]
        scores[rows, columns] = 0
    return top_n


def _concat_ranges(stops: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[stop - length, stop)`` for each stop and length."""
    return np.arange(lengths.sum()) + np.repeat(stops - np.cumsum(lengths), lengths)
