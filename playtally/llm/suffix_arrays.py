"""Split texts into anchored segments and find the maximal repeats among them.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is its fixed-width
substring with the lowest hash, so equal windows have equal anchors at equal offsets. A segment is
a run of consecutive windows that share one anchor. All occurrences of a window are therefore in
the segments of one anchor, and each anchor's suffix array partition can be built independently.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# An odd multiplier with well-mixed bits: 2 ** 64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
POSITION_MASK = np.uint64(2**32 - 1)


class Segmentation(NamedTuple):
    """The segments of one text: anchor hashes, anchor positions, and start and end offsets."""

    anchors: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Segment(NamedTuple):
    """A segment's bytes and the offset of its anchor within them."""

    content: bytes
    pivot: int


class Interval(NamedTuple):
    """A range ``[first, end)`` of sorted strings and their longest common prefix (LCP) length."""

    length: int
    first: int
    end: int


def segment_text(text: bytes, window: int, anchor_bytes: int) -> Segmentation:
    """Split a text into anchored segments. The text must be at least one window long."""
    symbols = np.frombuffer(text, np.uint8) * HASH_MULTIPLIER
    hashes = _rolling_reduce(
        symbols,
        anchor_bytes,
        lambda left, right: (left ^ left >> 29) * HASH_MULTIPLIER + right,
    )
    # Store the position in the low bits so hash ties resolve to the leftmost position.
    sort_keys = hashes & ~POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _rolling_reduce(sort_keys, window - anchor_bytes + 1, np.minimum)
    boundaries = np.concatenate(
        [[0], np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1, [len(minimizers)]]
    )
    positions = (minimizers[boundaries[:-1]] & POSITION_MASK).astype(np.int64)
    return Segmentation(
        hashes[positions].view(np.int64),
        positions,
        boundaries[:-1],
        boundaries[1:] + window - 1,
    )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        values = combine(values[:-step], values[step:])
        covered_width += step
    return values


def find_maximal_repeats(
    segments: Sequence[Segment], window: int
) -> Iterator[tuple[list[tuple[int, int]], list[Interval]]]:
    """Yield partial suffix arrays of (segment index, start), each with its maximal repeats.

    A repeat is an LCP interval of the partial array and lists all its occurrences. It is
    right-maximal by construction, and is reported only if the preceding bytes differ (left-maximal).
    Suffixes are sorted only where that is possible: at the distances before the anchor where the
    reversed left contexts diverge. The start of a segment acts as a unique sentinel.
    """
    left_contexts = sorted(
        (content[:pivot][::-1], segment_idx)
        for segment_idx, (content, pivot) in enumerate(segments)
    )
    for distance, first, end in find_lcp_intervals(
        [context for context, _ in left_contexts], 0
    ):
        suffixes = []
        for _, segment_idx in left_contexts[first:end]:
            content, pivot = segments[segment_idx]
            start = pivot - distance
            if len(content) - start >= window:
                prev_byte = content[start - 1] if start else -1 - segment_idx
                suffixes.append((content[start:], segment_idx, start, prev_byte))
        if len(suffixes) < 2:
            continue
        strings, segment_indices, starts, prev_bytes = zip(*sorted(suffixes))
        change_counts = [
            0,
            *accumulate(left != right for left, right in pairwise(prev_bytes)),
        ]
        repeats = [
            interval
            for interval in find_lcp_intervals(strings, window)
            if change_counts[interval.end - 1] > change_counts[interval.first]
        ]
        if repeats:
            yield list(zip(segment_indices, starts)), repeats


def find_lcp_intervals(
    sorted_strings: Sequence[bytes], min_length: int
) -> Iterator[Interval]:
    """Yield LCP intervals whose prefix has at least ``min_length`` bytes, innermost first.

    Makes one pass over the LCP lengths of adjacent strings, using a stack of open intervals
    (Abouelhoda, Kurtz and Ohlebusch, 2004).
    """
    stack = [(-1, 0)]
    for end, lcp in enumerate(
        [*map(_common_prefix_length, sorted_strings, sorted_strings[1:]), -1], start=1
    ):
        first = end - 1
        while lcp < stack[-1][0]:
            length, first = stack.pop()
            yield Interval(length, first, end)
        if lcp > stack[-1][0] and lcp >= min_length:
            stack.append((lcp, first))


def _common_prefix_length(one: bytes, other: bytes) -> int:
    if other.startswith(one):
        return len(one)
    size = min(len(one), len(other))
    difference = int.from_bytes(one[:size]) ^ int.from_bytes(other[:size])
    return size - (difference.bit_length() + 7) // 8
