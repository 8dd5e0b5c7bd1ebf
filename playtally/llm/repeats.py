"""Exact substring deduplication using a suffix array that Spark partitions by content.

Only hashes are shuffled until the recurring anchors are known. Their segments are then partitioned
by anchor, sorted and compared byte by byte. Hashes are used for partitioning, never to test
equality. See ``suffix_arrays`` for terminology.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_prepend,
    array_repeat,
    bit_xor,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    reverse,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from playtally.llm.batches import Batches, iter_slices
from playtally.llm.columns import text_or_empty
from playtally.llm.suffix_arrays import (
    Segmentation,
    Segment,
    segment_text,
    find_maximal_repeats,
)
from playtally.operators.joins import salted_join
from playtally.sources.workspace import materialize

Finding = tuple[int, int, int, str | None]
"""A segment index, start and end offsets within that segment, and the repeat's digest, if any."""
RepeatFinder = Callable[[list[Segment], int], Iterator[Finding]]

MAX_SEGMENTS_PER_ANCHOR = 20_000
NUM_HASH_SLOTS = 2**24
ROWS_PER_BATCH = 10_000
ANCHOR_SCHEMA = pa.schema({"anchor": pa.int64(), "segments": pa.int64()})
SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "content": pa.binary(),
        "pivot": pa.int32(),
        "starts": pa.list_(pa.int32()),
    }
)
FINDING_SCHEMA = pa.schema(
    {"start": pa.int32(), "end": pa.int32(), "name": pa.string()}
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes``, ``removed`` repeated spans and ``kept`` bytes.

    A byte of the UTF-8 text is removed if it is part of a substring of ``min_bytes`` that also
    occurs elsewhere, in the same document or another, so all occurrences are removed. Matches never
    cross documents. Spans are maximal, sorted, zero-based and end-exclusive. A span boundary may
    split a character, so ``kept`` is binary. ``anchor_segments`` is an approximate limit on the
    segments a task compares at once and does not affect the result.

    Null text is treated as empty. Every row is a separate document regardless of its id: duplicate
    rows match each other, and null ids pass through. Other columns are ignored.
    """
    texts = _prepare_texts(docs)
    matches = _search_anchors(texts, _find_covered_spans, min_bytes, anchor_segments)
    spans = (
        _merge_overlapping_spans(matches, ["origin"], overlap=0)
        .groupBy("origin")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )
    removed = coalesce("removed", array())
    return texts.join(spans, "origin", "left").select(
        "origin.doc_id",
        F.length("content").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        _remove_spans(col("content"), removed).alias("kept"),
    )


def find_repeat_groups(
    docs: DataFrame,
    min_bytes: int = 400,
    anchor_segments: int = MAX_SEGMENTS_PER_ANCHOR,
) -> DataFrame:
    """Return maximal repeats as ``group_id``, ``length``, ``occurrences``, ``doc_id``, ``start``.

    A group is a substring of at least ``min_bytes`` that cannot be extended in either direction
    without losing an occurrence. It has one row per occurrence. Every repeated substring of
    ``min_bytes`` is contained in a group with exactly its occurrences, so the groups cover what
    ``remove_repeats`` removes. Nulls and duplicates are handled as in ``remove_repeats``, except
    that duplicate rows are listed once.
    """
    texts = _prepare_texts(docs)
    matches = _search_anchors(
        texts, _find_repeat_occurrences, min_bytes, anchor_segments
    )
    fragments = materialize(matches.distinct())
    first_occurrences = fragments.groupBy("name").agg(
        F.min(struct("origin", "start", "end")).alias("first")
    )
    relative_offsets = materialize(
        salted_join(
            fragments, materialize(first_occurrences), ["name"], "inner"
        ).select(
            "name",
            "origin",
            "first",
            (col("start") - col("first.start")).alias("shift"),
        )
    )
    # Fragments of the same repeat occur in the same documents at the same relative offsets.
    layout_hash = struct(
        *(bit_xor(xxhash64(lit(seed), "origin", "shift")) for seed in (1, 2))
    )
    layouts = relative_offsets.groupBy("name", "first.start", "first.end").agg(
        layout_hash.alias("layout"), count("*").alias("occurrences")
    )
    groups = materialize(
        _merge_overlapping_spans(
            layouts, ["layout", "occurrences"], overlap=min_bytes - 1
        )
    )
    start, end = (
        (col(bound) + col("shift")).alias(bound) for bound in ("start", "end")
    )
    merged_matches = salted_join(relative_offsets, groups, ["name"], "inner").select(
        "name",
        "occurrences",
        col("first.origin").alias("home"),
        "shift",
        "origin",
        start,
        end,
    )
    length = (col("end") - col("start")).alias("length")
    group_id_parts = (
        "home.doc_id",
        F.hex("home.checksum"),
        col("start") - col("shift"),
        length,
    )
    group_id = concat_ws("/", *group_id_parts).alias("group_id")
    return (
        _extend_matches(merged_matches, texts, min_bytes)
        .select(group_id, length, "occurrences", "origin", "start")
        .distinct()
        .select("group_id", "length", "occurrences", "origin.doc_id", "start")
    )


def _extend_matches(
    matches: DataFrame, texts: DataFrame, context_bytes: int
) -> DataFrame:
    """Extend ``start`` and ``end`` outwards while all occurrences of each ``name`` still match.

    Fragment merging stops inside a passage that has additional occurrences. This bridges that gap.
    """
    content, start, end = map(col, ("content", "start", "end"))
    left_bytes = least(start, lit(context_bytes))
    contexts = {
        "left": reverse(F.hex(content.substr(start - left_bytes + 1, left_bytes))),
        "right": F.hex(content.substr(end + 1, lit(context_bytes))),
    }

    def count_common_prefix_bytes(context: Column) -> Column:
        lowest, highest = F.min(context), F.max(context)
        digit_matches = zip_with(
            split(lowest, ""), split(highest, ""), lambda a, b: a.eqNullSafe(b)
        )
        prefix_digits = when(
            lowest != highest, array_position(digit_matches, False) - 1
        )
        return (prefix_digits.otherwise(F.length(lowest)) / 2).cast("int")

    extension_cols = (
        count_common_prefix_bytes(context).alias(side)
        for side, context in contexts.items()
    )
    extensions = materialize(
        matches.join(texts, "origin").groupBy("name").agg(*extension_cols)
    )
    new_bounds = {"start": start - col("left"), "end": end + col("right")}
    extended = materialize(
        salted_join(matches, extensions, ["name"], "inner").withColumns(new_bounds)
    )
    may_extend = greatest(*contexts) == context_bytes
    done, pending = (
        extended.where(condition).drop(*contexts)
        for condition in (~may_extend, may_extend)
    )
    return (
        done
        if pending.isEmpty()
        else done.union(_extend_matches(pending, texts, 8 * context_bytes))
    )


def _prepare_texts(docs: DataFrame) -> DataFrame:
    """Return binary ``content`` and an ``origin`` key that distinguishes texts with the same id."""
    content = text_or_empty().cast("binary")
    origin = struct("doc_id", xxhash64(content).alias("checksum"))
    return docs.select(origin.alias("origin"), content.alias("content"))


def _search_anchors(
    texts: DataFrame,
    report: RepeatFinder,
    window: int,
    max_segments: int,
    anchor_bytes: int | None = None,
) -> DataFrame:
    """Run ``report`` on each recurring anchor and return ``origin``, ``start``, ``end``, ``name``."""
    if window < 1:
        raise ValueError("min_bytes must be positive")
    anchor_bytes = anchor_bytes or (window + 3) // 4
    anchors = materialize(
        _map_tuples(texts, partial(_count_anchors, window, anchor_bytes), ANCHOR_SCHEMA)
    )
    segment_counts = anchors.groupBy("anchor").agg(F.sum("segments").alias("load"))
    recurring = materialize(segment_counts.where(col("load") > 1))
    hot_slots = _collect_anchor_slots(
        recurring.where((col("load") > max_segments) & lit(anchor_bytes < window))
    )

    anchors_by_text = (
        salted_join(
            anchors.drop("segments"), recurring.drop("load"), ["anchor"], "inner"
        )
        .groupBy("origin")
        .agg(collect_set("anchor").alias("wanted"))
    )
    emit_segments = partial(_emit_regular_segments, window, anchor_bytes, hot_slots)
    segments = _map_tuples(
        texts.join(anchors_by_text, "origin"), emit_segments, SEGMENT_SCHEMA
    )
    by_anchor = segments.repartition("anchor").sortWithinPartitions("anchor")
    matches = _map_tuples(
        by_anchor, partial(_scan_anchors, report, window), FINDING_SCHEMA
    )
    if not len(hot_slots):
        return matches

    # Segment the texts in their current partitions so later jobs do not shuffle them again.
    emit_segments = partial(_emit_hot_segments, window, anchor_bytes, hot_slots)
    segments = materialize(_map_tuples(texts, emit_segments, SEGMENT_SCHEMA))
    next_anchor_bytes = (anchor_bytes + window + 1) // 2
    return matches.unionByName(
        _search_hot_anchors(segments, report, window, max_segments, next_anchor_bytes)
    )


def _collect_anchor_slots(anchors: DataFrame) -> np.ndarray:
    """Collect the anchors' distinct hash slots, of which there are at most ``NUM_HASH_SLOTS``.

    An anchor that collides with a hot anchor is also treated as hot, without affecting the result.
    """
    slots = anchors.select(
        pmod("anchor", lit(NUM_HASH_SLOTS)).cast("int").alias("slot")
    ).distinct()
    return slots.toArrow()["slot"].to_numpy()


def _search_hot_anchors(
    segments: DataFrame,
    report: RepeatFinder,
    window: int,
    max_segments: int,
    anchor_bytes: int,
) -> DataFrame:
    """Recursively split and search hot anchors, which have too many segments for one task.

    Their segments contain all occurrences of their windows, so they can be searched as a separate
    corpus. Identical segments are capped at two copies, wider anchors partition the rest, and
    matches are mapped back to every occurrence of each segment.
    """
    digest = sha2("content", 256).alias("digest")
    num_copies = least(F.sum(size("starts")), lit(2)).cast("int")
    texts = (
        segments.groupBy("content")
        .agg(array_repeat(digest, num_copies).alias("copies"))
        .select(explode("copies").alias("origin"), "content")
    )
    matches = _search_anchors(
        materialize(texts), report, window, max_segments, anchor_bytes
    )
    matches = materialize(matches.distinct().withColumnRenamed("origin", "digest"))
    locations = segments.select(
        digest, "origin", explode("starts").alias("offset")
    ).distinct()
    start, end = (
        (col(bound) + col("offset")).alias(bound) for bound in ("start", "end")
    )
    return salted_join(locations, matches, ["digest"], "inner").select(
        "origin", start, end, "name"
    )


def _merge_overlapping_spans(
    spans: DataFrame, keys: list[str], overlap: int
) -> DataFrame:
    """Merge each key's spans that share at least ``overlap`` bytes. Keys must not span documents."""
    window_spec = Window.partitionBy(keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", col("start") + overlap > prev_max_end)
        .withColumn("run", count_if("opens").over(window_spec))
        .groupBy(*keys, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("name").alias("name"),
        )
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    """Return the bytes outside the spans. Spark preserves the bytes through the string casts."""
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: content.substr(start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def _map_tuples(
    rows: DataFrame,
    transform: Callable[[Iterator[tuple]], Iterator[tuple]],
    fields: pa.Schema,
) -> DataFrame:
    """Transform row tuples into tuples of ``origin`` and ``fields``, in bounded Arrow batches."""

    def map_partition(batches: Batches) -> Batches:
        chunks = (chunk for batch in batches for chunk in iter_slices(batch))
        output_rows = transform(
            row for chunk in chunks for row in zip(*chunk.to_pydict().values())
        )
        while batch_rows := list(islice(output_rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch_rows))), schema=schema)

    schema = fields.insert(
        0, pa.field("origin", to_arrow_type(rows.schema["origin"].dataType))
    )
    return rows.mapInArrow(map_partition, from_arrow_schema(schema))


def _count_anchors(
    window: int, anchor_bytes: int, texts: Iterator[tuple]
) -> Iterator[tuple]:
    for origin, content in texts:
        if len(content) >= window:
            anchors = segment_text(content, window, anchor_bytes).anchors.tolist()
            yield from (
                (origin, *anchor_count) for anchor_count in Counter(anchors).items()
            )


def _emit_regular_segments(
    window: int, anchor_bytes: int, crowded: np.ndarray, texts: Iterator[tuple]
) -> Iterator[tuple]:
    is_hot = _build_slot_mask(crowded)
    for origin, content, recurring_anchors in texts:
        segmentation, recurring_set = segment_text(content, window, anchor_bytes), set(
            recurring_anchors
        )
        is_recurring = [
            anchor in recurring_set for anchor in segmentation.anchors.tolist()
        ]
        yield from _build_segment_rows(
            origin,
            content,
            segmentation,
            is_recurring & ~is_hot[segmentation.anchors % NUM_HASH_SLOTS],
        )


def _emit_hot_segments(
    window: int, anchor_bytes: int, crowded: np.ndarray, texts: Iterator[tuple]
) -> Iterator[tuple]:
    is_hot = _build_slot_mask(crowded)
    for origin, content in texts:
        if len(content) >= window:
            segmentation = segment_text(content, window, anchor_bytes)
            yield from _build_segment_rows(
                origin,
                content,
                segmentation,
                is_hot[segmentation.anchors % NUM_HASH_SLOTS],
            )


def _build_slot_mask(slots: np.ndarray) -> np.ndarray:
    mask = np.zeros(NUM_HASH_SLOTS, bool)
    mask[slots] = True
    return mask


def _build_segment_rows(
    origin: object, content: bytes, segmentation: Segmentation, mask: np.ndarray
) -> list[tuple]:
    """Build rows for the selected segments. Identical ones, as in periodic text, share a row."""
    starts_by_segment = defaultdict(list)
    for anchor, position, start, end in zip(
        *(column[mask].tolist() for column in segmentation)
    ):
        starts_by_segment[anchor, content[start:end], position - start].append(start)
    return [(origin, *segment, starts) for segment, starts in starts_by_segment.items()]


def _scan_anchors(
    report: RepeatFinder, window: int, rows: Iterator[tuple]
) -> Iterator[tuple]:
    for _, anchor_rows in groupby(rows, itemgetter(1)):
        locations = defaultdict(list)
        for origin, _, content, pivot, starts in anchor_rows:
            locations[Segment(content, pivot)] += [(origin, start) for start in starts]
        # Two copies are enough for a duplicated segment to match itself.
        segments = [
            *locations,
            *(
                segment
                for segment, occurrences in locations.items()
                if len(occurrences) > 1
            ),
        ]
        for segment_idx, start, end, digest in report(segments, window):
            if segment_idx < len(locations):
                for origin, offset in locations[segments[segment_idx]]:
                    yield origin, offset + start, offset + end, digest


def _find_repeat_occurrences(segments: list[Segment], window: int) -> Iterator[Finding]:
    """Yield every occurrence of each maximal repeat, identified by a digest of its bytes."""
    for suffixes, repeats in find_maximal_repeats(segments, window):
        for length, first, end in repeats:
            segment_idx, start = suffixes[first]
            digest = blake2b(
                segments[segment_idx].content[start : start + length], digest_size=16
            )
            for segment_idx, start in suffixes[first:end]:
                yield segment_idx, start, start + length, digest.hexdigest()


def _find_covered_spans(segments: list[Segment], window: int) -> Iterator[Finding]:
    """Return each segment's repeat coverage: a single span, since all repeats contain the anchor."""
    spans = {}
    for suffixes, repeats in find_maximal_repeats(segments, window):
        max_lengths = [0] * len(suffixes)
        for length, first, end in reversed(repeats):
            max_lengths[first:end] = [length] * (end - first)
        for (segment_idx, start), length in zip(suffixes, max_lengths):
            if length:
                span_start, span_end = spans.get(segment_idx, (start, 0))
                spans[segment_idx] = min(span_start, start), max(
                    span_end, start + length
                )
    return (
        (segment_idx, start, end, None) for segment_idx, (start, end) in spans.items()
    )
