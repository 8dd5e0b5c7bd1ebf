"""Tests for repeated passage detection and removal against a brute-force reference."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from playtally.llm import queries
from playtally.llm.repeats import remove_repeats, find_repeat_groups
from playtally.llm.suffix_arrays import (
    Segment,
    find_maximal_repeats,
    find_lcp_intervals,
)
from tests.helpers import assert_rows_equal, get_sample_dir, to_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_documents, prose


def compute_reference_span_dedup(docs: list[tuple], window: int) -> list[tuple]:
    """Return each document's ID, byte length, removed spans and retained bytes."""
    texts = [(doc[0], (doc[1] or "").encode()) for doc in docs]
    window_counts = Counter(
        text[pos : pos + window] for _, text in texts for pos in range(len(text))
    )
    results = []
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                removal_mask[pos : pos + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", removal_mask)
        ]
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append((doc_id, len(text), spans, retained))
    return results


def generate_repetitive_texts(seed: int) -> list[str]:
    """Generate texts that mix excerpts of a shared passage, periodic runs and random noise."""
    rng = random.Random(seed)
    passage = "".join(rng.choices("abcdé", k=90))

    def generate_fragment() -> str:
        excerpt = passage[rng.randint(0, 45) : rng.randint(45, 90)]
        periodic_run = "".join(rng.choices("ab", k=rng.randint(1, 3))) * rng.randint(
            1, 20
        )
        return rng.choice(
            [excerpt, periodic_run, "".join(rng.choices("abcè", k=rng.randint(0, 40)))]
        )

    return [
        "".join(generate_fragment() for _ in range(rng.randint(0, 4)))
        for _ in range(80)
    ]


def test_finds_nested_lcp_intervals():
    sorted_suffixes = [b"a", b"ana", b"anana", b"banana", b"na", b"nana"]
    assert list(find_lcp_intervals(sorted_suffixes, 0)) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
        (0, 0, 6),
    ]
    assert list(find_lcp_intervals(sorted_suffixes, 2)) == [(3, 1, 3), (2, 4, 6)]


def test_left_extendable_repeat_is_not_maximal():
    segments = [Segment(content, 2) for content in (b"1xabcd1", b"2xabcd2", b"3yabc33")]
    actual = set()
    for suffixes, repeats in find_maximal_repeats(segments, 3):
        for length, first, end in repeats:
            segment_index, start = suffixes[first]
            actual.add(
                (segments[segment_index].content[start : start + length], end - first)
            )
    assert actual == {(b"xabcd", 2), (b"abc", 3)}


@pytest.mark.parametrize("window", [1, 2, 7, 12, 30, 61])
def test_remove_repeats_matches_brute_force(spark, window):
    texts = generate_repetitive_texts(window)
    expected = compute_reference_span_dedup(list(enumerate(texts)), window)
    assert_rows_equal(
        remove_repeats(make_numbered_documents(spark, texts), window), expected
    )


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_anchors_preserves_result(spark):
    texts = generate_repetitive_texts(0) + [prose(1, 8)] * 40
    expected = compute_reference_span_dedup(list(enumerate(texts)), 9)
    assert_rows_equal(
        remove_repeats(make_numbered_documents(spark, texts), 9, anchor_segments=6),
        expected,
    )


def test_sample_documents_match_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    docs = to_tuples(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained).hexdigest())
        for doc_id, size, spans, retained in compute_reference_span_dedup(docs, 400)
    ]
    assert_rows_equal(queries.repeated_passages(spark, data_dir), expected)


@pytest.mark.parametrize("quoted", [400, 2000])
def test_partial_copy_does_not_split_long_repeat_group(spark, quoted):
    passage = prose(1, 900).encode().decode("ascii", "ignore")
    texts = [
        f"A{passage}B",
        f"CD{passage}E{passage}",
        "none",
        f"F{passage[1000:][:quoted]}G",
    ]
    starts = [(0, 1), (1, 2), (1, len(passage) + 3)]
    passage_rows = [(len(passage), 3, *start) for start in starts]
    excerpt_rows = [(quoted, 4, doc_id, start + 1000) for doc_id, start in starts] + [
        (quoted, 4, 3, 1)
    ]
    assert_rows_equal(
        find_repeat_groups(make_numbered_documents(spark, texts)).drop("group_id"),
        passage_rows + excerpt_rows,
    )


def test_repeat_groups_are_maximal_complete_and_cover_removed_spans(spark):
    texts = generate_repetitive_texts(3)
    contents = [text.encode() for text in texts]
    groups = defaultdict(set)
    covered_positions = set()
    for group_id, length, _, doc_id, start in to_tuples(
        find_repeat_groups(make_numbered_documents(spark, texts), 30)
    ):
        groups[group_id, contents[doc_id][start : start + length]].add((doc_id, start))
        covered_positions |= {(doc_id, pos) for pos in range(start, start + length)}
    assert len(groups) == len(dict(groups.keys()))
    for (_, substring), occurrences in groups.items():
        all_positions = (
            (doc, pos) for doc, text in enumerate(contents) for pos in range(len(text))
        )
        assert occurrences == {
            (doc, pos)
            for doc, pos in all_positions
            if contents[doc].startswith(substring, pos)
        }
        for offset in (-1, len(substring)):
            adjacent_bytes = {
                contents[doc][pos + offset : pos + offset + 1]
                for doc, pos in occurrences
            }
            assert len(adjacent_bytes) > 1 or adjacent_bytes == {b""}
    reference_rows = compute_reference_span_dedup(list(enumerate(texts)), 30)
    spans = ((doc_id, span) for doc_id, _, spans, _ in reference_rows for span in spans)
    assert covered_positions == {
        (doc_id, pos) for doc_id, span in spans for pos in range(*span.values())
    }


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert_rows_equal(
        remove_repeats(odd_docs), compute_reference_span_dedup(EDGE_CASE_ROWS, 400)
    )
    assert_rows_equal(
        find_repeat_groups(odd_docs).select("doc_id", "start"),
        [(4, 0), (5, 0), (None, 0)],
    )
    assert (
        to_tuples(remove_repeats(no_docs))
        == to_tuples(find_repeat_groups(no_docs))
        == []
    )


def test_removes_overlapping_repeats_within_document(spark):
    docs_df = make_numbered_documents(
        spark, ["a" * 400, "b" * 401, "c" * 100_000 + "d"]
    )
    assert_rows_equal(
        remove_repeats(docs_df).select("doc_id", "kept"),
        enumerate([b"a" * 400, b"", b"d"]),
    )
