"""Tests for SimHash fingerprints and the trie self-join against a brute-force reference."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from playtally import settings
from playtally.llm import queries
from playtally.llm.hamming_trie import find_spanning_edges
from playtally.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.helpers import assert_rows_equal, configured, get_sample_dir, to_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_numbered_documents,
    prose,
    table,
)


def compute_reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), 42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def generate_clustered_fingerprints() -> list[int]:
    """Generate fingerprints by random walks that flip 1-5 bits per step, some only in the low byte."""
    rng = random.Random(1)
    fingerprints = {0, 2**63, 2**64 - 1}
    for walk in range(40):
        value = rng.getrandbits(64)
        for _ in range(25):
            bits = range(8) if walk % 4 == 0 else range(64)
            value ^= sum(1 << bit for bit in rng.sample(bits, rng.randint(1, 5)))
            fingerprints.add(value)
    return [value - 2**64 * (value >> 63) for value in fingerprints]


@pytest.mark.parametrize(
    "row", [*enumerate(["A b", "a b c d", "a a a a b"]), *EDGE_CASE_ROWS]
)
def test_fingerprint_matches_reference(row):
    text = row[1]
    assert fingerprint((text or "").encode(), 3) % 2**64 == compute_reference_simhash(
        text
    )


@pytest.mark.parametrize(
    ("budget", "pair_rows"), [(0, 1000), (3, 1000), (4, 1000), (3, 12), (1, 5)]
)
def test_trie_components_match_brute_force(spark, budget, pair_rows):
    fingerprints = generate_clustered_fingerprints()
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 700}):
        edges = to_tuples(find_spanning_edges(fingerprints_df, budget, pair_rows))
    similar_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= budget
    ]
    assert compute_reference_components(
        fingerprints, edges
    ) == compute_reference_components(fingerprints, similar_pairs)


def test_sample_document_groups_match_brute_force(spark):
    data_dir = get_sample_dir("sf0.001")
    docs = to_tuples(
        queries.read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    fingerprints = {doc_id: compute_reference_simhash(text) for doc_id, text in docs}
    similar_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in compute_reference_components(
            fingerprints, similar_pairs
        ).items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_handles_skewed_groups_of_exact_and_near_duplicates(spark):
    base_text = prose(1, 300)
    texts = (
        [base_text] * 60
        + [f"{base_text} {prose(n, 12)}" for n in range(60)]
        + [prose(99, 300)]
    )
    fingerprints = [fingerprint(text.encode(), 3) for text in texts]
    doc_ids = range(len(texts))
    similar_pairs = [
        (a, b)
        for a, b in combinations(doc_ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    groups_df = find_near_duplicate_groups(
        make_numbered_documents(spark, texts)
    ).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df, compute_reference_components(doc_ids, similar_pairs).items()
    )


def test_grouping_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    expected = [1, 1, 1, 4, 4, 5, 5, None, 5, 1, -(2**63), 2**63 - 1, 8]
    groups_df = find_near_duplicate_groups(odd_docs).select("doc_id", "component_id")
    assert_rows_equal(
        groups_df,
        [(row[0], component_id) for row, component_id in zip(EDGE_CASE_ROWS, expected)],
    )
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    retained_rows = [EDGE_CASE_ROWS[i] for i in (0, 3, 5, 6, 7, 10, 11, 12)]
    assert_rows_equal(
        drop_near_duplicates(odd_docs),
        [(*row, *CONFLICTING_COLUMNS) for row in retained_rows],
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [0, 512, 2**20])
def test_deduplication_is_independent_of_broadcast_threshold(spark, broadcast_bytes):
    unique_rows = [(doc_id, prose(doc_id, 50)) for doc_id in range(100, 130)]
    duplicate_rows = [(doc_id, prose(1, 50)) for doc_id in range(40)]
    rows = (
        unique_rows
        + duplicate_rows
        + [duplicate_rows[0], duplicate_rows[7], (None, prose(2, 50))] * 30
    )
    with configured(spark, {settings.BROADCAST_BYTES_CONF: broadcast_bytes}):
        deduplicated_df = drop_near_duplicates(
            table(spark, rows, "doc_id long, text string")
        )
        assert_rows_equal(
            deduplicated_df, [*unique_rows, duplicate_rows[0], (None, prose(2, 50))]
        )
