"""Tests comparing multi-index hashing with brute-force nearest neighbour search."""

import numpy as np
import pytest

from playtally.llm import queries
from playtally.llm.binary_codes import Block, Coder
from playtally.llm.neighbours import MultiIndex, find_nearest_neighbours
from tests.helpers import assert_rows_equal, get_sample_dir, to_tuples
from tests.llm.corpora import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(
    results: list[tuple], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k, asserting that each query's scores, ranking and result count are correct."""
    hits = 0
    for query_id in query_ids:
        dot_products = vectors @ vectors[query_id]
        dot_products[query_id] = -np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row[0] == query_id)
        )
        assert list(ranks) == list(range(1, k + 1))
        assert (
            list(scores)
            == sorted(scores, reverse=True)
            == pytest.approx(dot_products[list(ids)])
        )
        hits += len(set(ids) & set(np.argsort(-dot_products)[:k]))
    return hits / (k * len(query_ids))


def test_recall_on_sample_embeddings(spark):
    data_dir = get_sample_dir("sf0.1")
    embeddings = (
        queries.read_corpus_table(spark, data_dir, "embeddings")
        .toArrow()
        .sort_by("vec_id")
    )
    vectors = np.array(embeddings["embedding"].to_pylist())
    results = to_tuples(queries.similar_vectors(spark, data_dir))
    assert compute_recall(results, vectors, range(0, len(vectors), 20), 20) >= 0.9


def test_recall_beyond_calibration_sample_for_unnormalised_high_dim_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(30, 100)), 40, axis=0) + rng.normal(
        size=(1200, 100)
    )
    vectors *= rng.uniform(0.7, 1.4, (1200, 1))
    vectors_df = table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 4 = 0"), 10, calibration_queries=40
    )
    assert (
        compute_recall(to_tuples(neighbours_df), vectors, range(0, 1200, 4), 10) >= 0.9
    )


@pytest.mark.parametrize(
    ("radius", "block_bytes"), [(0, 2**20), (9, 2**20), (2, 2000), (14, 2000)]
)
def test_search_finds_every_code_within_hamming_radius_exactly_once(
    spark, radius, block_bytes
):
    vectors = np.random.default_rng(1).normal(size=(300, 4))
    vectors[:100] = vectors[0]
    index = MultiIndex.build(
        table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA), 100, block_bytes
    )
    ids, codes, _ = Block.of(index.rows.toArrow(), 4)
    pairs_within_radius = np.argwhere(
        np.bitwise_count(codes[:, None] ^ codes) <= radius
    )
    expected = [(int(ids[i]), int(ids[j])) for i, j in pairs_within_radius if i != j]
    assert_rows_equal(
        index.search(index.rows, 300, radius).select("query_id", "vec_id"), expected
    )


def test_learned_rotation_quantises_better_than_random_rotation():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(20, 64)), 20, axis=0) + rng.normal(
        0, 0.3, (400, 64)
    )
    learned_rotation = Coder.fit(vectors).projection
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64))).Q
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64), abs=1e-9)
    assert (
        np.abs(vectors @ learned_rotation).mean()
        > 1.1 * np.abs(vectors @ random_rotation).mean()
    )


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 0]),
        (2, [2, 1]),
        (3, [2, 1]),
        (3, [2, 1]),
        (3, [0, 9]),
        (4, [-1]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors_df = table(
        spark,
        [*valid_rows, (None, [5, 5]), *enumerate(invalid_vectors, start=5)],
        VECTORS_SCHEMA,
    )
    vectors_df = with_conflicting_columns(vectors_df)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3)")
    )
    first_query_rows = [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]
    assert_rows_equal(
        neighbours_df,
        [*first_query_rows, (4, 1, 1, -1.0), (4, 2, 2, -2.0), (4, 3, 3, -2.0)],
    )


def test_empty_or_single_vector_input_returns_no_neighbours(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_df = table(spark, [(1, [1.0])], VECTORS_SCHEMA)
    for vectors_df, queries_df in (
        (empty_df, single_df),
        (single_df, empty_df),
        (single_df, single_df),
    ):
        assert to_tuples(find_nearest_neighbours(vectors_df, queries_df)) == []
