"""Compare DataFrame operators with brute-force reference results on small inputs."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from playtally import settings
from playtally.operators import kernels, voting
from playtally.operators.frequent import find_hot_keys_from_counts, find_hot_keys
from playtally.operators.graphs import connected_components, pagerank
from playtally.operators.joins import (
    Weighed,
    fits_broadcast,
    left_join_many,
    null_safe_semi_join,
    sparse_left_join,
)
from playtally.operators.medians import grouped_median
from playtally.operators.overlaps import find_frequent_triples, compute_item_overlaps
from playtally.operators.timeline import Timeline
from playtally.operators.voting import recommend_top_n
from playtally.queries.discovery import title_pagerank
from playtally.queries.statements import load_statement
from tests.helpers import (
    assert_rows_equal,
    parse_datetime,
    configured,
    make_df,
    run_sql,
    get_sample_dir,
    count_shuffled_rows,
    to_tuples,
)

MEMBERSHIP_SCHEMA = {"member": "string", "item": "string"}
EDGE_SCHEMA = {"source": "string", "target": "string", "weight": "bigint"}


@pytest.fixture
def memberships():
    """Return skewed (member, item) rows with duplicates and one member who has every item."""
    rng = random.Random(5)
    rows = [
        (f"U{rng.randrange(60)}", f"T{int(rng.random() ** 2 * 40)}") for _ in range(500)
    ]
    return rows + [("everything", f"T{i}") for i in range(45)]


def build_baskets(rows) -> list[list]:
    items_by_member = defaultdict(set)
    for member, item in rows:
        items_by_member[member].add(item)
    return [sorted(items) for items in items_by_member.values()]


@pytest.mark.parametrize("hot_rows", [1000, 10], ids=["no giants", "giants"])
@pytest.mark.parametrize("block_items", [4096, 7], ids=["one block", "many blocks"])
def test_item_overlaps_match_brute_force(
    spark, memberships, monkeypatch, block_items, hot_rows
):
    monkeypatch.setattr(kernels, "CELLS_PER_STEP", 30)
    item_counts = Counter(
        item for basket in build_baskets(memberships) for item in basket
    )
    pair_counts = Counter(
        pair
        for basket in build_baskets(memberships)
        for pair in permutations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 3
    ]

    memberships_df = make_df(spark, memberships, MEMBERSHIP_SCHEMA)
    with configured(spark, {settings.HOT_KEY_ROWS_CONF: hot_rows}):
        assert_rows_equal(
            compute_item_overlaps(memberships_df, 3, block_items), expected
        )


@pytest.mark.parametrize("giant_items", [500, 10])
def test_frequent_triples_match_brute_force(
    spark, memberships, monkeypatch, giant_items
):
    monkeypatch.setattr("playtally.operators.overlaps.GIANT_ITEMS", giant_items)
    triple_counts = Counter(
        items
        for basket in build_baskets(memberships)
        for items in combinations(basket, 3)
    )
    expected = [(list(items), n) for items, n in triple_counts.items() if n >= 4]

    memberships_df = make_df(spark, memberships, MEMBERSHIP_SCHEMA)
    pairs_df = compute_item_overlaps(memberships_df, 4)
    assert expected
    assert_rows_equal(find_frequent_triples(memberships_df, pairs_df, 4), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6], ids=["by blocks", "in place"])
@pytest.mark.parametrize("with_priors", [False, True])
def test_recommend_top_n_ranks_all_candidates(
    spark, memberships, monkeypatch, broadcast_bytes, with_priors
):
    monkeypatch.setattr(voting, "SMALLEST_BLOCK_BYTES", 600)
    rng = random.Random(8)
    items = [*(f"T{i}" for i in range(45)), "", "🎬", "ｚ"]
    votes = [
        (item, candidate, rng.randrange(1, 4))
        for item in items
        for candidate in rng.sample(items, 2)
    ]
    priors = {item: rng.randrange(1, 3) for item in items} if with_priors else {}

    expected = []
    for member in {member for member, _ in memberships}:
        seen = {item for row_member, item in memberships if row_member == member}
        scores = Counter({item: prior * len(seen) for item, prior in priors.items()})
        for item, candidate, points in votes:
            scores[candidate] += points * (item in seen)
        top_items = sorted(
            (-score, item) for item, score in (+scores).items() if item not in seen
        )[:3]
        for rank, (neg_score, item) in enumerate(top_items, start=1):
            expected.append((member, rank, item, -neg_score, len(seen)))

    with configured(spark, {settings.BROADCAST_BYTES_CONF: broadcast_bytes}):
        result_df = recommend_top_n(
            make_df(spark, memberships, MEMBERSHIP_SCHEMA),
            make_df(
                spark, votes, {"item": "string", "candidate": "string", "points": "int"}
            ),
            n=3,
            priors=make_df(
                spark, priors.items(), {"candidate": "string", "prior": "int"}
            ),
        )
    assert_rows_equal(result_df, expected)


def compute_exact_pagerank(nodes: list[str], edges: list[tuple]) -> dict[str, float]:
    weights = np.zeros((len(nodes), len(nodes)))
    node_index = {node: index for index, node in enumerate(nodes)}
    for source, target, weight in edges:
        weights[node_index[target], node_index[source]] = weight
    weights[:, weights.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "edges",
    [[], [("a", "b", 1), ("b", "a", 9), ("c", "a", 2), ("c", "", 1)]],
    ids=["no edges", "a trap, a dead end and a loner"],
)
def test_pagerank_converges_to_exact_solution(spark, edges):
    nodes = ["a", "b", "c", "", "loner"]
    scores_df = pagerank(
        make_df(spark, edges, EDGE_SCHEMA),
        make_df(spark, zip(nodes), {"node": "string"}),
    )
    actual = dict(to_tuples(scores_df.select("node", "score")))
    assert actual == pytest.approx(compute_exact_pagerank(nodes, edges), rel=1e-3)


def test_title_pagerank_on_sample_and_edge_case_data(spark, awkward_dir):
    for data_dir in (get_sample_dir("sf0.001"), awkward_dir):
        edges = to_tuples(run_sql(data_dir, load_statement("title_transitions")))
        titles = set(
            run_sql(data_dir, load_statement("dated_viewings"))["movie_id"].to_pylist()
        )
        in_weights, out_weights = Counter(), Counter()
        for source, target, weight in edges:
            out_weights[source] += weight
            in_weights[target] += weight

        result_df = title_pagerank(spark, data_dir)
        scores = dict(to_tuples(result_df.select("movie_id", "score")))
        assert_rows_equal(
            result_df.drop("score"),
            [(title, in_weights[title], out_weights[title]) for title in titles],
        )
        assert scores == pytest.approx(
            compute_exact_pagerank(list(titles), edges), rel=1e-3
        )
        assert sum(scores.values()) == pytest.approx(1)


def test_connected_components_handles_long_paths_with_random_ids(spark):
    nodes = random.Random(2).sample(range(300), 300)
    paths = [nodes[:250], nodes[250:298], nodes[298:]]
    edges = [edge for path in paths for edge in pairwise(path)] + [(nodes[0], nodes[0])]
    result_df = connected_components(
        make_df(spark, edges, {"a": "int", "b": "int"}), "a", "b"
    )
    assert_rows_equal(
        result_df, [(n, min(path)) for path in paths for n in path if n != min(path)]
    )


@pytest.mark.parametrize("hot", [(), ("a",), ("a", "b")])
def test_timeline_results_are_independent_of_hot_key_splitting(spark, hot):
    rng = random.Random(4)
    rows, expected = [], []
    for key in "ab":
        seconds = sorted(rng.choices(range(0, 900, 20), k=40))
        times = [
            None,
            *(
                parse_datetime("2025-01-01") + timedelta(seconds=offset)
                for offset in seconds
            ),
        ]
        values = [rng.choice([None, None, None, 1, 2, 3]) for _ in times]
        for position, row in enumerate(zip(times, values)):
            preceding = [value for value in values[:position] if value]
            following = [value for value in values[position + 1 :] if value]
            rows.append((key, position, *row))
            expected.append(
                (
                    *rows[-1],
                    [None, *preceding][-1],
                    [*following, None][0],
                    sum(preceding),
                )
            )

    schema = {"key": "string", "tie": "int", "time": "timestamp_ntz", "value": "int"}
    timeline = Timeline("key", "time", ["tie"], hot)
    value = col("value")
    result_df = timeline.with_previous(
        make_df(spark, rng.sample(rows, len(rows)), schema), "last", value
    )
    result_df = timeline.with_next(result_df, "next", value)
    assert_rows_equal(timeline.with_total_before(result_df, "total", value), expected)


def test_grouped_median_is_exact_within_and_across_buckets(spark):
    rng = random.Random(6)
    groups = {key: [rng.randrange(40) / 4 for _ in range(key)] for key in range(1, 40)}
    rows = [
        (key, *value_count)
        for key, values in groups.items()
        for value_count in Counter(values).items()
    ]
    counts_df = make_df(spark, rows, {"key": "int", "value": "double", "n": "bigint"})
    result_df = grouped_median(counts_df, "key", "value", "n", band=floor("value"))
    assert_rows_equal(
        result_df, [(key, statistics.median(values)) for key, values in groups.items()]
    )


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_detected_and_skew_join_matches_left_join(spark):
    keys = ["hot"] * 50 + ["unwanted"] * 30 + [None] * 30 + ["cold"] * 2
    facts_df = make_df(spark, enumerate(keys), {"n": "int", "key": "string"})
    dimension_df = make_df(
        spark, [("hot", 1), ("cold", 2), ("alone", 3)], {"key": "string", "m": "int"}
    )
    hot_keys = find_hot_keys(facts_df, "key")
    assert (
        hot_keys
        == find_hot_keys_from_counts(facts_df.dropna().groupBy("key").count())
        == ["hot", "unwanted"]
    )
    assert_rows_equal(
        left_join_many(dimension_df, facts_df, "key", hot_keys),
        to_tuples(dimension_df.join(facts_df, "key", "left")),
    )


def test_long_strings_count_toward_broadcast_limit(spark):
    with configured(spark, {settings.BROADCAST_BYTES_CONF: 1000}):
        assert fits_broadcast(make_df(spark, [("short",), (None,)], {"text": "string"}))
        assert not fits_broadcast(make_df(spark, [("long" * 300,)], {"text": "string"}))


def test_model_over_broadcast_limit_does_not_shuffle_member_candidate_pairs(
    spark, tmp_path
):
    n_members, n_items = 2000, 300
    memberships_df = spark.range(n_members).selectExpr(
        "string(id) member", f"string(id % {n_items}) item"
    )
    votes_df = spark.range(n_items**2).selectExpr(
        f"string(id div {n_items}) item",
        f"string(id % {n_items}) candidate",
        "1 + id % 7 points",
    )
    expected = to_tuples(recommend_top_n(memberships_df, votes_df, 3))
    with configured(spark, {settings.BROADCAST_BYTES_CONF: 400_000}):
        shuffled_rows = count_shuffled_rows(
            spark,
            tmp_path / "log",
            lambda: assert_rows_equal(
                recommend_top_n(memberships_df, votes_df, 3), expected
            ),
        )
    assert shuffled_rows < n_members * n_items / 10


def test_sparse_left_join_over_broadcast_limit_shuffles_only_candidate_matches(
    spark, tmp_path
):
    facts_df = spark.range(50_000).selectExpr("nullif(id, 7) AS key")
    with configured(spark, {settings.BROADCAST_BYTES_CONF: 10_000}):
        dimension = Weighed.of(
            spark.range(500).selectExpr("id div 2 AS key", "id AS value")
        )
        joined_df = sparse_left_join(facts_df, dimension, "key")
        assert not dimension.fits
        assert count_shuffled_rows(spark, tmp_path / "log", joined_df.toArrow) < 5000
    assert_rows_equal(
        joined_df, to_tuples(facts_df.join(dimension.rows, "key", "left"))
    )


def test_null_safe_semi_join_matches_null_keys(spark):
    df = make_df(
        spark, [("a", "x"), ("a", None), ("a", None), ("b", "x")], MEMBERSHIP_SCHEMA
    )
    keys_df = make_df(spark, [("a", None), ("a", None), ("b", "y")], MEMBERSHIP_SCHEMA)
    assert_rows_equal(null_safe_semi_join(df, keys_df), [("a", None)] * 2)
