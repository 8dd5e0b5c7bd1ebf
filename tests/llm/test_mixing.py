"""Tests for resampling sources to target mixture weights."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from playtally.llm import mixing, queries
from tests.helpers import assert_rows_equal, get_sample_dir, to_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, table

WEIGHTS_SCHEMA = "source string, source_size long, weight double"
RATES_SCHEMA = "source string, rate double"


def compute_reference_targets(sizes: dict, weights: dict, max_rate: float) -> dict:
    """Compute targets by capping sources and redistributing the excess until all fit their cap."""
    capped_targets = {}
    while True:
        uncapped_weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        scale = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            name: max_rate * sizes[name]
            for name in uncapped_weights
            if scale * uncapped_weights[name] > max_rate * sizes[name]
        }
        if not newly_capped:
            return capped_targets | {
                name: scale * weight for name, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped


def test_excess_is_redistributed_until_no_source_exceeds_cap(spark):
    sources = [
        ("a", 10, 5),
        ("b", 200, 2),
        (None, 790, 1),
        ("empty", 0, 5),
        ("off", 0, 0),
    ]
    rates = mixing.compute_repetition_rates(table(spark, sources, WEIGHTS_SCHEMA))
    expected = [("a", 30.0, 3.0), ("b", 600.0, 3.0), (None, 370.0, 370 / 790)]
    zero_rate_rows = [("empty", 0.0, 0.0), ("off", 0.0, 0.0)]
    assert_rows_equal(
        rates.select("source", "target", "rate"), expected + zero_rate_rows
    )


def test_weighted_sources_get_max_rate_when_budget_exceeds_all_caps(spark):
    sources = table(
        spark, [("a", 10, 1.0), ("b", 20, 9.0), ("off", 500, 0.0)], WEIGHTS_SCHEMA
    )
    rates = mixing.compute_repetition_rates(sources).select("source", "rate")
    assert_rows_equal(rates, [("a", 3.0), ("b", 3.0), ("off", 0.0)])


@pytest.mark.parametrize("seed", range(3))
def test_targets_match_iterative_reference(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{number}": int(10 ** rng.uniform(0, 5)) for number in range(30)}
    weights = {name: rng.choice([1.0, 2.0, 5.0]) for name in sizes}
    sources = table(
        spark, [(name, sizes[name], weights[name]) for name in sizes], WEIGHTS_SCHEMA
    )
    targets = mixing.compute_repetition_rates(sources).select("source", "target")
    assert_rows_equal(targets, compute_reference_targets(sizes, weights, 3.0).items())


@pytest.mark.usefixtures("as_if_large")
def test_assigns_weights_round_robin_across_partitions(spark):
    rng = random.Random(5)
    names = [*sorted(f"{rng.choice('aZé😀')}{number}" for number in range(5000)), None]
    sizes = {name: int(10 ** rng.uniform(0, 6)) for name in names}
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(names)}
    sources = table(
        spark, sizes.items(), "source string, source_size long"
    ).repartition(7)
    rates = mixing.compute_repetition_rates(
        mixing.assign_weights_round_robin(sources, (5, 2, 1))
    )
    assert_rows_equal(
        rates.select("source", "target"),
        compute_reference_targets(sizes, weights, 3.0).items(),
    )


@pytest.mark.usefixtures("as_if_large")
def test_copy_counts_use_seeded_stochastic_rounding_of_rate(spark):
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id < 6000, 'hot', NULL) AS source"
    )
    rates = table(spark, [("hot", 0.25), (None, 2.6)], RATES_SCHEMA)
    copy_counts = Counter(to_tuples(mixing.resample_sources(docs, rates)))
    for source, allowed_counts, expected_total in (
        ("hot", {1}, 1500),
        (None, {2, 3}, 7800),
    ):
        counts = [count for (_, name), count in copy_counts.items() if name == source]
        assert set(counts) == allowed_counts
        assert sum(counts) == pytest.approx(expected_total, abs=100)
    assert (
        Counter(to_tuples(mixing.resample_sources(docs.repartition(5), rates)))
        == copy_counts
    )
    assert (
        Counter(to_tuples(mixing.resample_sources(docs, rates, seed=1))) != copy_counts
    )


def test_resampled_source_sizes_approximate_targets(spark):
    mixed_pdf = queries.source_mix(spark, get_sample_dir("sf0.1")).toPandas()
    sources = mixed_pdf.groupby("source").agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    weights = {
        name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted(sources.index))
    }
    assert dict(sources["target"]) == pytest.approx(
        compute_reference_targets(dict(sources["size"]), weights, 3)
    )
    assert list(sources["taken"]) == pytest.approx(list(sources["target"]), rel=0.25)
    assert (
        mixed_pdf["doc_id"].is_unique
        and (mixed_pdf["taken"] <= 3 * mixed_pdf["size"]).all()
    )


def test_computes_sizes_and_weights_for_edge_case_rows(odd_docs):
    sizes = mixing.compute_source_sizes(odd_docs, mixing.word_count())
    sorted_sources = [
        ("Z", 5),
        ("a", 60_120),
        ("b", 360),
        ("c", 120),
        ("é", 1),
        (None, 120),
    ]
    expected = [
        (*source, weight) for source, weight in zip(sorted_sources, [5.0, 2.0, 1.0] * 2)
    ]
    assert_rows_equal(mixing.assign_weights_round_robin(sizes, (5, 2, 1)), expected)
    weighted_df = mixing.assign_weights_by_name(sizes, {"a": 2, None: 0.5}).where(
        col("weight") > 0
    )
    assert_rows_equal(weighted_df, [("a", 60_120, 2.0), (None, 120, 0.5)])


def test_resampling_edge_case_rows_preserves_columns(spark, odd_docs, no_docs):
    rates = table(
        spark, [("a", 2.0), ("b", 2.0), (None, 2.0), ("c", 0.0)], RATES_SCHEMA
    )
    sampled_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS
        if row[2] in ("a", "b", None)
    ]
    assert_rows_equal(mixing.resample_sources(odd_docs, rates), sampled_rows * 2)
    assert (
        mixing.resample_sources(
            no_docs, queries.compute_mixing_rates(no_docs, mixing.word_count())
        ).collect()
        == []
    )
