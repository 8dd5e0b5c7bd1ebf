"""Tests for sort-based exact deduplication."""

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from playtally.llm import queries
from playtally.llm.content_sort import (
    drop_exact_duplicates,
    find_exact_duplicate_groups,
    fold_case_and_space,
)
from tests.helpers import assert_rows_equal, configured, get_sample_dir, to_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    make_numbered_documents,
    prose,
)

SMALL_PARTITIONS_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SHARED_PREFIX = prose(0, 50)
SKEWED_TEXTS = [
    SHARED_PREFIX if n % 3 == 0 else f"{SHARED_PREFIX} {n % 50}" for n in range(300)
] + [None, "", "\0"]


def run_reference_sql(docs) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall()


def test_sample_documents_match_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    expected = run_reference_sql(queries.read_corpus_table(spark, data_dir))
    assert_rows_equal(queries.exact_duplicates(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_merges_groups_across_batches_and_partitions(spark):
    docs = make_numbered_documents(spark, SKEWED_TEXTS)
    with configured(spark, SMALL_PARTITIONS_CONF):
        assert_rows_equal(
            find_exact_duplicate_groups(docs, keep="largest"), run_reference_sql(docs)
        )
        deduped_df = drop_exact_duplicates(docs, keep="largest").select("doc_id")
        assert_rows_equal(deduped_df, {(row[1],) for row in run_reference_sql(docs)})


def test_hash_collisions_do_not_group_different_texts(spark, monkeypatch):
    monkeypatch.setattr(
        F, "xxhash64", lambda content: (length(content) % 2).cast("long")
    )
    docs = make_numbered_documents(spark, SKEWED_TEXTS)
    with configured(spark, SMALL_PARTITIONS_CONF):
        assert_rows_equal(
            find_exact_duplicate_groups(docs, keep="largest"), run_reference_sql(docs)
        )


def test_normalised_dedup_keeps_smallest_id_with_original_text(spark):
    docs = make_numbered_documents(spark, [" Ça  VA\n", "ça va", "ça va."])
    deduped_df = drop_exact_duplicates(docs, fold_case_and_space).select(
        "doc_id", "text"
    )
    assert_rows_equal(deduped_df, [(0, " Ça  VA\n"), (2, "ça va.")])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    unique_rows = [
        (doc_id, doc_id, 1, True) for doc_id in (3, 5, None, -(2**63), 2**63 - 1, 8)
    ]
    empty_text_rows = [(1, 1, 3, True), (2, 1, 3, False), (None, 1, 3, False)]
    duplicate_rows = [
        (4, 4, 2, True),
        (4, 4, 2, False),
        (5, 5, 2, True),
        (None, 5, 2, False),
    ]
    assert_rows_equal(
        find_exact_duplicate_groups(odd_docs).drop("text_sha256"),
        unique_rows + empty_text_rows + duplicate_rows,
    )
    retained_rows = [EDGE_CASE_ROWS[index] for index in (0, 2, 3, 5, 6, 7, 10, 11, 12)]
    assert_rows_equal(
        drop_exact_duplicates(odd_docs),
        [(*row, *CONFLICTING_COLUMNS) for row in retained_rows],
    )
    assert to_tuples(find_exact_duplicate_groups(no_docs)) == []
