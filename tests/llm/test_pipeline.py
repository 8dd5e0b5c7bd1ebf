"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from playtally.llm import pieces, queries, toxicity
from playtally.llm.pseudonyms import pseudonymise
from playtally.llm.simhash import fingerprint
from playtally.llm.toxicity_model import TrainingConfig
from tests.helpers import assert_rows_equal, get_sample_dir, to_tuples
from tests.llm.corpora import table


@pytest.fixture(autouse=True)
def short_training(monkeypatch):
    fast_train = partial(toxicity.train_toxicity, training=TrainingConfig(steps=40))
    monkeypatch.setattr(toxicity, "train_toxicity", fast_train)


def run_pipeline_stages(spark, docs, data_dir: str, output_dir) -> list:
    """Run the stages in order and return each stage's output, materialized as Parquet."""
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        outputs.append(docs)
    return outputs


def write_data_dir(docs, labels: list[tuple], data_dir) -> str:
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels_df = table(docs.sparkSession, labels, "doc_id long, toxic int")
    labels_df.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_every_stage_transforms_sample_documents(spark, tmp_path):
    read_sample = partial(queries.read_corpus_table, spark, get_sample_dir("sf0.01"))
    labels = to_tuples(read_sample("labels").select("doc_id", "toxic"))
    column_overrides = {
        "doc_id": col("doc_id") + 10**6,
        "text": concat("text", lit(" The end.")),
    }
    near_duplicates_df = (
        read_sample().filter("n_chars > 8000").withColumns(column_overrides)
    )
    data_dir = write_data_dir(read_sample().union(near_duplicates_df), labels, tmp_path)
    docs = queries.read_corpus_table(spark, data_dir)
    *filtered_dfs, encoded_df = run_pipeline_stages(spark, docs, data_dir, tmp_path)
    assert all(output.schema == docs.schema for output in filtered_dfs)
    non_toxic, exact_deduped, near_deduped, mixed = (
        to_tuples(df.select("doc_id", "text")) for df in filtered_dfs
    )

    retention_counts = Counter(
        (toxic, doc_id in dict(non_toxic)) for doc_id, toxic in labels
    )
    assert retention_counts[1, False] > 2 * retention_counts[1, True]
    assert retention_counts[0, True] > 50 * retention_counts[0, False]

    assert sorted(text for _, text in exact_deduped) == sorted(
        {text for _, text in non_toxic}
    )
    assert set(near_deduped) < set(exact_deduped) < set(non_toxic)
    fingerprints = [fingerprint(text.encode(), 3) % 2**64 for _, text in near_deduped]
    assert all(
        (left ^ right).bit_count() > 3 for left, right in combinations(fingerprints, 2)
    )
    assert set(mixed) < set(near_deduped) and set(Counter(mixed).values()) == {1, 2, 3}
    assert_rows_equal(
        pieces.decode(encoded_df, queries.load_production_tokenizer(spark)).select(
            "doc_id", "text"
        ),
        mixed,
    )
    assert_rows_equal(corpus_pipeline.run(spark, data_dir), to_tuples(encoded_df))


def test_every_stage_handles_edge_case_rows(spark, odd_docs, tmp_path):
    labels = [(1, 1), (4, 0), (4, 0), (5, 0), (8, None), (None, 1)]
    data_dir = write_data_dir(odd_docs, labels, tmp_path)
    *filtered_dfs, encoded_df = (
        stage(spark, odd_docs, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(output.columns == odd_docs.columns for output in filtered_dfs)
    assert [output.count() for output in filtered_dfs[:3]] == [13, 9, 8]
    assert filtered_dfs[3].filter("source IS DISTINCT FROM 'a'").count() == 3 * 9
    assert encoded_df.filter("lossless").count() == 13


def test_every_stage_handles_invalid_utf8_and_arbitrary_column_types(
    spark, no_docs, tmp_path
):
    # The text is deliberately malformed: byte 0xFF never appears in valid UTF-8.
    docs = spark.range(1).selectExpr(
        "7 AS doc_id",
        "CAST(X'6162FF2063' AS STRING) AS text",
        "'web' AS source",
        "TIMESTAMP '2025-11-02 01:30:00' AS crawled",
        "map('k', array(1.5)) AS extras",
        "named_struct('row', NULL) AS nested",
    )
    data_dir = write_data_dir(no_docs, [], tmp_path)
    expected_metadata = docs.drop("text").collect()
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, docs, data_dir).select(docs.drop("text").columns).collect()
            == expected_metadata
        )
    assert pseudonymise(docs, b"key").first()["text"] == "ab\ufffd c"


def test_empty_corpus_returns_no_rows(spark, no_docs, tmp_path):
    assert (
        to_tuples(corpus_pipeline.run(spark, write_data_dir(no_docs, [], tmp_path)))
        == []
    )
