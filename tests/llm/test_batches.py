"""Tests for the helpers that process Arrow batches within Spark tasks."""

import pyarrow as pa
from pyspark.sql.functions import col

from playtally.llm import batches
from playtally.llm.columns import bounded_sample
from tests.helpers import to_tuples


def test_slices_respect_size_limit_and_preserve_values(monkeypatch):
    monkeypatch.setattr(batches, "SLICE_BYTES", 100)
    texts = ["x" * size for size in (10, 500, 0, 30, 30, 30, 30, 30)]
    chunks = list(batches.iter_slices(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


def test_groups_are_not_split_across_batches():
    input_batches = (
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 2], [2], [3, 4])
    )
    rebatched_keys = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_group(input_batches, ["key"])
    ]
    assert rebatched_keys == [[1, 1, 1], [2, 2, 3], [4]]


def test_split_words_extracts_alphanumeric_tokens():
    texts = pa.array([" Ça va, “B2”!\n", "...", None])
    assert batches.split_words(texts).to_pylist() == [["ça", "va", "b2"], None, None]


def test_udf_is_evaluated_once_when_its_output_is_filtered(spark):
    doubled_df = batches.with_computed_columns(
        spark.range(4), col("id"), lambda ids: [2 * ids.to_numpy()], "twice long"
    ).filter("twice > 2")
    assert to_tuples(doubled_df) == [(2, 4), (3, 6)]
    assert (
        doubled_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        == 1
    )


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 50, "id")
        for num_partitions in (1, 7)
    )
    assert len(to_tuples(single_partition_df)) == 50
    assert to_tuples(single_partition_df) == to_tuples(multi_partition_df)
