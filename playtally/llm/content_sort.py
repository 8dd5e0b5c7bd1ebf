"""Sort-based exact deduplication that compares the full text of adjacent rows."""

from collections.abc import Callable
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_replace,
    sha2,
    size,
    struct,
    substring,
    trim,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from playtally.llm.batches import Batches, find_run_starts
from playtally.llm.columns import pack_rows, text_or_empty
from playtally.operators.joins import weighed_lookup
from playtally.sources.workspace import materialize

Normaliser = Callable[[Column], Column]
Keep = Literal["smallest", "largest"]

SPLITTER_BYTES = 48


def unchanged(text: Column) -> Column:
    """Return the text unchanged, for byte-for-byte comparison."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return trim(regexp_replace(lower(text), r"(?U)\s+", " "))


def find_exact_duplicate_groups(
    docs_df: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Rows are grouped by byte-identical normalised text, with null treated as empty. Exactly one row
    per group is kept, the one with the smallest or largest id, even if that row is duplicated. A
    null id is kept only if the group has no non-null ids. Other columns are ignored.
    """
    runs_df = _build_duplicate_runs(
        docs_df.select("doc_id", "text"), normalise, keep, sha2("content", 256)
    )
    return runs_df.select("*", posexplode("doc_ids").alias("place", "doc_id")).select(
        "doc_id",
        "keep_id",
        "group_size",
        (col("leads") & (col("place") == 0)).alias("kept"),
        col("first").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, normalise: Normaliser = unchanged, keep: Keep = "smallest"
) -> DataFrame:
    """Deduplicate to the rows kept by ``find_exact_duplicate_groups``, preserving all columns."""
    return (
        _build_duplicate_runs(docs_df, normalise, keep, col("row"))
        .filter("leads")
        .select("first.*")
    )


def _build_duplicate_runs(
    docs_df: DataFrame, normalise: Normaliser, keep: Keep, payload: Column
) -> DataFrame:
    """Return one row per run of adjacent duplicates, with its first row's ``payload`` as ``first``.

    Range boundaries are sampled from a text prefix, which bounds their size. A checksum spreads
    texts with a long common prefix across partitions, and the id does the same for hot keys.
    Both affect only partitioning and ordering: equality is always checked on the full text.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")

    def build_sort_key(doc_id: Column) -> Column:
        return struct(
            doc_id.isNull(), doc_id if keep == "smallest" else bitwise_not(doc_id)
        )

    content = normalise(text_or_empty("row.text")).cast("binary")
    partition_cols = {
        "lead": substring(content, 1, SPLITTER_BYTES),
        "checksum": xxhash64(content),
    }
    doc_id = col("row.doc_id")
    sorted_df = (
        pack_rows(docs_df)
        .withColumns(partition_cols)
        .repartitionByRange(*partition_cols, doc_id)
        .withColumn("content", content)
        .sortWithinPartitions(*partition_cols, "content", build_sort_key(doc_id))
        .select("checksum", "content", doc_id, payload.alias("first"))
    )
    ids_type = ArrayType(sorted_df.schema["doc_id"].dataType)
    schema = (
        StructType([sorted_df.schema["first"]])
        .add("doc_ids", ids_type)
        .add("cut_content", "binary")
    )
    runs_df = sorted_df.mapInArrow(_collapse_adjacent_duplicates, schema)
    indexed_df = materialize(runs_df.withColumn("run", monotonically_increasing_id()))
    return _merge_boundary_runs(indexed_df, build_sort_key)


def _collapse_adjacent_duplicates(batches: Batches) -> Batches:
    """Collapse each batch into runs, keeping the content of boundary runs that may span batches."""
    for batch in filter(len, batches):
        starts = find_run_starts(batch["content"])
        checksums = batch["checksum"].to_numpy()[starts]
        is_interior = (checksums != checksums[0]) & (checksums != checksums[-1])
        runs = {
            "first": batch["first"].take(starts),
            "doc_ids": pa.ListArray.from_arrays(
                np.append(starts, len(batch)), batch["doc_id"]
            ),
            "cut_content": batch["content"].take(pa.array(starts, mask=is_interior)),
        }
        yield pa.record_batch(runs)


def _merge_boundary_runs(
    runs_df: DataFrame, build_sort_key: Callable[[Column], Column]
) -> DataFrame:
    """Add each group's ``keep_id`` and ``group_size``; ``leads`` flags the run with the kept row."""
    first_id = col("doc_ids")[0]
    run_size = size("doc_ids").cast("long")
    is_boundary = col("cut_content").isNotNull()
    interior_df = runs_df.filter(~is_boundary).withColumns(
        {"keep_id": first_id, "group_size": run_size, "leads": lit(True)}
    )
    canonical = F.min(struct(build_sort_key(first_id), "run", first_id.alias("doc_id")))
    groups_df = (
        runs_df.filter(is_boundary)
        .groupBy("cut_content")
        .agg(
            canonical["doc_id"].alias("keep_id"),
            canonical["run"].alias("leading_run"),
            F.sum(run_size).alias("group_size"),
        )
    )
    boundary_df = runs_df.filter(is_boundary).join(
        weighed_lookup(groups_df), "cut_content"
    )
    boundary_df = boundary_df.withColumn("leads", col("run") == col("leading_run"))
    return interior_df.unionByName(boundary_df.drop("leading_run"))
