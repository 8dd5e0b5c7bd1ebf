"""Near-duplicate detection using SimHash fingerprints and a binary trie self-join."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    row_number,
    struct,
    xxhash64,
)

from playtally.llm.batches import with_computed_columns
from playtally.llm.columns import pack_rows, text_or_empty
from playtally.llm.hamming_trie import FINGERPRINT_BITS, find_spanning_edges
from playtally.operators.graphs import connected_components
from playtally.operators.joins import (
    Weighed,
    null_safe_semi_join,
    salted_join,
    sparse_left_join,
)
from playtally.sources.workspace import materialize

SEED = 42
SHINGLES_PER_STEP = 50_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_rows_per_task: int = 200_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (a long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is identified by its smallest id. Exact duplicates share a fingerprint and enter the trie once.
    ``max_rows_per_task`` limits the fingerprints a task holds at once without affecting the result.

    Text that is null or has no words gets fingerprint zero and is linked normally. Duplicate rows
    are each returned. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored.
    """
    grouped = _assign_components(docs, shingle_words, max_distance, max_rows_per_task)
    return grouped.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_rows_per_task: int = 200_000,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id is kept, and row hashes break ties between equal or null ids. As
    long as the keep/drop decisions fit in a broadcast join, only duplicate rows' text is shuffled.
    """
    is_canonical = col("identity") == col("leader")
    decisions = Weighed.of(
        _assign_components(docs, shingle_words, max_distance, max_rows_per_task)
        .groupBy(col("identity").cast("string").alias("name"))
        .agg(bool_or(is_canonical).alias("leads"), count("*").alias("rows"))
        .filter(~col("leads") | (col("rows") > 1))
        .drop("rows")
    )
    join_key = _identity(col("row.doc_id"), text_or_empty("row.text")).cast("string")
    keyed_rows = pack_rows(docs).withColumn("name", join_key)
    unique_rows = sparse_left_join(keyed_rows, decisions, "name").filter(
        isnull("leads")
    )
    dedup_window = Window.partitionBy("name").orderBy(
        xxhash64(col("row").cast("string"))
    )
    deduplicated_rows = (
        null_safe_semi_join(keyed_rows, decisions.rows.filter("leads").select("name"))
        .withColumn("repeat", row_number().over(dedup_window))
        .filter(col("repeat") == 1)
    )
    return (
        unique_rows.select("row").union(deduplicated_rows.select("row")).select("row.*")
    )


def _identity(doc_id: Column, text: Column) -> Column:
    return struct(doc_id.alias("doc_id"), xxhash64(text).alias("checksum"))


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, max_rows_per_task: int
) -> DataFrame:
    """Map each row's ``identity`` (id and checksum) to its component's canonical one, ``leader``."""
    if shingle_words < 1 or not 0 <= max_distance <= FINGERPRINT_BITS:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 64"
        )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    hashed = with_computed_columns(
        texts,
        col("text").cast("binary"),
        partial(_fingerprint_batch, shingle_words),
        "fingerprint long",
    )
    identity = _identity(col("doc_id"), col("text")).alias("identity")
    rows = materialize(hashed.select("doc_id", "fingerprint", identity))

    sort_key = struct(isnull("doc_id").alias("unnamed"), "identity")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("claim"))
    )
    edges = find_spanning_edges(fingerprints, max_distance, max_rows_per_task)
    components = connected_components(edges, "one", "other").toDF("fingerprint", "root")
    with_roots = fingerprints.join(components, "fingerprint", "left")
    with_roots = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_ids = with_roots.groupBy("root").agg(
        F.min("claim")["identity"].alias("leader")
    )
    with_canonical = salted_join(
        with_roots.drop("claim"), materialize(canonical_ids), ["root"], "inner"
    )
    return salted_join(rows, with_canonical.drop("root"), ["fingerprint"], "inner")


def _fingerprint_batch(shingle_words: int, texts: pa.Array) -> list[list[int]]:
    return [[fingerprint(text, shingle_words) for text in texts.to_pylist()]]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed SimHash of UTF-8 text: bits set in over half its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle
    counts, and text shorter than a shingle is treated as one shingle.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_STEP].view("u1"))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )
