"""Join helpers that broadcast tables only when known to be small and handle skew otherwise."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from playtally import settings
from playtally.functions.numbers import sum_or_zero
from playtally.operators.frequent import find_hot_keys
from playtally.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Estimated bytes per field in a broadcast row, excluding variable-length data.
FIELD_BYTES = 16
SIZE_METRIC = "lookup_bytes"
# Use several salts per shuffle partition to even out the hash distribution.
SALTS_PER_PARTITION = 4


class Weighed(NamedTuple):
    """A materialized DataFrame and whether its measured size fits the broadcast threshold."""

    rows: DataFrame
    fits: bool

    @classmethod
    def of(cls, rows: DataFrame) -> "Weighed":
        """Materialize and measure the rows rather than trust file sizes or Spark's estimates."""
        observed = rows.observe(SIZE_METRIC, sum_or_zero(_estimate_row_bytes(rows)))
        materialized = materialize(observed)
        # Read the metric from the query execution: a busy cluster can drop listener events.
        metric = observed._jdf.queryExecution().observedMetrics().get(SIZE_METRIC)
        size = (
            metric.get().getLong(0)
            if metric.isDefined()
            else estimate_size_bytes(materialized)
        )
        return cls(materialized, _within_broadcast_threshold(materialized, size))

    @property
    def lookup(self) -> DataFrame:
        """The DataFrame with a broadcast hint if it fits, or a sort-merge join hint otherwise."""
        return broadcast(self.rows) if self.fits else self.rows.hint("merge")


def weighed_lookup(rows: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint only if it fits the threshold.

    Larger tables use a sort-merge join regardless of Spark's estimate. Once materialized, they
    enter the join through a plain exchange, which lets AQE split the other side's hot keys.
    """
    return Weighed.of(rows).lookup


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, using null-safe equality.

    If the keys are small enough to broadcast, unmatched rows are dropped without a shuffle.
    """
    lookup = weighed_lookup(
        keys.distinct().toDF(*(f"_wanted_{name}" for name in keys.columns))
    )
    conditions = [col(name).eqNullSafe(col(f"_wanted_{name}")) for name in keys.columns]
    return rows.join(lookup, conditions, "semi")


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the rows fit the broadcast threshold, measuring them in one pass."""
    return _within_broadcast_threshold(rows, estimate_size_bytes(rows))


def _within_broadcast_threshold(rows: DataFrame, size: int) -> bool:
    limit = settings.broadcast_bytes(rows.sparkSession)
    logger.info(
        "lookup of %s takes %d bytes; the broadcast limit is %d",
        rows.columns,
        size,
        limit,
    )
    return size <= limit


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of the rows in a single pass."""
    return rows.agg(sum_or_zero(_estimate_row_bytes(rows))).first()[0]


def _estimate_row_bytes(rows: DataFrame) -> Column:
    lengths = (
        coalesce(octet_length(col(field.name).cast("string")), lit(0))
        for field in rows.schema
        if isinstance(
            field.dataType, StringType | BinaryType | ArrayType | MapType | StructType
        )
    )
    return sum(lengths, lit(FIELD_BYTES * len(rows.columns)).cast("long"))


def salted_join(
    facts: DataFrame, dimension: DataFrame, on: list[str], how: str
) -> DataFrame:
    """Inner- or left-join facts skewed on the first ``on`` column to a dimension of any size.

    Facts with a hot key are spread across shuffle partitions, and only the dimension rows for those
    keys are replicated. The salt hashes the row and its partition ID, so it is stable across task
    retries and exact duplicates in different partitions are still spread out.
    """
    hot_keys = find_hot_keys(facts, on[0])
    if not hot_keys:
        return facts.join(dimension, on, how)
    salts = SALTS_PER_PARTITION * int(
        facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salts_per_key = when(col(on[0]).isin(hot_keys), salts).otherwise(1)
    salted = facts.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), "*"), salts_per_key)
    )
    replicated = dimension.withColumn(
        "_salt", explode(sequence(lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def sparse_left_join(facts: DataFrame, dimension: Weighed, key: str) -> DataFrame:
    """Left-join batch or streaming facts to a dimension that few of them match.

    If the dimension is too large to broadcast, a bitmap of its hashed keys, sized to the threshold,
    is broadcast instead. Only possible matches are shuffled, with hot keys salted for batch input.
    """
    if dimension.fits:
        return facts.join(dimension.lookup, key, "left")

    def shuffle_join(rows: DataFrame) -> DataFrame:
        if rows.isStreaming:
            return rows.join(dimension.lookup, key, "left")
        return salted_join(rows, dimension.lookup, [key], "left")

    candidates, unmatched = split_by_key_bitmap(facts, dimension.rows.select(key))
    if unmatched is None:
        return shuffle_join(candidates)
    return shuffle_join(candidates).unionByName(unmatched, allowMissingColumns=True)


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows, without shuffling them, into possible matches and non-matches for ``keys``.

    The filter is a bitmap of hashed keys sized to the broadcast threshold, so the key columns must
    have the same types on both sides. Returns ``(rows, None)`` if no bitmap fits the threshold.
    """
    num_words = settings.broadcast_bytes(rows.sparkSession) // (2 * FIELD_BYTES)
    if not num_words:
        return rows, None
    word_index = pmod(xxhash64(*keys.columns), lit(num_words)).alias("_word")
    bit_index = pmod(F.hash(*keys.columns), lit(64))
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = keys.groupBy(word_index).agg(bit_or(bit_mask).alias("_bits"))
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    may_match = bit_get(zeroifnull("_bits"), bit_index) == 1
    candidates = probed.filter(may_match).drop("_word", "_bits")
    return candidates, probed.filter(~may_match).drop("_word", "_bits")


def left_join_many(
    left: DataFrame, right: DataFrame, key: str, hot_keys: list
) -> DataFrame:
    """Run a one-to-many left join with a skewed right side. Left keys must be unique and non-null.

    AQE cannot split the right side of a left join, so the left rows for ``hot_keys`` (one per key)
    are broadcast to avoid shuffling the matching right rows.
    """
    if not hot_keys:
        return left.join(right, key, "left")
    left = materialize(left)
    is_hot = col(key).isin(hot_keys)
    non_skewed = left.filter(~is_hot).join(right.filter(~is_hot), key, "left")
    return non_skewed.unionByName(
        broadcast(left.filter(is_hot)).join(right.filter(is_hot), key)
    )
