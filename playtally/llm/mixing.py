"""Mix sources to target weights by upsampling and downsampling their documents.

``compute_source_sizes`` measures the sources, ``assign_weights_by_name`` or
``assign_weights_round_robin`` assigns weights, ``compute_repetition_rates`` converts weights to
sampling rates, and ``resample_sources`` emits the documents. Only the sources table is shuffled, so
a skewed source adds no overhead. No task holds that entire table, so every host in a crawl can be
its own source. Null is treated as a separate source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.numbers import sum_if
from playtally.llm.columns import pack_rows, text_or_empty, uniform
from playtally.operators.joins import weighed_lookup
from playtally.sources.workspace import materialize


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace; return 0 for null or empty text."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def compute_source_sizes(docs_df: DataFrame, size: Column) -> DataFrame:
    """Sum ``size`` per ``source`` as ``source_size``, treating null as 0."""
    total = zeroifnull(F.sum(size)).alias("source_size")
    return materialize(docs_df.groupBy("source").agg(total))


def assign_weights_by_name(
    sources_df: DataFrame, weights: Mapping[str | None, float]
) -> DataFrame:
    """Add a ``weight`` column looked up by source name, defaulting to 0."""
    _validate_weights(weights.values())
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return sources_df.withColumn("weight", coalesce(*cases, lit(0.0)))


def assign_weights_round_robin(
    sources_df: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign ``weight`` round-robin to the sources, ordered by code point with nulls last."""
    _validate_weights(weights)
    weight = lit(list(map(float, weights)))[col("place") % len(weights)]
    indexed_df = _with_global_index(sources_df, asc_nulls_last("row.source"))
    return indexed_df.withColumn("row", col("row").withField("weight", weight)).select(
        "row.*"
    )


def _with_global_index(df: DataFrame, sort_key: Column) -> DataFrame:
    """Return each packed ``row`` with its zero-based index in the global sort order as ``place``.

    Rows are numbered within each range partition. Only the partition sizes are gathered in a single
    task and broadcast, and there is at most one per shuffle partition.
    """
    partitioned_df = materialize(
        pack_rows(df)
        .repartitionByRange(sort_key)
        .withColumn("range", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range")) - col("count")
    offsets_df = (
        partitioned_df.groupBy("range").count().select("range", offset.alias("offset"))
    )
    index = (
        col("offset")
        + row_number().over(Window.partitionBy("range").orderBy(sort_key))
        - 1
    )
    return partitioned_df.join(broadcast(offsets_df), "range").select(
        "row", index.alias("place")
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError("weights must be given, finite and not negative")


def compute_repetition_rates(
    sources_df: DataFrame, fraction: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute each weighted source's ``target`` size and sampling ``rate`` (target / size).

    ``fraction`` times the total size is allocated by weight. Each target is capped at ``max_rate``
    times the source size, and the excess is redistributed by weight while any source is below its
    cap. Sources with zero size or weight get a rate of 0.
    """
    sources_df = materialize(sources_df)
    size = col("source_size")
    uncapped_target = col("weight") * _solve_target_per_weight(
        sources_df, float(fraction), float(max_rate)
    )
    is_capped = (size > 0) & (col("target") >= max_rate * size)
    rate = when(is_capped, float(max_rate)).otherwise(
        zeroifnull(try_divide("target", size))
    )
    target = when(
        col("weight") > 0, least(uncapped_target, float(max_rate) * size)
    ).otherwise(0.0)
    return sources_df.withColumn("target", target).select(
        "source", "source_size", "weight", "target", rate.alias("rate")
    )


def _solve_target_per_weight(
    sources_df: DataFrame, fraction: float, max_rate: float
) -> float:
    """Return the target size per unit weight for uncapped sources, or infinity if there are none.

    Uses water-filling: each iteration runs one aggregation to redistribute the excess from capped
    sources. The level never decreases and has converged once an iteration caps no further sources.
    """
    size = col("source_size")
    weight = col("weight")
    level, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = (weight > 0) & (weight * level < max_rate * size)
        capped_total = max_rate * sum_if((weight > 0) & ~is_uncapped, size)
        uncapped_count, uncapped_weight, remaining_target = sources_df.agg(
            count_if(is_uncapped),
            sum_if(is_uncapped, weight),
            fraction * F.sum(size) - capped_total,
        ).first()
        if not uncapped_count:
            return float("inf")
        if uncapped_count == prev_uncapped_count:
            return level
        level = max(level, remaining_target / uncapped_weight)
        prev_uncapped_count = uncapped_count


def resample_sources(
    docs_df: DataFrame, rates_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Emit floor(rate) copies of each row, plus one more with probability rate - floor(rate).

    Sampling hashes the seed and ``doc_id`` (or the whole row if the id is null), so it is
    deterministic across reruns and task retries, and duplicate rows get the same number of copies.
    All columns are preserved and texts are not parsed. Sources not in ``rates_df`` are dropped.
    """
    row_key = coalesce("row.doc_id", xxhash64(col("row").cast("string")))
    base_copies = floor("rate")
    num_copies = base_copies + (
        uniform(seed, row_key) < col("rate") - base_copies
    ).cast("int")
    lookup_df = weighed_lookup(rates_df.select("source", "rate"))
    return (
        pack_rows(docs_df)
        .join(lookup_df, col("row.source").eqNullSafe(col("source")))
        .withColumn("copy", explode(array_repeat(lit(True), num_copies.cast("int"))))
        .select("row.*")
    )
