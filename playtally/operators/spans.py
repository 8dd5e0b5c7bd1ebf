"""Sessionization of overlapping or nearby time spans."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from playtally.functions.times import to_ticks
from playtally.operators.frequent import find_hot_keys
from playtally.operators.joins import weighed_lookup


def merge_spans(
    spans: DataFrame, key: str, gap: timedelta, measures: Sequence[Column]
) -> DataFrame:
    """Merge each key's spans (``start``, ``end``) into runs when they are at most ``gap`` apart.

    Returns one row per run with the key, ``start``, ``end``, and the aggregates in ``measures``.

    Non-skewed keys need one shuffle. Hot keys are pre-aggregated into time slots of width ``gap``:
    spans that start in the same slot always share a run, so only one row per slot is sorted.
    """

    def aggregate_runs(df: DataFrame) -> DataFrame:
        runs = df.groupBy(key, "run").agg(F.max("end").alias("end"), *measures)
        return runs.withColumnRenamed("run", "start")

    hot_keys = find_hot_keys(spans, key)
    if not hot_keys:
        return aggregate_runs(_with_run_start(spans, key, gap))

    is_hot = col(key).isin(hot_keys)
    hot_spans = spans.filter(is_hot).withColumn("slot", to_ticks(col("start"), gap))
    slots = hot_spans.groupBy(key, "slot").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    slot_runs = weighed_lookup(
        _with_run_start(slots, key, gap).select(key, "slot", "run")
    )
    return aggregate_runs(_with_run_start(spans.filter(~is_hot), key, gap)).unionByName(
        aggregate_runs(hot_spans.join(slot_runs, [key, "slot"]))
    )


def _with_run_start(spans: DataFrame, key: str, gap: timedelta) -> DataFrame:
    """Add a ``run`` column with the start time of each span's run."""
    window = Window.partitionBy(key).orderBy("start")
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    run_start = when(
        coalesce(col("start") > max_end + lit(gap), lit(True)), col("start")
    )
    return spans.withColumn("run", run_start).withColumn(
        "run", F.max("run").over(window)
    )
