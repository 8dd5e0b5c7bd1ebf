"""Interval analysis of viewings: user sessions and service-wide peak concurrency."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    struct,
)

from playtally.functions.times import (
    HOUR,
    MICROSECOND,
    MINUTE,
    SECOND,
    from_ticks,
    to_ticks,
)
from playtally.functions.viewing import play_seconds
from playtally.operators.joins import weighed_lookup
from playtally.operators.ranking import most_frequent_value
from playtally.operators.spans import merge_spans
from playtally.plans.cleaning import drop_null_timestamps

SESSION_GAP = timedelta(minutes=30)
SESSION_BOUNDS = {"start": "session_start", "end": "session_end"}


def build_play_intervals(viewings: DataFrame) -> DataFrame:
    """Return ``start``, ``watch_seconds`` and ``end`` for each viewing that has a timestamp."""
    return (
        drop_null_timestamps(viewings)
        .select(
            "user_id",
            "movie_id",
            col("timestamp").alias("start"),
            play_seconds(col("watch_time")).alias("watch_seconds"),
        )
        .withColumn("end", col("start") + lit(SECOND) * col("watch_seconds"))
    )


def viewing_sessions(viewings: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Group each user's viewings into sessions, splitting on inactivity longer than ``gap``."""
    agg_exprs = [
        count("*").alias("viewings"),
        F.sum("watch_seconds").alias("watch_seconds"),
        count_distinct("movie_id").alias("titles"),
    ]
    return merge_spans(
        build_play_intervals(viewings), "user_id", gap, agg_exprs
    ).withColumnsRenamed(SESSION_BOUNDS)


def peak_concurrency(viewings: DataFrame) -> DataFrame:
    """Return the peak number of concurrent plays per clock hour and when it was first reached.

    A first pass aggregates starts and ends per minute to prune minutes that cannot contain a peak.
    Only events in the remaining minutes are shuffled, and each window partition over those events
    covers a single minute.
    """
    deltas = _build_concurrency_deltas(viewings)
    running_total = F.sum("change").over(Window.partitionBy("minute").orderBy("at"))
    return (
        deltas.join(weighed_lookup(_find_peak_candidate_minutes(deltas)), "minute")
        .groupBy("hour", "minute", "opening", "at")
        .agg(F.sum("change").alias("change"))
        .withColumn("playing", col("opening") + running_total)
        .groupBy("hour")
        .agg(
            F.max("playing").alias("peak_plays"),
            most_frequent_value("at", "playing").alias("at"),
        )
        .select(
            from_ticks(col("hour"), MICROSECOND).alias("hour_start"),
            "peak_plays",
            from_ticks(col("at"), MICROSECOND).alias("peak_at"),
        )
    )


def _build_concurrency_deltas(viewings: DataFrame) -> DataFrame:
    """Emit a ``change`` of +1 at each play's start and -1 at its end, timed in microsecond ticks.

    Plays are split at hour boundaries, so each hour starts from zero and is computed independently.
    """
    hour, minute, second = (unit // MICROSECOND for unit in (HOUR, MINUTE, SECOND))
    start = col("start")
    end = col("end")
    event_time = col("at")
    start_event = struct(greatest(start, "hour").alias("at"), lit(1).alias("change"))
    end_event = struct(end.alias("at"), lit(-1).alias("change"))
    return (
        build_play_intervals(viewings)
        .filter(col("watch_seconds") > 0)
        .withColumn("start", to_ticks(start, MICROSECOND))
        .withColumn("end", start + col("watch_seconds") * second)
        .withColumn("hour", explode(sequence(start - start % hour, end - 1, lit(hour))))
        .select("hour", inline(array(start_event, end_event)))
        .filter(event_time < col("hour") + hour)
        .withColumn("minute", event_time - event_time % minute)
    )


def _find_peak_candidate_minutes(deltas: DataFrame) -> DataFrame:
    """Return the minutes that may contain their hour's peak, with their ``opening`` concurrency.

    Opening concurrency plus the number of starts is an upper bound for a minute, and the closing
    concurrency of any minute is a lower bound for the hour's peak.
    """
    hour_window = Window.partitionBy("hour")
    return (
        deltas.groupBy("hour", "minute")
        .agg(F.sum("change").alias("net"), count_if(col("change") > 0).alias("starts"))
        .withColumn("closing", F.sum("net").over(hour_window.orderBy("minute")))
        .withColumn("opening", col("closing") - col("net"))
        .withColumn("reached", F.max("closing").over(hour_window))
        .filter(col("opening") + col("starts") >= col("reached"))
        .select("minute", "opening")
    )
