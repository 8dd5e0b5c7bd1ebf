"""Data quality checks on the raw inputs, and reconciliation of the stored marts against them."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from playtally.functions.numbers import decimal_number, nan_to_null, sum_if, sum_or_zero
from playtally.functions.times import DAY, HOUR, WEEK
from playtally.operators.frames import union_all
from playtally.operators.joins import weighed_lookup
from playtally.plans.cleaning import clean_watch_logs, drop_null_timestamps
from playtally.plans.dimensions import count_listings, count_profiles
from playtally.plans.marts import left_join_multiplicity
from playtally.schemas import WATCH_LOGS_SCHEMA, Inputs, Marts

DELAY_THRESHOLDS = {
    "within_6_hours": 6 * HOUR,
    "within_1_day": DAY,
    "within_7_days": WEEK,
}
MAX_ARRIVAL_DELAY = 30 * DAY


def is_late() -> Column:
    """Return whether a log row was received more than 24 hours after its event time."""
    return col("received_at") > col("timestamp") + lit(DAY)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the name and row count of each table."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and null counts for every column, scanning each table once."""
    return union_all(
        df.agg(
            count("*").alias("row_count"),
            *(count_if(col(column).isNull()).alias(column) for column in df.columns),
        )
        .unpivot("row_count", df.columns, "column_name", "null_count")
        .select(lit(name).alias("table_name"), "column_name", "row_count", "null_count")
        for name, df in tables.items()
    )


def check_input_quality(raw_inputs: Inputs) -> DataFrame:
    """Count, per check, the raw rows that cleaning would drop or fill, or that would distort the marts."""
    movie_checks = {
        "null_genre": isnull("genre"),
        "missing_duration": decimal_number(col("duration")).isNull(),
    }
    user_checks = {
        f"null_{name}": isnull(name) for name in ("signup_date", "country", "age_group")
    }
    failure_counts = {
        "watch_logs": _count_log_failures(raw_inputs),
        "movies": _count_dimension_failures(
            raw_inputs.movies, "movie_id", movie_checks
        ),
        "users": _count_dimension_failures(raw_inputs.users, "user_id", user_checks),
    }
    return union_all(
        counts.agg(*(sum_or_zero(column).alias(column) for column in counts.columns))
        .unpivot("total_rows", None, "check_name", "failing_rows")
        .select(
            lit(name).alias("table_name"), "check_name", "failing_rows", "total_rows"
        )
        for name, counts in failure_counts.items()
    )


def _count_log_failures(raw_inputs: Inputs) -> DataFrame:
    """Compute partial failure counts per check in one scan, grouping duplicates first, then by user."""
    occurrences = col("copies")
    distinct_rows = raw_inputs.watch_logs.groupBy(*WATCH_LOGS_SCHEMA).agg(
        count("*").alias("copies"),
        count_if(col("timestamp") > col("received_at")).alias("future_timestamp"),
        count_if(is_late()).alias("late"),
    )
    checks = {
        "null_user_id": isnull("user_id"),
        "null_movie_id": isnull("movie_id"),
        "null_timestamp": isnull("timestamp"),
        "missing_watch_time": nan_to_null(col("watch_time")).isNull(),
        "negative_watch_time": col("watch_time") < 0,
        "unknown_movie": isnotnull("movie_id") & isnull("listings"),
    }
    is_unknown_user = isnotnull("user_id") & isnull("profiles")
    return (
        distinct_rows.join(
            weighed_lookup(count_listings(raw_inputs.movies)), "movie_id", "left"
        )
        .groupBy("user_id")
        .agg(
            F.sum(occurrences).alias("total_rows"),
            F.sum(occurrences - 1).alias("repeated"),
            F.sum("future_timestamp").alias("future_timestamp"),
            F.sum("late").alias("late"),
            *(
                sum_if(is_invalid, occurrences).alias(name)
                for name, is_invalid in checks.items()
            ),
        )
        .join(count_profiles(raw_inputs.users), "user_id", "left")
        .withColumn("unknown_user", when(is_unknown_user, col("total_rows")))
        .drop("user_id", "profiles")
    )


def _count_dimension_failures(
    dimension: DataFrame, key: str, checks: Mapping[str, Column]
) -> DataFrame:
    """Compute partial failure counts per check, with one row per key."""
    return (
        dimension.groupBy(key)
        .agg(
            count("*").alias("total_rows"),
            count_if(isnull(key)).alias(f"null_{key}"),
            greatest(count(key) - 1, lit(0)).alias("repeated_id"),
            *(count_if(is_invalid).alias(name) for name, is_invalid in checks.items()),
        )
        .drop(key)
    )


def compute_arrival_delays(
    viewings: DataFrame, max_delay: timedelta = MAX_ARRIVAL_DELAY
) -> DataFrame:
    """Compute the share of viewings received within each delay threshold, per event date.

    The latest arrival in the log is used as the current time. A share is null until its threshold
    has elapsed since the end of the day. It may still decrease until ``max_delay`` has elapsed, at
    which point ``is_final`` is true. Viewings received before their event time have an unknown
    delay and are counted separately as ``clock_ahead``.
    """
    delay = col("received_at") - col("timestamp")
    zero_delay = lit(timedelta(0))
    daily_counts = (
        drop_null_timestamps(viewings)
        .groupBy(col("timestamp").cast("date").alias("date"))
        .agg(
            count("*").alias("viewings"),
            count_if(delay < zero_delay).alias("clock_ahead"),
            *(
                count_if(delay.between(zero_delay, lit(threshold))).alias(name)
                for name, threshold in DELAY_THRESHOLDS.items()
            ),
            F.max("received_at").alias("last_arrival"),
        )
    )

    def has_elapsed(duration: timedelta) -> Column:
        latest_arrival = F.max("last_arrival").over(Window.partitionBy())
        return col("date").cast("timestamp_ntz") + lit(DAY + duration) <= latest_arrival

    eligible_count = col("viewings") - col("clock_ahead")
    shares = {
        name: when(
            has_elapsed(DELAY_THRESHOLDS[name]), try_divide(name, eligible_count)
        )
        for name in DELAY_THRESHOLDS
    }
    return daily_counts.withColumns(shares | {"is_final": has_elapsed(max_delay)})


def check_referential_integrity(raw_inputs: Inputs) -> DataFrame:
    """Find log ids with no dimension row (``orphan``) or several (``copied`` or ``conflicting``)."""
    viewings = clean_watch_logs(raw_inputs.watch_logs)
    return _find_key_violations(
        viewings, raw_inputs.movies, "movies", "movie_id"
    ).unionByName(_find_key_violations(viewings, raw_inputs.users, "users", "user_id"))


def _find_key_violations(
    viewings: DataFrame, dimension: DataFrame, dimension_name: str, key: str
) -> DataFrame:
    key_counts = (
        dimension.groupBy(*dimension.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("rows"), count("*").alias("variants"))
    )
    match_count = zeroifnull("rows")
    violation_type = (
        when(match_count == 0, "orphan")
        .when(col("variants") == 1, "copied")
        .otherwise("conflicting")
    )
    return (
        viewings.groupBy(key)
        .agg(count("*").alias("viewings"))
        .join(key_counts, key, "left")
        .filter(match_count != 1)
        .select(
            lit(dimension_name).alias("dimension"),
            col(key).alias("id"),
            violation_type.alias("problem"),
            match_count.alias("dimension_rows"),
            "viewings",
            (col("viewings") * (left_join_multiplicity("rows") - 1)).alias(
                "surplus_rows"
            ),
        )
    )


def reconcile_marts(raw_inputs: Inputs, marts: Marts) -> DataFrame:
    """Reconcile the raw log's row count with the three marts that count viewings.

    A mart is ``balanced`` if its viewing count equals the log's row count, minus rows ``dropped`` by
    cleaning and ``unmatched`` in joins, plus the ``surplus`` from duplicate ids. Expected counts are
    derived from the raw inputs alone, independently of the code that builds the marts.
    """
    is_valid, row_count = col("kept"), col("rows")
    match_counts = (
        raw_inputs.watch_logs.join(
            weighed_lookup(count_listings(raw_inputs.movies)), "movie_id", "left"
        )
        .withColumn("kept", isnotnull("user_id") & isnotnull("movie_id"))
        .groupBy("user_id", "kept", "listings")
        .agg(count("*").alias("rows"))
        .join(count_profiles(raw_inputs.users), "user_id", "left")
        .groupBy("kept", "listings", "profiles")
        .agg(F.sum(row_count).alias("rows"))
    )
    summary_weight = left_join_multiplicity("listings") * left_join_multiplicity(
        "profiles"
    )
    weights = {
        "watch_summary": summary_weight,
        "user_engagement": summary_weight * left_join_multiplicity("profiles"),
        "genre_trends": zeroifnull(col("listings") * col("profiles")),
    }
    expected = match_counts.withColumns(weights).unpivot(
        [is_valid, row_count], list(weights), "mart", "weight"
    )

    count_exprs = {
        "watch_summary": count("*"),
        "user_engagement": F.sum("watch_count"),
        "genre_trends": F.sum("watch_count"),
    }
    actual = (
        getattr(marts, name).agg(lit(name).alias("mart"), count_expr.alias("found"))
        for name, count_expr in count_exprs.items()
    )

    weight = col("weight")
    expected_total = (
        col("log_rows") - col("dropped") - col("unmatched") + col("surplus")
    )
    return (
        union_all([expected, *actual])
        .groupBy("mart")
        .agg(
            sum_or_zero(row_count).alias("log_rows"),
            sum_if(~is_valid, row_count).alias("dropped"),
            sum_if(is_valid & (weight == 0), row_count).alias("unmatched"),
            sum_if(is_valid & (weight > 1), row_count * (weight - 1)).alias("surplus"),
            sum_or_zero("found").alias("mart_viewings"),
        )
        .withColumn("balanced", col("mart_viewings") == expected_total)
    )
