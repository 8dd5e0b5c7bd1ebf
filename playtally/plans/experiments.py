"""A/B test analysis: attribute viewings to arms and compare each arm with its control."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    lit,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from playtally.functions.times import to_ticks
from playtally.operators.joins import salted_join
from playtally.plans.cleaning import drop_null_timestamps

CONTROL_ARM = "control"
OUTCOME_WINDOW = timedelta(days=14)
ATTRIBUTION_WINDOW = timedelta(days=7)
ATTRIBUTED_COLUMNS = ("movie_id", "timestamp", "watch_time")


def filter_valid_assignments(assignments: DataFrame) -> DataFrame:
    """Drop assignments with a null user id or arm."""
    return assignments.filter(col("user_id").isNotNull() & col("arm").isNotNull())


def get_participants(assignments: DataFrame) -> DataFrame:
    """Return each user's earliest assignment per experiment, excluding users in multiple arms."""
    return (
        filter_valid_assignments(assignments)
        .groupBy("experiment", "user_id")
        .agg(
            F.min("arm").alias("arm"),
            F.max("arm").alias("last_arm"),
            F.min("assigned_at").alias("assigned_at"),
        )
        .filter(col("arm") == col("last_arm"))
        .drop("last_arm")
    )


def attribute_viewings(
    assignments: DataFrame, viewings: DataFrame, window: timedelta = ATTRIBUTION_WINDOW
) -> DataFrame:
    """Join each assignment to the user's viewings that start within ``window`` after it.

    This is a binned range join: bins are one window long, so each assignment spans at most two.
    Joining on user and bin compares only rows that are close in time, even for users with many
    rows on both sides.
    """
    assigned_at = col("assigned_at")
    event_time = col("timestamp")
    start_bin = to_ticks(assigned_at, window)
    binned_assignments = assignments.withColumn(
        "period", explode(array(start_bin, start_bin + 1))
    )
    plays = drop_null_timestamps(viewings).select(
        "user_id", *ATTRIBUTED_COLUMNS, to_ticks(event_time, window).alias("period")
    )
    return (
        salted_join(plays, binned_assignments, ["user_id", "period"], "inner")
        .filter((event_time >= assigned_at) & (event_time < assigned_at + lit(window)))
        .select("experiment", "arm", "user_id", "assigned_at", *ATTRIBUTED_COLUMNS)
    )


def experiment_readout(
    assignments: DataFrame, viewings: DataFrame, window: timedelta = OUTCOME_WINDOW
) -> DataFrame:
    """Compute each arm's mean minutes per user and Welch's t-statistic against the control.

    Only viewings within ``window`` after a user's first assignment are counted.
    """
    participants = get_participants(assignments)
    key_cols = ["experiment", "arm", "user_id"]
    bounds = (agg_func("assigned_at").cast("string") for agg_func in (F.min, F.max))
    earliest, latest = (
        lit(text).cast("timestamp_ntz") for text in assignments.agg(*bounds).first()
    )
    # Literal bounds allow predicate pushdown, so the scan skips logs outside the overall test period.
    viewings = viewings.filter(col("timestamp").between(earliest, latest + lit(window)))
    # Add a zero row per participant to retain users with no viewings without an outer join.
    outcomes = (
        attribute_viewings(participants, viewings, window)
        .select(*key_cols, "watch_time")
        .unionByName(participants.select(*key_cols, lit(0.0).alias("watch_time")))
        .groupBy(*key_cols)
        .agg(F.sum("watch_time").alias("minutes"))
    )
    arm_stats = outcomes.groupBy("experiment", "arm").agg(
        count("*").alias("user_count"),
        avg("minutes").alias("mean_minutes"),
        stddev_samp("minutes").alias("stddev_minutes"),
    )

    is_control = col("arm") == CONTROL_ARM

    def get_control_value(metric: Column) -> Column:
        return F.max(when(is_control, metric)).over(Window.partitionBy("experiment"))

    mean = col("mean_minutes")
    variance_of_mean = col("stddev_minutes") ** 2 / col("user_count")
    difference = when(~is_control, mean - get_control_value(mean))
    standard_error = sqrt(variance_of_mean + get_control_value(variance_of_mean))
    return arm_stats.withColumns(
        {
            "difference": difference,
            "t_statistic": try_divide(difference, standard_error),
        }
    )
