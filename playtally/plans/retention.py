"""Retention analyses: signup cohorts and weekly growth accounting."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lit,
    zeroifnull,
)

from playtally.functions.labels import month_label
from playtally.functions.numbers import sum_if
from playtally.functions.times import month_start, calendar_months_between
from playtally.operators.frames import expand_along_axis
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.dimensions import count_profiles
from playtally.plans.marts import get_user_active_weeks
from playtally.sources.workspace import materialize


def cohort_retention(engagement: DataFrame) -> DataFrame:
    """Compute retention by signup month from the user engagement mart.

    The mart contains only users with viewings, so the rate is always 1. Use
    :func:`compute_signup_retention` to include users with no viewings.
    """
    users_with_signup = engagement.filter(col("signup_date").isNotNull())
    return _aggregate_retention(
        users_with_signup.withColumn("signup_month", month_label(col("signup_date"))),
        weight=lit(1),
        active=col("watch_count") > 0,
    )


def compute_signup_retention(
    viewings: DataFrame, users: DataFrame, viewers_only: bool = False
) -> DataFrame:
    """Compute the share of each month's signups with any viewing. Duplicate profiles each count.

    With ``viewers_only``, this matches :func:`cohort_retention` without building the mart.
    """
    signups = users.filter(col("signup_date").isNotNull()).withColumn(
        "signup_month", month_label(col("signup_date"))
    )
    viewers = viewings.select("user_id").distinct().withColumn("watched", lit(True))
    cohort_members = count_profiles(signups, "signup_month").join(
        viewers, "user_id", "inner" if viewers_only else "left"
    )
    return _aggregate_retention(
        cohort_members, weight=col("profiles"), active=col("watched")
    )


def _aggregate_retention(
    cohort_members: DataFrame, weight: Column, active: Column
) -> DataFrame:
    return (
        cohort_members.groupBy("signup_month")
        .agg(
            F.sum(weight).alias("total_users"),
            sum_if(active, weight).alias("active_users"),
        )
        .withColumn("retention_rate", col("active_users") / col("total_users"))
    )


def compute_retention_curve(viewings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute monthly active users, minutes watched and retention for each cohort since signup.

    Only months that appear in the log are included. Users with multiple profiles are assigned to
    the cohort of their earliest signup.
    """
    cohort_members = (
        users.dropna(subset=["user_id", "signup_date"])
        .groupBy("user_id")
        .agg(month_start(F.min("signup_date")).alias("cohort"))
    )
    monthly_activity = materialize(
        drop_null_timestamps(viewings)
        .groupBy("user_id", month_start(col("timestamp")).alias("month"))
        .agg(F.sum("watch_time").alias("watch_time"))
        .join(cohort_members, "user_id", "left")
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_users"), F.sum("watch_time").alias("watch_time"))
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(
        count("*").alias("cohort_users")
    )
    return (
        expand_along_axis(cohort_sizes, monthly_activity, "month")
        .filter(col("month") >= col("cohort"))
        .join(monthly_activity, ["cohort", "month"], "left")
        .withColumns(
            {name: zeroifnull(name) for name in ("active_users", "watch_time")}
        )
        .select(
            month_label(col("cohort")).alias("signup_month"),
            calendar_months_between(col("cohort"), col("month")).alias("months_since"),
            "cohort_users",
            "active_users",
            "watch_time",
            (col("active_users") / col("cohort_users")).alias("retention_rate"),
        )
    )


def compute_growth_accounting(viewings: DataFrame) -> DataFrame:
    """Split weekly active users into new, retained and returned, and count lapsed users.

    A week with no activity is included only if it directly follows an active week and precedes
    the last active week.
    """
    previous_active_week = lag("week_start").over(
        Window.partitionBy("user_id").orderBy("week_start")
    )
    gap_days = col("days_away")
    segments = {
        "active_users": lit(True),
        "new_users": gap_days.isNull(),
        "retained_users": gap_days == 7,
        "returned_users": gap_days > 7,
    }
    weekly_counts = (
        get_user_active_weeks(viewings)
        .withColumn("days_away", datediff("week_start", previous_active_week))
        .groupBy(col("week_start").alias("active_week"))
        .agg(*(count_if(condition).alias(name) for name, condition in segments.items()))
        .withColumn("last_week", F.max("active_week").over(Window.partitionBy()))
    )

    is_same_week = col("week_start") == col("active_week")
    lapsed_users = sum_if(~is_same_week, col("active_users")) - sum_if(
        is_same_week, col("retained_users")
    )
    current_and_next_week = array("active_week", date_add("active_week", 7))
    return (
        weekly_counts.withColumn("week_start", explode(current_and_next_week))
        .filter(col("week_start") <= col("last_week"))
        .groupBy("week_start")
        .agg(
            *(sum_if(is_same_week, col(name)).alias(name) for name in segments),
            lapsed_users.alias("lapsed_users")
        )
    )
