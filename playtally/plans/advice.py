"""Business recommendations derived from the data marts."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    datediff,
    desc,
    format_string,
    hour,
    isnotnull,
    lit,
)

from playtally.functions.labels import fixed, format_hour, month_label, format_percent
from playtally.functions.times import day_index, day_name
from playtally.operators.frames import union_all
from playtally.operators.ranking import most_frequent_value, share, total
from playtally.plans import activity
from playtally.plans.cleaning import drop_null_timestamps
from playtally.schemas import Marts

# Inclusive bounds of a user's first and fourth month, in days since signup.
FIRST_MONTH_DAY_RANGE = 0, 29
FOURTH_MONTH_DAY_RANGE = 90, 119


def business_advice(marts: Marts) -> DataFrame:
    """Return the top ``subject`` per ``topic``, with its metric (``figure``) and ``advice`` text.

    ``support`` is the sample size in plays, titles, viewers or days. Means are shrunk toward the
    overall mean for ranking, so a small outlier group does not rank first by chance. Topics with
    no data are omitted.
    """
    return union_all(
        [
            *_build_content_advice(marts),
            *_build_audience_advice(marts),
            *_build_timing_advice(marts),
        ]
    )


def _build_content_advice(marts: Marts) -> list[DataFrame]:
    summary = marts.watch_summary
    title_minutes = summary.groupBy("genre", "movie_id").agg(
        F.sum("watch_time").alias("minutes")
    )
    user_age_groups = marts.user_engagement.groupBy("user_id").agg(
        F.min("age_group").alias("age_group")
    )
    genre_counts_by_age = (
        summary.groupBy("user_id", "genre")
        .count()
        .join(user_age_groups, "user_id")
        .groupBy("age_group", "genre")
        .agg(F.sum("count").alias("watch_count"))
        .dropna()
    )
    return [
        _build_top_finding(
            "acquisition",
            _compute_group_means(summary, "genre", "watch_completion"),
            "License more %s: a play covers %s of the movie.",
            _format_percent,
        ),
        _build_top_finding(
            "originals",
            _compute_group_means(title_minutes, "genre", "minutes"),
            "Commission %s: it draws %s minutes per title.",
        ),
        _build_top_finding(
            "regions",
            _compute_excess_views(marts.genre_trends, "country", "%s in %s"),
            "Feature %s: %s viewings more than its usual share.",
        ),
        _build_top_finding(
            "discovery",
            _compute_excess_views(genre_counts_by_age, "age_group", "%s to ages %s"),
            "Suggest %s: %s viewings more than its usual share.",
        ),
    ]


def _build_audience_advice(marts: Marts) -> list[DataFrame]:
    users = marts.user_engagement
    level_shares = _compute_shares(users.groupBy("engagement_level").count())
    return [
        _build_top_finding(
            "engagement",
            level_shares.filter(col("subject") == "Light"),
            "Aim campaigns at %s users: they are %s of all viewers.",
            _format_percent,
        ),
        _build_top_finding(
            "age_groups",
            _compute_group_means(users, "age_group", "watch_time").withColumn(
                "merit", -col("merit")
            ),
            "Find titles for ages %s: only %s minutes each.",
        ),
        _build_top_finding(
            "retention",
            _compute_group_means(
                _label_early_viewer_churn(marts), "cohort", "lapsed"
            ).filter(col("figure") > 0),
            "Win back %s signups: %s of their first month's viewers were gone in the fourth.",
            _format_percent,
        ),
    ]


def _label_early_viewer_churn(marts: Marts) -> DataFrame:
    """Return users active in their first month, flagged ``lapsed`` if inactive in their fourth.

    This compares every ``cohort`` at the same tenure. Users who have not completed their fourth
    month are excluded.
    """
    signups = (
        marts.user_engagement.filter(
            col("days_since_signup") > FOURTH_MONTH_DAY_RANGE[1]
        )
        .groupBy("user_id")
        .agg(F.min("signup_date").alias("signup"))
    )
    tenure_days = datediff("date", col("signup").cast("date"))
    return (
        marts.watch_summary.select(
            "user_id", col("timestamp").cast("date").alias("date")
        )
        .distinct()
        .join(signups, "user_id")
        .groupBy("user_id", month_label(col("signup")).alias("cohort"))
        .agg(
            bool_or(tenure_days.between(*FIRST_MONTH_DAY_RANGE)).alias("began"),
            (~bool_or(tenure_days.between(*FOURTH_MONTH_DAY_RANGE)))
            .cast("int")
            .alias("lapsed"),
        )
        .filter("began")
    )


def _build_timing_advice(marts: Marts) -> list[DataFrame]:
    hourly_views = activity.hourly_views(marts.watch_summary).select(
        "hour_label", "views"
    )
    user_peak_hours = (
        drop_null_timestamps(marts.watch_summary)
        .groupBy("user_id", hour("timestamp").alias("hour"))
        .count()
        .groupBy("user_id")
        .agg(most_frequent_value("hour", "count").alias("hour"))
    )
    daily_users = marts.daily_active_users.withColumn(
        "weekday", day_name(day_index(col("date")))
    )
    return [
        _build_top_finding(
            "delivery",
            _compute_shares(hourly_views),
            "Size delivery for %s: %s of plays start then.",
            _format_percent,
        ),
        _build_top_finding(
            "notifications",
            _compute_shares(user_peak_hours.groupBy(format_hour(col("hour"))).count()),
            "Send notifications before %s: it is the usual hour of %s of viewers.",
            _format_percent,
        ),
        _build_top_finding(
            "promotions",
            _compute_group_means(daily_users, "weekday", "daily_active_users"),
            "Run promotions on %s: %s users watch on average.",
        ),
    ]


def _compute_group_means(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute each group's mean and its credibility-weighted deviation from the overall mean.

    The weighted deviation is returned as ``merit``. The weight is 0.5 for a group of average size
    and about 0.01 for a group 1% of that size.
    """
    group_mean = col("figure")
    support = col("support")
    global_window = Window.partitionBy()
    overall_mean = F.sum(group_mean * support).over(global_window) / total("support")
    credibility = support / (support + avg(support).over(global_window))
    return (
        df.groupBy(col(group_col).alias("subject"))
        .agg(avg(value_col).alias("figure"), count(value_col).alias("support"))
        .filter(isnotnull("subject") & (F.abs(group_mean) < float("inf")))
        .withColumn("merit", (group_mean - overall_mean) * credibility)
    )


def _compute_shares(counts: DataFrame) -> DataFrame:
    """Compute each (subject, count) row's share of the total count."""
    shares = counts.toDF("subject", "support").withColumn("figure", share("support"))
    return shares.withColumn("merit", col("support"))


def _compute_excess_views(
    counts: DataFrame, group_col: str, subject_template: str
) -> DataFrame:
    """Compute observed minus expected views per genre and group, given overall genre shares."""
    overall_share = total("watch_count", ["genre"]) / total("watch_count")
    return counts.select(
        format_string(subject_template, "genre", group_col).alias("subject"),
        (col("watch_count") - overall_share * total("watch_count", [group_col])).alias(
            "figure"
        ),
        col("watch_count").alias("support"),
    ).withColumn("merit", col("figure"))


def _build_top_finding(
    topic: str,
    candidates: DataFrame,
    advice_template: str,
    formatter: Callable[[Column], Column] = partial(fixed, digits=0),
) -> DataFrame:
    """Select the candidate with the highest ``merit`` and format its advice text.

    Scores are rounded so that floating-point error does not break ties.
    """
    advice = format_string(advice_template, "subject", formatter(col("figure"))).alias(
        "advice"
    )
    top_candidate = candidates.orderBy(desc(F.round("merit", 9)), "subject").limit(1)
    return top_candidate.select(
        lit(topic).alias("topic"), "subject", "figure", "support", advice
    )


def _format_percent(fraction: Column) -> Column:
    return format_percent(fraction * 100)
