"""Churn prediction for recently active viewers."""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    lit,
    log1p,
    when,
)

from playtally.functions.numbers import sum_if
from playtally.plans.cleaning import drop_null_timestamps
from playtally.sources.workspace import materialize

RECENT_DAYS = 56
HORIZON_DAYS = 28
ACTIVITY_WINDOW_DAYS = (7, 14, 28, RECENT_DAYS)
# Inactive days added to smooth the activity rate, so a single viewing does not imply daily use.
PACE_PRIOR_DAYS = 28
FEATURES = (
    *(f"active_{days}d" for days in ACTIVITY_WINDOW_DAYS),
    "earlier_days",
    "recent_viewings",
    "days_quiet",
    "missed_days",
    "tenure_days",
)


def predict_churn(viewings: DataFrame, users: DataFrame, cutoff: date) -> DataFrame:
    """Predict the churn probability of each user active in the 56 days before ``cutoff``.

    ``churned`` is true if the user has no viewings in the 28 days starting at the cutoff. A
    logistic regression is trained on a snapshot from 28 days earlier, whose labels are known by
    the cutoff, so no future data leaks into ``churn_probability``.
    """
    train_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    snapshots = materialize(
        _build_feature_snapshots(viewings, users, [train_cutoff, cutoff])
    )
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(snapshots.withColumns({name: log1p(name) for name in FEATURES}))
    train_df = assembled.filter(col("cutoff") == train_cutoff)
    scoring_df = assembled.filter(col("cutoff") == cutoff)

    num_examples, num_churned = train_df.agg(count("*"), count_if("churned")).first()
    if 0 < num_churned < num_examples:
        model = GeneralizedLinearRegression(
            family="binomial",
            regParam=1e-3,
            tol=1e-3,
            predictionCol="churn_probability",
        ).fit(train_df.withColumn("label", col("churned").cast("double")))
        scored = model.transform(scoring_df)
    else:
        # Fall back to the smoothed base rate when the training data has fewer than two classes.
        scored = scoring_df.withColumn(
            "churn_probability", lit((num_churned + 1) / (num_examples + 2))
        )
    return scored.select("user_id", "churned", "churn_probability")


def _build_feature_snapshots(
    viewings: DataFrame, users: DataFrame, cutoffs: list[date]
) -> DataFrame:
    """Compute each recent viewer's features and label at each cutoff in one scan of the log."""
    days_ago = col("days_ago")
    views = col("views")
    activity = (
        drop_null_timestamps(viewings)
        .groupBy("user_id", col("timestamp").cast("date").alias("date"))
        .agg(count("*").alias("views"))
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumn("days_ago", datediff("cutoff", "date"))
        .groupBy("user_id", "cutoff")
        .agg(
            *(
                count_if(days_ago.between(1, days)).alias(f"active_{days}d")
                for days in ACTIVITY_WINDOW_DAYS
            ),
            count_if(days_ago > RECENT_DAYS).alias("earlier_days"),
            sum_if(days_ago.between(1, RECENT_DAYS), views).alias("recent_viewings"),
            F.min(when(days_ago > 0, days_ago)).alias("days_quiet"),
            F.max(days_ago).alias("days_known"),
            (count_if(days_ago.between(1 - HORIZON_DAYS, 0)) == 0).alias("churned"),
        )
        .filter(col("recent_viewings") > 0)
    )

    # missed_days is the expected number of active days since the last viewing, at the earlier rate.
    active_days = col(f"active_{RECENT_DAYS}d") + col("earlier_days")
    activity_rate = active_days / (
        col("days_known") - col("days_quiet") + PACE_PRIOR_DAYS
    )
    signups = users.groupBy("user_id").agg(
        F.min("signup_date").cast("date").alias("signup")
    )
    tenure = coalesce(datediff("cutoff", "signup"), "days_known")
    return (
        activity.join(signups, "user_id", "left")
        .withColumn("missed_days", activity_rate * col("days_quiet"))
        .withColumn("tenure_days", greatest(tenure, lit(0)))
        .select("user_id", "cutoff", "churned", *FEATURES)
    )
