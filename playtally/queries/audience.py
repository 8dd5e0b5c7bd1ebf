"""Audience queries: engagement, retention, profile history and experiments."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans import engagement, experiments, profiles, retention
from playtally.queries import data
from playtally.queries.marts import mart_user_engagement
from playtally.sources.tables import read_table


def engagement_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users per engagement level, as a share of all viewers and of those with a level."""
    return engagement.engagement_distribution(mart_user_engagement(spark, data_dir))


def watch_time_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank age groups by mean total minutes watched per viewer."""
    return engagement.compute_watch_time_by_age(mart_user_engagement(spark, data_dir))


def engagement_level_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count week-over-week user transitions between engagement levels."""
    return engagement.count_level_transitions(data.load_viewings(spark, data_dir))


def user_viewing_habits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewer's top hour, weekday, device and longest streak, to time notifications."""
    return engagement.compute_viewing_habits(data.load_viewings(spark, data_dir))


def light_user_campaign_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List light users inactive for 14 days, each with a target genre for a win-back campaign."""
    return engagement.build_campaign_list(
        data.load_clean_inputs(spark, data_dir), data.AS_OF
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return viewer counts and retention rates per signup month, matching the engagement mart."""
    viewings = data.load_viewings(spark, data_dir)
    users = data.users(spark, data_dir)
    return retention.compute_signup_retention(viewings, users, viewers_only=True)


def cohort_retention_all_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each month's signups who watched anything."""
    return retention.compute_signup_retention(
        data.load_viewings(spark, data_dir), data.users(spark, data_dir)
    )


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly viewer counts and minutes watched for each signup cohort."""
    return retention.compute_retention_curve(
        data.load_viewings(spark, data_dir), data.users(spark, data_dir)
    )


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed viewers per week."""
    return retention.compute_growth_accounting(data.load_viewings(spark, data_dir))


def user_country_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's country history as validity intervals."""
    updates = read_table(spark, data_dir, "user_updates")
    return profiles.build_country_history(data.users(spark, data_dir), updates)


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare minutes watched per user in each A/B test arm with the control arm."""
    assignments = read_table(spark, data_dir, "experiment_assignments")
    return experiments.experiment_readout(
        assignments, data.load_viewings(spark, data_dir)
    )
