"""Incremental load queries: write an initial state, merge a batch and report the changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when, zeroifnull

from playtally.functions.times import timestamp_ntz_lit
from playtally.jobs.incremental import (
    ActiveUsers,
    CorrectedWatchSummary,
    DatedWatchSummary,
    UserProfiles,
    UserTotals,
)
from playtally.jobs.maintained import MaintainedTable
from playtally.jobs.warehouse import Warehouse
from playtally.queries import data
from playtally.schemas import FEED_SCHEMAS, MART_SCHEMAS
from playtally.sources.tables import read_inputs, read_table
from playtally.sources.workspace import new_scratch_path


def incremental_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily and weekly active users before and after merging a new batch."""
    before, after = _run_two_loads(
        ActiveUsers(spark, new_scratch_path(spark, "active-users")), data_dir
    )
    previous_counts = before.withColumnRenamed("active_users", "active_before")
    return after.join(previous_counts, ["grain", "period_start"], "left").select(
        *previous_counts.columns,
        "active_users",
        _classify_change("active_before", "active_users")
    )


def incremental_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's totals and change type after merging a new batch."""
    before, after = _run_two_loads(
        UserTotals(spark, new_scratch_path(spark, "user-totals")), data_dir
    )
    previous_counts = before.select("user_id", col("watch_count").alias("count_before"))
    joined = after.join(previous_counts, "user_id", "left")
    return joined.select("*", _classify_change("count_before", "watch_count"))


def late_viewing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watch summary row counts per date before and after loading a new batch."""
    raw = read_inputs(spark, data_dir)
    mart = DatedWatchSummary(
        spark, new_scratch_path(spark, "dated-summary"), raw.movies, raw.users
    )
    before, after = _run_two_loads(mart, data_dir)
    previous_counts = before.groupBy(col("date").alias("earlier_date")).count()
    return (
        after.groupBy("date")
        .agg(count("*").alias("rows_after"), F.sum("watch_time").alias("watch_time"))
        .join(previous_counts, col("date").eqNullSafe(col("earlier_date")), "left")
        .select(
            "date", zeroifnull("count").alias("rows_before"), "rows_after", "watch_time"
        )
        .withColumn("touched", col("rows_after") > col("rows_before"))
    )


def user_profile_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed's updates, inserts and deletes, and return the stored users table."""
    users = read_table(spark, data_dir, "users")
    profiles = UserProfiles(spark, new_scratch_path(spark, "profiles"), users)
    profiles.load(read_table(spark, data_dir, "user_updates"), "change feed")
    return profiles.read()


def catalogue_correction_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill catalogue corrections into the stored watch summary and flag the rewritten rows."""
    output_path = new_scratch_path(spark, "corrected-summary")
    mart = CorrectedWatchSummary(spark, output_path, read_inputs(spark, data_dir))
    mart.load(read_table(spark, data_dir, "movie_updates"), "corrections")
    return mart.read()


def load_csv_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare input and mart table sizes before and after loading the valid CSV files."""
    warehouse = _init_warehouse(spark, data_dir)
    table_names = [*FEED_SCHEMAS, *MART_SCHEMAS]
    before = warehouse.totals(table_names)
    warehouse.load(read_table(spark, data_dir, "csv_lines"), "deliveries")
    return _compare_table_stats(before, warehouse.totals(table_names))


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watch log, user and mart table sizes before and after erasing closed accounts."""
    warehouse = _init_warehouse(spark, data_dir)
    table_names = ["watch_logs", "users", *MART_SCHEMAS]
    before = warehouse.totals(table_names)
    warehouse.erase_closed_accounts(read_table(spark, data_dir, "user_updates"))
    return _compare_table_stats(before, warehouse.totals(table_names))


def _init_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"), data.AS_OF)
    return warehouse.start(read_inputs(spark, data_dir))


def _compare_table_stats(before: DataFrame, after: DataFrame) -> DataFrame:
    return (
        before.toDF("table_name", "rows_before", "total_before")
        .join(after.toDF("table_name", "rows_after", "total_after"), "table_name")
        .select(
            "table_name", "rows_before", "rows_after", "total_before", "total_after"
        )
    )


def _run_two_loads(
    table: MaintainedTable, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    logs = read_table(table.store.spark, data_dir, "watch_logs")
    is_recent = col("received_at") >= timestamp_ntz_lit(data.SECOND_LOAD_START)
    table.load(logs.filter(~is_recent), "first")
    before = table.read()
    table.load(logs.filter(is_recent), "second")
    return before, table.read()


def _classify_change(before: str, after: str) -> Column:
    return (
        when(isnull(before), "inserted")
        .when(col(before) != col(after), "updated")
        .otherwise("unchanged")
        .alias("change")
    )
