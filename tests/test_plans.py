"""Check the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from playtally import settings
from playtally.jobs.maintained import in_weeks
from playtally.plans import marts
from playtally.plans.cleaning import clean_inputs
from playtally.queries import activity, audience, content, estimates, regional
from playtally.queries import marts as mart_queries
from playtally.queries.data import AS_OF
from playtally.queries.index import discover_queries
from playtally.schemas import Inputs
from playtally.streaming.viewings import DistinctViewings
from tests.helpers import configured, make_watch_logs, get_sample_dir, write_tables
from tests.synthetic import generate_synthetic_inputs

ANALYSIS_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    for topic in (mart_queries, audience, content, activity, regional, estimates)
    if query.__module__ == topic.__name__
}
ROWS = 60_000


@pytest.fixture
def explain(capsys):
    def get_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode=mode)
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def lopsided(spark):
    """Return cleaned, skewed inputs where one user has two profiles and a third of the viewings."""
    logs_df, movies_df, users_df = generate_synthetic_inputs(
        spark, AS_OF, n_events=ROWS
    )
    skewed_user_id = when(col("watch_time") % 3 == 0, "U0001").otherwise(col("user_id"))
    users_with_duplicate_df = users_df.union(users_df.where("user_id = 'U0001'"))
    return clean_inputs(
        Inputs(
            logs_df.withColumn("user_id", skewed_user_id),
            movies_df,
            users_with_duplicate_df,
        )
    )


@pytest.fixture
def no_broadcasts(spark):
    options = {
        settings.BROADCAST_BYTES_CONF: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with configured(spark, options):
        yield


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_analysis_queries_avoid_nested_loop_joins_and_python_udfs(spark, explain, name):
    plan = explain(ANALYSIS_QUERIES[name](spark, get_sample_dir("sf0.001")))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InArrow|InPandas", plan
    )


def test_watch_log_scan_uses_predicate_pushdown_and_column_pruning(spark, explain):
    plan = explain(
        mart_queries.mart_genre_trends(spark, get_sample_dir("sf0.001")), "formatted"
    )
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)]" in plan
    assert "ReadSchema: struct<user_id:string,movie_id:string>" in plan
    assert "duration" not in plan


def test_experiment_readout_pushes_down_time_range_filter(spark, explain):
    readout_df = audience.experiment_readout(spark, get_sample_dir("sf0.001"))
    readout_df.collect()
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(timestamp", explain(readout_df, "formatted")
    )


def test_watch_summary_does_not_shuffle_logs_when_profiles_are_large(spark, explain):
    low_broadcast_limits = {
        settings.BROADCAST_BYTES_CONF: 500_000,
        "spark.sql.autoBroadcastJoinThreshold": 100_000,
    }
    with configured(spark, low_broadcast_limits):
        plan = explain(mart_queries.mart_watch_summary(spark, get_sample_dir("sf0.1")))
    assert not re.search(
        r"partitioning\((user_id|movie_id)|SortMergeJoin|ShuffledHashJoin", plan
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_lookup_over_broadcast_limit_uses_aqe_skew_join(spark, lopsided, explain):
    small_partition_options = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, small_partition_options):
        summary_df = marts.watch_summary(lopsided)
        summary_df.toArrow()
    plan = explain(summary_df)
    assert "SortMergeJoin(skew=true) [user_id" in plan
    assert "Broadcast" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_salting_balances_profile_join_partitions(spark, lopsided):
    with configured(
        spark, {settings.HOT_KEY_ROWS_CONF: 1000, settings.BROADCAST_BYTES_CONF: 10**6}
    ):
        partition_sizes_df = (
            marts.enrich_viewings(lopsided).groupBy(spark_partition_id()).count()
        )
        assert partition_sizes_df.agg(F.max("count") / F.sum("count")).first()[0] < 0.1


def test_week_filter_prunes_partitions(spark, tmp_path, explain):
    table = DistinctViewings(spark, str(tmp_path))
    table.load(
        make_watch_logs(
            spark, ("U1", "M1", 5, "2025-01-06"), ("U1", "M1", 5, "2025-01-13")
        ),
        "first",
    )
    week_df = table.store.read(table.VIEWINGS, col("week") == "2025-01-13")
    assert re.search(r"PartitionFilters: .*2025-01-13", explain(week_df, "formatted"))
    matching_weeks_df = table.store.read(table.VIEWINGS, in_weeks("week", week_df))
    assert re.search(
        r"PartitionFilters: .*unix_date\(week.*20101",
        explain(matching_weeks_df, "formatted"),
    )


def test_small_file_with_large_uncompressed_size_is_not_broadcast(
    spark, tmp_path, explain
):
    movies = [(f"M{i}", "long " * 20_000, "Drama", "90", 2020) for i in range(200)]
    data_dir = write_tables(tmp_path, {"movies": movies})
    assert (tmp_path / "movies.parquet" / "0.parquet").stat().st_size < 100_000
    with configured(spark, {settings.BROADCAST_BYTES_CONF: 10**7}):
        plan = explain(mart_queries.mart_watch_summary(spark, data_dir))
    assert "SortMergeJoin [movie_id" in plan
