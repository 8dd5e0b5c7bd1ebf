"""End-to-end CLI tests, from synthetic inputs to reports."""

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.cli import MAINTAINED_TABLE_FACTORIES, main
from playtally.jobs.incremental import UserTotals
from playtally.sources.csv_files import export_inputs
from playtally.sources.marts import read_marts
from tests.helpers import (
    assert_matches_statement,
    assert_rows_equal,
    parse_datetime,
    to_tuples,
)
from tests.synthetic import generate_synthetic_inputs

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> None:
    main([str(arg) for arg in args])


def test_pipeline_builds_reports_from_synthetic_inputs(spark, tmp_path, capsys):
    source = tmp_path / "csv"
    target = tmp_path / "marts"
    report_path = tmp_path / "report.json"
    export_inputs(
        generate_synthetic_inputs(spark, parse_datetime("2025-01-15"), n_events=3000),
        str(source),
    )
    run("etl", "--source", source, "--target", target, "--as-of", "2025-01-15")
    run("report", "--marts", target, "--target", report_path)
    run("summary", "--marts", target, "--target", tmp_path / "summary")
    run("dashboard", "--marts", target, "--target", tmp_path / "charts")
    run("advice", "--marts", target, "--target", tmp_path / "advice")
    run("publish", "--marts", target, "--database", "from_the_command_line")

    stdout = capsys.readouterr().out
    assert "Peak Viewing Hour" in stdout and "Run promotions on" in stdout
    assert (
        sum(
            json.loads(report_path.read_text())["activity_stats"][
                "daily_pattern"
            ].values()
        )
        == 3000
    )
    marts = read_marts(spark, str(target))
    assert (
        marts.watch_summary.filter(col("watch_completion").between(0, 1)).count()
        == 3000
    )
    assert marts.user_engagement.agg(F.sum("watch_count")).first()[0] == 3000
    assert marts.genre_trends.count() == 9 * 7
    assert marts.daily_active_users.count() == 30


def test_synthetic_inputs_are_deterministic_per_seed(spark):
    def generate_logs(seed: int):
        return generate_synthetic_inputs(
            spark, parse_datetime("2025-01-15"), n_events=100, seed=seed
        ).watch_logs

    assert_rows_equal(generate_logs(1), to_tuples(generate_logs(1)))
    assert set(to_tuples(generate_logs(1))).isdisjoint(to_tuples(generate_logs(2)))


def test_etl_loads_exported_csv(spark, awkward_dir, tmp_path):
    run("export", "--data", awkward_dir, "--target", tmp_path / "csv")
    run(
        "etl", "--source", tmp_path / "csv", "--target", tmp_path / "marts", "--missing"
    )
    assert (
        read_marts(spark, str(tmp_path / "marts"))
        .genre_trends.filter("country = 'NA'")
        .count()
    )


def test_lists_queries_and_writes_query_output(spark, awkward_dir, tmp_path, capsys):
    run("list")
    assert "hourly_views: Viewings by hour of day" in capsys.readouterr().out
    run("query", "hourly_views", "--data", awkward_dir, "--output", tmp_path / "out")
    assert_matches_statement(
        spark.read.parquet(str(tmp_path / "out")), "hourly_views", awkward_dir
    )


def test_load_is_idempotent_and_compaction_preserves_rows(
    spark, awkward_dir, tmp_path, capsys
):
    table_args = ("user_totals", "--data", awkward_dir, "--target", tmp_path)
    run("load", *table_args, "--load-id", "monday")
    first_load_rows = to_tuples(UserTotals(spark, str(tmp_path)).read())
    run("load", *table_args, "--load-id", "monday")
    run("compact", *table_args)
    assert_rows_equal(UserTotals(spark, str(tmp_path)).read(), first_load_rows)

    capsys.readouterr()
    run("obsolete", "--target", tmp_path)
    assert capsys.readouterr().out.startswith(f"{tmp_path}/user_totals/commit=00000001")


@pytest.mark.parametrize("table", MAINTAINED_TABLE_FACTORIES)
def test_every_maintained_table_supports_streaming(awkward_dir, tmp_path, table):
    run("stream", table, "--data", awkward_dir, "--target", tmp_path)
    assert len(list(tmp_path.glob("_commits/*batch-0"))) == 1


def test_stream_summary_writes_watch_summary(awkward_dir, tmp_path):
    run("stream-summary", "--data", awkward_dir, "--target", tmp_path)
    assert list(tmp_path.glob("watch_summary/*.parquet"))


def test_warehouse_supports_load_erase_and_report(awkward_dir, tmp_path, capsys):
    path_args = ("--data", awkward_dir, "--target", tmp_path / "warehouse")
    run("load", "warehouse", *path_args, "--load-id", "monday")
    with pytest.raises(ValueError, match="compact it before publishing"):
        run("publish", "--marts", tmp_path / "warehouse")
    capsys.readouterr()
    run("erase", *path_args)
    assert f"{tmp_path}/warehouse/users/commit=00000001" in capsys.readouterr().out
    run(
        "report",
        "--marts",
        tmp_path / "warehouse",
        "--target",
        tmp_path / "report.json",
    )
    assert json.loads((tmp_path / "report.json").read_text())["content_stats"][
        "top_content"
    ]
