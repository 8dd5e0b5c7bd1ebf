"""End-to-end tests from three sample CSV files to the reports, using hand-calculated results."""

import json
from datetime import date

import pytest
from pyspark.errors import PySparkException

from playtally.jobs.etl import run_etl
from playtally.jobs.publish import publish_marts
from playtally.jobs.reporting import run_dashboard, run_executive_summary, run_report
from playtally.plans import activity, content, regional, retention
from playtally.plans.cleaning import clean_inputs
from playtally.plans.quality import reconcile_marts
from playtally.schemas import MART_SCHEMAS
from playtally.sources.csv_files import read_csv_inputs
from playtally.sources.marts import read_mart, read_marts
from tests.helpers import assert_rows_equal, parse_datetime, to_tuples

AS_OF = parse_datetime("2025-01-07 12:00")

FILES = {
    "movies.csv": """movie_id,title,genre,duration,release_year
M1,Short,Action,100,2020
M2,Exactly15Chars!,Action,,2021
M3,Fourteen Chars,Action,120,2019
M4,Lone Drama,Drama,tbd,2018
M5,Zero Length,Comedy,0,2022
M6,No Genre,,60,2023
""",
    "users.csv": """user_id,name,signup_date,country,age_group
U1,Ann,2025-01-05 12:00:00,USA,18-24
U2,Bo,2025-01-05 18:00:00,USA,25-34
U3,Cy,2025-01-07 06:00:00,NA,
U4,Di,2024-12-01 00:00:00,UK,18-24
U5,Ed,2025-01-07 18:00:00,UK,25-34
U6,Flo,2024-12-15 00:00:00,UK,55+
""",
    "watch_logs.csv": """user_id,movie_id,watch_time,device,timestamp
U1,M1,20,Mobile,2024-12-29 20:00:00
U1,M4,40,Mobile,2024-12-30 20:30:00
U2,M6,90,Laptop,2024-12-30 09:00:00
U2,M5,30,Laptop,2024-12-31 09:15:00
U3,M2,55,Console,2025-01-07 09:30:00
U4,M5,,Tablet,2024-12-30 20:45:00
U5,M9,50,Desktop,2025-01-06 07:00:00
U9,M3,30,Mobile,2025-01-06 08:00:00
U9,M3,30,Mobile,2025-01-06 08:00:00
,M1,10,Mobile,2025-01-06 10:00:00
U1,,10,Mobile,2025-01-06 11:00:00
""",
}

ROW_COUNTS = [
    ("input", "watch_logs", 11),
    ("input", "movies", 6),
    ("input", "users", 6),
    ("mart", "watch_summary", 9),
    ("mart", "user_engagement", 6),
    ("mart", "genre_trends", 6),
    ("mart", "daily_active_users", 5),
    ("mart", "weekly_active_users", 3),
]


def write_input_files(directory, files=FILES) -> str:
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / name).write_text(text)
    return str(directory)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    return write_input_files(tmp_path_factory.mktemp("source"))


@pytest.fixture(scope="module")
def target(spark, source, tmp_path_factory):
    marts_dir = str(tmp_path_factory.mktemp("marts"))
    run_etl(spark, source, marts_dir, AS_OF)
    return marts_dir


@pytest.fixture
def marts(spark, target):
    return read_marts(spark, target)


def test_etl_rerun_returns_same_row_counts(spark, source, target):
    assert_rows_equal(run_etl(spark, source, target, AS_OF), ROW_COUNTS)


def test_invalid_timestamp_in_dropped_row_fails_without_modifying_marts(
    spark, target, tmp_path
):
    invalid_files = FILES | {
        "watch_logs.csv": FILES["watch_logs.csv"] + ",M1,10,Mobile,noon\n"
    }
    with pytest.raises(PySparkException, match="unreadable timestamp"):
        run_etl(spark, write_input_files(tmp_path, invalid_files), target, AS_OF)
    assert read_mart(spark, target, "watch_summary").count() == 9


def test_imputes_duration_with_genre_median_then_median_of_filled_column(spark, source):
    imputed_df = clean_inputs(read_csv_inputs(spark, source)).movies.filter(
        "duration_source != 'given'"
    )
    expected = [("M2", 110.0, "genre_median"), ("M4", 100.0, "overall_median")]
    assert_rows_equal(
        imputed_df.select("movie_id", "duration", "duration_source"), expected
    )


def test_watch_completion(marts):
    expected_rates = [0.2, 0.4, 1.0, 1.0, 0.5, None, None, 0.25, 0.25]
    assert_rows_equal(
        marts.watch_summary.select("watch_completion"),
        [(rate,) for rate in expected_rates],
    )


def test_user_engagement(marts):
    assert_rows_equal(
        marts.user_engagement.drop("name", "country", "age_group", "signup_date"),
        [
            ("U1", 60.0, 2, 2, 30.0, "Light"),
            ("U2", 120.0, 2, 1, 120.0, "Medium"),
            ("U3", 55.0, 1, 0, float("inf"), "Heavy"),
            ("U4", 0.0, 1, 37, 0.0, None),
            ("U5", 50.0, 1, -1, -50.0, None),
            ("U9", 60.0, 2, None, 0.0, None),
        ],
    )


def test_active_users_and_stickiness(marts):
    assert marts.daily_active_users.sort("date").collect()[1] == (date(2024, 12, 30), 3)
    stickiness_df = activity.compute_weekly_stickiness(
        marts.daily_active_users, marts.weekly_active_users
    )
    assert_rows_equal(
        stickiness_df.select("week_label", "weekly_active_users", "stickiness"),
        [("2024-W52", 1, 1.0), ("2025-W01", 3, 2 / 3), ("2025-W02", 3, 0.5)],
    )


def test_signup_retention_includes_users_who_never_watched(spark, source):
    watch_logs_df, _, users_df = clean_inputs(read_csv_inputs(spark, source))
    expected = [("2024-12", 2, 1, 0.5), ("2025-01", 4, 4, 1.0)]
    assert_rows_equal(
        retention.compute_signup_retention(watch_logs_df, users_df), expected
    )


def test_genres_outside_top_n_are_grouped_as_others(marts):
    expected = [("Action", 1, 4, 50.0), ("Comedy", 2, 2, 25.0), ("Others", 3, 2, 25.0)]
    assert_rows_equal(
        content.get_top_genres_with_others(marts.watch_summary, n=2), expected
    )


def test_fifteen_character_titles_are_truncated(marts):
    top_titles_df = content.top_content(marts.watch_summary, n=3).select(
        "rank", "short_title"
    )
    assert_rows_equal(
        top_titles_df, [(1, "No Genre"), (2, "Fourteen Chars"), (3, "Exactly15Cha...")]
    )


def test_pivot_has_a_column_per_genre(marts):
    pivot_df = regional.pivot_genre_shares(marts.genre_trends)
    assert pivot_df.columns == ["country", "Action", "Comedy", "Drama", "Unknown"]
    assert ("UK", 0.0, 1.0, 0.0, 0.0) in to_tuples(pivot_df)


def test_report_overwrites_existing_file_with_single_json_document(
    spark, target, tmp_path
):
    path = tmp_path / "report.json"
    path.write_text("earlier " * 10_000)
    run_report(spark, target, str(path))
    report = json.loads(path.read_text())

    inactive_days = dict.fromkeys(["Wednesday", "Thursday", "Friday", "Saturday"])
    assert report == {
        "engagement_stats": {
            "engagement_distribution": {"Heavy": 1, "Light": 1, "Medium": 1},
            "age_watch_time": {"25-34": 85, "Unknown": 55, "18-24": 30},
            "cohort_retention": {"2024-12": 1, "2025-01": 1},
        },
        "content_stats": {
            "genre_popularity": {"Action": 4, "Comedy": 2, "Drama": 1, "Unknown": 1},
            "genre_completion": pytest.approx(
                {"Comedy": 1, "Unknown": 1, "Drama": 0.4, "Action": 0.3}
            ),
            "top_content": {
                "No Genre": 90,
                "Fourteen Chars": 60,
                "Exactly15Chars!": 55,
                "Lone Drama": 40,
                "Zero Length": 30,
            },
        },
        "activity_stats": {
            "avg_dau": 1.6,
            "avg_wau": pytest.approx(7 / 3),
            "stickiness": pytest.approx(13 / 18),
            "peak_hour": 9,
            "daily_pattern": {"Monday": 6, "Tuesday": 2, **inactive_days, "Sunday": 1},
        },
        "genre_country_stats": {
            "top_genre_by_country": {
                "UK": "Comedy",
                "USA": "Action",
                "Unknown": "Action",
            },
            "genre_countries": {"Action": ["USA", "Unknown"], "Comedy": ["UK"]},
        },
    }
    assert list(report["engagement_stats"]["age_watch_time"]) == [
        "25-34",
        "Unknown",
        "18-24",
    ]


def test_duplicate_top_titles_are_suffixed_with_movie_id(spark, tmp_path):
    duplicate_title_files = FILES | {
        "movies.csv": FILES["movies.csv"].replace("Lone Drama", "No Genre")
    }
    run_etl(
        spark,
        write_input_files(tmp_path / "source", duplicate_title_files),
        str(tmp_path / "marts"),
        AS_OF,
    )
    report = run_report(
        spark, str(tmp_path / "marts"), str(tmp_path / "report.json")
    ).first()
    assert {"No Genre (M6)", "No Genre (M4)"} < set(report.content_stats.top_content)


@pytest.mark.parametrize("job", [run_report, run_executive_summary, run_dashboard])
def test_reports_fail_without_marts(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError):
        job(spark, str(tmp_path / "nothing"), str(tmp_path / "result"))


def test_executive_summary_overwrites_output_and_formats_values(
    spark, target, tmp_path
):
    run_executive_summary(spark, target, str(tmp_path))
    summary_df = run_executive_summary(spark, target, str(tmp_path)).sort(
        "section", "position"
    )
    assert [row.display for row in summary_df.collect()] == [
        *("1.6", "2.3", "0.72", "9:00"),
        *("30.0%", "100.0%", "40.0%"),
        *("33.3%", "33.3%", "33.3%"),
        *("Comedy", "Action", "Action"),
    ]


def test_dashboard_writes_one_dataset_per_chart(spark, target, tmp_path):
    run_dashboard(spark, target, str(tmp_path))
    assert len(list(tmp_path.rglob("chart=*"))) == 11


def test_published_tables_reflect_latest_refresh(spark, source, target, tmp_path):
    publish_marts(spark, target, "analysts")
    max_rate_query = "SELECT max(avg_daily_watch) FROM analysts.user_engagement"
    assert spark.sql(max_rate_query).first()[0] == float("inf")

    refreshed_dir = str(tmp_path / "it's later")
    run_etl(spark, source, refreshed_dir, parse_datetime("2025-01-15 18:00"))
    counts_df = publish_marts(spark, refreshed_dir, "analysts")
    assert spark.sql(max_rate_query).first()[0] == 12
    assert ("watch_summary", "watch_completion", 9, 2) in to_tuples(counts_df)
    for name, schema in MART_SCHEMAS.items():
        assert spark.table(f"analysts.{name}").dtypes == list(schema.items())


def test_publishing_replaces_outdated_external_table_but_keeps_its_files(
    spark, target, tmp_path
):
    spark.sql("CREATE DATABASE outdated")
    spark.range(3).write.saveAsTable(
        "outdated.watch_summary", path=str(tmp_path / "old")
    )
    publish_marts(spark, target, "outdated")
    assert spark.table("outdated.watch_summary").count() == 9
    assert spark.read.parquet(str(tmp_path / "old")).count() == 3


def test_publishing_does_not_overwrite_unrelated_managed_table(spark, target):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.watch_summary")
    with pytest.raises(ValueError, match="not a published mart"):
        publish_marts(spark, target, "occupied")
    assert spark.table("occupied.watch_summary").count() == 3


def test_reconciliation_detects_missing_row(spark, source, marts):
    incomplete_marts = marts._replace(
        watch_summary=marts.watch_summary.filter("movie_id != 'M9'")
    )
    reconciliation_df = reconcile_marts(
        read_csv_inputs(spark, source), incomplete_marts
    ).select("mart", "balanced")
    assert_rows_equal(
        reconciliation_df,
        [("watch_summary", False), ("user_engagement", True), ("genre_trends", True)],
    )
