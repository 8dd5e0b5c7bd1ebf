"""Tests that incremental loads are idempotent, write only affected data, and match a full rebuild."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from playtally.jobs.incremental import (
    ActiveUsers,
    ActiveUserSketches,
    DatedWatchSummary,
    UserProfiles,
    UserTotals,
)
from playtally.jobs.ingest import IngestedFeed
from playtally.sources.tables import read_inputs, read_table
from tests.helpers import (
    assert_matches_statement,
    assert_rows_equal,
    parse_datetime,
    make_watch_logs,
    to_tuples,
)

FIRST_BATCH = [
    ("U1", "M1", 10, "2025-01-06 10:00"),
    ("U2", "M1", 20, "2025-01-13 10:00"),
]
SECOND_BATCH = [
    ("U1", "M2", 5, "2025-01-06 09:00"),
    ("U3", "M1", 1, "2025-01-07 10:00"),
]


@pytest.mark.parametrize("kind", [ActiveUsers, ActiveUserSketches, UserTotals])
def test_incremental_loads_match_rebuild_and_are_idempotent(spark, tmp_path, kind):
    rebuilt = kind(spark, str(tmp_path / "rebuilt"))
    merged = kind(spark, str(tmp_path / "merged"))
    rebuilt.load(make_watch_logs(spark, *FIRST_BATCH, *SECOND_BATCH), "all")
    assert merged.load(make_watch_logs(spark, *FIRST_BATCH), "2025/01/13 10:00.a")
    assert merged.load(make_watch_logs(spark, *SECOND_BATCH), "2025/01/13 10:00.b")
    merged.compact()
    assert not merged.load(make_watch_logs(spark, *SECOND_BATCH), "2025/01/13 10:00.b")
    assert_rows_equal(merged.read(), to_tuples(rebuilt.read()))


def test_interrupted_load_is_applied_exactly_once_on_retry(spark, tmp_path):
    totals = UserTotals(spark, str(tmp_path))
    totals.load(make_watch_logs(spark, *FIRST_BATCH), "first")
    with pytest.raises(KeyboardInterrupt), totals.store.commit("second") as commit:
        totals.merge(make_watch_logs(spark, *SECOND_BATCH), commit)
        raise KeyboardInterrupt
    assert totals.read().count() == 2

    totals.load(make_watch_logs(spark, *SECOND_BATCH), "second")
    expected = [
        (
            "U1",
            2,
            15.0,
            parse_datetime("2025-01-06 09:00"),
            parse_datetime("2025-01-06 10:00"),
        )
    ]
    assert_rows_equal(totals.read().filter("user_id = 'U1'"), expected)


def test_active_users_rewrites_only_periods_with_new_users(spark, tmp_path):
    active_users = ActiveUsers(spark, str(tmp_path))
    active_users.load(make_watch_logs(spark, *FIRST_BATCH), "first")
    active_users.load(make_watch_logs(spark, *SECOND_BATCH), "second")
    written_df = active_users.store.latest().read(ActiveUsers.COUNTS)
    assert_rows_equal(
        written_df, [("day", date(2025, 1, 7), 1), ("week", date(2025, 1, 6), 2)]
    )


def test_backfill_matches_rebuild_without_rewriting_existing_files(
    spark, awkward_dir, tmp_path
):
    logs_df, movies_df, users_df = read_inputs(spark, awkward_dir)
    mart = DatedWatchSummary(spark, str(tmp_path), movies_df, users_df)
    is_late = col("received_at") > "2025-03-12"

    mart.load(logs_df.filter(~is_late), "first")
    original_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    mart.load(logs_df.filter(is_late), "second")
    mart.load(logs_df.filter(is_late), "second")

    assert {
        path: path.stat().st_mtime_ns for path in original_mtimes
    } == original_mtimes
    assert len(list(tmp_path.rglob("date=2000-01-01"))) == 1
    assert_matches_statement(
        mart.read().drop("date"), "mart_watch_summary", awkward_dir
    )


def test_profile_upsert_handles_out_of_order_and_duplicate_updates(
    spark, awkward_dir, tmp_path
):
    profiles = UserProfiles(
        spark, str(tmp_path), read_table(spark, awkward_dir, "users")
    )
    updates_df = read_table(spark, awkward_dir, "user_updates")
    is_recent = col("changed_at") > "2025-03-01"

    profiles.compact()
    profiles.load(
        updates_df.filter(is_recent & (col("update_id") % 2 == 0)), "some newer"
    )
    profiles.load(updates_df.filter(is_recent), "all newer")
    profiles.compact()
    profiles.load(updates_df.filter(~is_recent), "older")
    assert_matches_statement(profiles.read(), "user_profile_upsert", awkward_dir)


def test_malformed_lines_are_quarantined_with_reason(spark, awkward_dir, tmp_path):
    feed = IngestedFeed(spark, str(tmp_path), "watch_logs")
    feed.load(read_table(spark, awkward_dir, "csv_lines"), "delivery")

    lines_by_reason = {
        "unreadable timestamp": [7, 8, 9, 10],
        "unreadable watch_time": [11, 12],
        "open or stray quote": [13, 14, 15],
        "too many fields": [16],
    }
    expected = [
        (0, line_no, reason)
        for reason, line_numbers in lines_by_reason.items()
        for line_no in line_numbers
    ]
    assert_rows_equal(
        feed.quarantine().drop("line"), [*expected, (2, 2, "no readable header")]
    )
    assert feed.quarantine().filter("file_id = 2").first().line == "U1,M1"
    assert_rows_equal(
        feed.read(),
        [
            (
                0,
                2,
                "U1",
                "M1",
                12.5,
                'TV 55", wall',
                parse_datetime("2025-03-09 02:30:00.5"),
            ),
            (0, 3, None, "M2", -3.0, " padded ", parse_datetime("2025-01-01")),
            (0, 5, None, None, None, None, None),
            (0, 6, "U1", None, None, None, parse_datetime("2025-01-01")),
        ],
    )
