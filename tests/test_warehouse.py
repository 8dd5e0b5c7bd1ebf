"""Test that stored marts match a full rebuild after batch loads, erasures and catalogue updates."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from playtally import settings
from playtally.jobs.incremental import CorrectedWatchSummary
from playtally.jobs.warehouse import TABLES, Warehouse
from playtally.plans.cleaning import clean_inputs
from playtally.plans.marts import build_marts
from playtally.queries.data import AS_OF
from playtally.schemas import (
    CSV_LINES_SCHEMA,
    FEED_SCHEMAS,
    MOVIE_UPDATES_SCHEMA,
    MOVIES_SCHEMA,
    USER_UPDATES_SCHEMA,
    USERS_SCHEMA,
    Inputs,
)
from playtally.sources.marts import read_marts
from playtally.sources.tables import read_inputs, read_table
from tests.helpers import (
    assert_matches_statement,
    assert_rows_equal,
    parse_datetime,
    configured,
    make_df,
    make_watch_logs,
    count_shuffled_rows,
    to_tuples,
)


@pytest.fixture
def raw(spark):
    """Return three users and three movies, with M2's duration left for genre-median imputation."""
    logs = make_watch_logs(
        spark,
        ("U1", "M1", 30, "2025-01-06"),
        ("U2", "M2", 30, "2025-01-06"),
        ("U3", "M3", 30, "2025-01-13"),
        ("U3", "M1", 30, "2025-01-06"),
    )
    movies = [("M1", "A", "Drama", "60", 0), ("M2", "B", "Drama", None, 0)]
    movies += [("M3", "C", "War", "90", 0)]
    users = [
        (user_id, None, parse_datetime("2025-01-01"), "UK", None)
        for user_id in ("U1", "U2", "U3")
    ]
    return Inputs(
        logs, make_df(spark, movies, MOVIES_SCHEMA), make_df(spark, users, USERS_SCHEMA)
    )


def make_batch(spark, files: dict[int, tuple[str, ...]]):
    """Build a DataFrame of CSV lines, including headers, from {file_id: (feed, *records)}."""
    lines = [
        (file_id, feed, line_no, line)
        for file_id, (feed, *records) in files.items()
        for line_no, line in enumerate(
            [",".join(FEED_SCHEMAS[feed]), *records], start=1
        )
    ]
    return make_df(spark, lines, CSV_LINES_SCHEMA)


def assert_matches_full_rebuild(warehouse: Warehouse) -> None:
    rebuilt_marts = build_marts(
        clean_inputs(Inputs(*map(warehouse.table, FEED_SCHEMAS))), AS_OF
    )
    for stored_df, expected_df in zip(
        read_marts(warehouse.store.spark, warehouse.store.path), rebuilt_marts
    ):
        assert_rows_equal(stored_df, to_tuples(expected_df))


def read_stored_user_ids(directory: Path) -> set[str]:
    tables = map(pq.read_table, directory.rglob("*.parquet"))
    return {row.get("user_id") for table in tables for row in table.to_pylist()} - {
        None
    }


def test_file_loads_are_atomic_idempotent_and_rewrite_only_affected_rows(
    spark, raw, tmp_path
):
    files = {
        1: ("watch_logs", "U4,M1,10,TV,2025-01-20"),
        2: ("watch_logs", "U1,M1,10,TV,2025-01-20", "U1,M1,10,TV,yesterday"),
        3: ("movies", "M4,D,Drama,120,2020"),
    }
    warehouse = Warehouse(spark, str(tmp_path), AS_OF).start(raw)
    with pytest.raises(KeyboardInterrupt), warehouse.store.commit("monday") as commit:
        warehouse.merge(make_batch(spark, files), commit)
        raise KeyboardInterrupt

    warehouse = Warehouse(spark, str(tmp_path)).start(raw)
    warehouse.load(make_batch(spark, files), "monday")
    written_df = warehouse.store.latest().read(TABLES["watch_summary"])
    assert_rows_equal(
        written_df.select("user_id", "duration"), [("U4", 60.0), ("U2", 90.0)]
    )

    warehouse.load(
        make_batch(spark, files | {4: ("users", "U3,,,USA,", "U4,,,UK,")}), "tuesday"
    )
    expected_statuses = [(1, True), (2, False), (3, True), (4, True)]
    assert_rows_equal(warehouse.read().select("file_id", "accepted"), expected_statuses)
    assert [warehouse.table(name).count() for name in FEED_SCHEMAS] == [5, 4, 5]
    warehouse.compact()
    assert_matches_full_rebuild(warehouse)


def test_batch_affecting_all_users_does_not_shuffle_full_history(spark, tmp_path):
    user_ids = [f"U{n}" for n in range(1000)]
    weeks = range(100)
    days = [(AS_OF - timedelta(weeks=n + 1)).date() for n in weeks]
    logs = make_watch_logs(
        spark,
        *((user_id, f"M{n}", 30, str(days[n])) for user_id in user_ids for n in weeks),
    )
    movies = [(f"M{n}", "A", "Drama", "60" if n else None, 0) for n in weeks]
    users = [
        (user_id, None, parse_datetime("2022-01-01"), "UK", None)
        for user_id in user_ids
    ]
    raw = Inputs(
        logs, make_df(spark, movies, MOVIES_SCHEMA), make_df(spark, users, USERS_SCHEMA)
    )
    rewatch_records = (
        f"{user_id},M1,10,TV,{days[0] + timedelta(n % 8)}"
        for n, user_id in enumerate(user_ids)
    )
    new_movie_records = (f"N{n},B,Drama,120,2020" for n in range(500))
    files = {
        1: ("watch_logs", *rewatch_records, "V1,N1,10,TV,2025-01-20", "U1,M2,10,TV,"),
        2: ("movies", *new_movie_records, "M3,C,War,90,2020"),
        3: ("users", "U3,,,USA,", "V1,,,UK,"),
    }
    warehouse = Warehouse(spark, str(tmp_path / "store"), AS_OF).start(raw)
    batch_df = make_batch(spark, files)
    broadcast_conf = {
        settings.BROADCAST_BYTES_CONF: 16_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with configured(spark, broadcast_conf):
        shuffled_rows = count_shuffled_rows(
            spark, tmp_path / "events", lambda: warehouse.load(batch_df, "monday")
        )
    assert shuffled_rows < len(user_ids) * len(weeks)
    assert_matches_full_rebuild(warehouse)


def make_account_closure_updates(spark, *updates: tuple[str, bool]):
    rows = [
        (n, user_id, AS_OF, deleted, *[None] * 4)
        for n, (user_id, deleted) in enumerate(updates)
    ]
    return make_df(spark, rows, USER_UPDATES_SCHEMA)


def test_erasure_removes_user_from_all_files_written_by_current_run(
    spark, raw, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path), AS_OF).start(raw)
    updates_df = make_account_closure_updates(
        spark, ("U3", True), ("U1", True), ("U1", False)
    )
    for _ in range(2):
        assert warehouse.erase_closed_accounts(updates_df) == []
    assert read_stored_user_ids(tmp_path) == {"U1", "U2"}
    assert_rows_equal(warehouse.table("genre_trends"), [("UK", "Drama", 2, 1.0)])
    assert_matches_full_rebuild(warehouse)


def test_erasure_reports_but_does_not_delete_directories_from_other_runs(
    spark, raw, tmp_path
):
    Warehouse(spark, str(tmp_path), AS_OF).start(raw)
    retained_dirs = Warehouse(spark, str(tmp_path)).erase_closed_accounts(
        make_account_closure_updates(spark, ("U3", True))
    )
    dirs_with_user = {
        str(commit_dir)
        for commit_dir in tmp_path.glob("*/commit=*")
        if "U3" in read_stored_user_ids(commit_dir)
    }
    assert len(dirs_with_user) == 4 and dirs_with_user <= set(retained_dirs)


def test_correction_rewrites_updated_movie_and_affected_imputed_durations(
    spark, raw, tmp_path
):
    updates = [
        (1, "M1", AS_OF, "A", "Drama", "120", 0),
        (2, "M3", AS_OF, "C", "War", "90.0", 1999),
    ]
    mart = CorrectedWatchSummary(spark, str(tmp_path), raw)
    mart.load(make_df(spark, updates, MOVIE_UPDATES_SCHEMA), "corrections")
    written_df = mart.store.latest().read(mart.ROWS)[
        ["movie_id", "watch_completion", "rewritten"]
    ]
    assert_rows_equal(
        written_df, [("M1", 0.25, True), ("M1", 0.25, True), ("M2", 0.25, True)]
    )


def test_corrections_are_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    mart = CorrectedWatchSummary(spark, str(tmp_path), read_inputs(spark, awkward_dir))
    updates_df = read_table(spark, awkward_dir, "movie_updates")
    is_later = col("update_id") > 5
    for batch_id, batch_df in enumerate(
        [updates_df.filter(is_later), updates_df.filter(~is_later), updates_df]
    ):
        mart.load(batch_df, f"delivery-{batch_id}")
    assert mart.store.latest().read(mart.ROWS).isEmpty()
    assert_matches_statement(mart.read(), "catalogue_correction_backfill", awkward_dir)
