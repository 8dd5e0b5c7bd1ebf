"""Check that batch boundaries, arrival order, crashes and compaction do not affect stream results."""

import pytest
from pyspark.errors import StreamingQueryException

from playtally.jobs.incremental import ActiveUsers, UserProfiles, UserTotals
from playtally.queries.data import AS_OF
from playtally.schemas import PROFILE_SCHEMA, Inputs
from playtally.sources import files
from playtally.sources.tables import read_inputs, stream_table
from playtally.streaming import marts
from playtally.streaming.experiments import ExperimentViewings
from playtally.streaming.runner import start_merge_stream
from playtally.streaming.trending import TrendingTitles
from playtally.streaming.viewings import DistinctViewings, ViewingSessions
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_matches_statement,
    assert_rows_equal,
    parse_datetime,
    make_watch_logs,
    run_sql,
    count_shuffled_rows,
    to_tuples,
    write_tables,
)

STREAMING_FEEDS = ("watch_logs", "experiment_assignments")

STREAMING_TABLE_FACTORIES = {
    "stream_active_users": lambda spark, path, raw: ActiveUsers(spark, path),
    "stream_genre_trends": lambda spark, path, raw: marts.GenreTrends(
        spark, path, *raw[1:]
    ),
    "stream_user_engagement": lambda spark, path, raw: marts.UserEngagement(
        spark, path, *raw[1:], AS_OF
    ),
    "stream_trending_titles": lambda spark, path, raw: TrendingTitles(spark, path),
    "stream_viewing_sessions": lambda spark, path, raw: ViewingSessions(spark, path),
    "stream_distinct_viewings": lambda spark, path, raw: DistinctViewings(spark, path),
    "stream_experiment_viewings": lambda spark, path, raw: ExperimentViewings(
        spark, path
    ),
}


def make_batches() -> list[dict[str, list[tuple]]]:
    """Split the shuffled edge-case rows into two large batches, two tiny ones and an empty one."""
    tables = generate_edge_case_tables()
    batch_slices = [
        slice(6, None, 2),
        slice(7, None, 2),
        slice(0, 3),
        slice(0, 0),
        slice(3, 6),
    ]
    return [
        {name: tables[name][batch_slice] for name in STREAMING_FEEDS}
        for batch_slice in batch_slices
    ]


def crash_at_commit(monkeypatch, committed: bool) -> None:
    """Make the next commit fail just before it becomes visible, or just after if `committed`."""
    write_marker = files.write_text

    def fail(*args):
        if committed:
            write_marker(*args)
        raise OSError("power cut")

    monkeypatch.setattr(files, "write_text", fail)


@pytest.mark.parametrize("name", STREAMING_TABLE_FACTORIES)
def test_result_is_unaffected_by_batch_boundaries_crashes_and_compaction(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    table = STREAMING_TABLE_FACTORIES[name](
        spark, str(tmp_path / "target"), read_inputs(spark, awkward_dir)
    )
    for batch_id, batch in enumerate(make_batches()):
        source_dir = write_tables(tmp_path / "inbox", batch, part=batch_id)
        if batch_id < 2:
            with monkeypatch.context() as patch:
                crash_at_commit(patch, committed=batch_id == 1)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    start_merge_stream(
                        table.gather(stream_table, source_dir), table
                    ).awaitTermination()
        start_merge_stream(
            table.gather(stream_table, source_dir), table
        ).awaitTermination()
        if batch_id == 2:
            table.compact()

    result_df = (
        table.read().drop(*PROFILE_SCHEMA)
        if name == "stream_user_engagement"
        else table.read()
    )
    assert_matches_statement(result_df, name, awkward_dir)


def test_watch_summary_resumes_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path
):
    target_dir = str(tmp_path / "target")
    for batch_id, batch in enumerate(make_batches()):
        source_dir = write_tables(tmp_path / "inbox", batch, part=batch_id)
        logs_df = stream_table(spark, source_dir, "watch_logs")
        raw = read_inputs(spark, awkward_dir)._replace(watch_logs=logs_df)
        marts.start_watch_summary(raw, target_dir).awaitTermination()
    result_df = marts.read_watch_summary(spark, target_dir)
    assert_matches_statement(result_df, "stream_watch_summary", awkward_dir)


@pytest.mark.usefixtures("as_if_large")
def test_hot_key_sessions_merge_across_micro_batches_in_one_run(
    spark, awkward_dir, tmp_path
):
    for batch_id, batch in enumerate(make_batches()):
        source_dir = write_tables(tmp_path / "inbox", batch, part=batch_id)
    sessions = ViewingSessions(spark, str(tmp_path / "target"))
    start_merge_stream(
        stream_table(spark, source_dir, "watch_logs", batch_bytes=1), sessions
    ).awaitTermination()
    assert len(sessions.store.history()) == len(make_batches())
    assert_matches_statement(sessions.read(), "stream_viewing_sessions", awkward_dir)


def test_running_stream_ingests_new_files_and_compacts_table(
    spark, awkward_dir, tmp_path
):
    source_dir = write_tables(tmp_path / "inbox", {})
    table = ActiveUsers(spark, str(tmp_path / "target"))
    query = start_merge_stream(
        table.gather(stream_table, source_dir),
        table,
        "100 milliseconds",
        compact_after=2,
    )
    try:
        for batch_id, batch in enumerate(make_batches(), start=1):
            write_tables(tmp_path / "inbox", batch, part=batch_id)
            query.processAllAvailable()
        # The previous call may return early if a trigger listed files just before the last one arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert len(table.store.live_commits()) <= 2 < len(table.store.history())
    assert_matches_statement(table.read(), "stream_active_users", awkward_dir)


def test_late_viewing_merges_two_sessions_across_week_boundary(spark, tmp_path):
    sessions = ViewingSessions(spark, str(tmp_path))
    sunday_row = ("U1", "M1", 20, "2025-01-05 22:40")
    monday_row = ("U1", "M2", 10, "2025-01-06 00:10")
    sessions.load(make_watch_logs(spark, sunday_row, monday_row), "first")
    assert sessions.read().count() == 2

    sessions.load(make_watch_logs(spark, ("U1", "M3", 10, "2025-01-05 23:30")), "late")
    assert_rows_equal(
        sessions.read(),
        [
            (
                "U1",
                parse_datetime("2025-01-05 22:40"),
                parse_datetime("2025-01-06 00:20"),
                3,
                2400,
            )
        ],
    )


def test_late_viewing_merges_into_session_spanning_its_entire_week(spark, tmp_path):
    sessions = ViewingSessions(spark, str(tmp_path))
    continuous_viewings = [
        ("U1", "M1", 1440, f"2025-01-{day:02d}") for day in range(1, 31)
    ]
    sessions.load(make_watch_logs(spark, *continuous_viewings), "first")
    sessions.load(make_watch_logs(spark, ("U1", "M2", 1, "2025-01-15 12:00")), "late")
    assert_rows_equal(
        sessions.read(),
        [
            (
                "U1",
                parse_datetime("2025-01-01"),
                parse_datetime("2025-01-31"),
                31,
                30 * 86400 + 60,
            )
        ],
    )


@pytest.mark.parametrize("order", [STREAMING_FEEDS, STREAMING_FEEDS[::-1]])
def test_experiment_join_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, order
):
    table = ExperimentViewings(spark, str(tmp_path / "target"))
    for batch_id, name in enumerate(order):
        source_dir = write_tables(
            tmp_path / "inbox", {name: generate_edge_case_tables()[name]}, part=batch_id
        )
        start_merge_stream(
            table.gather(stream_table, source_dir), table
        ).awaitTermination()
    assert_matches_statement(table.read(), "stream_experiment_viewings", awkward_dir)


def test_viewings_beyond_allowed_lateness_are_quarantined(spark, awkward_dir, tmp_path):
    trending = TrendingTitles(spark, str(tmp_path))
    start_merge_stream(
        stream_table(spark, awkward_dir, "watch_logs"), trending
    ).awaitTermination()
    late_viewings_sql = """
        SELECT user_id, timestamp, received_at FROM watch_logs
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
          AND received_at > timestamp + INTERVAL 24 HOUR
    """
    quarantined_df = trending.set_aside().select("user_id", "timestamp", "received_at")
    assert_rows_equal(
        quarantined_df, to_tuples(run_sql(awkward_dir, late_viewings_sql))
    )


ALL_TABLE_FACTORIES = STREAMING_TABLE_FACTORIES | {
    "user_totals": lambda spark, path, raw: UserTotals(spark, path),
    "user_profiles": lambda spark, path, raw: UserProfiles(spark, path, raw.users),
}


def make_rows_for_all_feeds(spark, n_users: int, timestamp: str):
    """Build one row per user, usable as a viewing, assignment, profile, update or running total."""
    timestamp_cols = (
        "timestamp",
        "received_at",
        "assigned_at",
        "changed_at",
        "signup_date",
    )
    string_cols = (
        "movie_id",
        "device",
        "experiment",
        "arm",
        "name",
        "country",
        "age_group",
    )
    return spark.range(0, n_users, 1, 2).selectExpr(
        "concat('U', id) AS user_id",
        "id AS update_id",
        "5D AS watch_time",
        "1L AS watch_count",
        "false AS deleted",
        *(f"TIMESTAMP_NTZ '{timestamp}' AS {name}" for name in timestamp_cols),
        *(f"'M1' AS {name}" for name in string_cols),
    )


@pytest.mark.parametrize("name", ALL_TABLE_FACTORIES)
def test_small_late_batch_shuffles_only_affected_keys(
    spark, awkward_dir, tmp_path, name
):
    n_stored_users = 20_000
    large_batches = [
        make_rows_for_all_feeds(spark, n_stored_users, f"2025-01-07 1{hour}:00")
        for hour in (1, 2)
    ]
    raw = Inputs(
        None,
        read_inputs(spark, awkward_dir).movies,
        large_batches[0].select("user_id", *PROFILE_SCHEMA),
    )
    table = ALL_TABLE_FACTORIES[name](spark, str(tmp_path / "target"), raw)
    for batch_id, batch_df in enumerate(large_batches):
        table.load(batch_df, f"large-{batch_id}")
    late_df = make_rows_for_all_feeds(spark, 3, "2025-01-07 10:40")
    shuffled_rows = count_shuffled_rows(
        spark, tmp_path / "log", lambda: table.load(late_df, "late")
    )
    assert 0 < shuffled_rows < n_stored_users / 50


def test_engagement_stream_preserves_as_of_time_on_restart(
    spark, awkward_dir, tmp_path
):
    _, *dimensions = read_inputs(spark, awkward_dir)
    table = marts.UserEngagement(spark, str(tmp_path), *dimensions, AS_OF)
    query = start_merge_stream(table.gather(stream_table, awkward_dir), table)
    query.awaitTermination()
    assert "rocksdb" in str(query.lastProgress["stateOperators"])
    assert marts.UserEngagement(spark, str(tmp_path), *dimensions).as_of == AS_OF
    with pytest.raises(ValueError, match="measures tenure up to 2025-04-01"):
        marts.UserEngagement(
            spark, str(tmp_path), *dimensions, parse_datetime("2026-01-01")
        )


def test_assignment_on_max_date_is_matched(spark, tmp_path):
    table = ExperimentViewings(spark, str(tmp_path))
    df = make_rows_for_all_feeds(spark, 1, "9999-12-31 10:00")
    table.load(df.replace("M1", None, "arm"), "viewing")
    table.load(df.replace("M1", None, "movie_id"), "assignment")
    assert table.read().count() == 1
