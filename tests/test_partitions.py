"""Check that per-user shuffles scale to larger logs by adding tasks rather than growing them."""

from datetime import timedelta

import pytest

from playtally import settings
from playtally.queries.index import discover_queries
from tests.helpers import (
    assert_matches_statement,
    parse_datetime,
    configured,
    collect_task_metrics,
    write_tables,
)

ROWS, USERS, TASK_ROWS = 90_000, 20_011, 5000


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write skewed data: many light users, plus one with two profiles and a third of the viewings."""
    start = parse_datetime("2025-01-01")

    def make_viewing(n: int) -> tuple:
        timestamp = start + timedelta(days=n % 7, hours=n % 5)
        user_id = f"U{n % USERS}" if n % 3 else "U0"
        return (
            user_id,
            f"M{n % 11}",
            float(n % 90),
            ("TV", "Mobile", None, "TV")[n % 4],
            timestamp,
            timestamp,
        )

    users = [
        (f"U{n % USERS}", None, start, f"C{n % 3}", None) for n in range(USERS + 1)
    ]
    movies = [(f"M{n % 10}", "A", f"G{n % 4}", "90", 2020) for n in range(12)]
    tables = {
        "watch_logs": map(make_viewing, range(ROWS)),
        "users": users,
        "movies": movies,
    }
    return write_tables(tmp_path_factory.mktemp("busy"), tables)


@pytest.mark.parametrize("name", ["viewing_cube", "user_viewing_habits"])
def test_shuffle_read_rows_per_task_are_bounded(spark, busy_dir, tmp_path, name):
    def run_query() -> None:
        assert_matches_statement(
            discover_queries()[name](spark, busy_dir), name, busy_dir
        )

    with configured(
        spark,
        {settings.TASK_ROWS_CONF: TASK_ROWS, settings.HOT_KEY_ROWS_CONF: TASK_ROWS},
    ):
        task_metrics = collect_task_metrics(spark, tmp_path / "events", run_query)
    max_rows_read = max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )
    assert max_rows_read < 2 * TASK_ROWS
