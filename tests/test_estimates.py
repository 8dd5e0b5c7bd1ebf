"""Tests comparing sketch-based estimates to exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from playtally.queries import estimates
from playtally.queries.statements import load_statement
from tests.helpers import run_sql, get_sample_dir, to_tuples

VIEWINGS = load_statement("clean_watch_logs")
VIEWINGS_WITH_GENRE = (
    f"({VIEWINGS}) JOIN ({load_statement('clean_movies')}) USING (movie_id)"
)


@pytest.fixture(params=["sample", "odd rows"])
def data_dir(request, awkward_dir):
    return get_sample_dir("sf0.1") if request.param == "sample" else awkward_dir


def index_by_key(table) -> dict:
    return {row[:-1]: row[-1] for row in to_tuples(table)}


def assert_close_counts(approx_counts: dict, exact_counts: dict, worst: float) -> None:
    assert approx_counts.keys() == exact_counts.keys()
    errors = [
        (abs(approx_counts[key] - count), count) for key, count in exact_counts.items()
    ]
    assert min(approx_counts.values()) >= 1
    assert all(error <= max(3, worst * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_approx_active_users_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT grain, date_trunc(grain, date)::DATE, count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain
              FROM ({load_statement("dated_viewings")}))
        GROUP BY ALL
    """
    approx_counts = index_by_key(estimates.approx_active_users(spark, data_dir))
    assert_close_counts(
        approx_counts, index_by_key(run_sql(data_dir, exact_sql)), worst=0.1
    )


def test_approx_title_reach_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT movie_id, coalesce(country, 'Unknown'), count(DISTINCT user_id)
        FROM ({VIEWINGS}) JOIN users USING (user_id) GROUP BY ALL
        UNION ALL
        SELECT movie_id, NULL, count(DISTINCT user_id) FROM ({VIEWINGS}) GROUP BY ALL
    """
    approx_counts = index_by_key(estimates.approx_title_reach(spark, data_dir))
    assert_close_counts(
        approx_counts, index_by_key(run_sql(data_dir, exact_sql)), worst=0.15
    )


def test_approx_watch_time_quantiles_within_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT genre, coalesce(device, 'Unknown'), list(watch_time ORDER BY watch_time)
        FROM {VIEWINGS_WITH_GENRE} GROUP BY ALL
    """
    watch_times_by_group = index_by_key(run_sql(data_dir, exact_sql))
    rows = to_tuples(estimates.approx_watch_time_quantiles(spark, data_dir))
    assert len({row[:3] for row in rows}) == len(rows) == 5 * len(watch_times_by_group)
    for genre, device, percentile, count, minutes in rows:
        watch_times = watch_times_by_group[genre, device]
        assert count == len(watch_times) and minutes in watch_times
        assert 100 * bisect_left(watch_times, minutes) <= (percentile + 1) * count
        assert 100 * bisect_right(watch_times, minutes) >= (percentile - 1) * count


def test_approx_heavy_hitters_within_tolerance(spark, data_dir):
    viewings = run_sql(data_dir, VIEWINGS)
    total = viewings.num_rows
    exact_counts = Counter(
        (column, value)
        for column in ("user_id", "movie_id")
        for value in viewings[column].to_pylist()
    )
    rows = to_tuples(estimates.approx_heavy_hitters(spark, data_dir))
    assert {row[:2] for row in rows} >= {
        key for key, n in exact_counts.items() if n > 0.005 * total
    }
    for dimension, value, views, total_views in rows:
        assert total_views == total
        assert exact_counts[dimension, value] >= 0.004 * total
        assert abs(views - exact_counts[dimension, value]) <= 0.001 * total


def test_approx_genre_audience_overlap_within_tolerance(spark, data_dir):
    exact_sql = f"SELECT genre, list(DISTINCT user_id) FROM {VIEWINGS_WITH_GENRE} GROUP BY genre"
    audiences = {
        genre: set(users) for genre, users in to_tuples(run_sql(data_dir, exact_sql))
    }
    rows = to_tuples(estimates.approx_genre_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(audiences), 2))
    for genre_a, genre_b, approx_union, approx_intersection, jaccard in rows:
        union = audiences[genre_a] | audiences[genre_b]
        intersection = audiences[genre_a] & audiences[genre_b]
        tolerance = max(3, 0.08 * len(union))
        assert (
            abs(approx_union - len(union)) <= tolerance
            and abs(approx_intersection - len(intersection)) <= tolerance
        )
        assert (
            0 <= approx_intersection <= approx_union
            and jaccard == approx_intersection / approx_union
        )
