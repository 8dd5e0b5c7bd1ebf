"""Boundary tests for the analytics queries, using small synthetic inputs and hand-computed results."""

from datetime import date, timedelta

import pytest

from playtally.queries.index import discover_queries
from tests.helpers import assert_rows_equal, parse_datetime, write_tables

MONDAYS = [date(2025, 1, 6) + timedelta(weeks=week) for week in range(5)]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: discover_queries()[name](
        spark, write_tables(tmp_path, tables)
    )


def view(
    user_id,
    time="2025-01-06",
    movie="M1",
    minutes=10.0,
    device="TV",
    delay=timedelta(0),
):
    start = time and parse_datetime(str(time))
    return (
        user_id,
        movie,
        minutes,
        device,
        start,
        (start or parse_datetime("2025-01-06")) + delay,
    )


def user(user_id, country="UK", age="18-24", signup="2025-01-01"):
    return user_id, None, signup and parse_datetime(signup), country, age


def movie(movie_id, genre="Drama", title=None, duration="100"):
    return movie_id, title, genre, duration, 2020


def make_user_update(update_id, user_id, changed_at, country=None, deleted=False):
    return (
        update_id,
        user_id,
        parse_datetime(changed_at),
        deleted,
        None,
        None,
        country,
        None,
    )


COUNTRY_UPDATES = [
    make_user_update(2, "A", "2025-01-10", "USA"),
    make_user_update(1, "A", "2025-01-10", "Peru"),
    make_user_update(3, "A", "2025-01-15", "USA"),
    make_user_update(0, "A", "2025-01-20", deleted=True),
    make_user_update(4, "A", "2025-01-25"),
]


def test_experiment_window_excludes_day_14(run):
    assigned_at = parse_datetime("2025-01-01")
    arms = [
        *((user_id, "control") for user_id in "ABE"),
        *((user_id, "v") for user_id in "CDE"),
    ]
    assignments = [(user_id, "x", arm, assigned_at) for user_id, arm in arms]
    assignments += [
        ("C", "x", "v", parse_datetime("2025-01-09")),
        ("A", "far", "v", parse_datetime("9999-12-31")),
    ]
    logs = [
        view("A", "2025-01-01", minutes=2),
        view("B", "2025-01-15", minutes=99),
        view("B", "2024-12-31 23:59:59", minutes=99),
        view("C", "2025-01-14 23:59:59.999999", minutes=4),
        view("D", "2025-01-02", minutes=6),
        view("E", "2025-01-02", minutes=99),
    ]
    expected = [
        ("x", "control", 2, 1.0, 2**0.5, None, None),
        ("x", "v", 2, 5.0, 2**0.5, 4.0, 4 / 2**0.5),
        ("far", "v", 1, 0.0, None, None, None),
    ]
    readout_df = run(
        "experiment_readout", watch_logs=logs, experiment_assignments=assignments
    )
    assert_rows_equal(readout_df, expected)


def test_peak_concurrency_treats_back_to_back_plays_as_non_overlapping(run):
    plays = [("10:00", 30), ("10:30", 150), ("10:45", 0), ("12:10", 5)]
    logs = [view("A", f"2025-01-06 {time}", minutes=minutes) for time, minutes in plays]
    peaks = [("10:00", 1, "10:00"), ("11:00", 1, "11:00"), ("12:00", 2, "12:10")]
    expected = [
        (parse_datetime(f"2025-01-06 {hour}"), n, parse_datetime(f"2025-01-06 {time}"))
        for hour, n, time in peaks
    ]
    assert_rows_equal(run("peak_concurrency", watch_logs=logs), expected)


def test_rolling_windows_drop_users_after_7_and_28_days(run):
    logs = [view(f"U{day}", date(2025, 1, day)) for day in (1, 7, 8, 28, 29)] * 2
    counts = [(1, 1, 1), (7, 2, 2), (8, 2, 3), (28, 1, 4), (29, 2, 4)]
    expected = [
        (date(2025, 1, day), 1, wau, mau, 1 / wau, 1 / mau) for day, wau, mau in counts
    ]
    assert_rows_equal(run("rolling_active_users", watch_logs=logs), expected)


def test_viewing_cube_sums_views_and_counts_distinct_viewers(run):
    logs = [
        view("A"),
        view("A", device=None, minutes=5),
        view("A", movie="gone"),
        view("stranger"),
    ]
    device_rows = [("TV", 1, 10.0, 1), ("Unknown", 1, 5.0, 1), (None, 2, 15.0, 1)]
    expected = [
        (country, age, genre, *device_row)
        for country in ("UK", None)
        for age in ("18-24", None)
        for genre in ("Drama", None)
        for device_row in device_rows
    ]
    cube_df = run(
        "viewing_cube", watch_logs=logs, users=[user("A")], movies=[movie("M1")]
    )
    assert_rows_equal(cube_df, expected)


def test_growth_accounting_across_missing_weeks(run):
    logs = [
        view(user_id, MONDAYS[week]) for user_id, week in zip("ABACB", (0, 0, 1, 4, 4))
    ]
    counts_by_week = {
        0: (2, 2, 0, 0, 0),
        1: (1, 0, 1, 0, 1),
        2: (0, 0, 0, 0, 1),
        4: (2, 1, 0, 1, 0),
    }
    expected = [(MONDAYS[week], *counts) for week, counts in counts_by_week.items()]
    assert_rows_equal(run("weekly_growth_accounting", watch_logs=logs), expected)


def test_weekly_engagement_levels_change_just_above_thresholds(run):
    weekly_minutes = [
        ("A", 0, 210),
        ("B", 0, 210),
        ("A", 1, 211),
        ("C", 1, 840),
        ("C", 3, 841),
        ("D", 3, 0),
    ]
    logs = [
        view(user_id, MONDAYS[week], minutes=minutes)
        for user_id, week, minutes in weekly_minutes
    ]
    expected = [
        (MONDAYS[0], "Idle", "Light", 2, 1.0),
        (MONDAYS[1], "Light", "Medium", 1, 0.5),
        (MONDAYS[1], "Light", "Idle", 1, 0.5),
        (MONDAYS[1], "Idle", "Medium", 1, 1.0),
        (MONDAYS[3], "Idle", "Heavy", 1, 1.0),
    ]
    assert_rows_equal(run("engagement_level_transitions", watch_logs=logs), expected)


def test_cohort_retention_covers_only_months_with_views(run):
    users = [
        user("A", signup="2024-12-31 23:59"),
        user("A"),
        user("B", signup="2024-12-01"),
    ]
    logs = [
        view("A", "2024-11-30"),
        view("A"),
        view("A"),
        view("stranger", "2025-03-01"),
    ]
    expected = [("2024-12", 1, 2, 1, 20.0, 0.5), ("2024-12", 3, 2, 0, 0.0, 0.0)]
    assert_rows_equal(
        run("cohort_retention_curve", watch_logs=logs, users=users), expected
    )


def test_country_history_breaks_timestamp_ties_by_highest_update_id(run):
    expected = [
        ("A", 1, "Chad", None, parse_datetime("2025-01-10")),
        ("A", 2, "USA", parse_datetime("2025-01-10"), parse_datetime("2025-01-20")),
        ("A", 3, "Unknown", parse_datetime("2025-01-25"), None),
    ]
    users = [user("A"), user("A", "Chad")]
    assert_rows_equal(
        run("user_country_history", users=users, user_updates=COUNTRY_UPDATES * 2),
        expected,
    )


def test_point_in_time_join_uses_new_country_at_change_timestamp(run):
    times = [
        "2025-01-09 23:59:59.999999",
        "2025-01-10",
        "2025-01-19",
        "2025-01-20",
        "2025-01-25",
    ]
    trends_df = run(
        "genre_trends_at_viewing_time",
        watch_logs=[
            *(view("A", time) for time in times),
            view("A", "2025-01-11", "M2"),
        ],
        movies=[movie("M1"), movie("M2", None)],
        users=[user("A")],
        user_updates=COUNTRY_UPDATES,
    )
    new_country_rows = [("USA", "Drama", 2, 2 / 3), ("USA", "Unknown", 1, 1 / 3)]
    assert_rows_equal(
        trends_df,
        [("UK", "Drama", 1, 1.0), ("Unknown", "Drama", 1, 1.0), *new_country_rows],
    )


def test_profile_upsert_applies_latest_update(run):
    users = [user("A"), user("A", "Chad"), user("B"), user("C"), user("C"), user(None)]
    updates = [
        *COUNTRY_UPDATES,
        make_user_update(9, "B", "2025-01-02"),
        make_user_update(8, "B", "2025-01-03", deleted=True),
    ]
    expected = [(*row, None) for row in users[3:]]
    expected += [("A", None, None, "Unknown", "Unknown", parse_datetime("2025-01-25"))]
    assert_rows_equal(
        run("user_profile_upsert", users=users, user_updates=updates), expected
    )


def test_anomaly_baseline_spans_exactly_28_days(run):
    logs = [
        view("A", "2025-01-01"),
        view("stranger", "2025-01-29"),
        view("A", "2025-01-30"),
    ]
    expected = [
        ("UK", date(2025, 1, 1), 1, 0.0, 0.0, None),
        ("UK", date(2025, 1, 29), 0, 1 / 28, 28**-0.5, -(28**-0.5)),
        ("UK", date(2025, 1, 30), 1, 0.0, 0.0, None),
    ]
    assert_rows_equal(
        run("active_user_anomalies", watch_logs=logs, users=[user("A")] * 2), expected
    )


def test_viewing_habits_break_ties_by_lowest_value(run):
    plays = [("04 23", "TV"), ("05 00", "Mobile"), ("07 23", None), ("08 00", None)]
    logs = [view("A", f"2025-01-{time}:00", device=device) for time, device in plays]
    expected = [("A", 0, "Tuesday", "Mobile", 4, 2, date(2025, 1, 4))]
    assert_rows_equal(run("user_viewing_habits", watch_logs=logs), expected)


def test_weekly_chart_tracks_previous_rank_outside_top_10_but_not_across_gaps(run):
    movie_ids = "abcdefghijk"
    logs = [view("A", movie=movie_id) for movie_id in movie_ids] + [
        view("A", MONDAYS[week], "k") for week in (1, 3)
    ]
    movies = [*map(movie, movie_ids), movie("k", title="Z"), movie("k", title="K")]
    expected = [
        (MONDAYS[0], i + 1, movie_id, None, 10.0, None, 1)
        for i, movie_id in enumerate(movie_ids[:10])
    ]
    expected += [
        (MONDAYS[1], 1, "k", "K", 10.0, 11, 1),
        (MONDAYS[3], 1, "k", "K", 10.0, None, 2),
    ]
    assert_rows_equal(
        run("weekly_title_chart", watch_logs=logs, movies=movies), expected
    )


def test_campaign_list_selects_light_users_inactive_for_over_14_days(run):
    last_viewed_at = "2025-03-17 23:59:59"
    logs = [view("A", last_viewed_at), view("A", None, "M2"), view("B", "2025-03-18")]
    logs += [
        view("C", movie="gone", minutes=2700),
        view("D", minutes=2701),
        view("E", None),
    ]
    tables = {
        "users": map(user, "ABCDE"),
        "movies": [movie("M1"), movie("M2", "Action")],
    }
    expected = [
        ("A", parse_datetime(last_viewed_at), "Action", 1),
        ("C", parse_datetime("2025-01-06"), None, 0),
    ]
    assert_rows_equal(
        run("light_user_campaign_list", watch_logs=logs, **tables), expected
    )


def test_weekend_lift_uses_one_calendar_for_all_countries(run):
    logs = [view("A", "2025-01-05 23:59:59")] * 3 + [view("A"), view("B", "2025-01-05")]
    logs += [view("stranger", "2025-01-07")]
    lift_df = run(
        "weekend_lift_by_country", watch_logs=logs, users=[user("A"), user("B", None)]
    )
    assert_rows_equal(
        lift_df, [("UK", 3, 1, 3.0, 0.5, 6.0), ("Unknown", 1, 0, 1.0, 0.0, None)]
    )


def test_featured_titles_rank_by_distinct_viewers(run):
    featured_df = run(
        "featured_titles_by_country",
        watch_logs=[view("A")] * 5
        + [view(u, movie=m) for u, m in zip("ABC", ["M2", "M2", "x"])],
        movies=[movie("M1", title="One"), movie("M2")],
        users=[*map(user, "AABC"), user("B", "USA")],
    )
    top_ranked_rows = [("UK", 1, "M2", None, 2, 1.0), ("USA", 1, "M2", None, 1, 1.0)]
    assert_rows_equal(featured_df, [*top_ranked_rows, ("UK", 2, "M1", "One", 1, 0.5)])


def test_supply_demand_counts_multi_genre_title_in_each_genre(run):
    movies = [
        movie("M1"),
        movie("M1"),
        movie("M1", "War"),
        movie("M2"),
        movie("M3", None),
    ]
    expected = [
        ("Drama", 2, 1, 10.0, 0.5, 0.5, 1.0),
        ("War", 1, 0, 10.0, 0.25, 0.5, 2.0),
        ("Unknown", 1, 1, 0.0, 0.25, 0.0, 0.0),
    ]
    logs = [view("A"), view("A", movie="gone")]
    assert_rows_equal(
        run("genre_supply_demand", watch_logs=logs, movies=movies), expected
    )


def test_genre_affinity_compares_age_group_share_to_overall_share(run):
    affinity_df = run(
        "genre_affinity_by_age",
        watch_logs=[view("A"), view("A", movie="M2"), view("B")],
        movies=[movie("M1"), movie("M2", "Action")],
        users=[user("A"), user("B", age="55+"), user("B", age="55+")],
    )
    age_18_24_rows = [
        ("18-24", "Action", 1, 0.5, 2.0, 1),
        ("18-24", "Drama", 1, 0.5, 2 / 3, 2),
    ]
    assert_rows_equal(
        affinity_df, [*age_18_24_rows, ("55+", "Drama", 2, 1.0, 4 / 3, 1)]
    )


def test_quality_checks_count_failures_independently(run):
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    logs = [
        view("A", minutes=float("nan"), delay=delay)
        for delay in (day, day + microsecond, -microsecond)
    ]
    logs += [view(None, None, None, -1.0), view("", movie="m1", minutes=None)]
    movies = [
        movie("M1"),
        movie("M1", None, duration="90d"),
        movie(None, ""),
        movie(None),
    ]
    users = [user("A"), user(None, None, None, None)]
    failure_counts = {
        ("watch_logs", 5): dict.fromkeys(
            ["null_user_id", "null_movie_id", "null_timestamp"], 1
        )
        | dict.fromkeys(["negative_watch_time", "unknown_user", "unknown_movie"], 1)
        | {"missing_watch_time": 4, "future_timestamp": 1, "late": 1, "repeated": 2},
        ("movies", 4): dict.fromkeys(
            ["repeated_id", "null_genre", "missing_duration"], 1
        )
        | {"null_movie_id": 2},
        ("users", 2): dict.fromkeys(
            ["null_user_id", "null_signup_date", "null_country"], 1
        )
        | {"null_age_group": 1, "repeated_id": 0},
    }
    expected = [
        (table_name, check, count, total)
        for (table_name, total), checks in failure_counts.items()
        for check, count in checks.items()
    ]
    assert_rows_equal(
        run("input_quality_report", watch_logs=logs, movies=movies, users=users),
        expected,
    )


def test_key_audit_distinguishes_exact_duplicates_from_conflicts(run):
    audit_df = run(
        "key_integrity_audit",
        watch_logs=[view("A"), view("A"), view("a", movie="M2")],
        movies=[movie("M1")] * 3 + [movie("M2")],
        users=[user("A"), user("A", None), user("idle"), user("idle")],
    )
    user_violations = [
        ("users", "A", "conflicting", 2, 2, 2),
        ("users", "a", "orphan", 0, 1, 0),
    ]
    assert_rows_equal(audit_df, [("movies", "M1", "copied", 3, 2, 4), *user_violations])


def test_arrival_delay_profile_does_not_mark_incomplete_days_final(run):
    hour = timedelta(hours=1)
    logs = [
        view("A", "2025-01-01", delay=hours * hour) for hours in (-1, 6, 24, 168, 169)
    ]
    logs += [view("A", "2025-01-02"), view("A", "2025-01-30"), view("A", "2025-02-01")]
    expected = [
        (date(2025, 1, 1), 5, 1, 0.25, 0.5, 0.75, True),
        (date(2025, 1, 2), 1, 0, 1.0, 1.0, 1.0, False),
        (date(2025, 1, 30), 1, 0, 1.0, 1.0, None, False),
        (date(2025, 2, 1), 1, 0, None, None, None, False),
    ]
    assert_rows_equal(
        run("arrival_delay_profile", watch_logs=logs).drop("last_arrival"), expected
    )


def test_business_advice_excludes_small_segments_and_immature_cohorts(run):
    users = [user("new", age="n/a", signup="2025-03-30")]
    logs = [view("new", "2025-03-31", minutes=1)]
    for n in range(20):
        users += [
            user(f"S{n}", signup="2024-10-01"),
            user(f"L{n}", "UK", "55+", "2024-11-01"),
        ]
        logs += [
            view(f"S{n}", f"{day} 20:00", minutes=50)
            for day in ("2024-10-30", "2024-12-30")
        ]
        # Day 119 after signup is the last day of the fourth month.
        return_date = "2025-02-28" if n < 5 else "2025-03-01"
        logs += [
            view(f"L{n}", f"{day} 21:00", "M2", 20)
            for day in ("2024-11-01", return_date)
        ]
    movies = [movie("M1"), movie("M2", "War")]
    advice_df = run("business_advice", watch_logs=logs, users=users, movies=movies)
    expected = [
        ("age_groups", "55+", 40.0, 20),
        ("retention", "2024-11", 0.75, 20),
        ("notifications", "20:00", 20 / 41, 20),
        ("discovery", "War to ages 55+", 40 - 40 * 40 / 81, 40),
        ("acquisition", "Drama", 20.01 / 41, 41),
    ]
    topics = [row[0] for row in expected]
    assert advice_df.count() == 10
    assert_rows_equal(
        advice_df.filter(advice_df.topic.isin(topics)).drop("advice"), expected
    )
