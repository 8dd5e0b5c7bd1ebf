"""Tests comparing Spark column expressions to plain Python results."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit

from playtally.functions import labels, numbers, times, viewing
from tests.helpers import parse_datetime, make_df

INF, NAN = float("inf"), float("nan")
TIMESTAMPS = [
    parse_datetime("1969-12-31 23:59:59.999999"),
    parse_datetime("2021-01-03 12:00"),
    parse_datetime("2024-11-03 01:30"),
    parse_datetime("2024-12-30"),
    parse_datetime("2025-03-09 02:30"),
    parse_datetime("2025-03-31 03:00:00.000001"),
    parse_datetime("2025-04-01 03:00"),
    parse_datetime("2025-04-01 03:00:00.000001"),
]


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="double"):
        df = make_df(spark, [(value,) for value in values], {"x": data_type})
        return [row[0] for row in df.select(column_fn(col("x"))).collect()]

    return evaluate


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (times.iso_year, lambda ts: ts.isocalendar().year),
        (times.iso_week, lambda ts: ts.isocalendar().week),
        (times.day_index, datetime.weekday),
        (times.week_start, lambda ts: ts.date() - timedelta(ts.weekday())),
        (labels.month_label, lambda ts: ts.isoformat()[:7]),
        (
            lambda ts: times.elapsed_days(
                ts, times.timestamp_ntz_lit(parse_datetime("2025-04-01 03:00"))
            ),
            lambda ts: (parse_datetime("2025-04-01 03:00") - ts).days,
        ),
        (
            lambda ts: times.from_ticks(times.to_ticks(ts, times.HOUR), times.HOUR),
            lambda ts: ts.replace(minute=0, second=0, microsecond=0),
        ),
    ],
)
def test_time_functions_apply_no_timezone_conversion(apply, function, expected):
    assert apply(function, [*TIMESTAMPS, None], "timestamp_ntz") == [
        *map(expected, TIMESTAMPS),
        None,
    ]


def test_decimal_number_parses_only_decimal_strings(apply):
    valid_inputs = {" 104 ": 104, "1.1e2": 110, "+.5": 0.5, "-1": -1, "7.": 7}
    invalid_inputs = [
        "90d",
        "1f",
        "101,5",
        "NaN",
        "Infinity",
        "0x10",
        "",
        ".",
        "9\n",
        "٣",
        None,
    ]
    assert apply(numbers.decimal_number, valid_inputs, "string") == list(
        valid_inputs.values()
    )
    assert set(apply(numbers.decimal_number, invalid_inputs, "string")) == {None}


def test_division_by_zero_returns_infinity_or_null(apply):
    ratios = apply(lambda x: numbers.ratio(x, lit(0)), [3.0, -3.0, 0.0, None])
    assert ratios == [INF, -INF, None, None]


def test_completion_ratio_is_clamped_and_preserves_nulls(apply):
    ratios = apply(
        lambda x: viewing.completion_ratio(lit(30.0), x), [60.0, 10.0, 0.0, -1.0, None]
    )
    assert ratios == [0.5, 1, 1, 0, None]


def test_engagement_level_upper_bounds_are_inclusive(apply):
    minutes = [-1.0, 0.0, 0.1, 30.0, 30.1, 120.0, INF, NAN, None]
    expected = [None, None, "Light", "Light", "Medium", "Medium", "Heavy", None, None]
    assert apply(viewing.engagement_level, minutes) == expected


def test_play_seconds_is_truncated_and_capped_at_one_day(apply):
    assert apply(viewing.play_seconds, [-5.0, 0.01, 0.26, 9999.0, INF]) == [
        0,
        0,
        15,
        86400,
        86400,
    ]


@pytest.mark.parametrize("digits", [1, 2])
def test_fixed_format_rounds_exact_binary_value_half_to_even(apply, digits):
    rng = random.Random(1)
    values = [step / 1000 for step in range(2000)] + [
        rng.uniform(0, 1e7) for _ in range(200)
    ]
    expected = [f"{value:.{digits}f}" for value in values]
    assert apply(lambda x: labels.fixed(x, digits), [*values, None]) == [
        *expected,
        None,
    ]
