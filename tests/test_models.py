"""Model tests: holdout accuracy, data leakage and edge-case handling."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from playtally.models.forecast import forecast_active_users
from playtally.queries import predictions
from playtally.queries.data import FORECAST_START, MODEL_CUTOFF
from playtally.queries.statements import load_statement
from playtally.schemas import USERS_SCHEMA
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_rows_equal,
    make_df,
    make_watch_logs,
    run_sql,
    get_sample_dir,
    to_tuples,
    write_tables,
)

VIEWINGS = load_statement("dated_viewings")
TRAIN_INTERACTIONS = f"""
    SELECT DISTINCT user_id, movie_id FROM ({VIEWINGS})
    WHERE timestamp < '{MODEL_CUTOFF}' AND movie_id IN (SELECT movie_id FROM movies)
"""
HOLDOUT_INTERACTIONS = f"SELECT DISTINCT user_id, movie_id FROM ({VIEWINGS}) WHERE timestamp >= '{MODEL_CUTOFF}'"
GENRE_COUNTS = f"""
    SELECT user_id, coalesce(genre, 'Unknown') AS genre, count(*) AS n
    FROM ({load_statement("clean_watch_logs")}) JOIN movies USING (movie_id) GROUP BY ALL
"""


@pytest.fixture
def sample():
    return get_sample_dir("sf0.01")


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_churn_meets_auc_and_calibration_thresholds(spark, sample):
    scored = table(predictions.churn_prediction(spark, sample))
    n_churned = scored.churned.sum()
    n_retained = (~scored.churned).sum()
    rank_sum = scored.churn_probability.rank()[scored.churned].sum()
    assert (rank_sum - n_churned * (n_churned + 1) / 2) / (
        n_churned * n_retained
    ) >= 0.72
    assert abs(scored.churn_probability.mean() - scored.churned.mean()) <= 0.1


def test_churn_scores_every_recent_viewer_once(spark, awkward_dir):
    labels_sql = f"""
        SELECT user_id, NOT bool_or(date BETWEEN cutoff AND cutoff + 27)
        FROM (SELECT *, DATE '{MODEL_CUTOFF.date()}' AS cutoff FROM ({VIEWINGS}))
        GROUP BY user_id HAVING bool_or(date BETWEEN cutoff - 56 AND cutoff - 1)
    """
    scored_df = predictions.churn_prediction(spark, awkward_dir)
    assert_rows_equal(
        scored_df.select("user_id", "churned"),
        to_tuples(run_sql(awkward_dir, labels_sql)),
    )
    assert table(scored_df).churn_probability.between(0, 1).all()


def test_completion_beats_mean_baseline(spark, sample):
    train_mean_sql = f"""
        SELECT avg(watch_completion) FROM ({load_statement("mart_watch_summary")})
        WHERE timestamp < '{MODEL_CUTOFF}'
    """
    [(train_mean,)] = to_tuples(run_sql(sample, train_mean_sql))
    scored = table(predictions.completion_prediction(spark, sample))
    error = np.linalg.norm(scored.watch_completion - scored.predicted_completion)
    assert error <= 0.9 * np.linalg.norm(scored.watch_completion - train_mean)


@pytest.mark.usefixtures("as_if_large")
def test_completion_scores_every_holdout_viewing(spark, awkward_dir):
    holdout_sql = f"""
        SELECT user_id, movie_id, device, timestamp, watch_completion
        FROM ({load_statement("mart_watch_summary")})
        WHERE timestamp >= '{MODEL_CUTOFF}' AND watch_completion IS NOT NULL
    """
    scored_df = predictions.completion_prediction(spark, awkward_dir)
    assert_rows_equal(
        scored_df.drop("predicted_completion"),
        to_tuples(run_sql(awkward_dir, holdout_sql)),
    )
    assert table(scored_df).predicted_completion.between(0, 1).all()


@pytest.mark.parametrize(("size", "allowed"), [("sf0.01", 0.3), ("sf0.1", 0.14)])
def test_forecast_error_is_within_tolerance(spark, size, allowed):
    result = table(predictions.active_user_forecast(spark, get_sample_dir(size)))
    assert (
        result.forecast - result.active_users
    ).abs().sum() <= allowed * result.active_users.sum()


def test_forecast_covers_every_country_and_day(spark, awkward_dir):
    active_users_sql = f"""
        SELECT country, day, count(DISTINCT user_id) FILTER (date = day)
        FROM (SELECT *, DATE '{FORECAST_START}' + unnest(range(14))::INT AS day FROM ({VIEWINGS}))
        JOIN ({load_statement("clean_users")}) USING (user_id)
        GROUP BY country, day HAVING min(date) < '{FORECAST_START}'
    """
    forecast_df = predictions.active_user_forecast(spark, awkward_dir)
    assert_rows_equal(
        forecast_df.drop("forecast"), to_tuples(run_sql(awkward_dir, active_users_sql))
    )
    assert table(forecast_df).forecast.between(0, 100).all()


def test_forecast_captures_weekly_seasonality_despite_outage(spark):
    start = date(2025, 3, 3)
    days = [
        start - timedelta(days=days_ago) for days_ago in range(1, 29) if days_ago != 4
    ]
    users_by_weekday = [200] * 5 + [400] * 2
    viewings = [
        (f"U{n}", "M1", 5, str(day))
        for day in days
        for n in range(users_by_weekday[day.weekday()])
    ]
    users_df = make_df(
        spark,
        [(f"U{user}", None, None, "UK", None) for user in range(400)],
        USERS_SCHEMA,
    )
    forecast_df = forecast_active_users(
        make_watch_logs(spark, *viewings), users_df, start, days=7
    ).sort("date")
    assert list(table(forecast_df).forecast) == pytest.approx(users_by_weekday, rel=0.1)


def test_recommendations_beat_popularity_baseline(spark, sample):
    train = run_sql(sample, TRAIN_INTERACTIONS).to_pandas()
    holdout = set(to_tuples(run_sql(sample, HOLDOUT_INTERACTIONS)))
    popular_titles = (
        train.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )
    baseline_hits = sum(
        (user, title) in holdout
        for user, seen in train.groupby("user_id").movie_id
        for title in popular_titles[~popular_titles.isin(seen)][:10]
    )
    recs = table(predictions.learned_recommendations(spark, sample))
    assert recs.watched_later.sum() > 1.5 * baseline_hits


@pytest.mark.usefixtures("as_if_large")
def test_recommends_up_to_ten_unseen_titles_per_user(spark, awkward_dir):
    train = run_sql(awkward_dir, TRAIN_INTERACTIONS).to_pandas()
    holdout = set(to_tuples(run_sql(awkward_dir, HOLDOUT_INTERACTIONS)))
    recs = table(predictions.learned_recommendations(spark, awkward_dir)).sort_values(
        "rank"
    )
    assert set(recs.user_id) <= set(train.user_id)
    for user, seen in train.groupby("user_id").movie_id:
        unseen, user_recs = set(train.movie_id) - set(seen), recs[recs.user_id == user]
        assert list(user_recs["rank"]) == list(range(1, min(10, len(unseen)) + 1))
        assert user_recs.movie_id.is_unique and set(user_recs.movie_id) <= unseen
        assert (
            user_recs.score.is_monotonic_decreasing
            and np.isfinite(user_recs.score).all()
        )
        assert list(user_recs.watched_later) == [
            (user, title) in holdout for title in user_recs.movie_id
        ]


def get_genre_shares_and_segments(spark, data_dir) -> tuple[pd.DataFrame, pd.Series]:
    counts = run_sql(data_dir, GENRE_COUNTS).to_pandas()
    counts = counts.pivot(index="user_id", columns="genre", values="n").fillna(0)
    result = (
        table(predictions.taste_segments(spark, data_dir))
        .set_index("user_id")
        .sort_index()
    )
    assert result.watch_count.to_dict() == counts.sum(axis=1).to_dict()
    return counts.div(counts.sum(axis=1), axis=0), result.segment


def test_segments_are_compact_and_converged(spark, sample):
    genre_shares, segments = get_genre_shares_and_segments(spark, sample)
    centroids = genre_shares.groupby(segments).mean()
    sq_distances = ((genre_shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(genre_shares)), segments]
    assert list(centroids.index) == list(range(8))
    assert (
        assigned_sq_distances.sum()
        <= 0.5 * ((genre_shares - genre_shares.mean()) ** 2).to_numpy().sum()
    )
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95


@pytest.mark.parametrize("mixes", [1, 3, 7])
def test_one_segment_per_genre_distribution_when_fewer_than_k(spark, tmp_path, mixes):
    movies = [(f"M{n}", "Title", f"Genre {n}", "90", 2020) for n in range(2)]
    interactions = [
        (f"U{user}", f"M{min(n, 1)}") for user in range(mixes) for n in range(user + 2)
    ]
    logs = [(*pair, None, None, None, MODEL_CUTOFF) for pair in interactions]
    data_dir = write_tables(tmp_path, {"movies": movies, "watch_logs": logs})
    assert sorted(get_genre_shares_and_segments(spark, data_dir)[1]) == list(
        range(mixes)
    )


def test_identical_genre_distributions_share_a_segment(spark, tmp_path):
    movies = [("M1", "One", "Drama", "90", 2020), ("M2", "Two", None, "90", 2020)]
    interactions = [
        ("U1", "M1"),
        ("U2", "M1"),
        ("U2", "M1"),
        ("U3", "M2"),
        ("U4", "gone"),
    ]
    logs = [(*pair, None, None, None, MODEL_CUTOFF) for pair in interactions]
    data_dir = write_tables(tmp_path, {"movies": movies, "watch_logs": logs})
    _, segments = get_genre_shares_and_segments(spark, data_dir)
    assert segments["U1"] == segments["U2"] != segments["U3"]


@pytest.mark.parametrize(
    ("query", "cutoff", "outcome"),
    [
        (predictions.churn_prediction, MODEL_CUTOFF, "churned"),
        (predictions.learned_recommendations, MODEL_CUTOFF, "watched_later"),
        (
            predictions.active_user_forecast,
            datetime.combine(FORECAST_START, datetime.min.time()),
            "active_users",
        ),
    ],
)
def test_holdout_viewings_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, query, cutoff, outcome
):
    tables = generate_edge_case_tables()
    tables["watch_logs"] = [
        row for row in tables["watch_logs"] if row[4] and row[4] < cutoff
    ]
    without_holdout_df = query(spark, write_tables(tmp_path, tables)).drop(outcome)
    assert_rows_equal(
        query(spark, awkward_dir).drop(outcome), to_tuples(without_holdout_df)
    )


def test_holdout_watch_time_does_not_leak_into_completion_prediction(spark, tmp_path):
    def predict(minutes: float):
        tables = generate_edge_case_tables()
        tables["watch_logs"] = [
            (*row[:2], minutes, *row[3:]) if row[4] and row[4] >= MODEL_CUTOFF else row
            for row in tables["watch_logs"]
        ]
        data_dir = write_tables(tmp_path / str(minutes), tables)
        return predictions.completion_prediction(spark, data_dir).drop(
            "watch_completion"
        )

    assert_rows_equal(predict(1.0), to_tuples(predict(500.0)))


@pytest.mark.parametrize(
    "query", [predictions.churn_prediction, predictions.active_user_forecast]
)
def test_oldest_viewings_affect_predictions(spark, sample, tmp_path, query):
    logs_df = spark.read.parquet(f"{sample}/watch_logs.parquet")
    without_oldest_df = logs_df.where(
        "timestamp NOT BETWEEN '2024-10-01' AND '2024-10-10'"
    )
    without_oldest_df.write.parquet(str(tmp_path / "watch_logs.parquet"))
    spark.read.parquet(f"{sample}/users.parquet").write.parquet(
        str(tmp_path / "users.parquet")
    )
    full_preds, truncated_preds = (
        table(query(spark, data_dir)).iloc[:, -1]
        for data_dir in (sample, str(tmp_path))
    )
    assert abs(full_preds.max() - truncated_preds.max()) > 1e-5
