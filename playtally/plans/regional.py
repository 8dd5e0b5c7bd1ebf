"""Regional analyses: top genres, top titles and daily active users by country.

``trends`` is the genre trends mart.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    size,
    sort_array,
    sqrt,
    try_divide,
    unix_date,
    zeroifnull,
)

from playtally.functions.numbers import sum_if
from playtally.functions.times import day_index
from playtally.functions.viewing import UNKNOWN
from playtally.operators.frames import expand_along_axis
from playtally.operators.joins import weighed_lookup
from playtally.operators.ranking import rank_by, top_per_group
from playtally.plans.activity import get_user_active_days
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.dimensions import (
    count_profiles,
    get_title_names,
    get_user_countries,
)
from playtally.sources.workspace import materialize

# Output column names for the genres that have a dedicated heatmap column.
MATRIX_COLUMNS = {
    "Action": "action",
    "Animation": "animation",
    "Comedy": "comedy",
    "Documentary": "documentary",
    "Drama": "drama",
    "Horror": "horror",
    "Sci-Fi": "sci_fi",
    UNKNOWN: "unknown_genre",
}
SATURDAY = 5


def with_top_genre(trends: DataFrame) -> DataFrame:
    """Add ``is_top`` to flag each country's most-watched genre, breaking ties alphabetically."""
    genre_rank = rank_by(desc("watch_count"), "genre", within=["country"])
    return trends.withColumn("is_top", genre_rank == 1)


def top_genre_by_country(trends: DataFrame) -> DataFrame:
    """Return each country's most-watched genre with its count and share."""
    return with_top_genre(trends).filter("is_top").drop("is_top")


def group_countries_by_top_genre(trends: DataFrame) -> DataFrame:
    """Group countries by their top genre and rank the genres by country count."""
    return (
        top_genre_by_country(trends)
        .groupBy("genre")
        .agg(sort_array(collect_list("country")).alias("countries"))
        .withColumn("country_list", array_join("countries", ", "))
        .withColumn("country_count", size("countries").cast("long"))
        .withColumn("rank", rank_by(desc("country_count"), "genre"))
    )


def build_genre_country_matrix(
    trends: DataFrame, genre_columns: Mapping[str, str] = MATRIX_COLUMNS
) -> DataFrame:
    """Pivot genre shares by country into a fixed schema, with unmapped genres in ``other_genres``."""
    genre = col("genre")
    conditions = {column: genre == name for name, column in genre_columns.items()}
    conditions["other_genres"] = ~genre.isin(*genre_columns)
    return trends.groupBy("country").agg(
        *(
            (sum_if(condition, col("watch_count")) / F.sum("watch_count")).alias(column)
            for column, condition in conditions.items()
        )
    )


def pivot_genre_shares(
    trends: DataFrame, genres: Sequence[str] | None = None
) -> DataFrame:
    """Pivot genre shares to one row per country and one column per genre (all genres by default)."""
    pivoted = trends.groupBy("country").pivot("genre", genres and list(genres))
    return pivoted.max("popularity_score").fillna(0.0)


def build_genre_country_heatmap(trends: DataFrame) -> DataFrame:
    """Build long-format heatmap data for every country and genre pair, filling missing pairs with 0."""
    grid = expand_along_axis(trends.select("country").distinct(), trends, "genre")
    return grid.join(trends, ["country", "genre"], "left").fillna(0)


def get_top_titles_by_country(
    viewings: DataFrame, movies: DataFrame, users: DataFrame, n: int = 10
) -> DataFrame:
    """Return each country's top ``n`` catalogue titles by distinct viewers, with their ``reach``."""
    title_lookup = weighed_lookup(get_title_names(movies))
    # The user-only grouping set yields one row per viewer with a null movie id. Counting those
    # rows gives each country's total viewers.
    viewer_counts = (
        viewings.join(title_lookup, "movie_id", "semi")
        .groupingSets([["user_id", "movie_id"], ["user_id"]], "user_id", "movie_id")
        .agg(count("*"))
        .join(get_user_countries(users), "user_id")
        .groupBy("country", "movie_id")
        .agg(count("*").alias("viewers"))
    )
    reach = col("viewers") / F.max("viewers").over(Window.partitionBy("country"))
    titles = viewer_counts.withColumn("reach", reach).join(title_lookup, "movie_id")
    top_titles = top_per_group(titles, ["country"], [desc("viewers"), "movie_id"], n)
    return top_titles.select("country", "rank", "movie_id", "title", "viewers", "reach")


def compute_weekend_lift(viewings: DataFrame, users: DataFrame) -> DataFrame:
    """Compute each country's ratio of viewings per weekend day to viewings per working day.

    All countries use the same calendar: the dates with at least one viewing by any user.
    """
    daily_views = materialize(
        drop_null_timestamps(viewings)
        .groupBy("user_id", col("timestamp").cast("date").alias("date"))
        .agg(count("*").alias("views"))
        .join(count_profiles(users, "country"), "user_id", "left")
        .groupBy("country", "date")
        .agg(F.sum(col("views") * col("profiles")).alias("views"))
    )
    is_weekend = day_index(col("date")) >= SATURDAY
    calendar = daily_views.select("date").distinct()
    day_counts = calendar.agg(
        array(count_if(is_weekend), count_if(~is_weekend))
    ).scalar()
    return (
        daily_views.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(
            sum_if(is_weekend, col("views")).alias("weekend_views"),
            sum_if(~is_weekend, col("views")).alias("workday_views"),
        )
        .withColumn("days", day_counts)
        .withColumn("weekend_per_day", try_divide("weekend_views", col("days")[0]))
        .withColumn("workday_per_day", try_divide("workday_views", col("days")[1]))
        .withColumn("lift", try_divide("weekend_per_day", "workday_per_day"))
        .drop("days")
    )


def count_active_users_by_country(viewings: DataFrame, users: DataFrame) -> DataFrame:
    """Count distinct viewers by country and date. Viewers without a profile have a null country."""
    return (
        get_user_active_days(viewings)
        .join(get_user_countries(users), "user_id", "left")
        .groupBy("country", "date")
        .agg(count("*").alias("active_users"))
    )


def active_user_anomalies(
    viewings: DataFrame, users: DataFrame, window_days: int = 28
) -> DataFrame:
    """Compute z-scores of each country's daily active users against a trailing baseline.

    The baseline covers the previous ``window_days`` calendar days. Days without viewers count as 0
    and add nothing to the sum or sum of squares, so missing dates need no gap filling. Both sums
    are exact, so a constant baseline has a standard deviation of exactly 0.
    """
    daily_counts = materialize(count_active_users_by_country(viewings, users))
    countries = daily_counts.select("country").dropna().distinct()
    time_series = (
        expand_along_axis(countries, daily_counts, "date")
        .join(daily_counts, ["country", "date"], "left")
        .fillna(0)
    )

    baseline_window = (
        Window.partitionBy("country")
        .orderBy(unix_date("date"))
        .rangeBetween(-window_days, -1)
    )
    user_count = col("active_users").cast("decimal(12, 0)")
    total = zeroifnull(F.sum(user_count).over(baseline_window))
    sum_of_squares = zeroifnull(F.sum(user_count * user_count).over(baseline_window))
    variance = (sum_of_squares * window_days - total * total).cast("double") / (
        window_days * (window_days - 1)
    )
    deviation = col("active_users") - col("baseline_mean")
    return time_series.withColumns(
        {
            "baseline_mean": total.cast("double") / window_days,
            "baseline_stddev": sqrt(variance),
        }
    ).withColumn("z_score", try_divide(deviation, "baseline_stddev"))
