"""Content metrics: genre popularity, title rankings and completion rates.

``summary`` is the watch summary mart or its weighted equivalent. Global ranks and percentages are
computed after aggregating to one row per genre.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    desc,
    desc_nulls_last,
    floor,
    lag,
    when,
)

from playtally.functions.labels import short_title
from playtally.functions.numbers import sum_if, sum_or_zero, weighted_mean
from playtally.functions.times import week_start
from playtally.operators.joins import weighed_lookup
from playtally.operators.medians import grouped_median
from playtally.operators.ranking import percent, rank_by, share, top_overall, total
from playtally.plans.cleaning import drop_null_timestamps
from playtally.plans.dimensions import get_title_genres, get_title_names
from playtally.plans.marts import genre_counts, get_row_weight
from playtally.schemas import Inputs
from playtally.sources.workspace import materialize

OTHERS = "Others"
FUNNEL_THRESHOLDS = (25, 50, 75, 100)
COMPLETION_BUCKETS = 4096


def genre_popularity(summary: DataFrame) -> DataFrame:
    """Rank genres by view count. The ``percent`` denominator includes unmatched viewings."""
    return (
        summary.groupBy("genre")
        .agg(F.sum(get_row_weight(summary)).alias("watch_count"))
        .withColumn("percent", percent("watch_count"))
        .filter(col("genre").isNotNull())
        .withColumn("rank", rank_by(desc("watch_count"), "genre"))
    )


def get_top_genres(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` most-watched genres."""
    return genre_popularity(summary).filter(col("rank") <= n)


def get_top_genres_with_others(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` genres plus an "Others" row, with percentages that sum to 100."""
    genre_label = when(col("rank") <= n, col("genre")).otherwise(OTHERS)
    return (
        genre_popularity(summary)
        .groupBy(genre_label.alias("genre"))
        .agg(F.min("rank").alias("position"), F.sum("watch_count").alias("watch_count"))
        .withColumn("percent", percent("watch_count"))
    )


def genre_completion(summary: DataFrame) -> DataFrame:
    """Rank genres by mean completion rate."""
    return compute_genre_metrics(summary).select(
        "genre",
        "watch_completion",
        rank_by(desc_nulls_last("watch_completion"), "genre").alias("rank"),
    )


def get_top_genres_by_completion(summary: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` genres with the highest mean completion rate."""
    return genre_completion(summary).filter(col("rank") <= n)


def build_genre_scorecard(summary: DataFrame, n: int = 3) -> DataFrame:
    """Return the ``n`` most-watched genres with their completion rates."""
    top = top_overall(compute_genre_metrics(summary), [desc("watch_count"), "genre"], n)
    return top.select("genre", "rank", "watch_count", "watch_completion")


def compute_genre_metrics(summary: DataFrame) -> DataFrame:
    """Compute the view count and mean completion rate per genre in a single scan."""
    weight = get_row_weight(summary)
    return (
        summary.filter(col("genre").isNotNull())
        .groupBy("genre")
        .agg(
            F.sum(weight).alias("watch_count"),
            weighted_mean(col("watch_completion"), weight).alias("watch_completion"),
        )
    )


def compute_content_watch_time(summary: DataFrame) -> DataFrame:
    """Sum minutes watched per movie id and title, excluding null titles.

    Different movies with the same title are not merged.
    """
    return (
        summary.filter(col("title").isNotNull())
        .groupBy("movie_id", "title")
        .agg(F.sum(col("watch_time") * get_row_weight(summary)).alias("watch_time"))
    )


def top_content(summary: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies by watch time, with titles truncated for display."""
    top = top_overall(
        compute_content_watch_time(summary),
        [desc("watch_time"), "movie_id", "title"],
        n,
    )
    return top.select(
        "rank",
        "movie_id",
        "title",
        short_title(col("title")).alias("short_title"),
        "watch_time",
    )


def compute_completion_funnel(summary: DataFrame) -> DataFrame:
    """Compute plays reaching each threshold, and mean and exact median completion, per movie."""
    completion = col("watch_completion")
    plays = col("plays")
    play_counts = materialize(
        summary.filter(completion.isNotNull())
        .groupBy("movie_id", "watch_completion")
        .agg(F.sum(get_row_weight(summary)).alias("plays"))
    )
    funnel = play_counts.groupBy("movie_id").agg(
        F.sum(plays).alias("plays"),
        *(
            sum_if(completion >= threshold / 100, plays).alias(f"reached_{threshold}")
            for threshold in FUNNEL_THRESHOLDS
        ),
        weighted_mean(completion, plays).alias("mean_completion"),
    )
    medians = grouped_median(
        play_counts,
        "movie_id",
        "watch_completion",
        "plays",
        band=floor(completion * COMPLETION_BUCKETS),
    )
    return funnel.join(
        medians.withColumnRenamed("median", "median_completion"), "movie_id"
    )


def compute_genre_affinity(inputs: Inputs, by: str = "age_group") -> DataFrame:
    """Compute genre shares per audience segment and their ``lift`` over the overall shares."""
    overall_share = total("watch_count", ["genre"]) / total("watch_count")
    return (
        genre_counts(inputs, by)
        .withColumn("share", share("watch_count", [by]))
        .withColumn("lift", col("share") / overall_share)
        .withColumn("rank", rank_by(desc("watch_count"), "genre", within=[by]))
    )


def genre_supply_demand(viewings: DataFrame, movies: DataFrame) -> DataFrame:
    """Divide each genre's watch time share by its title share; above 1 means undersupplied."""
    title_minutes = viewings.groupBy("movie_id").agg(
        F.sum("watch_time").alias("minutes")
    )
    return (
        get_title_genres(movies)
        .join(title_minutes, "movie_id", "left")
        .groupBy("genre")
        .agg(
            count("*").alias("titles"),
            count_if(col("minutes").isNull()).alias("unwatched_titles"),
            sum_or_zero("minutes").alias("watch_time"),
        )
        .withColumns(
            {"title_share": share("titles"), "time_share": share("watch_time")}
        )
        .withColumn("demand_index", col("time_share") / col("title_share"))
    )


def rank_weekly_top_titles(
    viewings: DataFrame, movies: DataFrame, n: int = 10
) -> DataFrame:
    """Return each week's top ``n`` catalogue titles by watch time.

    Each row includes the previous week's rank and the cumulative number of weeks in the top ``n``.
    """
    title_names = weighed_lookup(get_title_names(movies))
    ranked = (
        drop_null_timestamps(viewings)
        .groupBy(week_start(col("timestamp")).alias("week_start"), "movie_id")
        .agg(F.sum("watch_time").alias("watch_time"))
        .join(title_names, "movie_id")
        .withColumn(
            "rank", rank_by(desc("watch_time"), "movie_id", within=["week_start"])
        )
    )
    movie_window = Window.partitionBy("movie_id").orderBy("week_start")
    watched_last_week = lag("week_start").over(movie_window) == date_sub(
        "week_start", 7
    )
    in_top_n = col("rank") <= n
    return ranked.select(
        "week_start",
        "rank",
        "movie_id",
        "title",
        "watch_time",
        when(watched_last_week, lag("rank").over(movie_window)).alias("previous_rank"),
        count_if(in_top_n).over(movie_window).alias("weeks_on_chart"),
    ).filter(in_top_n)
