"""Build the analysis report, executive summary and chart data from the marts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count,
    create_map,
    desc_nulls_last,
    format_string,
    inline,
    lit,
    map_entries,
    map_from_arrays,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, NumericType

from playtally.functions.labels import fixed, format_hour, format_percent
from playtally.operators.frames import union_all
from playtally.operators.ranking import top_overall
from playtally.plans import activity, content, engagement, regional, retention
from playtally.schemas import Marts
from playtally.sources.workspace import materialize

REPORT_TOP_N = 5
SUMMARY_COUNTRIES = 4
COMPLETION_CHART_GENRES = 7


def build_analysis_report(marts: Marts) -> DataFrame:
    """Combine the engagement, content, activity and regional analyses into one nested row."""
    sections = {
        "engagement_stats": _build_engagement_stats(marts.user_engagement),
        "content_stats": _build_content_stats(marts.watch_summary),
        "activity_stats": _build_activity_stats(marts.watch_summary),
        "genre_country_stats": _build_genre_country_stats(marts.genre_trends),
    }
    return _build_activity_summary(marts).select(
        *(
            struct(*(value.alias(metric) for metric, value in metrics.items())).alias(
                section
            )
            for section, metrics in sections.items()
        )
    )


def _build_activity_summary(marts: Marts) -> DataFrame:
    return activity.build_activity_summary(
        marts.watch_summary, marts.daily_active_users, marts.weekly_active_users
    )


def _collect_as_map(
    df: DataFrame, key_column: str, value_column: str, order_by: str
) -> Column:
    """Aggregate a small DataFrame into an ordered map, returned as a scalar subquery."""
    entries = sort_array(
        collect_list(struct(col(order_by).alias("position"), key_column, value_column))
    )
    return df.agg(map_from_arrays(entries[key_column], entries[value_column])).scalar()


def _build_engagement_stats(user_engagement: DataFrame) -> dict[str, Column]:
    level_counts = engagement.engagement_distribution(user_engagement)
    watch_time_by_age = engagement.compute_watch_time_by_age(user_engagement)
    cohorts = retention.cohort_retention(user_engagement)
    return {
        "engagement_distribution": _collect_as_map(
            level_counts, "engagement_level", "user_count", "rank"
        ),
        "age_watch_time": _collect_as_map(
            watch_time_by_age, "age_group", "avg_watch_time", "rank"
        ),
        "cohort_retention": _collect_as_map(
            cohorts, "signup_month", "retention_rate", "signup_month"
        ),
    }


def _build_content_stats(summary: DataFrame) -> dict[str, Column]:
    genre_metrics = materialize(content.compute_genre_metrics(summary))
    top_by_views, top_by_completion = (
        top_overall(genre_metrics, [desc_nulls_last(metric), "genre"], REPORT_TOP_N)
        for metric in ("watch_count", "watch_completion")
    )
    is_duplicate_title = count("*").over(Window.partitionBy("title")) > 1
    title_with_id = format_string("%s (%s)", "title", "movie_id")
    top_titles = content.top_content(summary, REPORT_TOP_N).withColumn(
        "label", when(is_duplicate_title, title_with_id).otherwise(col("title"))
    )
    return {
        "genre_popularity": _collect_as_map(
            top_by_views, "genre", "watch_count", "rank"
        ),
        "genre_completion": _collect_as_map(
            top_by_completion, "genre", "watch_completion", "rank"
        ),
        "top_content": _collect_as_map(top_titles, "label", "watch_time", "rank"),
    }


def _build_activity_stats(summary: DataFrame) -> dict[str, Column]:
    metrics = {
        name: col(name) for name in ("avg_dau", "avg_wau", "stickiness", "peak_hour")
    }
    views_by_weekday = activity.count_views_by_weekday(summary)
    return metrics | {
        "daily_pattern": _collect_as_map(
            views_by_weekday, "day_of_week", "views", "day_index"
        )
    }


def _build_genre_country_stats(trends: DataFrame) -> dict[str, Column]:
    top_genres = regional.top_genre_by_country(trends)
    countries_by_genre = regional.group_countries_by_top_genre(trends)
    return {
        "top_genre_by_country": _collect_as_map(
            top_genres, "country", "genre", "country"
        ),
        "genre_countries": _collect_as_map(
            countries_by_genre, "genre", "countries", "rank"
        ),
    }


def flatten_report(report: DataFrame) -> DataFrame:
    """Flatten a nested report to one row per section, metric and label, for comparison or loading."""
    metric_arrays = (
        _flatten_metric(section.name, metric.name, metric.dataType)
        for section in report.schema
        for metric in section.dataType
    )
    return report.select(inline(concat(*metric_arrays)))


def _flatten_metric(section: str, metric: str, data_type: DataType) -> Column:
    values = col(section)[metric]
    if isinstance(data_type, MapType):
        data_type = data_type.valueType
    else:
        values = create_map(lit(""), values)

    def entry_to_struct(entry: Column) -> Column:
        value = entry["value"]
        if isinstance(data_type, ArrayType):
            value = array_join(value, ", ")
        number, text = (
            (value, None) if isinstance(data_type, NumericType) else (None, value)
        )
        return struct(
            lit(section).alias("section"),
            lit(metric).alias("metric"),
            entry["key"].alias("label"),
            lit(number).cast("double").alias("number_value"),
            lit(text).cast("string").alias("text_value"),
        )

    return transform(map_entries(values), entry_to_struct)


def build_executive_summary(marts: Marts) -> DataFrame:
    """Return the key metrics of the four analyses, each with its formatted display text."""

    def build_line(position, label, value, display) -> Column:
        schema = "struct<position:int, label:string, value:double, display:string>"
        return struct(position, label, value, display).cast(schema)

    def build_section(name: str, df: DataFrame, *lines: Column) -> DataFrame:
        return df.select(lit(name).alias("section"), inline(array(*lines)))

    activity_lines = [
        ("Average Daily Active Users", "avg_dau", fixed(col("avg_dau"), 1)),
        ("Average Weekly Active Users", "avg_wau", fixed(col("avg_wau"), 1)),
        ("Platform Stickiness (DAU/WAU)", "stickiness", fixed(col("stickiness"), 2)),
        ("Peak Viewing Hour", "peak_hour", format_hour(col("peak_hour"))),
    ]
    percent_of_labelled = col("percent_of_labelled")
    top_genres = regional.top_genre_by_country(marts.genre_trends)
    sections = [
        build_section(
            "engagement",
            engagement.engagement_distribution(marts.user_engagement),
            build_line(
                "rank",
                "engagement_level",
                "user_count",
                format_percent(percent_of_labelled),
            ),
        ),
        build_section(
            "content",
            content.build_genre_scorecard(marts.watch_summary),
            build_line(
                "rank",
                "genre",
                "watch_count",
                format_percent(col("watch_completion") * 100),
            ),
        ),
        build_section(
            "activity",
            _build_activity_summary(marts),
            *(
                build_line(lit(position), lit(label), value, display)
                for position, (label, value, display) in enumerate(
                    activity_lines, start=1
                )
            ),
        ),
        build_section(
            "regional",
            top_overall(top_genres, ["country"], SUMMARY_COUNTRIES),
            build_line("rank", "country", lit(None), "genre"),
        ),
    ]
    return union_all(sections)


def build_chart_data(marts: Marts) -> DataFrame:
    """Return the data points (``x``, ``series``, ``value``) for the dashboard's eleven charts."""

    def select_points(
        chart_name: str,
        df: DataFrame,
        x_column: str,
        value_column: str,
        series_column: str = "",
    ) -> DataFrame:
        return df.select(
            lit(chart_name).alias("chart"),
            col(x_column).cast("string").alias("x"),
            (col(series_column) if series_column else lit("")).alias("series"),
            col(value_column).cast("double").alias("value"),
        )

    summary = marts.watch_summary
    trends = marts.genre_trends
    dau = marts.daily_active_users
    top_by_views = content.get_top_genres_with_others(summary)
    top_by_completion = content.get_top_genres_by_completion(
        summary, COMPLETION_CHART_GENRES
    )
    weekly_metrics = activity.compute_weekly_stickiness(dau, marts.weekly_active_users)
    heatmap = regional.build_genre_country_heatmap(trends)
    top_genres = regional.top_genre_by_country(trends)
    countries_by_genre = regional.group_countries_by_top_genre(trends)
    charts = [
        select_points("genre_popularity", top_by_views, "genre", "watch_count"),
        select_points(
            "genre_completion_rate", top_by_completion, "genre", "watch_completion"
        ),
        select_points(
            "top_movies",
            content.top_content(summary),
            "title",
            "watch_time",
            "movie_id",
        ),
        select_points("dau_trend", dau, "date", "daily_active_users"),
        select_points("wau_trend", weekly_metrics, "week_label", "weekly_active_users"),
        select_points("stickiness_trend", weekly_metrics, "week_label", "stickiness"),
        select_points(
            "hourly_activity", activity.hourly_views(summary), "hour", "views"
        ),
        select_points(
            "daily_activity",
            activity.count_views_by_weekday(summary),
            "day_of_week",
            "views",
        ),
        select_points(
            "genre_country_heatmap", heatmap, "country", "popularity_score", "genre"
        ),
        select_points(
            "top_genre_by_country", top_genres, "country", "popularity_score", "genre"
        ),
        select_points(
            "genre_country_dominance", countries_by_genre, "genre", "country_count"
        ),
    ]
    return union_all(charts)
