"""Schemas and DataFrame containers for the input tables and marts."""

from typing import NamedTuple

from pyspark.sql import DataFrame

Schema = dict[str, str]
"""An ordered mapping of column names to Spark SQL types."""

WATCH_LOGS_SCHEMA: Schema = {
    "user_id": "string",
    "movie_id": "string",
    "watch_time": "double",
    "device": "string",
    "timestamp": "timestamp_ntz",
}
RECEIVED_WATCH_LOGS_SCHEMA: Schema = WATCH_LOGS_SCHEMA | {
    "received_at": "timestamp_ntz"
}
MOVIES_SCHEMA: Schema = {
    "movie_id": "string",
    "title": "string",
    "genre": "string",
    "duration": "string",
    "release_year": "int",
}
PROFILE_SCHEMA: Schema = {
    "name": "string",
    "signup_date": "timestamp_ntz",
    "country": "string",
    "age_group": "string",
}
USERS_SCHEMA: Schema = {"user_id": "string"} | PROFILE_SCHEMA
USER_UPDATES_SCHEMA: Schema = {
    "update_id": "bigint",
    "user_id": "string",
    "changed_at": "timestamp_ntz",
    "deleted": "boolean",
} | PROFILE_SCHEMA
MOVIE_UPDATES_SCHEMA: Schema = {
    "update_id": "bigint",
    "movie_id": "string",
    "changed_at": "timestamp_ntz",
} | MOVIES_SCHEMA
EXPERIMENT_ASSIGNMENTS_SCHEMA: Schema = {
    "user_id": "string",
    "experiment": "string",
    "arm": "string",
    "assigned_at": "timestamp_ntz",
}
CSV_LINES_SCHEMA: Schema = {
    "file_id": "bigint",
    "feed": "string",
    "line_no": "bigint",
    "line": "string",
}

FEED_SCHEMAS: dict[str, Schema] = {
    "watch_logs": WATCH_LOGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "users": USERS_SCHEMA,
}
"""Schemas of the three CSV input feeds."""

RAW_TABLE_SCHEMAS: dict[str, Schema] = FEED_SCHEMAS | {
    "watch_logs": RECEIVED_WATCH_LOGS_SCHEMA,
    "user_updates": USER_UPDATES_SCHEMA,
    "movie_updates": MOVIE_UPDATES_SCHEMA,
    "experiment_assignments": EXPERIMENT_ASSIGNMENTS_SCHEMA,
    "csv_lines": CSV_LINES_SCHEMA,
}
"""Schemas of the raw tables in a Parquet data directory."""

MART_SCHEMAS: dict[str, Schema] = {
    "watch_summary": {
        "user_id": "string",
        "movie_id": "string",
        "title": "string",
        "genre": "string",
        "watch_time": "double",
        "duration": "double",
        "watch_completion": "double",
        "device": "string",
        "timestamp": "timestamp_ntz",
    },
    "user_engagement": {
        "user_id": "string",
        "watch_time": "double",
        "watch_count": "bigint",
        "name": "string",
        "country": "string",
        "age_group": "string",
        "signup_date": "timestamp_ntz",
        "days_since_signup": "bigint",
        "avg_daily_watch": "double",
        "engagement_level": "string",
    },
    "genre_trends": {
        "country": "string",
        "genre": "string",
        "watch_count": "bigint",
        "popularity_score": "double",
    },
    "daily_active_users": {"date": "date", "daily_active_users": "bigint"},
    "weekly_active_users": {
        "year": "int",
        "week": "int",
        "weekly_active_users": "bigint",
    },
}


class Inputs(NamedTuple):
    """The watch log fact table and its two dimension tables, raw or cleaned."""

    watch_logs: DataFrame
    movies: DataFrame
    users: DataFrame


class Marts(NamedTuple):
    """The five mart tables that all reports are built from."""

    watch_summary: DataFrame
    user_engagement: DataFrame
    genre_trends: DataFrame
    daily_active_users: DataFrame
    weekly_active_users: DataFrame


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
