"""Permissive parsing of CSV files that have been landed as a table with one row per line.

Every file has its own header. Headers are joined to the lines, so a file of any size is parsed
in parallel across the partitions that hold its lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from playtally.operators.joins import weighed_lookup
from playtally.schemas import FEED_SCHEMAS
from playtally.sources.csv_files import NULL_MARKERS
from playtally.sources.csv_records import RECORD_PATTERN, split_fields, unquote

FEED_COLUMN_COUNT = 5

# The pattern a field must match to be cast to each type.
VALUE_PATTERNS = {
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
    "int": r"\A[0-9]{1,4}\z",
    "timestamp_ntz": (
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
    ),
}


def parse_feed(lines_df: DataFrame, feed: str) -> DataFrame:
    """Parse a feed into one row per record, with its file, line number, typed values and raw ``line``.

    ``reason`` holds the rejection reason and is null for valid records.
    """
    return (
        _with_rejection_reasons(lines_df, [feed])
        .filter("is_record")
        .select(
            "file_id",
            "line_no",
            *(
                _parse_value(i, dtype).alias(name)
                for i, (name, dtype) in enumerate(FEED_SCHEMAS[feed].items())
            ),
            "reason",
            "line",
        )
    )


def validate_files(lines_df: DataFrame) -> DataFrame:
    """Count records, missing columns and errors per file, and flag files that a strict load accepts."""
    is_record = col("is_record")
    is_malformed = col("malformation").isNotNull()
    return (
        _with_rejection_reasons(lines_df, list(FEED_SCHEMAS))
        .groupBy("file_id", "feed")
        .agg(
            count_if(is_record).alias("records"),
            (FEED_COLUMN_COUNT - zeroifnull(F.max("bound_columns"))).alias(
                "missing_columns"
            ),
            count_if(is_record & is_malformed).alias("malformed"),
            count_if(is_record & ~is_malformed & isnotnull("reason")).alias(
                "bad_values"
            ),
        )
        .withColumn(
            "accepted", greatest("missing_columns", "malformed", "bad_values") == 0
        )
    )


def get_rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that ingestion rejects across all feeds, with their rejection reasons."""
    # Use explode because Spark would push a filter down and parse each field again.
    reason = explode(when(isnotnull("reason"), array("reason"))).alias("reason")
    records_df = _with_rejection_reasons(lines_df, list(FEED_SCHEMAS)).filter(
        "is_record"
    )
    return records_df.select("file_id", "feed", "line_no", reason, "line")


def _with_rejection_reasons(lines_df: DataFrame, feeds: list[str]) -> DataFrame:
    """Map the given feeds' lines to columns and add a rejection ``reason``, null for valid lines."""
    value_errors = (
        when(col("feed") == feed, _find_first_invalid_column(feed)) for feed in feeds
    )
    mapped_df = _map_fields_to_columns(lines_df.filter(col("feed").isin(feeds)))
    return mapped_df.withColumn("reason", coalesce("malformation", *value_errors))


def _map_fields_to_columns(lines_df: DataFrame) -> DataFrame:
    """Extract each line's fields into ``text_<i>`` columns in schema order, and flag malformed lines."""
    malformed_reason = (
        when(col("width").isNull(), "no readable header")
        .when(col("fields").isNull(), "open or stray quote")
        .when(size("fields") > col("width"), "too many fields")
    )
    text_cols = {
        f"text_{i}": unquote(get("fields", (col("positions")[i] - 1).cast("int")))
        for i in range(FEED_COLUMN_COUNT)
    }
    return (
        lines_df.join(
            weighed_lookup(_parse_headers(lines_df)), ["file_id", "feed"], "left"
        )
        .withColumn("fields", split_fields(col("line")))
        .withColumns(text_cols | {"malformation": malformed_reason})
        .withColumns({name: _null_if_missing(col(name)) for name in text_cols})
        .withColumn("is_record", (col("line_no") > 1) & (col("line") != ""))
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each valid header's ``width`` and the 1-based position of each feed column (0 if missing)."""
    line = col("line")
    expected_columns = coalesce(
        *(
            when(col("feed") == feed, lit(list(schema)))
            for feed, schema in FEED_SCHEMAS.items()
        )
    )
    return (
        lines_df.filter(
            (col("line_no") == 1) & (line != "") & line.rlike(RECORD_PATTERN)
        )
        .withColumn("names", transform(split_fields(line), unquote))
        .select(
            "file_id",
            "feed",
            size("names").alias("width"),
            transform(
                expected_columns, lambda name: array_position("names", name)
            ).alias("positions"),
        )
        .withColumn("bound_columns", size(array_remove("positions", 0)))
    )


def _null_if_missing(raw_value: Column) -> Column:
    return when(~raw_value.isin(*NULL_MARKERS), raw_value)


def _parse_value(position: int, dtype: str) -> Column:
    text = col(f"text_{position}")
    return (
        text
        if dtype == "string"
        else when(text.rlike(VALUE_PATTERNS[dtype]), text.try_cast(dtype))
    )


def _find_first_invalid_column(feed: str) -> Column:
    """Return a rejection reason naming the first non-null column that fails to parse."""
    return coalesce(
        *(
            when(
                col(f"text_{i}").isNotNull() & _parse_value(i, dtype).isNull(),
                f"unreadable {name}",
            )
            for i, (name, dtype) in enumerate(FEED_SCHEMAS[feed].items())
            if dtype != "string"
        )
    )
