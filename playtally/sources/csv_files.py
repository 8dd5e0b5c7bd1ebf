"""Strict reader and lossless writer for the three inputs as CSV files with headers."""

import csv
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    format_string,
    get,
    lit,
    raise_error,
    size,
    to_timestamp_ntz,
    when,
)

from playtally.concurrency import run_concurrently
from playtally.functions.numbers import decimal_number, nan_to_null
from playtally.schemas import FEED_SCHEMAS, Inputs, Schema
from playtally.sources.csv_records import read_records, split_fields, unquote
from playtally.sources.store import Store
from playtally.sources.time_formats import (
    ISO_DATE_FORMAT,
    infer_date_format,
    parse_timestamp,
)

# Strings that spreadsheets, databases and DataFrame libraries write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

INFINITY_PATTERN = r"(?i)\A[+-]?inf(inity)?\z"


@dataclass(frozen=True)
class CsvFormat:
    """Parsing options for input CSV files.

    Attributes:
        missing: Strings to read as null. Omit ``NA`` if it is used as a country code.
        time_formats: Spark datetime patterns by column name. The format of any other timestamp
            column is inferred from its values.
    """

    missing: Sequence[str] = NULL_MARKERS
    time_formats: Mapping[str, str] = field(default_factory=dict)


class CsvTable(NamedTuple):
    """The typed ``rows`` of an input and the ``date_formats`` inferred for its timestamp columns."""

    rows: DataFrame
    date_formats: dict[str, str | None]


DEFAULT_CSV_FORMAT = CsvFormat()
VERBATIM_CSV_FORMAT = CsvFormat(missing=("",))


def read_csv_inputs(
    spark: SparkSession, source_dir: str, layout: CsvFormat = DEFAULT_CSV_FORMAT
) -> Inputs:
    """The raw inputs from an export, or from ``watch_logs.csv``, ``movies.csv`` and ``users.csv``.

    Each of the three may be one file or a folder of files with the same header.
    """
    read_tasks = (
        partial(
            read_csv, spark, resolve_input_path(spark, source_dir, name), schema, layout
        )
        for name, schema in FEED_SCHEMAS.items()
    )
    return Inputs(*(table.rows for table in run_concurrently(spark, read_tasks)))


def resolve_input_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Return the input's path in the latest export, falling back to ``<source_dir>/<name>.csv``."""
    exports = Store(spark, source_dir).live_commits()
    return exports[-1].folder(name) if exports else f"{source_dir}/{name}.csv"


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Schema,
    layout: CsvFormat = DEFAULT_CSV_FORMAT,
) -> CsvTable:
    """Read the schema's columns by name, using the first occurrence of a duplicate name.

    Invalid data is never skipped or coerced. A missing file or column, an unclosed quote or a
    mismatched header fails immediately. A malformed record, or an unparseable timestamp or duration,
    fails no later than when the DataFrame is evaluated. Short records are padded with nulls.
    """
    raw_df = _read_string_columns(spark, path, list(schema), layout.missing)
    date_formats = {
        name: infer_date_format(raw_df, name)
        for name, dtype in schema.items()
        if dtype == "timestamp_ntz" and name not in layout.time_formats
    }
    typed_cols = (
        _cast_column(name, dtype, layout, date_formats.get(name))
        for name, dtype in schema.items()
    )
    return CsvTable(raw_df.select(*typed_cols), date_formats)


def export_inputs(inputs: Inputs, target_dir: str) -> None:
    """Write the raw inputs as UTF-8 CSV with headers, atomically replacing any previous export.

    When read with :data:`VERBATIM_CSV_FORMAT`, all values round-trip except empty strings and NaN,
    which become null.
    """
    spark = inputs.watch_logs.sparkSession
    with Store(spark, target_dir).commit("export", replace=True) as commit:
        run_concurrently(
            spark,
            (
                partial(write_csv, df, FEED_SCHEMAS[name], commit.folder(name))
                for name, df in inputs._asdict().items()
            ),
        )


def write_csv(rows: DataFrame, schema: Schema, path: str) -> None:
    """Write the schema's columns to a new directory, preserving whitespace and microseconds."""
    string_df = rows.select(*(col(name).cast("string") for name in schema))
    string_df.write.csv(
        path,
        header=True,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _read_string_columns(
    spark: SparkSession, path: str, columns: list[str], null_markers: Sequence[str]
) -> DataFrame:
    """Read the given columns as strings, converting missing values to null."""
    records = read_records(spark, path)
    header = next(csv.reader([records.header]))
    if missing_columns := [name for name in columns if name not in header]:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    fields = col("fields")
    reason = when(fields.isNull(), "open or stray quote").otherwise("too many fields")
    parse_error = raise_error(
        format_string("%s in %s: %.200s", reason, lit(path), "record")
    )
    is_valid = fields.isNotNull() & (size(fields) <= len(header))
    # The generator blocks predicate pushdown, so filters never see part of a multiline record.
    validated_fields = explode(array(when(is_valid, fields).otherwise(parse_error)))
    return (
        records.rows.withColumn("fields", split_fields(col("record")))
        .select(validated_fields.alias("fields"))
        .select(
            *(unquote(get(fields, header.index(name))).alias(name) for name in columns)
        )
        .withColumns(
            {
                name: when(~col(name).isin("", *null_markers), col(name))
                for name in columns
            }
        )
    )


def _cast_column(
    name: str, dtype: str, layout: CsvFormat, date_format: str | None
) -> Column:
    """Cast a string column to ``dtype``. An unparseable year becomes null, as no metric uses it."""
    raw_value = col(name)

    def require_parsed(value: Column) -> Column:
        parse_error = raise_error(concat(lit(f"unreadable {name}: "), raw_value))
        return coalesce(value, when(raw_value.isNotNull(), parse_error))

    match dtype:
        case "timestamp_ntz" if name in layout.time_formats:
            value = require_parsed(
                to_timestamp_ntz(raw_value, lit(layout.time_formats[name]))
            )
        case "timestamp_ntz":
            value = require_parsed(
                parse_timestamp(raw_value, date_format or ISO_DATE_FORMAT)
            )
        case "double":
            non_finite = when(
                raw_value.rlike(INFINITY_PATTERN) | (raw_value == "NaN"),
                raw_value.try_cast(dtype),
            )
            value = nan_to_null(
                require_parsed(coalesce(decimal_number(raw_value), non_finite))
            )
        case "int":
            value = decimal_number(raw_value).try_cast(dtype)
        case _:
            value = raw_value
    return value.alias(name)
