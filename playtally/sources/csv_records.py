"""Split CSV files into records and fields, processing each file in parallel across tasks.

A field either contains no quotes or is quoted with its inner quotes doubled. A line break therefore
ends a record if and only if an even number of quotes precedes it. Single-line records stay in their
input partition; only the lines of multiline records are shuffled to be merged.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    floor,
    get,
    inline,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from playtally.operators.joins import weighed_lookup
from playtally.sources import files
from playtally.sources.workspace import materialize

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"


class CsvRecords(NamedTuple):
    """The files' shared ``header`` line, and ``rows`` with the raw text of each ``record``."""

    header: str
    rows: DataFrame


def split_fields(record: Column) -> Column:
    """Split a record into fields, keeping their quotes. Return null for an unclosed or stray quote."""
    raw_fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({FIELD_PATTERN}),")
    )
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(RECORD_PATTERN), raw_fields
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes."""
    inner = substring(field, 2, length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def read_records(spark: SparkSession, path: str) -> CsvRecords:
    """Read CSV records from a file or directory, allowing any mix of LF and CRLF line endings.

    Blank lines between records are skipped. All files are first validated in a single scan, so an
    unclosed quote or a mismatched header fails immediately.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"input {path} is missing")
    lines_df = spark.read.text(path, lineSep="\n")
    header, _, text_after_cr = (lines_df.first() or [""])[0].partition("\r")
    if text_after_cr:
        lines_df = spark.read.text(path, lineSep="\r")
    line = col("value")
    lines_df = lines_df.select(
        line,
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line_id"),
        (line.contains('"') & (regexp_count(line, lit('"')) % 2 == 1)).alias("odd"),
        line.isin(header, f"{header}\r").alias("like_header"),
    )
    if _is_one_record_per_line(lines_df):
        records_df = lines_df.filter(~col("like_header"))
    else:
        # Checkpoint to keep line IDs stable, since a later scan could split the files differently.
        records_df = _merge_multiline_records(materialize(lines_df))
    record = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
    is_non_blank = line.contains(",") | line.rlike(r"\S")
    return CsvRecords(
        header, records_df.filter(is_non_blank).select(record.alias("record"))
    )


def _is_one_record_per_line(lines_df: DataFrame) -> bool:
    """Return True if no record spans lines or repeats the header. Raise if a file is invalid."""
    file_stats_df = lines_df.groupBy("file").agg(
        count_if("odd").alias("odd"),
        count_if("like_header").alias("headers"),
        min_by("like_header", when(col("block") == 0, col("line_id"))).alias(
            "conforms"
        ),
    )
    unclosed_quote_file, header_mismatch_file, is_line_delimited = file_stats_df.agg(
        F.min(when(col("odd") % 2 == 1, col("file"))),
        F.min(when(~col("conforms"), col("file"))),
        count_if((col("odd") > 0) | (col("headers") > 1)) == 0,
    ).first()
    if unclosed_quote_file:
        raise ValueError(f"open quote in {unclosed_quote_file}")
    if header_mismatch_file:
        raise ValueError(
            f"header does not conform to the other files' in {header_mismatch_file}"
        )
    return is_line_delimited


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return one row per record, merging multiline records and dropping each file's header line."""
    line_id = col("line_id")
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.min(line_id).alias("first"),
        F.max(line_id).alias("last"),
        sort_array(collect_list(when(col("odd"), line_id))).alias("edges"),
    )
    # Within a file, lines with an odd quote count alternately open and close multiline records.
    # When a record spans blocks, the block's first or last line serves as its boundary in that block.
    cumulative_count = F.sum(size("edges")).over(
        Window.partitionBy("file").orderBy("block")
    )
    preceding_count = cumulative_count - size("edges")
    leading_boundary = array(when(preceding_count % 2 == 1, col("first")))
    trailing_boundary = array(when(cumulative_count % 2 == 1, col("last")))
    boundaries = array_compact(concat(leading_boundary, "edges", trailing_boundary))

    def build_record_span(boundary: Column, index: Column) -> Column:
        line_ids = when(index % 2 == 0, sequence(boundary, get("edges", index + 1)))
        return struct(
            floor((col("before") + index) / 2).alias("number"), line_ids.alias("ids")
        )

    header_line_ids = when(col("block") == 0, array("first"))
    header_span = struct(
        lit(None).cast("long").alias("number"), header_line_ids.alias("ids")
    )
    span_lookup_df = weighed_lookup(
        blocks_df.withColumns({"before": preceding_count, "edges": boundaries})
        .select(
            inline(concat(transform("edges", build_record_span), array(header_span)))
        )
        .select("number", explode("ids").alias("line_id"))
    )
    sorted_lines = sort_array(collect_list(struct("block", "line_id", "value")))
    merged_df = (
        lines_df.join(span_lookup_df, "line_id")
        .filter(isnotnull("number"))
        .groupBy("file", "number")
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
    )
    return (
        lines_df.join(span_lookup_df, "line_id", "anti")
        .select("value")
        .union(merged_df.select("value"))
    )
