"""Date format inference and timestamp parsing for string columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, regexp_replace, when

ISO_DATE_FORMAT = "yyyy-MM-dd"
TIME_OF_DAY_PATTERN = r"((?: \d\d:\d\d:\d\d(?:\.\d{1,6})?)?)"
# Date formats in order of preference, each with its regex and the replacement that gives ISO order.
DATE_FORMATS = {
    ISO_DATE_FORMAT: (r"(\d{4}|[+-]\d{4,6})-(\d\d)-(\d\d)", "$1-$2-$3"),
    "yyyy/MM/dd": (r"(\d{4})/(\d\d)/(\d\d)", "$1-$2-$3"),
    "MM/dd/yyyy": (r"(\d\d)/(\d\d)/(\d{4})", "$3-$1-$2"),
    "dd/MM/yyyy": (r"(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1"),
}


def parse_timestamp(text: Column, date_format: str) -> Column:
    """Parse a date with an optional time of day as ``timestamp_ntz``, returning null if invalid."""
    date_pattern, iso_replacement = DATE_FORMATS[date_format]
    pattern = rf"\A{date_pattern}{TIME_OF_DAY_PATTERN}\z"
    iso_text = (
        text
        if date_format == ISO_DATE_FORMAT
        else regexp_replace(text, pattern, f"{iso_replacement}$4")
    )
    return when(text.rlike(pattern), iso_text.try_cast("timestamp_ntz"))


def infer_date_format(df: DataFrame, column: str) -> str | None:
    """Return the first format that could match all of the column's values, or None if all are null.

    A value that fails one format also eliminates every other candidate that cannot parse it, so the
    column is scanned only while month-first and day-first are ambiguous. The last remaining candidate
    is not checked against all values here; it is validated when the column is parsed.
    """
    text = col(column)
    non_null_df = df.select(text).dropna()
    matches_df = non_null_df.withColumns(
        {fmt: parse_timestamp(text, fmt).isNotNull() for fmt in DATE_FORMATS}
    )
    sample_row, candidates = matches_df.first(), list(DATE_FORMATS)
    if sample_row is None:
        return None
    while sample_row is not None:
        candidates = [fmt for fmt in candidates if sample_row[fmt]]
        if not candidates:
            raise ValueError(f"unreadable {column}: {sample_row[column]}")
        sample_row = (
            matches_df.filter(~col(candidates[0])).first()
            if len(candidates) > 1
            else None
        )
    return candidates[0]
