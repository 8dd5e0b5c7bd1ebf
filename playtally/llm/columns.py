"""Column expressions and sampling helpers shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    shiftrightunsigned,
    struct,
    xxhash64,
)

MANTISSA_BITS = 53


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text(name: str = "text") -> Column:
    """Apply ``text_or_empty`` and replace invalid UTF-8, which would fail a task, with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def columns_except(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """Return all columns except ``names``, matching case-insensitively as Spark does."""
    excluded = {name.lower() for name in names}
    escaped_names = (
        name.replace("`", "``") for name in df.columns if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def pack_rows(df: DataFrame) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(struct("*").alias("row"))


def uniform(seed: int, *key_cols: Column | str) -> Column:
    """Hash the seed and key columns to a uniform value in [0, 1) that is stable across retries."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *key_cols), 64 - MANTISSA_BITS)
    return bits / float(2**MANTISSA_BITS)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: Column | str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_cols``, independent of partitioning.

    Rows are prefiltered so that the combined task output is not much larger than the sample.
    """
    sample_key = uniform(0, *key_cols)
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return df.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)
