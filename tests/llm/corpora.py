"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ka lo mi ne su tor vel an is qué ön".split()
# Names of the operators' intermediate and output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "row content checksum lead first run identity repeat fingerprint leader rate copy Score "
    "origin anchor start end kind value token_ids replaced tokens key items code table a.b c`d"
).split()


def prose(seed: int, words: int) -> str:
    """Generate text with the given number of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )


EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\n\x0b\x0c\r", "a"),
    (4, prose(4, 120), "b"),
    (4, prose(4, 120), "b"),
    (5, prose(5, 120), "b"),
    (5, prose(6, 120), None),
    (None, prose(7, 120), "a"),
    (None, prose(5, 120), "c"),
    (None, None, None),
    (-(2**63), "One", "é"),
    (2**63 - 1, "nul \x00 and \U0001f642 İ ẞ", "Z"),
    (8, prose(8, 60_000), "a"),
]


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text, source) tuples."""
    return table(spark, rows, DOCUMENTS_SCHEMA)


def make_numbered_documents(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return make_documents(
        spark, [(doc_id, text, "web") for doc_id, text in enumerate(texts)]
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))
