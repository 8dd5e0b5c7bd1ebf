"""Helpers for building test tables, running reference SQL and comparing results."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from playtally.queries.statements import load_statement
from playtally.schemas import (
    RAW_TABLE_SCHEMAS,
    RECEIVED_WATCH_LOGS_SCHEMA,
    Schema,
    to_ddl,
)

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def get_sample_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def make_arrow_table(rows: Iterable[Sequence], schema: Schema) -> pa.Table:
    """Build an Arrow table from tuples with the given schema."""
    arrow_schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in schema.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(schema, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: Schema) -> DataFrame:
    """Build a DataFrame from tuples with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def parse_datetime(timestamp: str) -> datetime:
    """Parse an ISO 8601 string without a UTC offset into a naive datetime."""
    return datetime.fromisoformat(timestamp)


def make_watch_logs(
    spark: SparkSession, *viewings: tuple[str, str, float, str]
) -> DataFrame:
    """Build watch logs with no ingestion delay from (user, movie, minutes, timestamp) tuples."""
    rows = [
        (
            user_id,
            movie_id,
            minutes,
            "Mobile",
            parse_datetime(timestamp),
            parse_datetime(timestamp),
        )
        for user_id, movie_id, minutes, timestamp in viewings
    ]
    return make_df(spark, rows, RECEIVED_WATCH_LOGS_SCHEMA)


def write_tables(
    data_dir: Path, tables: Mapping[str, Iterable[Sequence]], part: int = 0
) -> str:
    """Write one Parquet part file per raw table; tables not in ``tables`` get an empty one."""
    for name, schema in RAW_TABLE_SCHEMAS.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and rename it, so a running stream never reads a partial file.
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), table_dir / "_arriving"
        )
        (table_dir / "_arriving").rename(table_dir / f"{part}.parquet")
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in a data directory."""
    with duckdb.connect() as connection:
        # Parquet statistics omit NaN, so this optimizer rule wrongly infers that there are none.
        connection.sql("SET disabled_optimizers = 'statistics_propagation'")
        for name in RAW_TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(source)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as a list of tuples."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, tolerating float error from summation order."""
    actual_rows = sorted(to_tuples(actual), key=_row_sort_key)
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert rows_match, f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_statement(actual: DataFrame, name: str, data_dir: str) -> None:
    """Assert that a DataFrame has the schema and rows returned by the named SQL statement."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, load_statement(name))
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert actual.schema.simpleString() == expected_schema.simpleString()
    assert_rows_equal(actual_table, to_tuples(expected_table))


@contextmanager
def configured(spark: SparkSession, options: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def count_shuffled_rows(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> int:
    """Count the shuffle records an action writes, using an event log in a new ``log_dir``."""
    task_metrics = collect_task_metrics(spark, log_dir, action)
    return sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )


def collect_task_metrics(
    spark: SparkSession, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run an action and return its per-task metrics, using an event log in a new ``log_dir``."""
    log_dir.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf()
    for name in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{name}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        action()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
