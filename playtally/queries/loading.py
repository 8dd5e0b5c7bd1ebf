"""Queries for the full refresh, CSV export and ingestion, and publishing SQL tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.jobs.etl import refresh_marts, run_etl
from playtally.jobs.ingest import IngestedFeed
from playtally.jobs.publish import publish_marts
from playtally.operators.frames import union_all
from playtally.queries import data
from playtally.sources.csv_files import (
    VERBATIM_CSV_FORMAT,
    export_inputs,
    read_csv_inputs,
)
from playtally.sources.csv_lines import get_rejected_lines, validate_files
from playtally.sources.tables import read_inputs, read_table
from playtally.sources.workspace import new_scratch_path


def etl_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the marts from a CSV export of the inputs and return input and mart row counts."""
    input_path = _export_to_csv(spark, data_dir)
    return run_etl(spark, input_path, new_scratch_path(spark, "marts"), data.AS_OF)


def export_inputs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three inputs as CSV, read them back and return all rows."""
    tables = read_csv_inputs(
        spark, _export_to_csv(spark, data_dir), VERBATIM_CSV_FORMAT
    )
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in tables._asdict().items()
    )


def publish_mart_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts as SQL tables and return the published tables' row and null counts."""
    marts_path = new_scratch_path(spark, "marts")
    refresh_marts(read_inputs(spark, data_dir), marts_path, data.AS_OF)
    return publish_marts(spark, marts_path)


def ingest_watch_log_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the watch log CSV files, returning parsed records and quarantining invalid lines."""
    return _ingest_feed(spark, data_dir, "watch_logs")


def ingest_movie_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the movie CSV files, returning parsed records and quarantining invalid lines."""
    return _ingest_feed(spark, data_dir, "movies")


def ingest_user_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the user CSV files, returning parsed records and quarantining invalid lines."""
    return _ingest_feed(spark, data_dir, "users")


def validate_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each CSV file's validation errors and whether a strict load would accept it."""
    return validate_files(read_table(spark, data_dir, "csv_lines"))


def quarantined_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined CSV lines with their rejection reasons, to send back to data providers."""
    return get_rejected_lines(read_table(spark, data_dir, "csv_lines"))


def _export_to_csv(spark: SparkSession, data_dir: str) -> str:
    output_path = new_scratch_path(spark, "export")
    export_inputs(read_inputs(spark, data_dir), output_path)
    return output_path


def _ingest_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    table = IngestedFeed(spark, new_scratch_path(spark, "ingested"), feed)
    table.load(read_table(spark, data_dir, "csv_lines"), "delivery")
    return table.read()
