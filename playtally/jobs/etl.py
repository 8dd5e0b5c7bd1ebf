"""Full refresh of the five marts from the three CSV inputs."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from playtally.concurrency import run_concurrently
from playtally.operators.frames import union_all
from playtally.plans.cleaning import clean_inputs
from playtally.plans.marts import build_marts
from playtally.plans.quality import count_table_rows
from playtally.schemas import FEED_SCHEMAS, Inputs, Marts, to_ddl
from playtally.sources.csv_files import (
    DEFAULT_CSV_FORMAT,
    CsvFormat,
    resolve_input_path,
    read_csv,
)
from playtally.sources.marts import read_marts, write_marts
from playtally.sources.workspace import materialize, scratch_folder


def run_etl(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime | None = None,
    layout: CsvFormat = DEFAULT_CSV_FORMAT,
) -> DataFrame:
    """Rebuild the marts at ``target`` from the CSV inputs at ``source``.

    Tenure is measured up to ``as_of``, which defaults to now. Returns the row count of each input
    and mart, read back from storage. Invalid input fails the job before any mart is modified.
    """
    with scratch_folder(spark) as staging:
        tasks = (
            partial(_stage_as_parquet, spark, source, name, layout, staging)
            for name in FEED_SCHEMAS
        )
        raw_inputs = Inputs(*run_concurrently(spark, tasks))
        marts = refresh_marts(raw_inputs, target, as_of or datetime.now())
        row_counts = union_all(
            count_table_rows(tables._asdict()).select(lit(stage).alias("stage"), "*")
            for stage, tables in (("input", raw_inputs), ("mart", marts))
        )
        return materialize(row_counts)


def refresh_marts(raw_inputs: Inputs, target: str, as_of: datetime) -> Marts:
    """Clean the raw inputs, overwrite the marts at ``target`` and read them back."""
    write_marts(build_marts(clean_inputs(raw_inputs), as_of), target)
    return read_marts(raw_inputs.watch_logs.sparkSession, target)


def _stage_as_parquet(
    spark: SparkSession, source: str, name: str, layout: CsvFormat, staging: str
) -> DataFrame:
    """Stage a typed input as Parquet, which validates every value and enables column pruning."""
    parsed_csv = read_csv(
        spark, resolve_input_path(spark, source, name), FEED_SCHEMAS[name], layout
    )
    parsed_csv.rows.write.parquet(f"{staging}/{name}")
    return spark.read.schema(to_ddl(FEED_SCHEMAS[name])).parquet(f"{staging}/{name}")
