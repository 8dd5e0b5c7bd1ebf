"""Readers for the raw tables in a data directory, each a ``<name>.parquet`` file or directory."""

from pyspark.sql import DataFrame, SparkSession

from playtally.schemas import RAW_TABLE_SCHEMAS, Inputs, to_ddl
from playtally.sources import files


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(to_ddl(RAW_TABLE_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Read the raw watch logs, movies and users tables."""
    return Inputs(*(read_table(spark, data_dir, name) for name in Inputs._fields))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = 512 * 1024**3
) -> DataFrame:
    """Read a raw table as a file stream, splitting any backlog into micro-batches of ``batch_bytes``."""
    path = f"{data_dir}/{name}.parquet"
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so pass a single file as a glob.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(to_ddl(RAW_TABLE_SCHEMAS[name]))
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)
