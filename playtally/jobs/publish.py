"""Publish the stored marts as SQL catalog tables."""

from pyspark.sql import DataFrame, SparkSession

from playtally.plans.quality import count_nulls
from playtally.schemas import MART_SCHEMAS, Schema, to_ddl
from playtally.sources import files
from playtally.sources.store import Store

DATABASE = "viewing_marts"


def publish_marts(
    spark: SparkSession, marts_path: str, database: str = DATABASE
) -> DataFrame:
    """Point the five catalog tables at the latest refresh and profile them through SQL.

    The tables are external, so no data is copied and a published table switches to the new
    location without downtime. Returns the row and null counts for every column.
    """
    store = Store(spark, marts_path)
    latest_commit = store.latest()
    if len(store.live_commits()) > 1:
        raise ValueError(
            f"{marts_path} holds several loads; compact it before publishing"
        )
    missing_marts = [
        name
        for name in MART_SCHEMAS
        if not files.exists(spark, latest_commit.folder(name))
    ]
    if missing_marts:
        raise FileNotFoundError(
            f"{marts_path} lacks the marts {', '.join(missing_marts)}"
        )

    namespace = "`" + database.replace("`", "``") + "`"
    database_location = _location_literal(spark, f"{marts_path}/_database")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {database_location}")
    for name, schema in MART_SCHEMAS.items():
        _register_external_table(
            spark,
            f"{namespace}.{name}",
            schema,
            _location_literal(spark, latest_commit.folder(name)),
        )
    return count_nulls(
        {name: spark.sql(f"SELECT * FROM {namespace}.{name}") for name in MART_SCHEMAS}
    )


def _location_literal(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as an escaped SQL string literal."""
    return (
        "'"
        + files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
        + "'"
    )


def _register_external_table(
    spark: SparkSession, table: str, schema: Schema, location: str
) -> None:
    """Create or replace an external table definition. Managed tables are never dropped."""
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} exists and is not a published mart; choose another database"
            )
        columns = [
            (column.name, column.dataType)
            for column in spark.catalog.listColumns(table)
        ]
        if columns == list(schema.items()):
            spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
            return
        spark.sql(f"DROP TABLE {table}")
    spark.sql(
        f"CREATE TABLE {table} ({to_ddl(schema)}) USING parquet LOCATION {location}"
    )
