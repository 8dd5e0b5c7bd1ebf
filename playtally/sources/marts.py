"""Read and write the five marts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from playtally.concurrency import run_concurrently
from playtally.schemas import MART_SCHEMAS, Marts
from playtally.sources.store import Store, Table

# Upsert keys for incremental loads. The other marts are small and written as full snapshots.
MART_KEYS = {"watch_summary": ("user_id", "movie_id"), "user_engagement": ("user_id",)}
TABLES = {
    name: Table(name, schema, MART_KEYS.get(name, ()), snapshot=name not in MART_KEYS)
    for name, schema in MART_SCHEMAS.items()
}


def write_marts(marts: Marts, target_dir: str) -> None:
    """Atomically replace all five marts, so readers see either the old set or the new one."""
    spark = marts.watch_summary.sparkSession
    with Store(spark, target_dir).commit("refresh", replace=True) as commit:
        run_concurrently(
            spark,
            (
                partial(commit.write, TABLES[name], df)
                for name, df in marts._asdict().items()
            ),
        )


def read_marts(spark: SparkSession, target_dir: str) -> Marts:
    """Read a consistent snapshot of all five marts at the latest commit. Raise if any is missing."""
    store = Store(spark, target_dir)
    while True:
        latest_commit = store.latest()
        marts = Marts(*(store.read(TABLES[name]) for name in Marts._fields))
        if store.latest() == latest_commit:
            return marts


def read_mart(spark: SparkSession, target_dir: str, name: str) -> DataFrame:
    """Read the latest version of one mart."""
    return getattr(read_marts(spark, target_dir), name)
