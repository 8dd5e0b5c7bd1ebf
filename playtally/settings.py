"""Tuning thresholds, read from the Spark config so they can be set per cluster with ``--conf``."""

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.playtally.broadcastBytes"
HOT_KEY_ROWS_CONF = "spark.playtally.hotKeyRows"
TASK_ROWS_CONF = "spark.playtally.taskRows"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a lookup table to broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024 * 1024)))


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the hot key threshold: the maximum rows per key that a single task should sort."""
    return int(spark.conf.get(HOT_KEY_ROWS_CONF, "100000"))


def get_task_rows(spark: SparkSession) -> int:
    """Return the target rows per task for stages that hold several times that many in memory."""
    return int(spark.conf.get(TASK_ROWS_CONF, "300000"))
