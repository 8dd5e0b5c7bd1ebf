"""Spark session and data directory fixtures shared by all tests."""

import pytest

from playtally import settings
from playtally.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import configured, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the zone."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.driver.memory": "4g",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def as_if_large(spark):
    """Configure Spark so that small tables exercise the hot-key and large-lookup code paths."""
    options = {
        settings.BROADCAST_BYTES_CONF: 0,
        settings.HOT_KEY_ROWS_CONF: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": 3,
    }
    with configured(spark, options):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory with edge-case rows, ties and hot keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
