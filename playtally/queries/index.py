"""Discovery of the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playtally.queries import (
    activity,
    audience,
    content,
    discovery,
    estimates,
    incremental,
    loading,
    marts,
    predictions,
    regional,
    reporting,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPIC_MODULES = (
    loading,
    marts,
    reporting,
    audience,
    content,
    activity,
    regional,
    discovery,
    incremental,
    streams,
    estimates,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    return {
        name: member
        for module in TOPIC_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
