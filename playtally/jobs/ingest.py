"""Ingestion of raw CSV lines: valid records are stored and malformed ones are quarantined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from playtally.jobs.maintained import MaintainedTable
from playtally.schemas import FEED_SCHEMAS
from playtally.sources.csv_lines import parse_feed
from playtally.sources.store import Commit, Table

POSITION_COLUMNS = {"file_id": "bigint", "line_no": "bigint"}
VALIDATION_COLUMNS = {"reason": "string", "line": "string", "status": "string"}


class IngestedFeed(MaintainedTable):
    """Ingested records for one feed: ``watch_logs``, ``movies`` or ``users``.

    Each batch is a table of CSV lines, parsed once and split into ``accepted`` and ``quarantined``
    partitions.
    """

    sources = ("csv_lines",)

    def __init__(self, spark: SparkSession, path: str, feed: str) -> None:
        super().__init__(spark, path)
        self.feed = feed
        schema = POSITION_COLUMNS | FEED_SCHEMAS[feed] | VALIDATION_COLUMNS
        self.tables = (Table(feed, schema, partition_by=("status",), rebalance=False),)

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        is_rejected = col("reason").isNotNull()
        validation_exprs = {
            "status": when(is_rejected, "quarantined").otherwise("accepted"),
            "line": when(is_rejected, col("line")),
        }
        commit.write(
            self.tables[0],
            parse_feed(batch_df, self.feed).withColumns(validation_exprs),
        )

    def read(self) -> DataFrame:
        """Return the accepted records as typed columns, with their file id and line number."""
        accepted = super().read().filter(col("status") == "accepted")
        return accepted.select(*POSITION_COLUMNS, *FEED_SCHEMAS[self.feed])

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their file id, line number and rejection reason."""
        rejected = super().read().filter(col("status") == "quarantined")
        return rejected.select(*POSITION_COLUMNS, "reason", "line")
