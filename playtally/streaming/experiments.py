"""Attribute viewings to A/B test arms from streams of assignments and viewings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, date_add, explode

from playtally.concurrency import run_concurrently
from playtally.functions.times import week_start
from playtally.jobs.maintained import MaintainedTable, in_weeks
from playtally.plans.cleaning import clean_watch_logs, drop_null_timestamps
from playtally.plans.experiments import attribute_viewings, filter_valid_assignments
from playtally.schemas import EXPERIMENT_ASSIGNMENTS_SCHEMA
from playtally.sources.store import Commit, Table
from playtally.sources.workspace import materialize

ARM_SCHEMA = {"experiment": "string", "arm": "string"}
VIEWING_SCHEMA = {
    "movie_id": "string",
    "timestamp": "timestamp_ntz",
    "watch_time": "double",
}


class ExperimentViewings(MaintainedTable):
    """Distinct assignments joined to the viewings in their seven-day attribution window.

    A batch is a union of assignments and viewings, each with nulls in the other's columns. Both sides
    of the join are stored, and a match is written by the batch in which its second side arrives.
    """

    PAIRS = Table(
        "experiment_viewings",
        ARM_SCHEMA | EXPERIMENT_ASSIGNMENTS_SCHEMA | VIEWING_SCHEMA,
    )
    ASSIGNMENTS = Table(
        "assignments",
        EXPERIMENT_ASSIGNMENTS_SCHEMA | {"week": "date"},
        partition_by=("week",),
    )
    VIEWINGS = Table(
        "viewings",
        {"user_id": "string"} | VIEWING_SCHEMA | {"week": "date"},
        partition_by=("week",),
        rebalance=False,
    )
    tables = (PAIRS, ASSIGNMENTS, VIEWINGS)
    sources = ("experiment_assignments", "watch_logs")

    def merge(self, batch_df: DataFrame, commit: Commit) -> None:
        viewings_df = drop_null_timestamps(clean_watch_logs(batch_df)).withColumn(
            "week", week_start(col("timestamp"))
        )
        run_concurrently(
            self.store.spark,
            [
                lambda: commit.write(self.VIEWINGS, viewings_df),
                lambda: commit.write(
                    self.ASSIGNMENTS, self._unseen_assignments(batch_df)
                ),
            ],
        )
        pairs_df = self._new_pairs(
            commit.read(self.ASSIGNMENTS), commit.read(self.VIEWINGS)
        )
        commit.write(self.PAIRS, pairs_df)

    def _unseen_assignments(self, batch_df: DataFrame) -> DataFrame:
        incoming_df = (
            filter_valid_assignments(batch_df)
            .select(
                *EXPERIMENT_ASSIGNMENTS_SCHEMA,
                week_start(col("assigned_at")).alias("week")
            )
            .distinct()
        )
        if self.is_new:
            return incoming_df
        stored_df = self._stored(self.ASSIGNMENTS, incoming_df, offsets=[0])
        return incoming_df.join(stored_df, list(EXPERIMENT_ASSIGNMENTS_SCHEMA), "anti")

    def _new_pairs(
        self, assignments_df: DataFrame, viewings_df: DataFrame
    ) -> DataFrame:
        if self.is_new:
            return attribute_viewings(assignments_df, viewings_df)
        # An attributed viewing falls in the week of its assignment or the following week.
        stored_assignments_df = self._stored(
            self.ASSIGNMENTS, viewings_df, offsets=[-1, 0]
        )
        stored_viewings_df = self._stored(self.VIEWINGS, assignments_df, offsets=[0, 1])
        new_viewing_pairs_df = attribute_viewings(
            assignments_df.unionByName(stored_assignments_df), viewings_df
        )
        return new_viewing_pairs_df.unionByName(
            attribute_viewings(assignments_df, stored_viewings_df)
        )

    def _stored(
        self, table: Table, incoming_df: DataFrame, offsets: list[int]
    ) -> DataFrame:
        """Read stored rows for the incoming users at the given week offsets from their incoming rows."""
        weeks = explode(array(*(date_add("week", 7 * offset) for offset in offsets)))
        user_weeks_df = incoming_df.select("user_id", weeks.alias("week"))
        return materialize(
            self.store.read(table, in_weeks("week", user_weeks_df), among=user_weeks_df)
        )
