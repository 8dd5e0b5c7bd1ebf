"""Command-line interface for a video service's audience and content analytics jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import reporting
from playtally.jobs.etl import run_etl
from playtally.jobs.incremental import (
    ActiveUsers,
    ActiveUserSketches,
    CorrectedWatchSummary,
    DatedWatchSummary,
    UserProfiles,
    UserTotals,
)
from playtally.jobs.ingest import IngestedFeed
from playtally.jobs.maintained import MaintainedTable
from playtally.jobs.publish import DATABASE, publish_marts
from playtally.jobs.warehouse import Warehouse
from playtally.queries.index import discover_queries
from playtally.schemas import FEED_SCHEMAS
from playtally.session import build_session
from playtally.sources.csv_files import NULL_MARKERS, CsvFormat, export_inputs
from playtally.sources.store import Store
from playtally.sources.tables import read_inputs, read_table, stream_table
from playtally.streaming.experiments import ExperimentViewings
from playtally.streaming.marts import GenreTrends, UserEngagement, start_watch_summary
from playtally.streaming.runner import start_merge_stream
from playtally.streaming.trending import TrendingTitles
from playtally.streaming.viewings import DistinctViewings, ViewingSessions

MAX_DISPLAY_ROWS = 50

Arguments = argparse.Namespace

MAINTAINED_TABLE_FACTORIES: dict[
    str, Callable[[SparkSession, Arguments], MaintainedTable]
] = {
    "active_users": lambda spark, args: ActiveUsers(spark, args.target),
    "active_user_sketches": lambda spark, args: ActiveUserSketches(spark, args.target),
    "user_totals": lambda spark, args: UserTotals(spark, args.target),
    "user_profiles": lambda spark, args: UserProfiles(
        spark, args.target, read_table(spark, args.data, "users")
    ),
    "dated_watch_summary": lambda spark, args: DatedWatchSummary(
        spark, args.target, *_read_dimensions(spark, args)
    ),
    "corrected_watch_summary": lambda spark, args: CorrectedWatchSummary(
        spark, args.target, read_inputs(spark, args.data)
    ),
    "warehouse": lambda spark, args: _get_or_init_warehouse(spark, args),
    "genre_trends": lambda spark, args: GenreTrends(
        spark, args.target, *_read_dimensions(spark, args)
    ),
    "user_engagement": lambda spark, args: UserEngagement(
        spark, args.target, *_read_dimensions(spark, args), args.as_of
    ),
    "trending_titles": lambda spark, args: TrendingTitles(spark, args.target),
    "viewing_sessions": lambda spark, args: ViewingSessions(spark, args.target),
    "distinct_viewings": lambda spark, args: DistinctViewings(spark, args.target),
    "experiment_viewings": lambda spark, args: ExperimentViewings(spark, args.target),
    **{
        f"delivered_{feed}": lambda spark, args, feed=feed: IngestedFeed(
            spark, args.target, feed
        )
        for feed in FEED_SCHEMAS
    },
}

OPTIONS = {
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "table": {
        "choices": list(MAINTAINED_TABLE_FACTORIES),
        "metavar": "TABLE",
        "help": ", ".join(MAINTAINED_TABLE_FACTORIES),
    },
    "--data": {"required": True, "help": "folder of raw Parquet tables"},
    "--source": {
        "required": True,
        "help": "folder with the three CSV inputs, or an export",
    },
    "--marts": {
        "required": True,
        "help": "folder to which the etl command wrote the marts",
    },
    "--target": {"required": True, "help": "where the result is stored"},
    "--output": {
        "help": "new folder for the whole result as Parquet; else its top is printed"
    },
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "end of tenure; else as stored, or now",
    },
    "--database": {
        "default": DATABASE,
        "help": "catalog database; by default %(default)s",
    },
    "--load-id": {
        "required": True,
        "help": "name of this delivery; a known one is skipped",
    },
    "--every": {
        "help": "run on at this interval, such as '1 minute'; else catch up and stop"
    },
    "--compact-after": {
        "type": int,
        "help": "rewrite the table when it has more loads than this",
    },
    "--missing": {
        "nargs": "*",
        "default": NULL_MARKERS,
        "help": "texts that stand for null",
    },
    "--time-format": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("COLUMN", "PATTERN"),
        "help": "Spark datetime pattern of a time column; by default worked out from its values",
    },
}


def etl(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rebuild the five marts from the CSV inputs."""
    csv_format = CsvFormat(args.missing, dict(args.time_format))
    return run_etl(spark, args.source, args.target, args.as_of, csv_format)


def report(spark: SparkSession, args: Arguments) -> None:
    """Write the four analyses of the marts as one JSON file."""
    reporting.run_report(spark, args.marts, args.target)


def summary(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the executive summary of the marts."""
    summary_df = reporting.run_executive_summary(spark, args.marts, args.target)
    return summary_df.sort("section", "position")


def dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the dashboard chart data."""
    return (
        reporting.run_dashboard(spark, args.marts, args.target).groupBy("chart").count()
    )


def advice(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write business advice derived from the marts."""
    return reporting.run_advice(spark, args.marts, args.target).select(
        "topic", "advice"
    )


def publish(spark: SparkSession, args: Arguments) -> DataFrame:
    """Publish the marts as SQL tables."""
    return publish_marts(spark, args.marts, args.database)


def export(spark: SparkSession, args: Arguments) -> None:
    """Export the watch logs, movie catalogue and user profiles as CSV."""
    export_inputs(read_inputs(spark, args.data), args.target)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch into a maintained table exactly once."""
    table = MAINTAINED_TABLE_FACTORIES[args.table](spark, args)
    if isinstance(table, UserEngagement):
        raise SystemExit(
            f"{args.table} keeps its totals in stream state; use the stream command"
        )
    table.load(table.gather(read_table, args.data), args.load_id)
    return table.read()


def stream(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update a maintained table incrementally as files arrive."""
    table = MAINTAINED_TABLE_FACTORIES[args.table](spark, args)
    stream_df = table.gather(stream_table, args.data)
    start_merge_stream(
        stream_df, table, args.every, args.compact_after
    ).awaitTermination()
    return table.read()


def stream_summary(spark: SparkSession, args: Arguments) -> None:
    """Append to the watch summary mart as log files arrive."""
    raw_inputs = read_inputs(spark, args.data)._replace(
        watch_logs=stream_table(spark, args.data, "watch_logs")
    )
    start_watch_summary(raw_inputs, args.target, args.every).awaitTermination()


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase closed accounts from a warehouse and print the obsolete folders left to delete."""
    updates = read_table(spark, args.data, "user_updates")
    for folder in Warehouse(spark, args.target).erase_closed_accounts(updates):
        print(folder)


def compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a maintained table into a single commit."""
    MAINTAINED_TABLE_FACTORIES[args.table](spark, args).compact()


def obsolete(spark: SparkSession, args: Arguments) -> None:
    """Print the folders under a target that are no longer referenced."""
    for folder in Store(spark, args.target).obsolete_folders():
        print(folder)


def query(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Run a predefined query."""
    result = discover_queries()[args.name](spark, args.data)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return None


COMMANDS = {
    etl: ("--source", "--target", "--as-of", "--missing", "--time-format"),
    report: ("--marts", "--target"),
    summary: ("--marts", "--target"),
    dashboard: ("--marts", "--target"),
    advice: ("--marts", "--target"),
    publish: ("--marts", "--database"),
    export: ("--data", "--target"),
    load: ("table", "--data", "--target", "--load-id", "--as-of"),
    stream: ("table", "--data", "--target", "--every", "--compact-after", "--as-of"),
    stream_summary: ("--data", "--target", "--every"),
    erase: ("--data", "--target"),
    compact: ("table", "--data", "--target"),
    obsolete: ("--target",),
    query: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query_fn)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(MAX_DISPLAY_ROWS, truncate=80)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        help_text = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
        subparser.set_defaults(run=handler, as_of=None)
    subparsers.add_parser("list", help="Print the ready-made queries.")
    return parser


def _get_or_init_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, args.target, args.as_of)
    return (
        warehouse.start(read_inputs(spark, args.data))
        if warehouse.is_new
        else warehouse
    )


def _read_dimensions(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, args.data, "movies"), read_table(spark, args.data, "users")
