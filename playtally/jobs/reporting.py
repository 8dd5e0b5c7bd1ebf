"""Jobs that build the report, executive summary, chart data and advice from the stored marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from playtally.plans import reports
from playtally.plans.advice import business_advice
from playtally.sources import files
from playtally.sources.marts import read_marts
from playtally.sources.store import Store, Table

SUMMARY = Table(
    "executive_summary",
    {
        "section": "string",
        "position": "int",
        "label": "string",
        "value": "double",
        "display": "string",
    },
)
CHARTS = Table(
    "charts",
    {"chart": "string", "x": "string", "series": "string", "value": "double"},
    partition_by=("chart",),
)
ADVICE = Table(
    "advice",
    {
        "topic": "string",
        "subject": "string",
        "figure": "double",
        "support": "bigint",
        "advice": "string",
    },
)


def run_report(spark: SparkSession, marts: str, path: str) -> DataFrame:
    """Write the four analyses to ``path`` as one JSON document and read it back.

    The document has one entry per country, age group and signup month, so it is small enough to
    collect on the driver. Any existing file is replaced atomically.
    """
    report = reports.build_analysis_report(read_marts(spark, marts))
    json_col = to_json(struct("*"), {"ignoreNullFields": "false", "pretty": "true"})
    files.write_text_atomically(spark, path, report.select(json_col).first()[0] + "\n")
    return spark.read.json(path, report.schema, multiLine=True, mode="FAILFAST")


def run_executive_summary(spark: SparkSession, marts: str, target: str) -> DataFrame:
    """Overwrite the executive summary at ``target`` and read it back."""
    return _replace(
        target, SUMMARY, reports.build_executive_summary(read_marts(spark, marts))
    )


def run_dashboard(spark: SparkSession, marts: str, target: str) -> DataFrame:
    """Overwrite the chart data at ``target``, partitioned by chart, and read it back."""
    return _replace(target, CHARTS, reports.build_chart_data(read_marts(spark, marts)))


def run_advice(spark: SparkSession, marts: str, target: str) -> DataFrame:
    """Overwrite the business advice at ``target`` and read it back."""
    return _replace(target, ADVICE, business_advice(read_marts(spark, marts)))


def _replace(target: str, table: Table, df: DataFrame) -> DataFrame:
    store = Store(df.sparkSession, target)
    with store.commit("refresh", replace=True) as commit:
        commit.write(table, df)
    return store.read(table)
