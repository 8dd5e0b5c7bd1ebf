"""Report and audit queries. Those that read stored marts materialize them first."""

from pyspark.sql import DataFrame, SparkSession

from playtally.jobs import reporting
from playtally.jobs.etl import refresh_marts
from playtally.plans import cube, quality
from playtally.plans.reports import flatten_report
from playtally.queries import data
from playtally.sources.marts import read_marts
from playtally.sources.tables import read_inputs
from playtally.sources.workspace import new_scratch_path


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nested JSON report and return it flattened to one row per metric."""
    path = f"{new_scratch_path(spark, 'report')}/report.json"
    return flatten_report(
        reporting.run_report(spark, _materialize_marts(spark, data_dir), path)
    )


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the key metrics with their display text."""
    output_path = new_scratch_path(spark, "summary")
    return reporting.run_executive_summary(
        spark, _materialize_marts(spark, data_dir), output_path
    )


def dashboard_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data points for the dashboard's eleven charts."""
    output_path = new_scratch_path(spark, "dashboard")
    return reporting.run_dashboard(
        spark, _materialize_marts(spark, data_dir), output_path
    )


def business_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return advice on content, audience and timing, with supporting metrics."""
    return reporting.run_advice(
        spark, _materialize_marts(spark, data_dir), new_scratch_path(spark, "advice")
    )


def viewing_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of viewings, watch time and viewers by country, age, genre and device."""
    return cube.viewing_cube(data.load_clean_inputs(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows that cleaning would drop or impute, and rows that would distort the marts."""
    return quality.check_input_quality(read_inputs(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile arrival delays for each day's viewings, to determine when its metrics are final."""
    return quality.compute_arrival_delays(data.load_viewings(spark, data_dir))


def key_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find viewing join keys that have no dimension match or cause join fan-out."""
    return quality.check_referential_integrity(read_inputs(spark, data_dir))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each stored mart's viewing total with the log row count, explaining differences."""
    marts = read_marts(spark, _materialize_marts(spark, data_dir))
    return quality.reconcile_marts(read_inputs(spark, data_dir), marts)


def _materialize_marts(spark: SparkSession, data_dir: str) -> str:
    output_path = new_scratch_path(spark, "marts")
    refresh_marts(read_inputs(spark, data_dir), output_path, data.AS_OF)
    return output_path
