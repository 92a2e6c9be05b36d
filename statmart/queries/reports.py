"""Queries that return the dashboard's insight panels as formatted report rows."""

from pyspark.sql import DataFrame, SparkSession

from statmart.operators import reports
from statmart.plans.dashboard import Dashboard
from statmart.queries.inputs import read_points
from statmart.scratch import new_scratch_folder
from statmart.sources.feeds import read_feed


def year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map's insight panel for each year."""
    return reports.year_report(read_points(spark, data_dir))


def series_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the line chart's insight panel for each country."""
    return reports.series_report(read_points(spark, data_dir))


def position_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the radar chart's insight panel for each country."""
    return reports.position_report(read_points(spark, data_dir))


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the age distribution panel for each tree."""
    return reports.segment_report(read_feed(spark, data_dir, "tree_nodes"))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the summary panel for the full time series."""
    return reports.summary_report(read_points(spark, data_dir))


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all five reports together and return the key and row counts for each."""
    dashboard = Dashboard(spark, new_scratch_folder(spark, "dashboard"))
    dashboard.refresh(
        read_feed(spark, data_dir, "annual_arrivals"),
        read_feed(spark, data_dir, "tree_nodes"),
    )
    return dashboard.contents()
