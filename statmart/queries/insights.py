"""Metrics on the annual arrivals series, computed across all countries or years."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statmart.operators import concentration, forecasts, series, sketches, subtotals
from statmart.operators.cleaning import parse_arrivals
from statmart.queries.inputs import read_points
from statmart.sources.feeds import Feeds, read_feed

_LEADER_COLUMNS = ("year", "position", "country", "estimate", "year_total", "share")


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total, average, maximum, minimum and range of each country's arrivals."""
    return series.series_stats(read_points(spark, data_dir))


def series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volatility of each country's arrivals and the corresponding stability level."""
    return series.series_volatility(read_points(spark, data_dir)).drop("total")


def series_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's percentage change overall, from 2019 to 2020, and over its last three points."""
    change_columns = ("overall_change", "impact_change", "recent_change")
    summary_df = series.series_summary(read_points(spark, data_dir))
    return summary_df.select(
        "country", "first_estimate", "last_estimate", *change_columns, "trend"
    )


def line_chart_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the axis ranges of each country's line chart."""
    return series.series_extents(read_points(spark, data_dir))


def rank_and_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's all-time rank and share of total arrivals."""
    return series.rank_and_share(series.country_totals(read_points(spark, data_dir)))


def resolve_repeated_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last published estimates per country and year, and whether they differ."""
    return series.resolve_repeated_years(
        parse_arrivals(read_feed(spark, data_dir, "annual_arrivals"))
    )


def subtotal_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the labels classified as subtotals by substring matching and by exact matching."""
    feeds = Feeds(spark, data_dir)
    return subtotals.subtotal_labels(feeds.read("annual_arrivals"), feeds.lookup())


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-over-year change in the published total."""
    return concentration.year_over_year(read_points(spark, data_dir)).drop(
        "source_count"
    )


def top_sources_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five source countries per year, with their shares of the published total."""
    top_sources_df = concentration.top_sources_by_year(read_points(spark, data_dir))
    return top_sources_df.select(*_LEADER_COLUMNS)


def top_sources_by_year_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `top_sources_by_year`, but exclude subtotals by exact match so South Africa is not dropped."""
    source_filter = partial(
        subtotals.exclude_exact_subtotals, lookup=Feeds(spark, data_dir).lookup()
    )
    top_sources_df = concentration.top_sources_by_year(
        read_points(spark, data_dir), sources=source_filter
    )
    return top_sources_df.select(*_LEADER_COLUMNS)


def yearly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top source country and the share of arrivals from the top five."""
    return concentration.yearly_concentration(read_points(spark, data_dir))


def top_sources_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time top five sources and the concentration risk, with and without subtotal labels."""
    return concentration.top_sources_overall(read_points(spark, data_dir))


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the dataset in one row: totals, coverage, highest and lowest years, and growth."""
    coverage_columns = ("grand_total", "years", "countries", "average_per_year")
    extrema_columns = ("peak_year", "peak_total", "low_year", "low_total")
    overview_df = concentration.dataset_overview(read_points(spark, data_dir))
    return overview_df.select(
        *coverage_columns, *extrema_columns, "growth", "growth_trend"
    )


def approx_map_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return eight approximate quantile breaks per year, defining nine equal-frequency colour classes."""
    return sketches.map_breaks(read_points(spark, data_dir))


def arrivals_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend per country and extrapolate it to the end of the calendar range."""
    return forecasts.forecast_trends(read_points(spark, data_dir))


def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute estimates for missing years using country and year effects fitted across all series."""
    return forecasts.fill_missing_years(read_points(spark, data_dir))
