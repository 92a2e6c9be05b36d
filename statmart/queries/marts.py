"""Standard data mart queries.

Queries that only need totals by country and year aggregate the feed directly, using the same
operators as the stored rollups. This avoids assigning surrogate keys and writing the facts first.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from statmart.domain import DASHBOARD_YEARS
from statmart.operators import breakdowns, marts, rollups, seeds, sketches
from statmart.operators.cleaning import clean_migration
from statmart.operators.dimensions import with_region
from statmart.plans.feed_sums import load_country_rollup
from statmart.plans.serving import ChartData, WarehouseAnswers
from statmart.queries.inputs import load_migration, new_load, new_warehouse
from statmart.scratch import new_scratch_folder
from statmart.session import run_concurrently
from statmart.sources.feeds import Feeds, read_feed
from statmart.sources.tables import VersionedTable

LATEST_YEAR_SUMMARY = (
    f"SELECT * FROM vw_migration_summary WHERE year = {DASHBOARD_YEARS.last}"
)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten source countries by arrivals from the all-time rollup."""
    feeds = Feeds(spark, data_dir)
    warehouse = new_warehouse(spark)
    feed, lookup = run_concurrently(
        spark, [partial(feeds.read, "migration_feed"), feeds.lookup]
    )
    load_country_rollup(warehouse, feed, lookup)
    return WarehouseAnswers(warehouse).top_countries()


def yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals, net migration and the number of source countries per year."""
    return marts.yearly_totals(_build_yearly_totals(spark, data_dir))


def query_migration(
    spark: SparkSession,
    data_dir: str,
    year: int | None = None,
    country: str | None = None,
    limit: int = 1000,
) -> DataFrame:
    """Return up to `limit` country-year rows, optionally filtered, by descending year and arrivals."""
    return marts.query_migration(
        _build_yearly_totals_with_regions(spark, data_dir), year, country, limit
    )


def country_series(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return yearly arrivals and net migration per country, optionally filtered to one country."""
    return marts.country_series(_build_yearly_totals(spark, data_dir), country)


def year_ranking(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Rank countries by arrivals within each year, optionally filtered to one year."""
    return marts.year_ranking(_build_yearly_totals_with_regions(spark, data_dir), year)


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate yearly arrivals at the region, continent and world levels."""
    return marts.region_rollup(_build_yearly_totals_with_regions(spark, data_dir))


def migration_by_visa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all arrivals by year, visa type and category, with each group's share of the yearly total."""
    return breakdowns.arrivals_by_visa(
        read_feed(spark, data_dir, "migration_feed"), seeds.visa_types(spark)
    )


def migration_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals by calendar month with a fiscal year-to-date running total."""
    return breakdowns.arrivals_by_month(
        read_feed(spark, data_dir, "migration_feed"), seeds.months(spark)
    )


def net_migration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals, departures, and computed and published net migration by year, age group and gender."""
    feed = read_feed(spark, data_dir, "age_sex_feed")
    return breakdowns.net_migration_by_age(
        feed, seeds.age_groups(spark), seeds.genders(spark)
    )


def approx_source_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store yearly cardinality sketches and use them to estimate distinct countries per year and overall."""
    sketch_df = sketches.country_sketches(_read_clean_migration(spark, data_dir))
    stored_df = VersionedTable(
        spark, new_scratch_folder(spark, "country-sketches"), sketch_df.schema
    ).replace(sketch_df)
    return sketches.countries_per_year(stored_df).unionByName(
        sketches.countries_in_span(stored_df)
    )


def migration_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the migration facts and dimensions, then query ``vw_migration_summary``."""
    columns = "country_name, year, month, region, continent, total_arrivals, total_departures, net_migration"
    return load_migration(spark, data_dir).warehouse.sql(
        f"SELECT {columns} FROM vw_migration_summary"
    )


def adhoc_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = LATEST_YEAR_SUMMARY,
    parameters: dict | list | None = None,
) -> DataFrame:
    """Run an ad hoc SELECT against a new warehouse loaded with countries and migration facts."""
    return load_migration(spark, data_dir).warehouse.sql(statement, parameters)


def demographics_summary_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the demographics facts and dimensions, then query ``vw_demographics_summary``."""
    load = new_load(spark, data_dir)
    load.demographics()
    return load.warehouse.sql("SELECT * FROM vw_demographics_summary")


def demographics_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return arrivals by age band and gender across all years, youngest band first."""
    load = new_load(spark, data_dir)
    load.demographics()
    return WarehouseAnswers(load.warehouse).demographics()


def list_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loaded categories in descending order of value."""
    load = new_load(spark, data_dir)
    load.exports()
    return ChartData(load.warehouse, load.feeds).categories()


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent load job runs by start time."""
    return marts.recent_runs(read_feed(spark, data_dir, "load_runs"))


def load_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run counts, failures, rejected records and durations by load job and month."""
    return marts.job_health(read_feed(spark, data_dir, "load_runs"))


def country_series_with_fallback(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """Return line chart points from before the warehouse load (raw feed fallback) and after it."""
    return _query_before_and_after_load(
        spark, data_dir, lambda charts: charts.series(country)
    )


def year_slice_with_fallback(
    spark: SparkSession, data_dir: str, year: int = DASHBOARD_YEARS.last
) -> DataFrame:
    """Return one year's arrivals from before the warehouse load (raw feed fallback) and after it."""
    return _query_before_and_after_load(
        spark, data_dir, lambda charts: charts.year_slice(year)
    )


def _query_before_and_after_load(
    spark: SparkSession, data_dir: str, ask: Callable[[ChartData], DataFrame]
) -> DataFrame:
    load = new_load(spark, data_dir)
    charts = ChartData(load.warehouse, load.feeds)
    fallback_df = ask(charts)
    load.migration()
    load.yearly_rollup()
    return fallback_df.unionByName(ask(charts))


def _read_clean_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_migration(read_feed(spark, data_dir, "migration_feed"))


def _build_yearly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.feed_rollup(
        _read_clean_migration(spark, data_dir), "country_name", "year"
    )


def _build_yearly_totals_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_region(
        _build_yearly_totals(spark, data_dir), Feeds(spark, data_dir).lookup()
    )
