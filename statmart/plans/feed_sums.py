"""Load the country dimension and rollups directly from migration feed aggregates, without storing facts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import CALENDAR_YEARS
from statmart.functions.times import utc_or_now
from statmart.operators.cleaning import (
    IS_LOADABLE,
    rejection_reason,
    validate_migration,
)
from statmart.operators.dimensions import (
    feed_countries,
    new_countries,
    with_country_keys,
    with_region,
)
from statmart.operators.rollups import with_country_id, with_flows
from statmart.scratch import stage, temporary_stages
from statmart.session import run_concurrently
from statmart.sources.warehouse import Warehouse, as_declared


def aggregate_feed(feed: DataFrame) -> DataFrame:
    """Parse the feed once and stage its totals by country and year. Rejected rows are counted but not summed."""
    grouped = validate_migration(feed).groupBy("country_name", "year_no")
    totals = grouped.agg(
        F.expr("min(line_no) AS line_no"),
        F.expr("count(*) AS fact_rows"),
        F.expr(f"sum(arrivals) FILTER (WHERE {IS_LOADABLE}) AS total_arrivals"),
    )
    flagged = with_flows(totals).withColumn("reason", rejection_reason())
    return stage(flagged.withColumnRenamed("year_no", "year"), "feed-sums")


def add_countries(
    warehouse: Warehouse, totals: DataFrame, lookup: DataFrame, run_time: datetime
) -> DataFrame:
    """Insert new countries into ``dim_country`` and return the loadable totals as yearly rollup rows.

    Existing countries are not rewritten, so the call is idempotent.
    """
    source_countries = feed_countries(
        totals.withColumnRenamed("country_name", "country"), run_time
    )
    new_rows = new_countries(warehouse.table("dim_country"), source_countries, lookup)
    warehouse.storage("dim_country").insert(
        as_declared("dim_country", new_rows, run_time)
    )
    return with_country_id(totals.filter(IS_LOADABLE), warehouse.table("dim_country"))


def load_country_rollup(
    warehouse: Warehouse, feed: DataFrame, lookup: DataFrame
) -> None:
    """Replace ``agg_migration_by_country`` and insert any new countries, in one pass over the feed.

    The feed is aggregated directly to one row per country, and both tables are written concurrently from
    the result. If only one write succeeds, a retry assigns the same keys and completes the other.
    """
    run_time = utc_or_now()
    with temporary_stages(warehouse.spark):
        country_totals = with_country_keys(
            _aggregate_by_country(feed), warehouse.table("dim_country")
        )

        def write_countries() -> None:
            new_rows = with_region(country_totals.filter("is_new"), lookup)
            warehouse.storage("dim_country").insert(
                as_declared("dim_country", new_rows, run_time)
            )

        def write_rollup() -> None:
            rollup = with_flows(country_totals.filter("years_count > 0")).selectExpr(
                "*", "country_id AS agg_id"
            )
            warehouse.replace("agg_migration_by_country", rollup, run_time)

        run_concurrently(warehouse.spark, [write_countries, write_rollup])


def _aggregate_by_country(feed: DataFrame) -> DataFrame:
    """Find each country's ``first_line`` and aggregate its loadable rows. A bitmask counts distinct years."""
    loadable_filter = f"FILTER (WHERE {IS_LOADABLE})"
    year_bitmask = (
        f"bit_or(shiftleft(1L, year_no - {CALENDAR_YEARS.first})) {loadable_filter}"
    )
    by_country = validate_migration(feed).groupBy("country_name")
    # Filtering on country_name directly would be pushed down to the scan and trim every row a second time.
    totals = by_country.agg(
        F.expr("min(line_no) FILTER (WHERE country_name != '') AS first_line"),
        F.expr(f"sum(arrivals) {loadable_filter} AS total_arrivals"),
        F.expr(f"min(year_no) {loadable_filter} AS first_year"),
        F.expr(f"max(year_no) {loadable_filter} AS last_year"),
        F.expr(f"bit_count({year_bitmask}) AS years_count"),
    )
    return totals.filter("first_line IS NOT NULL")
