"""Standard data mart queries over the warehouse.

``yearly`` is the yearly rollup with country names: one row per ``country_name`` and ``year``.
Ordered results include a ``position`` column because DataFrames have no inherent row order.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import FAILED
from statmart.functions.sql_text import quoted
from statmart.functions.times import elapsed_seconds, utc_date
from statmart.operators.numbering import number_rows, number_rows_per_group, top_rows
from statmart.operators.rollups import with_age_and_gender, with_country, with_year
from statmart.operators.shaping import filter_by_values, union_all

_PLACE = ("country_name", "region", "continent")
_MEASURES = ("total_arrivals AS arrivals", "total_net_migration AS net_migration")


def list_countries(countries: DataFrame) -> DataFrame:
    """Return the country dimension, numbered in name order."""
    projected = countries.select("country_name", "country_id", "region", "continent")
    return number_rows(projected, ["country_name"])


def query_migration(
    yearly: DataFrame,
    year: int | None = None,
    country: str | None = None,
    limit: int = 1000,
) -> DataFrame:
    """Return country-year rows matching both optional filters, ranked by descending year and arrivals.

    A negative limit returns all matching rows.
    """
    filtered = filter_by_values(yearly, year=year, country_name=country).selectExpr(
        *_PLACE, "year", *_MEASURES
    )
    ranked = top_rows(
        filtered, [F.desc("year"), F.desc("arrivals"), "country_name"], limit
    )
    return ranked.select("position", *filtered.columns)


def country_series(yearly: DataFrame, country: str | None = None) -> DataFrame:
    """Return yearly arrivals and net migration, optionally filtered to one country."""
    return filter_by_values(yearly, country_name=country).selectExpr(
        "country_name", "year", *_MEASURES
    )


def year_ranking(yearly: DataFrame, year: int | None = None) -> DataFrame:
    """Rank countries by arrivals within each year, optionally filtered to one year."""
    filtered = filter_by_values(yearly, year=year).selectExpr(
        "year", *_PLACE, *_MEASURES
    )
    ranked = number_rows_per_group(
        filtered, ["year"], [F.desc("arrivals"), "country_name"]
    )
    return ranked.select(
        "year",
        "country_name",
        "position",
        "region",
        "continent",
        "arrivals",
        "net_migration",
    )


def yearly_totals(yearly: DataFrame) -> DataFrame:
    """Aggregate arrivals, net migration and the number of source countries per year."""
    return yearly.groupBy("year").agg(
        F.expr("sum(total_arrivals) AS total_arrivals"),
        F.expr("sum(total_net_migration) AS total_net_migration"),
        F.expr("count(*) AS countries_count"),
    )


def top_countries(country_totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by all-time arrivals."""
    totals = country_totals.select(
        "country_name", "total_arrivals", "total_net_migration"
    )
    return top_rows(totals, [F.desc("total_arrivals"), "country_name"], k).select(
        "position", *totals.columns
    )


def region_rollup(yearly: DataFrame) -> DataFrame:
    """Roll up yearly arrivals and country counts to region, continent and world level."""
    grouping_sets = [["year", "continent", "region"], ["year", "continent"], ["year"]]
    totals = yearly.groupingSets(grouping_sets, "year", "continent", "region").agg(
        F.expr(
            "elt(1 + grouping(region) + grouping(continent), 'region', 'continent', 'world') AS level"
        ),
        F.expr("sum(total_arrivals) AS arrivals"),
        F.expr("count(*) AS countries"),
    )
    labelled = totals.fillna("ALL", ["continent", "region"])
    return labelled.select(
        "year", "level", "continent", "region", "arrivals", "countries"
    )


def demographics_breakdown(
    facts: DataFrame, age_groups: DataFrame, genders: DataFrame
) -> DataFrame:
    """Sum arrivals by age group and gender across all years, numbered from the youngest group."""
    totals = (
        with_age_and_gender(facts, age_groups, genders)
        .groupBy("min_age", "age_group_name", "gender_name")
        .agg(F.expr("sum(population_count) AS population"))
    )
    # There is only one row per age group and gender, so the unpartitioned window stays small.
    position = "row_number() OVER (ORDER BY min_age, gender_name) AS position"
    return totals.selectExpr("age_group_name", "gender_name", "population", position)


def list_gdp(facts: DataFrame, countries: DataFrame, months: DataFrame) -> DataFrame:
    """Return the GDP facts with their country name and year."""
    return with_country(with_year(facts, months), countries).select(
        "country_name",
        "year",
        "gdp_value",
        "population",
        "gdp_per_capita",
        "gdp_growth_rate",
    )


def list_exports(categories: DataFrame) -> DataFrame:
    """Rank export categories by descending value, using the subcategory name where present."""
    exports = categories.selectExpr(
        "export_id AS line_no",
        "coalesce(subcategory, category) AS name",
        "parent_category AS parent",
        "export_value AS value",
    )
    ranked = number_rows(exports, [F.desc_nulls_last("value"), "name", "line_no"])
    return ranked.select("position", *exports.columns)


def recent_runs(run_log: DataFrame, k: int = 50) -> DataFrame:
    """Return the ``k`` most recent run log entries by start time."""
    latest = top_rows(
        run_log, [F.desc_nulls_last("started_at"), "job_name", "log_id"], k
    )
    return latest.select("position", *run_log.columns)


def job_health(run_log: DataFrame) -> DataFrame:
    """Aggregate runs, failures, record counts and durations per job and UTC start month.

    Entries without a start time are grouped under a null month. Duration metrics exclude entries that
    have a missing timestamp or end before they start.
    """
    month = F.trunc(utc_date("started_at"), "month")
    runs = run_log.withColumns(
        {"month": month, "seconds": elapsed_seconds("started_at", "completed_at")}
    )
    return runs.groupBy("job_name", "month").agg(
        F.expr("count(*) AS runs"),
        F.expr(f"count_if(status = '{FAILED}') AS failed_runs"),
        F.expr("ifnull(sum(records_inserted), 0) AS records_inserted"),
        F.expr("ifnull(sum(records_failed), 0) AS records_failed"),
        F.expr(
            "avg(seconds) FILTER (WHERE completed_at >= started_at) AS mean_seconds"
        ),
        F.expr("max(seconds) FILTER (WHERE completed_at >= started_at) AS max_seconds"),
    )


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` of each table."""
    return union_all(
        df.selectExpr(f"{quoted(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
