"""Build fact tables by resolving dimension keys for the cleaned feeds.

The calendar, age group and gender dimensions have a fixed size and are always broadcast. The country
dimension grows with the data; once it is too large, only its hot keys are broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.domain import CALENDAR_YEARS, EXPORTS_YEAR, YearRange
from statmart.functions.arithmetic import rounded_quotient
from statmart.functions.cells import parse_decimal
from statmart.operators.cleaning import (
    IS_LOADABLE,
    IS_WELL_FORMED,
    map_demographic_codes,
)
from statmart.operators.gdp import first_gdp_rows, with_gdp_name
from statmart.operators.joins import skew_join
from statmart.operators.numbering import LineIndex, number_rows


def country_year_key() -> Column:
    """Return a deterministic surrogate key for ``country_id`` and ``year`` that is stable across rebuilds."""
    return F.expr("country_id * 10000 + year")


def index_migration(validated: DataFrame) -> LineIndex:
    """Index the loadable lines of a validated feed, and compute its ``feed_rows`` and ``well_formed`` counts."""
    return LineIndex(
        validated,
        IS_LOADABLE,
        feed_rows="count(*)",
        well_formed=f"count_if({IS_WELL_FORMED})",
    )


def migration_facts(
    validated: DataFrame,
    index: LineIndex,
    country_counts: DataFrame,
    countries: DataFrame,
    months: DataFrame,
) -> DataFrame:
    """Build one fact per loadable row, numbered in file order.

    The feed has no departures, so net migration equals arrivals. ``country_counts`` holds the feed's row
    count per country name, which the join uses to detect skewed keys.
    """
    loadable = validated.filter(IS_LOADABLE).withColumn("year", F.col("year_no"))
    country_keys = countries.select("country_name", "country_id")
    joined = skew_join(
        loadable,
        country_keys,
        ["country_name"],
        spread_by=["line_no"],
        key_counts=country_counts,
    )
    numbered = index.number(joined.join(_january_rows(months), "year"), "migration_id")
    return numbered.selectExpr(
        "migration_id",
        "country_id",
        "time_id",
        "arrivals AS arrival_count",
        "arrivals AS net_migration",
    )


def demographics_facts(
    totals: DataFrame, months: DataFrame, age_groups: DataFrame, genders: DataFrame
) -> DataFrame:
    """Build one fact per source age label, sex label and year that matches the dimensions.

    Labels that map to the same code are not re-aggregated.
    """
    joined = (
        map_demographic_codes(totals)
        .join(_january_rows(months), "year")
        .join(
            F.broadcast(age_groups.select("age_group_code", "age_group_id")),
            "age_group_code",
        )
        .join(F.broadcast(genders.select("gender_code", "gender_id")), "gender_code")
    )
    return number_rows(
        joined, ["time_id", "source_age", "source_sex"], "demographics_id"
    )


def export_facts(
    categories: DataFrame, months: DataFrame, year: int = EXPORTS_YEAR
) -> DataFrame:
    """Add the ``time_id`` for January of ``year`` to category rows, or null if it is not in the calendar."""
    january_id = (
        months.filter(f"year = {year} AND month = 1").select("time_id").scalar()
    )
    return categories.withColumn("time_id", january_id)


def gdp_facts(
    gdp_feed: DataFrame,
    countries: DataFrame,
    lookup: DataFrame,
    months: DataFrame,
    span: YearRange = CALENDAR_YEARS,
) -> DataFrame:
    """Compute GDP, GDP per capita and growth rate for each country and calendar year in the GDP feed."""
    parsed = first_gdp_rows(
        gdp_feed,
        YearRange(span.first - 1, span.last),
        gdp_value=parse_decimal("gdp", "decimal(20, 2)"),
        population=parse_decimal("population", "decimal(15, 0)"),
    )
    # Each entity has at most one row per year of the span here, so window partitions stay small.
    prev_year_window = (
        "PARTITION BY gdp_name ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING"
    )
    metrics = parsed.selectExpr(
        "*", f"max(gdp_value) OVER ({prev_year_window}) AS previous"
    ).withColumns(
        {
            "gdp_per_capita": rounded_quotient("gdp_value", "population", 15, 2),
            "gdp_growth_rate": rounded_quotient(
                "(gdp_value - previous) * 100", "previous", 5, 2
            ),
            "unit": F.lit("dollars"),
        }
    )
    country_keys = with_gdp_name(
        countries.select("country_id", "country_name"), lookup, "country_name"
    )
    facts = country_keys.join(metrics, "gdp_name").join(_january_rows(months), "year")
    return facts.withColumn("gdp_id", country_year_key())


def facts_per_month(cleaned: DataFrame, months: DataFrame) -> DataFrame:
    """Return the calendar with ``fact_rows``, the number of cleaned feed rows that map to each month."""
    counts = cleaned.groupBy("year").agg(
        F.expr("1 AS month"), F.expr("count(*) AS fact_rows")
    )
    return months.join(counts, ["year", "month"], "left").fillna(0, ["fact_rows"])


def _january_rows(months: DataFrame) -> DataFrame:
    """Return a broadcast lookup from year to ``time_id``. Annual facts are assigned to January."""
    return F.broadcast(months.filter("month = 1").select("year", "time_id"))
