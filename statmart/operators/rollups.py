"""Rollups and summary views of the fact tables.

Facts are always aggregated before they are joined to the country dimension, so partial aggregation
reduces a high-volume country to a few rows per task and prevents join skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.operators.facts import country_year_key

_TOTALS = ("total_arrivals", "total_departures", "total_net_migration")
_YEAR_AS_SPAN = ("year AS first_year", "year AS last_year")


def yearly_rollup(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate stored migration facts by ``country_id`` and ``year``."""
    facts_with_year = with_year(facts, months)
    totals = facts_with_year.groupBy("country_id", "year").agg(
        F.expr("count(*) AS fact_rows"),
        F.expr("sum(arrival_count) AS total_arrivals"),
        F.expr("sum(departure_count) AS total_departures"),
        F.expr("sum(net_migration) AS total_net_migration"),
    )
    return totals.withColumn("agg_id", country_year_key())


def feed_rollup(cleaned_feed: DataFrame, *keys: str) -> DataFrame:
    """Compute the rollup measures directly from a cleaned feed, grouped by the given keys."""
    grouped = cleaned_feed.groupBy(*keys)
    return with_flows(
        grouped.agg(
            F.expr("count(*) AS fact_rows"), F.expr("sum(arrivals) AS total_arrivals")
        )
    )


def with_flows(totals: DataFrame) -> DataFrame:
    """Add departure and net migration totals. The feed has no departures, so net migration equals arrivals."""
    return totals.selectExpr(
        "*", "0L AS total_departures", "total_arrivals AS total_net_migration"
    )


def with_country_id(totals: DataFrame, countries: DataFrame) -> DataFrame:
    """Look up ``country_id`` to convert feed totals by ``country_name`` and ``year`` to yearly rollup rows."""
    joined = totals.join(countries.select("country_name", "country_id"), "country_name")
    return joined.select("country_id", "year", "fact_rows", *_TOTALS)


def add_to_yearly_rollup(rollup: DataFrame, increment: DataFrame) -> DataFrame:
    """Merge incremental rows into the yearly rollup, summing the measures by country and year."""
    combined = rollup.select(*increment.columns).unionByName(increment)
    totals = combined.groupBy("country_id", "year").agg(
        *_sum_exprs("fact_rows", *_TOTALS)
    )
    return totals.withColumn("agg_id", country_year_key())


def country_rollup(yearly_totals: DataFrame) -> DataFrame:
    """Compute all-time totals and year coverage per country. Input must be unique on country and year."""
    return _aggregate_by_country(
        yearly_totals.selectExpr("*", *_YEAR_AS_SPAN, "1L AS years_count")
    )


def add_to_country_rollup(
    rollup: DataFrame, increment: DataFrame, existing_yearly: DataFrame
) -> DataFrame:
    """Return updated all-time rows for countries in ``increment``, without recounting existing years."""
    existing_years = existing_yearly.selectExpr("country_id", "year", "0L AS new_years")
    updates = increment.join(existing_years, ["country_id", "year"], "left").selectExpr(
        "country_id", *_TOTALS, *_YEAR_AS_SPAN, "ifnull(new_years, 1) AS years_count"
    )
    affected_rows = rollup.join(increment, "country_id", "left_semi")
    return _aggregate_by_country(
        affected_rows.select(*updates.columns).unionByName(updates)
    )


def with_country(rollup: DataFrame, countries: DataFrame) -> DataFrame:
    """Add the name, region and continent to rows that are already aggregated by ``country_id``."""
    return rollup.join(
        countries.select("country_id", "country_name", "region", "continent"),
        "country_id",
    )


def migration_summary(
    facts: DataFrame, countries: DataFrame, months: DataFrame
) -> DataFrame:
    """Aggregate arrivals, departures and net migration by country and calendar month."""
    totals = facts.groupBy("country_id", "time_id").agg(
        F.expr("sum(arrival_count) AS total_arrivals"),
        F.expr("sum(departure_count) AS total_departures"),
        F.expr("sum(net_migration) AS net_migration"),
    )
    monthly = totals.join(
        F.broadcast(months.select("time_id", "year", "month")), "time_id"
    )
    keys = ["country_name", "region", "continent", "year", "month"]
    return with_country(monthly, countries).select(
        *keys, "total_arrivals", "total_departures", "net_migration"
    )


def demographics_summary(
    facts: DataFrame, months: DataFrame, age_groups: DataFrame, genders: DataFrame
) -> DataFrame:
    """Aggregate arrivals by year, age band and gender."""
    return (
        with_age_and_gender(with_year(facts, months), age_groups, genders)
        .groupBy("year", "age_group_name", "gender_name")
        .agg(
            F.expr("sum(population_count) AS total_population"),
            F.expr("double(avg(percentage)) AS avg_percentage"),
        )
    )


def with_year(facts: DataFrame, months: DataFrame) -> DataFrame:
    """Add the calendar ``year`` to facts."""
    return facts.join(F.broadcast(months.select("time_id", "year")), "time_id")


def with_age_and_gender(
    facts: DataFrame, age_groups: DataFrame, genders: DataFrame
) -> DataFrame:
    """Add ``age_group_name``, ``min_age`` and ``gender_name`` to demographics facts."""
    age_lookup = F.broadcast(
        age_groups.select("age_group_id", "age_group_name", "min_age")
    )
    gender_lookup = F.broadcast(genders.select("gender_id", "gender_name"))
    return facts.join(age_lookup, "age_group_id").join(gender_lookup, "gender_id")


def _aggregate_by_country(partial_totals: DataFrame) -> DataFrame:
    year_bounds = F.expr("min(first_year) AS first_year"), F.expr(
        "max(last_year) AS last_year"
    )
    totals = partial_totals.groupBy("country_id").agg(
        *_sum_exprs(*_TOTALS), *year_bounds, *_sum_exprs("years_count")
    )
    return totals.withColumn("agg_id", F.col("country_id"))


def _sum_exprs(*column_names: str) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in column_names]
