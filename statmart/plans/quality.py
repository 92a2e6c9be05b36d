"""Validate raw feeds against the warehouse's constraints before loading."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.cells import label, parse_leading_year
from statmart.operators import seeds
from statmart.operators.constraints import (
    ForeignKey,
    NotNull,
    Rule,
    Unique,
    check_constraints,
)
from statmart.sources.feeds import Feeds

FEED_RULES = (
    NotNull("fact_migration", "country_not_null", "country"),
    NotNull("fact_migration", "time_not_null", "year"),
    ForeignKey("fact_migration", "time_foreign_key", ["year"], "dim_time"),
    ForeignKey("fact_migration", "visa_foreign_key", ["visa_code"], "dim_visa_type"),
    NotNull("fact_gdp", "country_not_null", "country"),
    NotNull("fact_gdp", "time_not_null", "year"),
    ForeignKey("fact_gdp", "time_foreign_key", ["year"], "dim_time"),
    # The country dimension is derived from the migration feed's country names.
    ForeignKey("fact_gdp", "country_foreign_key", ["country"], "fact_migration"),
    Unique("agg_migration_yearly", "country_year_unique", ["country", "year"]),
)


def check_feeds(feeds: Feeds, rules: Iterable[Rule] = FEED_RULES) -> DataFrame:
    """Check each feed against its target table's constraints and return the violations."""
    migration = feeds.read("migration_feed").withColumn(
        "visa_code", F.upper(label("visa"))
    )
    tables = {
        "fact_migration": _with_key_columns(migration, "country"),
        "fact_gdp": _with_key_columns(feeds.read("gdp_feed"), "entity"),
        "agg_migration_yearly": _with_key_columns(
            feeds.read("annual_arrivals"), "country"
        ),
        "dim_time": seeds.months(feeds.spark),
        "dim_visa_type": seeds.visa_types(feeds.spark),
    }
    return check_constraints(tables, rules)


def _with_key_columns(df: DataFrame, country_col: str) -> DataFrame:
    return df.withColumns(
        {"country": label(country_col), "year": parse_leading_year("year")}
    )
