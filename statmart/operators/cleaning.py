"""Parse and validate raw string columns into typed rows.

The warehouse and the dashboard intentionally use different parsing rules. The warehouse trims country names
and loads unparseable estimates as 0. The dashboard keeps names unchanged and skips rows with such estimates.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.domain import AGE_BAND_BY_LABEL, CALENDAR_YEARS, YearRange
from statmart.functions.cells import (
    has_text,
    label,
    parse_leading_decimal,
    leading_integer,
    parse_leading_year,
    trim_whitespace,
)
from statmart.operators.shaping import with_parsed

MIGRATION_COLUMNS = ("country", "year", "estimate")

BLANK_COUNTRY = "blank_country"
BAD_YEAR = "bad_year"
OUTSIDE_CALENDAR = "year_outside_calendar"

# Filter predicates for the output of `validate_migration`.
IS_LOADABLE = "reason IS NULL"
IS_WELL_FORMED = f"reason IS NULL OR reason = '{OUTSIDE_CALENDAR}'"


def validate_migration(
    feed: DataFrame, span: YearRange | None = CALENDAR_YEARS
) -> DataFrame:
    """Add parsed ``country_name``, ``year_no`` and ``arrivals``, and a ``reason`` from `rejection_reason`."""
    arrivals = F.zeroifnull(leading_integer("estimate"))
    parsed = with_parsed(
        feed,
        country_name=trim_whitespace("country"),
        year_no=parse_leading_year("year"),
    )
    return parsed.withColumns({"arrivals": arrivals, "reason": rejection_reason(span)})


def rejection_reason(span: YearRange | None = CALENDAR_YEARS) -> Column:
    """Return why ``country_name`` or ``year_no`` is invalid, or null. ``span=None`` skips the range check."""
    return F.expr(f"""
        CASE WHEN country_name IS NULL OR country_name = '' THEN '{BLANK_COUNTRY}'
             WHEN year_no IS NULL THEN '{BAD_YEAR}'
             WHEN NOT ({span.covers("year_no") if span else "true"}) THEN '{OUTSIDE_CALENDAR}'
        END""")


def clean_migration(
    feed: DataFrame, span: YearRange | None = CALENDAR_YEARS
) -> DataFrame:
    """Return valid rows, replacing the raw columns with ``country_name``, an int ``year`` and ``arrivals``."""
    valid_df = validate_migration(feed, span).filter(IS_LOADABLE)
    return valid_df.drop(*MIGRATION_COLUMNS, "reason").withColumnRenamed(
        "year_no", "year"
    )


def rejected_migration(feed: DataFrame, span: YearRange = CALENDAR_YEARS) -> DataFrame:
    """Return the rows that `clean_migration` rejects, with their raw values and rejection ``reason``."""
    rejected_df = validate_migration(feed, span).filter(f"NOT ({IS_LOADABLE})")
    return rejected_df.select("line_no", *MIGRATION_COLUMNS, "reason")


def clean_demographics(feed: DataFrame) -> DataFrame:
    """Return rows with a ``source_age``, ``source_sex`` and ``year``; an unparseable ``estimate`` becomes 0."""
    parsed = with_parsed(
        feed,
        source_age=trim_whitespace("age"),
        source_sex=trim_whitespace("sex"),
        year=parse_leading_year("year"),
        estimate=F.zeroifnull(leading_integer("estimate")),
    )
    return parsed.filter("source_age != '' AND source_sex != '' AND year IS NOT NULL")


def sum_demographics(feed: DataFrame) -> DataFrame:
    """Sum arrivals into ``population_count`` by source age label, sex label and year."""
    arrivals = clean_demographics(feed.filter("direction = 'Arrivals'"))
    grouped = arrivals.groupBy("source_age", "source_sex", "year")
    return grouped.agg(F.expr("sum(estimate) AS population_count"))


def map_demographic_codes(
    df: DataFrame, age_bands: Mapping[str, str] = AGE_BAND_BY_LABEL
) -> DataFrame:
    """Add ``age_group_code`` and ``gender_code``. Unknown ages pass through; unknown sexes map to 'O'."""
    with_codes = df.selectExpr(
        "*",
        "source_age AS age_group_code",
        "CASE source_sex WHEN 'Male' THEN 'M' WHEN 'Female' THEN 'F' ELSE 'O' END AS gender_code",
    )
    return with_codes.replace(dict(age_bands), subset="age_group_code")


def nodes_to_categories(nodes: DataFrame) -> DataFrame:
    """Convert named tree nodes to category rows: roots become categories and children become subcategories."""
    named_nodes = nodes.filter(has_text("name")).withColumns(
        {
            "name": trim_whitespace("name"),
            "parent": label("parent"),
            "value": parse_leading_decimal("value", "decimal(20, 2)"),
        }
    )
    return named_nodes.selectExpr(
        "line_no AS export_id",
        "coalesce(parent, name) AS category",
        "if(parent IS NULL, NULL, name) AS subcategory",
        "parent AS parent_category",
        "value AS export_value",
    )


def parse_arrivals(arrivals: DataFrame) -> DataFrame:
    """Return rows with a country (left unchanged) and a parseable year; an unparseable ``estimate`` is null."""
    with_country = arrivals.filter(has_text("country"))
    parsed = with_parsed(
        with_country,
        year=parse_leading_year("year"),
        estimate=leading_integer("estimate"),
    )
    return parsed.filter("year IS NOT NULL")


def series_points(arrivals: DataFrame) -> DataFrame:
    """Return the input rows for all insights: ``line_no``, ``country``, ``year`` and a non-null ``estimate``."""
    return parse_arrivals(arrivals).filter("estimate IS NOT NULL")
