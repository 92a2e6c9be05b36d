"""Seed data for the static dimensions (calendar, genders, age bands, visa types) and the country lookup."""

from pyspark.sql import DataFrame, SparkSession

from statmart.domain import (
    AGE_BANDS,
    CALENDAR_YEARS,
    DEFAULT_GDP_NAMES,
    DEFAULT_REGIONS,
    FISCAL_YEAR_FIRST_MONTH,
    GENDERS,
    VISA_TYPES,
    YearRange,
)
from statmart.session import create_local_df


def months(spark: SparkSession, span: YearRange = CALENDAR_YEARS) -> DataFrame:
    """Build the calendar dimension: one row per month, with ``time_id`` starting at 1 in the first January."""
    month_starts = spark.range(0, 12 * len(span.years), numPartitions=1).selectExpr(
        "id + 1 AS time_id",
        f"add_months(make_date({span.first}, 1, 1), int(id)) AS full_date",
    )
    return month_starts.selectExpr(
        "time_id",
        "full_date",
        "year(full_date) AS year",
        "quarter(full_date) AS quarter",
        "month(full_date) AS month",
        "date_format(full_date, 'MMMM') AS month_name",
        f"year(full_date) + int(month(full_date) >= {FISCAL_YEAR_FIRST_MONTH}) AS fiscal_year",
    )


def genders(spark: SparkSession) -> DataFrame:
    """Build the gender dimension."""
    rows = [(key, *gender) for key, gender in enumerate(GENDERS, 1)]
    return create_local_df(
        spark, rows, "gender_id bigint, gender_code string, gender_name string"
    )


def age_groups(spark: SparkSession) -> DataFrame:
    """Build the age group dimension, ordered from youngest to oldest."""
    return create_local_df(
        spark,
        [
            (key, code, f"{code} years", *attributes)
            for key, (code, *attributes) in enumerate(AGE_BANDS, 1)
        ],
        "age_group_id bigint, age_group_code string, age_group_name string, min_age int, max_age int,"
        " generation string",
    )


def visa_types(spark: SparkSession) -> DataFrame:
    """Build the visa type dimension."""
    return create_local_df(
        spark,
        [(key, *visa) for key, visa in enumerate(VISA_TYPES, 1)],
        "visa_type_id bigint, visa_code string, visa_name string, visa_category string, description string",
    )


def default_lookup(spark: SparkSession) -> DataFrame:
    """Build the default lookup of regions and GDP names, with one row per country."""
    regions = {country: geography for country, *geography in DEFAULT_REGIONS}
    rows = [
        (country, *regions.get(country, (None, None)), DEFAULT_GDP_NAMES.get(country))
        for country in regions | DEFAULT_GDP_NAMES
    ]
    return create_local_df(
        spark, rows, "country string, region string, continent string, gdp_name string"
    )
