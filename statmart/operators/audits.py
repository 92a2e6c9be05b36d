"""Data quality audits for two causes of silent data loss: unmatched join keys and unparseable numbers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.cells import (
    has_text,
    leading_integer,
    leading_number,
    whole_number,
)
from statmart.operators.gdp import with_gdp_name


def audit_names(
    features: DataFrame, arrivals: DataFrame, gdp_feed: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Count the matching map features, arrival rows and GDP rows for each name in the map or the arrivals."""
    all_names = features.selectExpr("name", "true AS on_map").unionByName(
        arrivals.selectExpr("country AS name", "false AS on_map")
    )
    name_counts = (
        all_names.filter(has_text("name"))
        .groupBy("name")
        .agg(
            F.expr("count_if(on_map) AS feature_count"),
            F.expr("count_if(NOT on_map) AS arrival_rows"),
        )
    )
    gdp_counts = gdp_feed.groupBy(F.expr("entity AS gdp_name")).agg(
        F.expr("count(*) AS gdp_rows")
    )
    joined = (
        with_gdp_name(name_counts, lookup, "name")
        .join(gdp_counts, "gdp_name", "left")
        .fillna(0, ["gdp_rows"])
    )
    return joined.selectExpr(
        "name",
        "gdp_name",
        "feature_count",
        "arrival_rows",
        "gdp_rows",
        "least(feature_count, arrival_rows, gdp_rows) > 0 AS fully_matched",
    )


def audit_numeric_cells(df: DataFrame, column: str = "estimate") -> DataFrame:
    """Parse each distinct non-null value of a column with all three numeric parsers and flag if they agree."""
    value_counts = (
        df.dropna(subset=[column]).groupBy(column).agg(F.expr("count(*) AS row_count"))
    )
    parsed = value_counts.withColumns(
        {
            "leading_integer": leading_integer(column),
            "leading_number": leading_number(column),
            "whole_number": whole_number(column),
        }
    )
    parsers_agree = (
        "(leading_integer = leading_number AND leading_number = whole_number) IS TRUE"
    )
    return parsed.withColumn("agree", F.expr(parsers_agree))
