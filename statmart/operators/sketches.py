"""Approximate distinct counts and quantiles, using sketches that can be merged across tasks and years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import COLOUR_THRESHOLDS, YearRange
from statmart.operators.subtotals import exclude_subtotals

# 2^15 registers give a standard error of about 0.6 percent, in at most 32 kB per year.
SKETCH_BITS = 15
# The relative rank error of a quantile break is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def country_sketches(cleaned_feed: DataFrame) -> DataFrame:
    """Compute the exact ``fact_rows`` count and a HyperLogLog ``sketch`` of countries for each year."""
    return cleaned_feed.groupBy("year").agg(
        F.expr("count(*) AS fact_rows"),
        F.hll_sketch_agg("country_name", SKETCH_BITS).alias("sketch"),
    )


def countries_in_span(sketches: DataFrame, span: YearRange | None = None) -> DataFrame:
    """Merge `country_sketches` into one row for ``span`` (default: all years), or no rows if no year matches."""
    filtered = sketches.filter(F.col("year").between(*span)) if span else sketches
    period = f"{span.first}-{span.last}" if span else "all"
    return filtered.selectExpr(
        f"'{period}' AS period",
        "sum(fact_rows) AS fact_rows",
        "hll_sketch_estimate(hll_union_agg(sketch)) AS approx_countries",
    ).filter("fact_rows IS NOT NULL")


def countries_per_year(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct country count per year, with the same columns as `countries_in_span`."""
    return sketches.selectExpr(
        "string(year) AS period",
        "fact_rows",
        "hll_sketch_estimate(sketch) AS approx_countries",
    )


def map_breaks(
    points: DataFrame, num_classes: int = len(COLOUR_THRESHOLDS) + 1
) -> DataFrame:
    """Compute approximate quantile breaks that split each year's source countries evenly into colour classes."""
    quantiles = [i / num_classes for i in range(1, num_classes)]
    yearly_breaks = (
        exclude_subtotals(points)
        .groupBy("year")
        .agg(
            F.expr("count(*) AS source_count"),
            F.percentile_approx("estimate", quantiles, QUANTILE_ACCURACY).alias(
                "breaks"
            ),
        )
    )
    exploded = yearly_breaks.selectExpr(
        "year", "source_count", "posexplode(breaks) AS (index, break_value)"
    )
    return exploded.selectExpr(
        "year", "index + 1 AS break_no", "source_count", "break_value"
    )
