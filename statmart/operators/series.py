"""Statistics for each country's arrivals time series.

``points`` is the output of `statmart.operators.cleaning.series_points`. First, last, minimum and maximum
values are found by aggregation instead of sorting each series, so a country may have any number of rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.functions.arithmetic import percent, percent_change, rounded_mean
from statmart.functions.labels import round_as_displayed
from statmart.operators.numbering import number_rows, top_per_group
from statmart.operators.shaping import first_or_last

# Stability is high if the coefficient of variation is below the first threshold, medium if below the second.
STABILITY_THRESHOLDS = (30, 60)
# The last year before the borders closed, and the first after.
IMPACT_YEARS = (2019, 2020)
RECENT_ROWS = 3


def series_stats(points: DataFrame) -> DataFrame:
    """Compute each country's total, rounded average, min, max and their years. Ties use the earliest year."""
    return points.groupBy("country").agg(*_stats_exprs())


def series_volatility(
    points: DataFrame, thresholds: tuple[float, float] = STABILITY_THRESHOLDS
) -> DataFrame:
    """Compute each country's ``total``, variance about the rounded average, ``cv`` and stability level.

    ``cv`` is the coefficient of variation in percent. Stability is classified on its displayed (rounded)
    value, so a panel never shows 30.0% next to 'High'.
    """
    moments = points.groupBy("country").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(estimate) AS total"),
        rounded_mean("sum(estimate)", "count(*)").alias("average"),
        F.expr("try_sum(CAST(estimate AS decimal(19, 0)) * estimate) AS squares"),
        F.expr("var_pop(estimate) AS float_variance"),
    )
    # Integer sums are deterministic regardless of merge order. Fall back to floats only beyond 38 digits.
    correction = "try_multiply(average, CAST(total AS decimal(20, 0)) * 2 - CAST(average AS decimal(19, 0)) * n)"
    exact_variance = f"double(try_subtract(squares, {correction})) / n"
    approx_variance = "float_variance + pow(total / n - average, 2)"
    stability = f"if(printed < {thresholds[0]}, 'High', if(printed < {thresholds[1]}, 'Medium', 'Low'))"
    return (
        moments.withColumn(
            "variance", F.expr(f"coalesce({exact_variance}, {approx_variance})")
        )
        .withColumn("cv", percent("sqrt(variance)", "average"))
        .withColumn("printed", round_as_displayed("cv"))
        .selectExpr(
            "country", "total", "average", "variance", "cv", f"{stability} AS stability"
        )
    )


def series_summary(
    points: DataFrame,
    impact_years: tuple[int, int] = IMPACT_YEARS,
    recent_rows: int = RECENT_ROWS,
) -> DataFrame:
    """Extend `series_stats` with first and last points and overall, impact-year and recent percent changes."""
    stats = points.groupBy("country").agg(
        *_stats_exprs(),
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr("min_by(estimate, struct(year, line_no)) AS first_estimate"),
        F.expr("max_by(estimate, struct(year, line_no)) AS last_estimate"),
        first_or_last("estimate", "first", f"year = {impact_years[0]}").alias(
            "before_impact"
        ),
        first_or_last("estimate", "first", f"year = {impact_years[1]}").alias(
            "after_impact"
        ),
    )
    latest_points = top_per_group(
        points, ["country"], [F.desc("year"), F.desc("line_no")], recent_rows
    )
    baseline = latest_points.filter(f"position = {recent_rows}").selectExpr(
        "country", "estimate AS recent_start"
    )
    summary = stats.join(baseline, "country", "left").withColumns(
        {
            "overall_change": percent_change("first_estimate", "last_estimate"),
            "impact_change": percent_change("before_impact", "after_impact"),
            "recent_change": percent_change("recent_start", "last_estimate"),
            "trend": F.expr(
                "if(last_estimate > recent_start, 'Increasing', 'Decreasing')"
            ),
        }
    )
    return summary.drop("before_impact", "after_impact", "recent_start")


def country_totals(points: DataFrame) -> DataFrame:
    """Compute each country's all-time ``total``."""
    return points.groupBy("country").agg(F.expr("sum(estimate) AS total"))


def rank_and_share(totals: DataFrame) -> DataFrame:
    """Add each country's ``position`` by total, the country count (``ranked``) and its ``share`` of arrivals."""
    ranked = number_rows(totals, [F.desc("total"), "country"])
    overall = ranked.selectExpr(
        "struct(count(*) AS ranked, sum(total) AS total)"
    ).scalar()
    return ranked.withColumn("overall", overall).select(
        *ranked.columns,
        "overall.ranked",
        percent("total", "overall.total").alias("share"),
    )


def series_extents(points: DataFrame) -> DataFrame:
    """Compute each line chart's axis ranges: the years covered, and arrivals from 0 to the maximum."""
    return points.groupBy("country").agg(
        F.expr("min(year) AS first_year"),
        F.expr("max(year) AS last_year"),
        F.expr("0L AS arrivals_low"),
        F.expr("max(estimate) AS arrivals_high"),
    )


def resolve_repeated_years(arrivals: DataFrame) -> DataFrame:
    """Return the first and last estimate per country and year, and whether they differ.

    ``arrivals`` is the output of `parse_arrivals`. For a duplicate year, panels use the first row and the
    map uses the last, so they disagree wherever these estimates differ.
    """
    estimates = arrivals.groupBy("country", "year").agg(
        F.expr("count(*) AS row_count"),
        first_or_last("estimate", "first").alias("first_estimate"),
        first_or_last("estimate", "last").alias("last_estimate"),
    )
    return estimates.selectExpr(
        "*", "first_estimate IS DISTINCT FROM last_estimate AS differs"
    )


def _stats_exprs() -> list[Column]:
    return [
        F.expr("count(*) AS points"),
        F.expr("sum(estimate) AS total"),
        rounded_mean("sum(estimate)", "count(*)").alias("average"),
        F.expr("max(estimate) AS max_estimate"),
        F.expr("min(estimate) AS min_estimate"),
        F.expr("max(estimate) - min(estimate) AS spread"),
        F.expr("max_by(year, struct(estimate, -bigint(year))) AS peak_year"),
        F.expr("min_by(year, struct(estimate, year)) AS low_year"),
    ]
