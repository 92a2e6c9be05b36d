"""Least-squares models of the arrivals series: per-country linear trends, and country and year fixed effects."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import CALENDAR_YEARS, DASHBOARD_YEARS, YearRange
from statmart.operators.shaping import first_or_last, deduplicate_by_key
from statmart.scratch import stage

# Slopes and forecasts smaller in magnitude than this are treated as floating-point noise.
ZERO_TOLERANCE = 1e-6


def forecast_trends(
    points: DataFrame,
    span: YearRange = DASHBOARD_YEARS,
    end_year: int = CALENDAR_YEARS.last,
    min_points: int = 3,
) -> DataFrame:
    """Fit a linear trend per country over ``span`` and extrapolate it through ``end_year``, floored at 0."""
    if end_year <= span.last:
        raise ValueError(f"Nothing to forecast: {end_year} is not after {span.last}")
    observed = deduplicate_by_key(
        points.filter(span.covers("year")), ["country", "year"], "first"
    )
    trends = observed.groupBy("country").agg(
        F.expr("int(count(*)) AS points"),
        F.expr("regr_slope(estimate, year) AS slope"),
        F.expr("avg(year) AS mean_year"),
        F.expr("avg(estimate) AS mean_estimate"),
    )
    horizon = trends.filter(f"points >= {min_points}").selectExpr(
        "*", f"explode(sequence({span.last + 1}, {end_year})) AS year"
    )
    return horizon.withColumn(
        "forecast", F.expr("mean_estimate + slope * (year - mean_year)")
    ).selectExpr(
        "country",
        "year",
        "points",
        f"if(abs(slope) < {ZERO_TOLERANCE}, 0D, slope) AS slope",
        f"if(forecast < {ZERO_TOLERANCE}, 0D, forecast) AS forecast",
    )


def fill_missing_years(
    points: DataFrame, span: YearRange = DASHBOARD_YEARS
) -> DataFrame:
    """Fit ``ln(1 + estimate)`` as a country effect plus a year effect, for every country and observed year.

    The solution is exact and non-iterative. Given the year effects, a country's effect is its mean
    residual. Substituting it leaves one equation per year, whose coefficients Spark aggregates across
    countries; only that year-by-year linear system is solved on the driver. ``fitted_level`` is null when
    the country and the year are in different connected components of the observations.
    """
    yearly_estimates = F.array(
        *(first_or_last("estimate", "first", f"year = {year}") for year in span.years)
    )
    valid_points = points.filter(span.covers("year")).filter("estimate >= 0")
    series = valid_points.groupBy("country").agg(yearly_estimates.alias("observed"))
    series = stage(
        series.selectExpr("*", "transform(observed, v -> log1p(v)) AS logs"), "series"
    )

    year_effects, components = _solve_year_effects(series, len(span.years))
    with_year_effects = series.withColumns(
        {"year_effects": F.lit(year_effects), "year_groups": F.lit(components)}
    )
    country_effects = with_year_effects.selectExpr(
        "*",
        f"{_mean('zip_with(logs, year_effects, (v, effect) -> v - effect)')} AS country_effect",
        "array_max(zip_with(logs, year_groups, (v, g) -> if(v IS NULL, NULL, g))) AS country_group",
    )
    country_years = country_effects.selectExpr(
        "*", "posexplode(year_groups) AS (slot, year_group)"
    )
    return country_years.filter("year_group >= 0").selectExpr(
        "country",
        f"{span.first} + slot AS year",
        "observed[slot] AS observed",
        "if(year_group = country_group, exp(country_effect + year_effects[slot]), NULL) AS fitted_level",
    )


def _solve_year_effects(
    series: DataFrame, num_years: int
) -> tuple[list[float], list[int]]:
    """Return each year's effect and connected component ID.

    The ID is the index of the component's first year, or -1 for a year with no observations.
    """
    observations = series.selectExpr(
        "logs",
        f"{_mean('logs')} AS mean_log",
        "1 / array_size(array_compact(logs)) AS weight",
    ).selectExpr("*", "posexplode(logs) AS (slot, log)")
    overlap_exprs = ", ".join(
        f"sum(if(logs[{index}] IS NULL, 0, weight))" for index in range(num_years)
    )
    equations = (
        observations.filter("log IS NOT NULL")
        .groupBy("slot")
        .agg(
            F.expr(f"array({overlap_exprs}) AS overlaps"),
            F.expr("sum(log - mean_log) AS excess"),
        )
    )
    overlap = np.zeros((num_years, num_years))
    rhs = np.zeros(num_years)
    for row in equations.collect():
        overlap[row.slot], rhs[row.slot] = row.overlaps, row.excess

    reachable = np.linalg.matrix_power(overlap > 0, num_years)
    components = np.where(reachable.any(axis=1), reachable.argmax(axis=1), -1)
    # Effects are only identified up to a constant per component, so fix each component's first year at 0.
    is_free = (components >= 0) & (components != np.arange(num_years))
    coefficients = np.diag(overlap.sum(axis=1)) - overlap
    effects = np.zeros(num_years)
    effects[is_free] = np.linalg.solve(
        coefficients[np.ix_(is_free, is_free)], rhs[is_free]
    )
    return effects.tolist(), components.tolist()


def _mean(array_expr: str) -> str:
    """Return SQL for the mean of an array's non-null elements."""
    non_null = f"array_compact({array_expr})"
    return (
        f"aggregate({non_null}, 0D, (total, v) -> total + v) / array_size({non_null})"
    )
