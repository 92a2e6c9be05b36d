"""Compare arrivals with GDP. A lookup maps country names to the aliases used in the GDP feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.domain import DASHBOARD_YEARS, YearRange
from statmart.functions.cells import has_text, whole_number, parse_year
from statmart.functions.labels import axis_amount_text, axis_money_text
from statmart.operators.shaping import deduplicate_by_key, with_parsed

# Multipliers applied to the (min, max) values to pad the axes of a plot.
GDP_PADDING = (0.95, 1.05)
MIGRATION_PADDING = (0.9, 1.1)


def with_gdp_name(df: DataFrame, lookup: DataFrame, key: str = "country") -> DataFrame:
    """Add ``gdp_name`` from the lookup, defaulting to the original name. Expects rows aggregated by name."""
    aliases = lookup.selectExpr(f"country AS {key}", "gdp_name")
    return df.join(aliases, key, "left").withColumn(
        "gdp_name", F.coalesce("gdp_name", key)
    )


def first_gdp_rows(
    gdp_feed: DataFrame, span: YearRange | None = None, **value_cols: Column
) -> DataFrame:
    """Return the given columns for the first row per ``gdp_name`` and ``year`` (parsed from the full cell)."""
    return _first_per_year(
        gdp_feed.withColumnRenamed("entity", "gdp_name"), "gdp_name", span, value_cols
    )


def join_migration_gdp(
    arrivals: DataFrame,
    gdp_feed: DataFrame,
    lookup: DataFrame,
    span: YearRange = DASHBOARD_YEARS,
) -> DataFrame:
    """Inner join the first ``migration`` and ``gdp`` values for each country and year.

    Blank cells are parsed as 0. ``is_plotted`` is true unless the estimate is null or empty, and
    ``is_stated`` is true if neither cell is blank.
    """
    estimate_cols = {
        "migration": whole_number("estimate"),
        "is_plotted": F.expr("estimate != ''"),
        "has_estimate": has_text("estimate"),
    }
    yearly_arrivals = _first_per_year(
        arrivals.filter(has_text("country")), "country", span, estimate_cols
    )
    yearly_gdp = first_gdp_rows(
        gdp_feed, span, gdp=whole_number("gdp"), has_gdp=has_text("gdp")
    )
    joined = with_gdp_name(yearly_arrivals, lookup).join(
        yearly_gdp, ["gdp_name", "year"]
    )
    return joined.selectExpr(
        "country",
        "year",
        "migration",
        "gdp",
        "is_plotted",
        "has_estimate AND has_gdp AS is_stated",
    )


def scatter_points(migration_gdp: DataFrame) -> DataFrame:
    """Return the plotted rows from `join_migration_gdp`, numbered by year within each country."""
    # Each country has at most one row per year in the range, so window partitions stay small.
    point_no = "row_number() OVER (PARTITION BY country ORDER BY year) AS point_no"
    return migration_gdp.filter("is_plotted").selectExpr(
        "country", "year", point_no, "migration", "gdp"
    )


def scatter_extents(migration_gdp: DataFrame) -> DataFrame:
    """Compute padded axis ranges for each country's plotted points, with short upper-bound labels."""
    by_country = migration_gdp.filter("is_plotted").groupBy("country")
    axis_ranges = by_country.agg(
        F.expr(f"min(gdp) * {GDP_PADDING[0]}D AS gdp_low"),
        F.expr(f"max(gdp) * {GDP_PADDING[1]}D AS gdp_high"),
        F.expr(f"min(migration) * {MIGRATION_PADDING[0]}D AS migration_low"),
        F.expr(f"max(migration) * {MIGRATION_PADDING[1]}D AS migration_high"),
    )
    return axis_ranges.withColumns(
        {
            "gdp_label": axis_money_text("gdp_high"),
            "migration_label": axis_amount_text("migration_high"),
        }
    )


def fit_migration_to_gdp(migration_gdp: DataFrame, min_points: int = 3) -> DataFrame:
    """Fit a least-squares regression of arrivals on GDP in billions per country, with Pearson correlation.

    Excludes rows with a blank or unparseable value, and countries with constant GDP.
    """
    stats = (
        migration_gdp.filter("is_stated AND gdp IS NOT NULL AND migration IS NOT NULL")
        .selectExpr("country", "gdp / 1e9 AS x", "migration AS y")
        .groupBy("country")
        .agg(
            F.expr("int(count(*)) AS points"),
            F.expr("avg(x) AS mean_gdp_billions"),
            F.expr("avg(y) AS mean_migration"),
            F.expr("try_divide(covar_pop(x, y), var_pop(x)) AS slope"),
            F.expr(
                "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) AS correlation"
            ),
            F.expr("min(x) < max(x) AS gdp_varies"),
            F.expr("min(y) < max(y) AS migration_varies"),
        )
    )
    return stats.filter(f"points >= {min_points} AND gdp_varies").selectExpr(
        "country",
        "points",
        "mean_gdp_billions",
        "mean_migration",
        "if(migration_varies, slope, 0D) AS slope",
        "if(migration_varies, correlation, NULL) AS correlation",
    )


def _first_per_year(
    df: DataFrame, key: str, span: YearRange | None, value_cols: dict[str, Column]
) -> DataFrame:
    parsed = with_parsed(df, year=parse_year("year"))
    filtered = parsed.filter(span.covers("year") if span else "year IS NOT NULL")
    projected = filtered.withColumns(value_cols).select(
        "line_no", key, "year", *value_cols
    )
    return deduplicate_by_key(projected, [key, "year"], "first")
