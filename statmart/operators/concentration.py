"""Arrival totals, top source countries and their shares, per year and across the whole series.

Yearly totals come from the published ``TOTAL`` row, because published totals differ from the sum of the
detail rows. ``points`` is the output of `statmart.operators.cleaning.series_points`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.domain import TOTAL_LABEL
from statmart.functions.arithmetic import percent, percent_change, rounded_mean
from statmart.functions.labels import round_as_displayed
from statmart.functions.sql_text import quoted
from statmart.operators.numbering import index_in_partitions, top_per_group
from statmart.operators.series import country_totals
from statmart.operators.shaping import explode_with_position, first_or_last
from statmart.operators.subtotals import exclude_subtotals, mentions_subtotal

TOP_SOURCES = 5
# Concentration risk is high when the top sources exceed this percentage of all arrivals.
HIGH_RISK_SHARE = 50


def year_over_year(points: DataFrame, total_label: str = TOTAL_LABEL) -> DataFrame:
    """Return each year's total, the previous calendar year's total and the percent change.

    Uses the first published total of each year, or 0 if there is none. ``source_count`` is the number of
    non-subtotal rows in the year.
    """
    is_total = f"upper(country) = {quoted(total_label.upper())}"
    by_year = points.withColumn("is_subtotal", mentions_subtotal()).groupBy("year")
    totals = by_year.agg(
        F.zeroifnull(first_or_last("estimate", "first", is_total)).alias("total"),
        F.expr("count_if(NOT is_subtotal) AS sources"),
    )
    # Emit each total for its own year and the next. Unlike lag, this respects gaps and avoids a global sort.
    exploded = totals.selectExpr("*", "explode(array(0, 1)) AS step")
    with_previous = exploded.groupBy(F.expr("try_add(year, step) AS year")).agg(
        F.expr("max(total) FILTER (WHERE step = 0) AS year_total"),
        F.expr("zeroifnull(max(total) FILTER (WHERE step = 1)) AS previous_total"),
        F.expr("max(sources) FILTER (WHERE step = 0) AS source_count"),
    )
    change = F.when(
        F.expr("previous_total > 0"), percent_change("previous_total", "year_total")
    )
    return with_previous.filter("year_total IS NOT NULL").withColumn("change", change)


def top_sources_by_year(
    points: DataFrame,
    k: int = TOP_SOURCES,
    sources: Callable[[DataFrame], DataFrame] = exclude_subtotals,
) -> DataFrame:
    """Return the top ``k`` source rows per year with their ``share`` and the `year_over_year` metrics.

    ``sources`` filters the rows to rank; see `statmart.operators.subtotals`.
    """
    top_sources = top_per_group(
        sources(points), ["year"], [F.desc("estimate"), "country", "line_no"], k
    )
    with_totals = top_sources.drop("line_no").join(year_over_year(points), "year")
    return with_totals.withColumn("share", F.zeroifnull(share_of_year("estimate")))


def yearly_concentration(points: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Return the combined top-``k`` share, the largest source and its share for each year with sources."""
    by_year = top_sources_by_year(points, k).groupBy(
        "year", "year_total", "source_count"
    )
    return by_year.agg(
        F.expr("sum(estimate) AS top_total"),
        share_of_year("sum(estimate)").alias("concentration"),
        F.expr("min_by(country, position) AS leader"),
        F.expr("min_by(share, position) AS leader_share"),
    )


def top_sources_overall(points: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Return the top ``k`` all-time totals and their combined share per scope (``all_labels``, ``sources``)."""
    scopes = F.when(mentions_subtotal(), F.lit(["all_labels"])).otherwise(
        F.lit(["all_labels", "sources"])
    )
    totals = country_totals(points).withColumn("scope", F.explode(scopes))
    grand_totals = totals.groupBy("scope").agg(F.expr("sum(total) AS grand_total"))
    top_sources = top_per_group(totals, ["scope"], [F.desc("total"), "country"], k)
    shares = _with_shares(
        top_sources.join(grand_totals, "scope"), "sum(total) OVER (PARTITION BY scope)"
    )
    return shares.select(
        "scope", "position", "country", "total", "share", "concentration", "risk"
    )


def dataset_overview(points: DataFrame) -> DataFrame:
    """Summarize the series in a single row, or return no rows for empty input.

    Ties resolve to the earliest year for the peak and the latest year for the low.
    """
    return _aggregate_overview(_year_and_country_totals(points))


def overview_with_leaders(points: DataFrame, k: int = TOP_SOURCES) -> DataFrame:
    """Return `top_sources_overall` for all labels with the `dataset_overview` columns, in a single scan.

    Each partition contributes its top ``k`` countries as candidates to the overview aggregation.
    """
    order_by = [F.isnull("country"), F.desc("total"), "country"]
    ranked = index_in_partitions(_year_and_country_totals(points), order_by, "place")
    # Bitwise NOT reverses the sort order like negation, but can't overflow.
    candidate = (
        f"if(place < {k} AND country IS NOT NULL, struct(~total, country, total), NULL)"
    )
    overview = _aggregate_overview(
        ranked, f"slice(sort_array(collect_list({candidate})), 1, {k}) AS leaders"
    )
    with_top_total = overview.selectExpr(
        "*", "aggregate(leaders.total, 0L, (a, b) -> a + b) AS top_total"
    )
    top_sources = explode_with_position(with_top_total, "leaders", "position", "leader")
    return _with_shares(
        top_sources.select("*", "leader.country", "leader.total").drop("leader"),
        "top_total",
    )


def share_of_year(amount: str) -> Column:
    """Return ``amount`` as a percentage of ``year_total``, or null if the total is not positive."""
    return F.when(F.expr("year_total > 0"), percent(amount, "year_total"))


def _with_shares(top_sources: DataFrame, top_total: str) -> DataFrame:
    """Add each source's ``share`` of ``grand_total``, plus the combined ``concentration`` and ``risk``."""
    shares = {
        "share": percent("total", "grand_total"),
        "concentration": percent(top_total, "grand_total"),
    }
    risk = f"if(concentration > {HIGH_RISK_SHARE}, 'High', 'Moderate') AS risk"
    return top_sources.withColumns(shares).selectExpr("*", risk)


def _year_and_country_totals(points: DataFrame) -> DataFrame:
    """Compute ``total`` per year (with a null country) and per country (with a null year)."""
    grouped = points.groupingSets([["year"], ["country"]], "year", "country")
    return grouped.agg(F.expr("sum(estimate) AS total"))


def _aggregate_overview(totals: DataFrame, *extra_aggs: str) -> DataFrame:
    """Aggregate the totals into one row, including ``extra_aggs``. Yearly metrics ignore per-country rows."""
    with_sort_key = totals.selectExpr(
        "*", "if(year IS NULL, NULL, struct(total, -bigint(year))) AS standing"
    )
    overview = with_sort_key.selectExpr(
        "sum(total) FILTER (WHERE year IS NOT NULL) AS grand_total",
        "count(year) AS years",
        "count(country) AS countries",
        "min(year) AS first_year",
        "max(year) AS last_year",
        "min_by(total, year) AS first_total",
        "max_by(total, year) AS last_total",
        "max_by(year, standing) AS peak_year",
        "max(standing).total AS peak_total",
        "min_by(year, standing) AS low_year",
        "min(standing).total AS low_total",
        *extra_aggs,
    )
    with_metrics = overview.filter("years > 0").withColumns(
        {
            "average_per_year": rounded_mean("grand_total", "years"),
            "growth": percent_change("first_total", "last_total"),
        }
    )
    trend = F.when(round_as_displayed("growth") > 0, "Positive").otherwise("Negative")
    return with_metrics.withColumn("growth_trend", trend)
