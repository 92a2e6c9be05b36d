"""Build the dashboard's insight panels as tables covering every year, country and tree.

Each report has one row per display line: its key, ``section_no``, ``row_no``, ``title``, ``heading``,
``label`` and ``value``. See `statmart.operators.panels` for the template syntax.
"""

from pyspark.sql import DataFrame

from statmart.domain import AGE_ROOT
from statmart.functions.labels import percent_text
from statmart.operators.concentration import (
    TOP_SOURCES,
    overview_with_leaders,
    share_of_year,
    top_sources_by_year,
)
from statmart.operators.panels import Section, panel
from statmart.operators.segments import top_segments
from statmart.operators.series import (
    IMPACT_YEARS,
    RECENT_ROWS,
    rank_and_share,
    series_summary,
    series_volatility,
)


def year_report(points: DataFrame) -> DataFrame:
    """Build the map panel for each year with source countries: total, change, top sources and concentration."""
    metrics = top_sources_by_year(points).withColumns(
        {
            "share": share_of_year("estimate"),
            "concentration": share_of_year("sum(estimate) OVER (PARTITION BY year)"),
        }
    )
    overview = {
        "Arrivals": "{year_total:amount}",
        "Source countries": "{source_count}",
        "Change on the year before": "{change:percent or N/A%}",
    }
    top_sources = {"{position}. {country}": "{estimate:amount} ({share:percent or 0%})"}
    concentration = {
        f"Held by the top {TOP_SOURCES}": "{concentration:percent or N/A%} of year total",
        "Leading source": "{country} leads with {share:percent or 0%}",
    }
    sections = [
        Section("Overview", overview),
        Section("Largest sources", top_sources, ranked=True),
        Section("Concentration", concentration),
    ]
    return panel(metrics, ["year"], "Arrivals in {year}", sections)


def series_report(points: DataFrame) -> DataFrame:
    """Build the line chart panel for each country: period summary, extremes and trends."""
    period = {
        "Arrivals": "{total:amount}",
        "Yearly average": "{average:amount}",
        "Change over the period": "{overall_change:percent}",
    }
    extremes = {
        "Peak year": "{peak_year} - {max_estimate:amount}",
        "Lowest year": "{low_year} - {min_estimate:amount}",
        "Range": "{spread:amount}",
    }
    trends = {
        f"Last {RECENT_ROWS} figures": "{trend} ({recent_change:percent})",
        f"Change from {IMPACT_YEARS[0]} to {IMPACT_YEARS[1]}": "{impact_change:percent}",
        "First figure ({first_year})": "{first_estimate:amount}",
        "Latest figure ({last_year})": "{last_estimate:amount}",
    }
    sections = [
        Section("Period {first_year}-{last_year}", period),
        Section("Peak and low", extremes),
        Section("Trends", trends),
    ]
    return panel(
        series_summary(points), ["country"], "Arrivals from {country}", sections
    )


def position_report(points: DataFrame) -> DataFrame:
    """Build the radar chart panel for each country: rank, share and stability."""
    metrics = rank_and_share(series_volatility(points)).withColumn(
        "share", percent_text("share", places=2)
    )
    ranking = {
        "Rank": "#{position} of {ranked} countries",
        "Share of all arrivals": "{share}",
        "Arrivals": "{total:amount}",
    }
    volatility = {
        "Yearly average": "{average:amount}",
        "Stability": "{stability}",
        "Coefficient of variation": "{cv:percent}",
    }
    sections = [Section("Standing", ranking), Section("Pattern", volatility)]
    return panel(metrics, ["country"], "Position of {country}", sections)


def segment_report(nodes: DataFrame) -> DataFrame:
    """Build the treemap panel for each age tree: largest age groups, and working-age and young adult shares."""
    segments = {
        "All ages": "{total:amount}",
        "Working age (20-49)": "{working_age_share:percent}",
        "Young adults (20-39)": "{young_adult_share:percent}",
    }
    sections = [
        Section(
            "Largest bands", {"{name}": "{value:amount} ({share:percent})"}, ranked=True
        ),
        Section("Segments", segments),
        Section(
            "Leading band", {"Band": "{name}", "Share": "{share:percent} of total"}
        ),
    ]
    return panel(
        top_segments(nodes, AGE_ROOT), ["tree_id"], "Age distribution", sections
    )


def summary_report(points: DataFrame) -> DataFrame:
    """Build the overall summary panel: totals, top sources, peak and low years, growth and concentration risk."""
    totals = {
        "Arrivals {first_year}-{last_year}": "{grand_total:amount}",
        "Years covered": "{years}",
        "Source countries": "{countries}",
        "Yearly average": "{average_per_year:amount}",
    }
    top_sources = {"{position}. {country}": "{total:amount} ({share:percent})"}
    trends = {
        "Peak year": "{peak_year} - {peak_total:amount}",
        "Lowest year": "{low_year} - {low_total:amount}",
        "Growth {first_year}-{last_year}": "{growth:percent}",
        f"Held by the top {TOP_SOURCES}": "{concentration:percent} of total",
    }
    assessment = {
        "Leading source": "{country}",
        "Growth trend": "{growth_trend}",
        "Concentration risk": "{risk}",
    }
    sections = [
        Section("Totals", totals),
        Section("Largest sources", top_sources, ranked=True),
        Section("Over the years", trends),
        Section("Assessment", assessment),
    ]
    return panel(overview_with_leaders(points), [], "Migration at a glance", sections)
