"""Migration breakdowns by dimensions that the fact tables omit: visa type, calendar month and direction.

Each cleans the feed and aggregates it before joining to the small, static dimension tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import (
    CALENDAR_YEARS,
    NON_VISA_LABELS,
    UNCLASSIFIED_VISA,
    YearRange,
)
from statmart.functions.arithmetic import percent
from statmart.functions.cells import trim_whitespace
from statmart.operators.cleaning import (
    clean_demographics,
    clean_migration,
    map_demographic_codes,
)
from statmart.operators.rollups import feed_rollup
from statmart.session import create_local_df

# Captures the month from a period like 2019-07.
_MONTH = r"^[^-]*[0-9]-([0-9]{2})(?![0-9])"


def arrivals_by_visa(feed: DataFrame, visa_types: DataFrame) -> DataFrame:
    """Aggregate arrivals by year and visa type, with each row's percentage ``share`` of the yearly total.

    Visa labels are trimmed and upper-cased before matching. Citizens and published totals are not visa types
    but get their own rows, and unmatched labels are grouped as ``UNCLASSIFIED``. As elsewhere in the warehouse,
    visa and country subtotals are treated as ordinary rows, so each year reconciles with its total.
    """
    columns = ["visa_code", "visa_name", "visa_category"]
    non_visa_df = create_local_df(
        feed.sparkSession,
        NON_VISA_LABELS,
        ", ".join(f"{name} string" for name in columns),
    )
    visa_lookup = F.broadcast(visa_types.select(columns).union(non_visa_df))
    totals = (
        feed_rollup(clean_migration(feed), "year", "visa")
        .join(
            visa_lookup, F.upper(trim_whitespace("visa")) == F.col("visa_code"), "left"
        )
        .fillna(dict(zip(columns, UNCLASSIFIED_VISA)))
        .groupBy("year", *columns)
        .agg(
            F.expr("sum(fact_rows) AS fact_rows"),
            F.expr("sum(total_arrivals) AS arrivals"),
        )
    )
    # Each year has one row per visa type here, so the window partitions stay small.
    return totals.withColumn(
        "share", percent("arrivals", "sum(arrivals) OVER (PARTITION BY year)")
    )


def arrivals_by_month(feed: DataFrame, months: DataFrame) -> DataFrame:
    """Aggregate arrivals for every calendar month, with a fiscal year-to-date running total.

    Rows whose period has no month, such as annual figures, are excluded.
    """
    with_month = feed.selectExpr(
        "*", f"try_cast(nullif(regexp_extract(year, r'{_MONTH}'), '') AS int) AS month"
    )
    totals = feed_rollup(clean_migration(with_month), "year", "month")
    arrivals = "ifnull(total_arrivals, 0)"
    return months.join(totals, ["year", "month"], "left").selectExpr(
        "time_id",
        "year",
        "month",
        "fiscal_year",
        "ifnull(fact_rows, 0) AS fact_rows",
        f"{arrivals} AS arrivals",
        f"sum({arrivals}) OVER (PARTITION BY fiscal_year ORDER BY time_id) AS fiscal_year_to_date",
    )


def net_migration_by_age(
    feed: DataFrame,
    age_groups: DataFrame,
    genders: DataFrame,
    span: YearRange = CALENDAR_YEARS,
) -> DataFrame:
    """Compute arrivals, departures and net migration by year, age band and gender from the age and sex feed.

    The feed's own net figures rarely equal arrivals minus departures, so they are summed separately as
    ``published_net``, which is null where none is published. Rows with no matching age band are dropped.
    """

    def build_sum_expr(direction: str) -> str:
        return f"sum(estimate) FILTER (WHERE direction = '{direction}')"

    cleaned = clean_demographics(
        feed.filter("direction IN ('Arrivals', 'Departures', 'Net')")
    )
    with_codes = map_demographic_codes(cleaned.filter(span.covers("year")))
    with_age_group = with_codes.join(F.broadcast(age_groups), "age_group_code")
    totals = with_age_group.groupBy("year", "age_group_name", "gender_code").agg(
        F.expr(f"ifnull({build_sum_expr('Arrivals')}, 0) AS arrivals"),
        F.expr(f"ifnull({build_sum_expr('Departures')}, 0) AS departures"),
        F.expr(f"{build_sum_expr('Net')} AS published_net"),
    )
    measures = (
        "arrivals",
        "departures",
        "arrivals - departures AS net_migration",
        "published_net",
    )
    with_gender = totals.join(F.broadcast(genders), "gender_code")
    return with_gender.selectExpr("year", "age_group_name", "gender_name", *measures)
