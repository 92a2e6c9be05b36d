"""Serving layer: standard warehouse queries, and chart data with a fallback to raw feeds."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import DASHBOARD_YEARS
from statmart.functions.cells import has_text, leading_integer, parse_leading_year
from statmart.operators import marts
from statmart.operators.cleaning import nodes_to_categories
from statmart.operators.constraints import check_constraints
from statmart.operators.rollups import with_country
from statmart.operators.shaping import filter_by_values, union_all
from statmart.sources.feeds import Feeds
from statmart.sources.star_schema import TABLES, get_constraint_rules
from statmart.sources.warehouse import Warehouse

MAIN_TABLES = (
    "dim_country",
    "dim_time",
    "dim_age_group",
    "dim_visa_type",
    "fact_migration",
    "fact_demographics",
    "fact_exports",
)

# The (code, key, name, category) expressions for each seed table.
_SEED_COLUMNS = {
    "dim_gender": ("gender_code", "gender_id", "gender_name", "NULL"),
    "dim_age_group": ("age_group_code", "age_group_id", "age_group_name", "generation"),
    "dim_visa_type": ("visa_code", "visa_type_id", "visa_name", "visa_category"),
    "region_lookup": ("country", "NULL", "region", "continent"),
}


@dataclass(frozen=True)
class WarehouseAnswers:
    """Runs `statmart.operators.marts` queries on stored tables. Migration queries read the rollups."""

    warehouse: Warehouse

    def yearly(self, country: str | None = None) -> DataFrame:
        """Return the yearly rollup with country names and regions, optionally filtered by country."""
        rollup = self.warehouse.table("agg_migration_yearly")
        countries = filter_by_values(
            self.warehouse.table("dim_country"), country_name=country
        )
        if country is not None:
            # Unlike the join, a filter on the country key is pushed down to the rollup's sorted files.
            rollup = rollup.filter(
                F.col("country_id").isin([row.country_id for row in countries.take(1)])
            )
        return with_country(rollup, countries)

    def by_country(self) -> DataFrame:
        """Return the all-time rollup with country names and regions."""
        return with_country(
            *map(self.warehouse.table, ("agg_migration_by_country", "dim_country"))
        )

    def countries(self) -> DataFrame:
        """Return all countries ordered by name."""
        return marts.list_countries(self.warehouse.table("dim_country"))

    def migration(
        self, year: int | None = None, country: str | None = None, limit: int = 1000
    ) -> DataFrame:
        """Return country-year rows, newest and largest first."""
        return marts.query_migration(self.yearly(country), year, country, limit)

    def country_series(self, country: str | None = None) -> DataFrame:
        """Return the time series of yearly arrivals."""
        return marts.country_series(self.yearly(country))

    def year_ranking(self, year: int | None = None) -> DataFrame:
        """Rank countries by arrivals within a year."""
        return marts.year_ranking(self.yearly(), year)

    def yearly_totals(self) -> DataFrame:
        """Return totals and source countries per year."""
        return marts.yearly_totals(self.warehouse.table("agg_migration_yearly"))

    def top_countries(self, limit: int = 10) -> DataFrame:
        """Return the top source countries across all years."""
        return marts.top_countries(self.by_country(), limit)

    def regions(self) -> DataFrame:
        """Return arrivals at the region, continent and world levels."""
        return marts.region_rollup(self.yearly())

    def demographics(self) -> DataFrame:
        """Return arrivals by age band and gender."""
        tables = map(
            self.warehouse.table, ("fact_demographics", "dim_age_group", "dim_gender")
        )
        return marts.demographics_breakdown(*tables)

    def gdp(self, year: int | None = None, country: str | None = None) -> DataFrame:
        """Return GDP, population, GDP per capita and growth by country and year."""
        tables = map(self.warehouse.table, ("fact_gdp", "dim_country", "dim_time"))
        return filter_by_values(
            marts.list_gdp(*tables), year=year, country_name=country
        )

    def exports(self) -> DataFrame:
        """Return export categories ordered by value."""
        return marts.list_exports(self.warehouse.table("fact_exports"))

    def recent_runs(self, limit: int = 50) -> DataFrame:
        """Return the latest run log entries."""
        return marts.recent_runs(self.warehouse.table("etl_log"), limit)

    def job_health(self) -> DataFrame:
        """Summarize runs, failures and durations per job and month."""
        return marts.job_health(self.warehouse.table("etl_log"))

    def seeds(self) -> DataFrame:
        """Return the union of seeded genders, age bands, visa types and countries that have a region."""

        def read_seed_table(table: str) -> DataFrame:
            age_cols = (
                ("min_age", "max_age") if table == "dim_age_group" else ("NULL", "NULL")
            )
            seed_df = self.warehouse.table(table).selectExpr(
                f"'{table}'", *_SEED_COLUMNS[table], *age_cols
            )
            return seed_df.toDF(
                "seed_table",
                "code",
                "member_id",
                "name",
                "category",
                "min_age",
                "max_age",
            )

        return union_all(map(read_seed_table, _SEED_COLUMNS)).filter("name IS NOT NULL")

    def table_counts(self) -> DataFrame:
        """Return the row count of each main table."""
        return marts.table_counts(
            {name: self.warehouse.table(name) for name in MAIN_TABLES}
        )

    def integrity(self) -> DataFrame:
        """Return the violations of every declared key, not-null and foreign-key constraint."""
        return check_constraints(
            {name: self.warehouse.table(name) for name in TABLES},
            get_constraint_rules(),
        )


@dataclass(frozen=True)
class ChartData:
    """Reads chart data from the warehouse, falling back to the raw feed only if the table does not exist.

    Raw rows are not cleaned; only the warehouse trims names and sums rows with duplicate keys.
    """

    warehouse: Warehouse
    feeds: Feeds

    def series(self, country: str | None = None) -> DataFrame:
        """Return line chart points ``x`` and ``y`` with their ``origin``, optionally filtered by country."""
        if self.warehouse.has("agg_migration_yearly"):
            return (
                WarehouseAnswers(self.warehouse)
                .country_series(country)
                .selectExpr(
                    "'warehouse' AS origin",
                    "country_name AS country",
                    "year AS x",
                    "ifnull(nullif(arrivals, 0), net_migration) AS y",
                )
            )
        df = filter_by_values(
            self.feeds.read("migration_feed"), country=country
        ).filter(has_text("country"))
        return df.select(
            F.lit("raw").alias("origin"),
            "country",
            parse_leading_year("year").alias("x"),
            leading_integer("estimate").alias("y"),
        )

    def year_slice(self, year: int = DASHBOARD_YEARS.last) -> DataFrame:
        """Return one year's ``arrivals`` by ``country_name``, with their ``origin``."""
        if self.warehouse.has("agg_migration_yearly"):
            df = filter_by_values(WarehouseAnswers(self.warehouse).yearly(), year=year)
            return df.selectExpr(
                "'warehouse' AS origin", "country_name", "total_arrivals AS arrivals"
            )
        df = self.feeds.read("migration_feed").filter(
            parse_leading_year("year") == year
        )
        return df.select(
            F.lit("raw").alias("origin"),
            F.col("country").alias("country_name"),
            leading_integer("estimate").alias("arrivals"),
        )

    def categories(self) -> DataFrame:
        """Return treemap categories ordered by value."""
        if self.warehouse.has("fact_exports"):
            return WarehouseAnswers(self.warehouse).exports()
        return marts.list_exports(nodes_to_categories(self.feeds.read("tree_nodes")))
