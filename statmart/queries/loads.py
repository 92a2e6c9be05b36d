"""Queries that run a full or single-table load into a new warehouse and return the stored results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.times import utc_or_now
from statmart.operators import marts, seeds
from statmart.operators.cleaning import MIGRATION_COLUMNS, clean_migration
from statmart.operators.facts import facts_per_month
from statmart.operators.shaping import union_all
from statmart.plans.landed_files import load_landed_files
from statmart.plans.load import WarehouseLoad
from statmart.plans.quality import check_feeds
from statmart.plans.run_log import COUNTER_COLUMNS, RunLog
from statmart.plans.serving import WarehouseAnswers
from statmart.queries.inputs import (
    load_migration,
    new_lake,
    new_load,
    new_warehouse,
    read_source_payloads,
)
from statmart.sources.feeds import Feeds, read_feed

_TOTALS = ("total_arrivals", "total_departures", "total_net_migration")


def warehouse_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty warehouse and return its seed data: genders, age bands, visa types and regions."""
    warehouse = new_warehouse(spark)
    warehouse.initialize(Feeds(spark, data_dir).lookup())
    return WarehouseAnswers(warehouse).seeds()


def warehouse_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, including the data lake copies, and return its run log entries."""
    load = WarehouseLoad(new_warehouse(spark), Feeds(spark, data_dir))
    load.run(new_lake(spark))
    return load.log.read().select(
        "job_name", "target_table", "status", *COUNTER_COLUMNS, "duration_seconds"
    )


def warehouse_load_with_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate missing inputs by rerunning a full load without the migration and age feeds.

    Return the log entry count, latest status and row count for each target table.
    """
    warehouse = new_warehouse(spark)
    feeds = Feeds(spark, data_dir)
    WarehouseLoad(warehouse, feeds).run()
    WarehouseLoad(warehouse, feeds.only("tree_nodes", "country_lookup")).run()
    log_summary = (
        warehouse.table("etl_log")
        .groupBy("target_table")
        .agg(
            F.expr("count(*) AS log_rows"),
            F.expr("max_by(status, log_id) AS last_status"),
        )
    )
    row_counts = (
        WarehouseAnswers(warehouse)
        .table_counts()
        .withColumnRenamed("table_name", "target_table")
    )
    return log_summary.join(row_counts, "target_table")


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate restarting a load interrupted before its rollups, and return row counts and arrival totals."""
    warehouse = new_warehouse(spark)
    feeds = Feeds(spark, data_dir).only("migration_feed", "country_lookup")
    WarehouseLoad(warehouse, feeds, keep_going=False).run(with_rollups=False)
    WarehouseLoad(warehouse, feeds, keep_going=False).run()
    total_exprs = {
        "dim_country": "bigint(NULL)",
        "fact_migration": "ifnull(sum(arrival_count), 0)",
        "agg_migration_yearly": "ifnull(sum(total_arrivals), 0)",
        "agg_migration_by_country": "ifnull(sum(total_arrivals), 0)",
    }
    return union_all(
        warehouse.table(table_name).selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"{total_expr} AS total_arrivals",
        )
        for table_name, total_expr in total_exprs.items()
    )


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each main table after a full load."""
    load = new_load(spark, data_dir)
    load.run()
    return WarehouseAnswers(load.warehouse).table_counts()


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load, including GDP, and count the violations of each declared constraint."""
    load = new_load(spark, data_dir)
    load.run()
    load.gdp()
    return WarehouseAnswers(load.warehouse).integrity()


def build_dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly time dimension and return it with the migration fact count for each month."""
    dim_time = new_warehouse(spark).replace(
        "dim_time", seeds.months(spark), utc_or_now()
    )
    monthly_counts = facts_per_month(
        clean_migration(read_feed(spark, data_dir, "migration_feed")), dim_time
    )
    return monthly_counts.select(
        "time_id",
        "full_date",
        "year",
        "quarter",
        "month",
        "month_name",
        "fiscal_year",
        "fact_rows",
    )


def load_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the country dimension and return its rows ordered by name."""
    load = new_load(spark, data_dir)
    load.countries()
    return marts.list_countries(load.warehouse.table("dim_country"))


def load_fact_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the migration facts and return their keys and measures."""
    facts = load_migration(spark, data_dir).warehouse.table("fact_migration")
    return facts.select(
        "migration_id",
        "country_id",
        "time_id",
        "arrival_count",
        "departure_count",
        "net_migration",
    )


def load_fact_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the demographics facts and return them with the source labels used as grouping keys."""
    load = new_load(spark, data_dir)
    load.demographics()
    facts = load.warehouse.table("fact_demographics")
    return facts.select(
        "source_age",
        "source_sex",
        "time_id",
        "age_group_id",
        "gender_id",
        "population_count",
    )


def load_fact_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the tree nodes as category facts and return them keyed by input line number."""
    load = new_load(spark, data_dir)
    load.exports()
    facts = load.warehouse.table("fact_exports").withColumnRenamed(
        "export_id", "line_no"
    )
    return facts.select(
        "line_no",
        "time_id",
        "category",
        "subcategory",
        "parent_category",
        "export_value",
    )


def load_fact_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the GDP facts and return GDP, GDP per capita and growth rate by country and year."""
    load = new_load(spark, data_dir)
    load.countries()
    load.gdp()
    return WarehouseAnswers(load.warehouse).gdp()


def build_yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the migration facts and return the stored rollup by country and year."""
    load = load_migration(spark, data_dir)
    load.yearly_rollup()
    return (
        WarehouseAnswers(load.warehouse)
        .yearly()
        .select("country_name", "year", *_TOTALS)
    )


def build_country_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the migration facts and return the stored all-time rollup by country."""
    load = load_migration(spark, data_dir)
    load.yearly_rollup()
    load.country_rollup()
    rollup = WarehouseAnswers(load.warehouse).by_country()
    return rollup.select(
        "country_name", *_TOTALS, "first_year", "last_year", "years_count"
    )


def landed_csv_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed migration files from raw CSV text and return the yearly rollup."""
    warehouse = new_warehouse(spark)
    load_landed_files(warehouse, read_source_payloads(spark, data_dir, "migration"))
    return (
        WarehouseAnswers(warehouse)
        .yearly()
        .select("country_name", "year", "fact_rows", "total_arrivals")
    )


def migration_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid migration rows and return them with their rejection reasons."""
    load = new_load(spark, data_dir)
    load.quarantine()
    return load.warehouse.table("rejected_rows").select(
        "line_no", *MIGRATION_COLUMNS, "reason"
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the not-null, unique and foreign key violations that loading unvalidated feeds would cause."""
    return check_feeds(Feeds(spark, data_dir))


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append historical job runs to the run log and return it with durations and ISO timestamps."""
    log = RunLog(new_warehouse(spark))
    log.append(read_feed(spark, data_dir, "load_runs"))
    time_cols = ("started_iso", "completed_iso", "duration_seconds")
    return log.read().select(
        "log_id", "job_name", "status", "error_message", *COUNTER_COLUMNS, *time_cols
    )
