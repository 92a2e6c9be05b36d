"""Table definitions for the warehouse's star schema. The first column of each table is its primary key."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from statmart.operators.constraints import ForeignKey, NotNull, Rule, Unique
from statmart.session import parse_schema

_LINEAGE_DDL = "source_file string, load_timestamp timestamp"
_TOTALS_DDL = (
    "total_arrivals bigint, total_departures bigint, total_net_migration bigint"
)

# Columns that default to the run time when a load doesn't supply them.
AUDIT_TIMESTAMP_COLUMNS = ("created_at", "updated_at", "load_timestamp", "last_updated")


@dataclass(frozen=True)
class TableSpec:
    """A table's columns, additional unique key, partitioning, sort order and column defaults.

    Setting ``replaced_by`` partitions the table by that column and enables partition-level overwrites.
    Setting ``bucketed_by`` to a unique integer column enables row-level upserts.
    """

    columns: str
    unique: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    replaced_by: str | None = None
    bucketed_by: str | None = None
    sort_by: tuple[str, ...] = ()
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        """The schema as stored in Parquet, with every column nullable."""
        return parse_schema(self.columns).toNullable()


TABLES = {
    "dim_country": TableSpec(
        "country_id bigint NOT NULL, country_code string, country_name string NOT NULL, region string,"
        " continent string, iso_alpha2 string, iso_alpha3 string, created_at timestamp, updated_at timestamp",
        unique=("country_name",),
        bucketed_by="country_id",
    ),
    "dim_time": TableSpec(
        "time_id bigint NOT NULL, full_date date, year int NOT NULL, quarter int, month int,"
        " month_name string, day_of_week int, is_weekend boolean, fiscal_year int, created_at timestamp"
    ),
    "dim_age_group": TableSpec(
        "age_group_id bigint NOT NULL, age_group_code string NOT NULL, age_group_name string NOT NULL,"
        " min_age int, max_age int, generation string, created_at timestamp"
    ),
    "dim_visa_type": TableSpec(
        "visa_type_id bigint NOT NULL, visa_code string, visa_name string NOT NULL, visa_category string,"
        " description string, created_at timestamp"
    ),
    "dim_gender": TableSpec(
        "gender_id bigint NOT NULL, gender_code string NOT NULL, gender_name string NOT NULL"
    ),
    "fact_migration": TableSpec(
        "migration_id bigint NOT NULL, country_id bigint NOT NULL, time_id bigint NOT NULL,"
        " visa_type_id bigint, age_group_id bigint, gender_id bigint,"
        f" arrival_count bigint, departure_count bigint, net_migration bigint, {_LINEAGE_DDL}",
        partition_by=("time_id",),
        defaults={"departure_count": 0},
    ),
    "fact_demographics": TableSpec(
        "demographics_id bigint NOT NULL, time_id bigint NOT NULL, age_group_id bigint NOT NULL,"
        " gender_id bigint NOT NULL, source_age string, source_sex string,"
        f" population_count bigint, percentage decimal(5,2), {_LINEAGE_DDL}"
    ),
    "fact_gdp": TableSpec(
        "gdp_id bigint NOT NULL, country_id bigint NOT NULL, time_id bigint NOT NULL,"
        " gdp_value decimal(20,2), gdp_per_capita decimal(15,2), gdp_growth_rate decimal(5,2),"
        f" population decimal(15,0), unit string, {_LINEAGE_DDL}"
    ),
    "fact_exports": TableSpec(
        "export_id bigint NOT NULL, time_id bigint, category string, subcategory string,"
        " parent_category string, export_value decimal(20,2), quantity decimal(15,2),"
        f" unit string, {_LINEAGE_DDL}"
    ),
    "agg_migration_yearly": TableSpec(
        f"agg_id bigint NOT NULL, country_id bigint NOT NULL, year int NOT NULL, fact_rows bigint, {_TOTALS_DDL},"
        " avg_monthly_arrivals decimal(10,2), last_updated timestamp",
        unique=("country_id", "year"),
        replaced_by="year",
        sort_by=("country_id",),
    ),
    "agg_migration_by_country": TableSpec(
        f"agg_id bigint NOT NULL, country_id bigint NOT NULL, {_TOTALS_DDL},"
        " first_year int, last_year int, years_count bigint, last_updated timestamp",
        unique=("country_id",),
        bucketed_by="country_id",
    ),
    "etl_log": TableSpec(
        "log_id bigint NOT NULL, job_name string NOT NULL, source_file string, target_table string,"
        " records_processed bigint, records_inserted bigint, records_updated bigint, records_failed bigint,"
        " status string, error_message string, started_at timestamp, completed_at timestamp,"
        " duration_seconds bigint"
    ),
    "region_lookup": TableSpec(
        "country string NOT NULL, region string, continent string, gdp_name string"
    ),
    "rejected_rows": TableSpec(
        f"line_no bigint NOT NULL, country string, year string, estimate string, reason string, {_LINEAGE_DDL}"
    ),
    "refused_files": TableSpec(
        "payload_id bigint NOT NULL, reason string, missing_column string, load_timestamp timestamp"
    ),
}


def get_constraint_rules() -> list[Rule]:
    """Return the constraints for `TABLES`. A column named after a dimension's primary key is a foreign key."""
    dimension_by_key = {
        spec.schema.names[0]: name
        for name, spec in TABLES.items()
        if name.startswith("dim_")
    }
    rules: list[Rule] = []
    for name, spec in TABLES.items():
        schema = parse_schema(spec.columns)
        rules += [
            NotNull(name, f"{col.name}_not_null", col.name)
            for col in schema
            if not col.nullable
        ]
        unique_keys = [key for key in (schema.names[:1], spec.unique) if key]
        rules += [Unique(name, f"{'_'.join(key)}_unique", key) for key in unique_keys]
        rules += [
            ForeignKey(
                name, f"{column}_foreign_key", [column], dimension_by_key[column]
            )
            for column in schema.names[1:]
            if column in dimension_by_key
        ]
    return rules
