"""Warehouse storage, views and SQL access for the star schema tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession

from statmart.functions.times import utc_or_now
from statmart.operators import seeds
from statmart.operators.rollups import demographics_summary, migration_summary
from statmart.operators.shaping import conform_to_schema
from statmart.session import create_local_df, run_concurrently
from statmart.sources.partitions import BUCKET_KEYS, BucketedTable, PartitionedTable
from statmart.sources.star_schema import AUDIT_TIMESTAMP_COLUMNS, TABLES
from statmart.sources.tables import VersionedTable

# Seed data builders, by table name.
SEEDS = {
    "dim_time": seeds.months,
    "dim_age_group": seeds.age_groups,
    "dim_visa_type": seeds.visa_types,
    "dim_gender": seeds.genders,
    "region_lookup": seeds.default_lookup,
}

# Each view's builder function and input tables.
VIEWS = {
    "vw_migration_summary": (
        migration_summary,
        ("fact_migration", "dim_country", "dim_time"),
    ),
    "vw_demographics_summary": (
        demographics_summary,
        ("fact_demographics", "dim_time", "dim_age_group", "dim_gender"),
    ),
}

# Temp view names are session-wide, so one warehouse must not register while another's SQL is being resolved.
_TEMP_VIEW_LOCK = RLock()


@dataclass(frozen=True)
class Warehouse:
    """A warehouse under one root directory. An unwritten table reads as its seed data, or as empty."""

    spark: SparkSession
    root: str
    bucket_keys: int = BUCKET_KEYS

    def storage(self, name: str) -> VersionedTable | PartitionedTable:
        """Return the storage object for a declared table."""
        spec, path = TABLES[name], f"{self.root}/{name}"
        if key := spec.bucketed_by:
            return BucketedTable(
                self.spark, path, spec.schema, key=key, bucket_keys=self.bucket_keys
            )
        if spec.replaced_by:
            return PartitionedTable(
                self.spark, path, spec.schema, spec.replaced_by, spec.sort_by
            )
        return VersionedTable(
            self.spark, path, spec.schema, spec.partition_by, spec.sort_by
        )

    def has(self, name: str) -> bool:
        """Return whether the table has been written."""
        return self.storage(name).current() is not None

    def table(self, name: str) -> DataFrame:
        """Read the table's current rows, falling back to its seed data if it has never been written."""
        if name in SEEDS and not self.has(name):
            return conform_to_schema(SEEDS[name](self.spark), TABLES[name].schema)
        return self.storage(name).read()

    def view(self, name: str) -> DataFrame:
        """Build one of the summary `VIEWS` from the current fact and dimension tables."""
        build_view, input_tables = VIEWS[name]
        return build_view(*map(self.table, input_tables))

    def replace(
        self,
        name: str,
        df: DataFrame,
        run_time: datetime,
        *,
        source_file: str | None = None,
        mark: int | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df``, conformed to the declared schema, and return the stored rows."""
        return self.storage(name).replace(
            as_declared(name, df, run_time, source_file), mark
        )

    def upsert(
        self, name: str, df: DataFrame, run_time: datetime, *, mark: int | None = None
    ) -> None:
        """Upsert rows into a bucketed table by key."""
        self.storage(name).upsert(as_declared(name, df, run_time), mark)

    def initialize(
        self, lookup: DataFrame | None = None, run_time: datetime | None = None
    ) -> None:
        """Create or reset every table, seeding the static dimensions and the lookup and leaving the rest empty."""
        table_dfs = {name: build_seed(self.spark) for name, build_seed in SEEDS.items()}
        if lookup is not None:
            table_dfs["region_lookup"] = lookup
        for name in TABLES.keys() - SEEDS.keys():
            table_dfs[name] = create_local_df(self.spark, [], TABLES[name].schema)
        self._write_all(table_dfs, utc_or_now(run_time))
        self.register()

    def write_missing_seeds(self, run_time: datetime) -> None:
        """Write any missing seed tables, for a warehouse that is loaded without calling `initialize`."""
        missing_seeds = {
            name: build_seed(self.spark)
            for name, build_seed in SEEDS.items()
            if not self.has(name)
        }
        self._write_all(missing_seeds, run_time)

    def register(self) -> None:
        """Register the current snapshot of every table and view as a temp view in the session."""

        def register_temp_view(name: str) -> None:
            df = self.view(name) if name in VIEWS else self.table(name)
            df.createOrReplaceTempView(name)

        with _TEMP_VIEW_LOCK:
            run_concurrently(
                self.spark,
                [partial(register_temp_view, name) for name in (*VIEWS, *TABLES)],
            )

    def sql(
        self,
        query: str,
        parameters: Mapping[str, object] | Sequence[object] | None = None,
    ) -> DataFrame:
        """Run a Spark SQL SELECT query, with ``:name`` or ``?`` parameters.

        The text is wrapped in parentheses, where Spark's grammar allows only a query, so any statement
        that would modify a table fails to parse. This guards against mistakes; use storage permissions
        to restrict untrusted users.
        """
        with _TEMP_VIEW_LOCK:
            self.register()
            return self.spark.sql(f"(\n{query.strip().rstrip(';')}\n)", args=parameters)

    def superseded(self) -> list[str]:
        """List the superseded directories of all tables. They can be deleted once their readers finish."""
        return [path for name in TABLES for path in self.storage(name).superseded()]

    def _write_all(
        self, table_dfs: Mapping[str, DataFrame], run_time: datetime
    ) -> None:
        run_concurrently(
            self.spark,
            [partial(self.replace, *item, run_time) for item in table_dfs.items()],
        )


def as_declared(
    name: str, df: DataFrame, run_time: datetime, source_file: str | None = None
) -> DataFrame:
    """Conform ``df`` to a table's declared schema, filling missing columns with defaults and audit values."""
    spec = TABLES[name]
    lineage = {
        "source_file": source_file,
        **dict.fromkeys(AUDIT_TIMESTAMP_COLUMNS, utc_or_now(run_time)),
    }
    return conform_to_schema(df, spec.schema, {**lineage, **spec.defaults})
