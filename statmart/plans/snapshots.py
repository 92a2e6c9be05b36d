"""Keep stored tables in sync with full-snapshot deliveries.

Deliveries arrive in chunks and in any order. Jobs that take ``chunks`` are idempotent: given only the new
chunks or a full replay, they leave their tables as if all chunks so far had arrived in one batch.
"""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.functions.times import utc_or_now, utc_date
from statmart.operators.cleaning import clean_migration
from statmart.operators.deliveries import merge_deliveries
from statmart.operators.dimensions import country_changes, delivered_countries
from statmart.plans.load import WarehouseLoad, region_lookup
from statmart.scratch import stage, temporary_stages
from statmart.session import parse_schema, run_concurrently
from statmart.sources.archive import ArchivedDataset, DeliveryLog
from statmart.sources.feeds import Feeds
from statmart.sources.lake import Lake
from statmart.sources.manifest import Manifest
from statmart.sources.partitions import PartitionedTable
from statmart.sources.tables import VersionedTable
from statmart.sources.warehouse import Warehouse

# The lake's (domain, dataset) for deliveries.
SNAPSHOTS = ("migration", "snapshots")

_ROLLUP_COLUMNS = (
    "country_name string, year int, total_arrivals bigint, last_updated timestamp"
)
# Tables loaded by a refresh.
_LOADED = (
    "dim_country",
    "fact_migration",
    "rejected_rows",
    "agg_migration_yearly",
    "agg_migration_by_country",
)


def refresh_warehouse(
    lake: Lake,
    warehouse: Warehouse,
    chunks: DataFrame,
    lookup: DataFrame | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Run the recurring refresh: land the chunks, back up the data they replace, and reload the warehouse.

    Facts, rejected rows and rollups are rebuilt from the latest delivery, even if it is incomplete, and
    country IDs stay stable. If the tables are already up to date, the load is skipped and logged with zero
    counts. Returns a single-row summary of the stored data after the refresh.
    """
    spark = lake.spark
    dataset = current_snapshot(lake, chunks.schema)

    def reload_if_changed() -> None:
        dataset.replace(chunks)
        feeds = Feeds(
            spark, migration_feed=dataset.current.read(), country_lookup=lookup
        )
        load = WarehouseLoad(warehouse, feeds, run_time, keep_going=False)
        manifest = Manifest(spark, f"{warehouse.root}/_refreshed")
        checksum_expr = F.bit_xor(F.xxhash64(F.to_json(F.struct("*"))))
        lookup_checksum = (
            region_lookup(warehouse, feeds).select(checksum_expr).first()[0]
        )

        def get_state() -> dict:
            table_versions = [warehouse.storage(name).current() for name in _LOADED]
            return {
                "pieces": dataset.current.folders(),
                "regions": lookup_checksum,
                "tables": table_versions,
            }

        if manifest.read() == get_state():
            load.log_unchanged()
        else:
            run_concurrently(spark, [load.run, load.quarantine])
            manifest.write(get_state())

    raw_table, _ = run_concurrently(
        spark, [partial(lake.land, chunks, *SNAPSHOTS), reload_if_changed]
    )
    metrics = {
        "current_fetched_at": (dataset.current.read(), "max(fetched_at)"),
        "lake_rows": (raw_table.read(), "count(*)"),
        "countries": (warehouse.table("dim_country"), "count(*)"),
        "fact_rows": (warehouse.table("fact_migration"), "count(*)"),
        "rejected_rows": (warehouse.table("rejected_rows"), "count(*)"),
        "yearly_rows": (warehouse.table("agg_migration_yearly"), "count(*)"),
        "total_arrivals": (
            warehouse.table("agg_migration_by_country"),
            "ifnull(sum(total_arrivals), 0)",
        ),
    }
    metric_cols = (
        df.selectExpr(agg_expr).scalar().alias(name)
        for name, (df, agg_expr) in metrics.items()
    )
    return spark.range(1, numPartitions=1).select(*metric_cols)


def refresh_lake(lake: Lake, chunks: DataFrame) -> DataFrame:
    """Process the chunks through all lake zones and return the curated rollup."""
    raw_table = lake.land(chunks, *SNAPSHOTS)
    # Collects only one row per calendar day to the driver.
    dates = [
        row.day
        for row in chunks.select(utc_date("fetched_at").alias("day"))
        .distinct()
        .collect()
    ]
    process_snapshots(lake, raw_table, dates)
    dataset = current_snapshot(lake, chunks.schema)
    dataset.replace(chunks)
    return update_revised_rollup(lake, dataset.history)


def current_snapshot(lake: Lake, schema: StructType | None = None) -> ArchivedDataset:
    """Return the curated dataset holding the latest delivery and its backups."""
    return ArchivedDataset(lake.spark, lake.path("curated", *SNAPSHOTS), schema)


def process_snapshots(
    lake: Lake, raw_table: PartitionedTable, dates: Sequence[date] | None = None
) -> PartitionedTable:
    """Write typed copies of the given raw date partitions (default: all), keeping years outside ``dim_time``."""
    return lake.process(raw_table, partial(clean_migration, span=None), dates)


def merge_countries(
    warehouse: Warehouse, deliveries: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Upsert countries from complete deliveries, oldest first, into ``dim_country`` and return the table."""
    with temporary_stages(warehouse.spark):
        members = stage(delivered_countries(deliveries), "countries")
        changes = country_changes(warehouse.table("dim_country"), members, lookup)
        warehouse.upsert("dim_country", changes, utc_or_now())
    return warehouse.table("dim_country")


def revised_rollup(lake: Lake) -> VersionedTable:
    """Return the curated table with the latest revision of arrivals by country and year."""
    return _rollup_table(lake, "yearly_arrivals")


def compacted_rollup(lake: Lake) -> VersionedTable:
    """Return the `revised_rollup` as of the last discarded delivery, which is its high-water mark."""
    return _rollup_table(lake, "yearly_arrivals_compacted")


def first_uncompacted(lake: Lake) -> int | None:
    """Return the first timestamp not covered by the `compacted_rollup`, or ``None`` if nothing is compacted."""
    high_water_mark = compacted_rollup(lake).mark()
    return None if high_water_mark is None else high_water_mark + 1


def merge_rollup(lake: Lake, chunks: DataFrame) -> DataFrame:
    """Add the chunks to the delivery log, merge their changes into the stored rollup and return it."""
    deliveries = current_snapshot(lake, chunks.schema).history
    deliveries.add(chunks)
    return update_revised_rollup(lake, deliveries)


def update_revised_rollup(lake: Lake, deliveries: DeliveryLog) -> DataFrame:
    """Incrementally update the `revised_rollup` from deliveries with new chunks since its last write.

    A checkpoint stores the rollup as it was before the latest delivery. Chunks of that delivery or a newer
    one are merged from the checkpoint; a late chunk of an older one forces a replay from the `compacted_rollup`.
    """
    rollup = revised_rollup(lake)
    checkpoint = _rollup_table(lake, "yearly_arrivals_before")
    changes = deliveries.last_changes()
    high_water_mark = rollup.mark() or 0
    changed_ids = [
        delivery_id
        for delivery_id, sequence_no in changes.items()
        if sequence_no > high_water_mark
    ]
    if not changed_ids:
        return rollup.read()
    latest_id = max(changes)
    base = checkpoint.read()
    start = checkpoint.mark()
    if start is None or start > min(changed_ids):
        base = compacted_rollup(lake).read()
        start = first_uncompacted(lake)
    with temporary_stages(lake.spark):
        if start != latest_id:
            base = checkpoint.replace(
                merge_deliveries(base, deliveries.read(start, latest_id)),
                mark=latest_id,
            )
        return rollup.replace(
            merge_deliveries(base, deliveries.read(latest_id)),
            mark=max(changes.values()),
        )


def _rollup_table(lake: Lake, dataset: str) -> VersionedTable:
    path = lake.path("curated", "migration", dataset)
    return VersionedTable(lake.spark, path, parse_schema(_ROLLUP_COLUMNS))
