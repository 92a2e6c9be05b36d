"""Queries over the monthly deliveries: lake loads, archiving and change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.functions.times import date_stamp
from statmart.operators.cleaning import MIGRATION_COLUMNS
from statmart.operators.deliveries import delivery_changes
from statmart.operators.shaping import union_all
from statmart.plans import snapshots
from statmart.plans.retention import Retention
from statmart.queries.inputs import new_lake, new_warehouse
from statmart.scratch import remove_from_store, new_scratch_folder
from statmart.sources.archive import ArchivedDataset
from statmart.sources.feeds import Feeds, read_feed


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate three refreshes around a partial delivery and summarize the stored data after each.

    The first run reads rows that landed before the latest delivery's first batch, the second also includes
    that batch, and the third reads all rows.
    """
    lake = new_lake(spark)
    warehouse = new_warehouse(spark)
    deliveries_df = _read_deliveries(spark, data_dir)
    lookup_df = Feeds(spark, data_dir).lookup()
    landed_micros = F.unix_micros("landed_at")
    first_batch_micros = F.lit(
        deliveries_df.select(
            F.max_by(landed_micros, F.struct("fetched_at", -landed_micros))
        ).first()[0]
    )
    run_summaries = []
    for run_no, has_landed in enumerate(
        [
            landed_micros < first_batch_micros,
            landed_micros <= first_batch_micros,
            F.lit(True),
        ],
        1,
    ):
        summary_df = snapshots.refresh_warehouse(
            lake, warehouse, deliveries_df.filter(has_landed), lookup_df
        )
        run_summaries.append(summary_df.selectExpr(f"{run_no} AS run_no", "*"))
    return union_all(run_summaries)


def land_lake_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest delivery for each date to the raw zone and read it back."""
    raw_zone = new_lake(spark).land(
        _read_deliveries(spark, data_dir), *snapshots.SNAPSHOTS
    )
    date_stamp_col = date_stamp("snapshot_date").alias("date_stamp")
    return raw_zone.read().select(
        "line_no", "snapshot_date", date_stamp_col, *MIGRATION_COLUMNS
    )


def write_processed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean every raw zone snapshot, write the result to the processed zone and read it back."""
    lake = new_lake(spark)
    raw_zone = lake.land(_read_deliveries(spark, data_dir), *snapshots.SNAPSHOTS)
    processed_df = snapshots.process_snapshots(lake, raw_zone).read()
    return processed_df.selectExpr(
        "line_no",
        "snapshot_date",
        "country_name AS country",
        "year",
        "arrivals AS estimate",
    )


def archive_and_expire_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the dataset with each successive delivery and return the backups from the last 90 days."""
    deliveries_df = _read_deliveries(spark, data_dir)
    dataset = ArchivedDataset(
        spark, new_scratch_folder(spark, "archive"), deliveries_df.schema
    )
    dataset.replace(deliveries_df)
    backups_df = dataset.retained()
    return backups_df.select(
        "line_no", "version_ts", "version_label", "fetched_at", *MIGRATION_COLUMNS
    )


def expire_and_restore_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate retention cleanup and return the yearly rollup of every retained version.

    Rows that landed up to and including the latest delivery's last batch are loaded into a scratch lake.
    Late-arriving batches are merged only after the expired backups have been discarded and deleted.
    """
    lake = new_lake(spark)
    deliveries_df = _read_deliveries(spark, data_dir)
    landed_micros = F.unix_micros("landed_at")
    last_batch_micros = F.lit(
        deliveries_df.select(
            F.max_by(landed_micros, F.struct("fetched_at", landed_micros))
        ).first()[0]
    )
    snapshots.merge_rollup(
        lake, deliveries_df.filter(landed_micros <= last_batch_micros)
    )
    remove_from_store(spark, Retention(lake).expire())
    snapshots.merge_rollup(
        lake, deliveries_df.filter(landed_micros > last_batch_micros)
    )
    return Retention(lake).rollups()


def snapshot_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-year estimates that each delivery added, removed or revised."""
    return delivery_changes(_read_deliveries(spark, data_dir))


def merge_yearly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge delivery changes into the stored yearly rollup, tracking when each total last changed."""
    return snapshots.merge_rollup(new_lake(spark), _read_deliveries(spark, data_dir))


def upsert_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered countries into the dimension, tracking when each was first and last seen."""
    lookup_df = Feeds(spark, data_dir).lookup()
    dim_country_df = snapshots.merge_countries(
        new_warehouse(spark), _read_deliveries(spark, data_dir), lookup_df
    )
    return dim_country_df.select(
        "country_name", "country_id", "region", "continent", "created_at", "updated_at"
    )


def _read_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "snapshot_rows")
