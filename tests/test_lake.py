"""Tests for the lake, the archive and the tables loaded incrementally from successive deliveries."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from statmart.functions.times import date_stamp
from statmart.plans import snapshots
from statmart.queries import lake_sql
from statmart.sources.archive import ArchivedDataset
from statmart.sources.feeds import Feeds
from tests.awkward_feeds import DELIVERY_TIMES, LAST_DELIVERY_TIME
from tests.compare import assert_matches_sql, assert_rows, collect_rows
from tests.faults import with_failing_column

MORNING = datetime(2024, 3, 1, 6, tzinfo=UTC)
EVENING = MORNING + timedelta(hours=12)
NEXT_DAY = MORNING + timedelta(days=1)


@pytest.fixture
def delivery(feed):
    def build(fetched_at, *countries, estimate="1"):
        rows = (
            (fetched_at, fetched_at, country, "2020", estimate) for country in countries
        )
        return feed("snapshot_rows", *rows)

    return build


@pytest.fixture
def instalments(spark, awkward_dir):
    """Return the edge-case deliveries in three batches, followed by a replay of the last batch."""
    snapshot_df = Feeds(spark, awkward_dir).read("snapshot_rows")
    batch_times = [
        DELIVERY_TIMES[:1],
        DELIVERY_TIMES[1:6],
        DELIVERY_TIMES[6:],
        DELIVERY_TIMES[6:],
    ]
    return [
        snapshot_df.filter(F.col("fetched_at").isin(times)) for times in batch_times
    ]


def test_keeps_latest_delivery_per_date_regardless_of_landing_order(lake, delivery):
    landings = [
        (MORNING, "early"),
        (NEXT_DAY, "next"),
        (EVENING, "late"),
        (MORNING, "early"),
    ]
    for fetched_at, country in landings:
        raw = lake.land(delivery(fetched_at, country, country), "migration", "arrivals")
    expected = [("late", date(2024, 3, 1)), ("next", date(2024, 3, 2))] * 2
    assert_rows(raw.read().select("country", "snapshot_date"), expected)
    old_partition = Path(
        lake.root,
        "raw/migration/arrivals/table_version=0000000001/snapshot_date=2024-03-01",
    )
    assert raw.superseded() == [str(old_partition)]
    assert_rows(
        lake.dataset("raw", "migration", "arrivals").read(), collect_rows(raw.read())
    )


def test_failed_write_preserves_existing_partition(lake, delivery):
    raw = lake.copy(delivery(MORNING, "Alba"), "migration", "arrivals", MORNING.date())
    with pytest.raises(Exception, match="made-up fault"):
        lake.copy(
            with_failing_column(delivery(EVENING, "Brio"), "country"),
            "migration",
            "arrivals",
            MORNING.date(),
        )
    assert_rows(raw.read().select("country"), [("Alba",)])
    assert (
        lake.copy(delivery(EVENING), "migration", "arrivals", MORNING.date())
        .read()
        .isEmpty()
    )


def test_skips_missing_input_and_rejects_path_traversal(lake, delivery):
    assert lake.land(None, "migration", "arrivals") is None
    with pytest.raises(ValueError, match="Not a lake dataset"):
        lake.land(delivery(MORNING, "Alba"), "migration", "../elsewhere")
    assert not Path(lake.root).exists()


def test_reprocessing_date_leaves_other_partitions_unchanged(lake, delivery):
    raw = lake.land(
        delivery(MORNING, " Alba ").union(delivery(NEXT_DAY, "Brio")),
        *snapshots.SNAPSHOTS
    )
    processed = snapshots.process_snapshots(lake, raw)
    other_files = [
        path for path in processed.read().inputFiles() if "2024-03-02" in path
    ]

    lake.land(delivery(EVENING, "Cora", estimate="7*"), *snapshots.SNAPSHOTS)
    snapshots.process_snapshots(lake, raw, [MORNING.date()])

    assert_rows(
        processed.read().select("country_name", "arrivals"), [("Cora", 7), ("Brio", 1)]
    )
    assert set(other_files) < set(processed.read().inputFiles())


def test_date_without_valid_rows_clears_processed_partition(lake, delivery):
    raw = lake.land(
        delivery(MORNING, "Alba").union(delivery(NEXT_DAY, "Brio")),
        *snapshots.SNAPSHOTS
    )
    snapshots.process_snapshots(lake, raw)
    lake.land(delivery(EVENING, " "), *snapshots.SNAPSHOTS)
    assert_rows(
        snapshots.process_snapshots(lake, raw).read().select("country_name"),
        [("Brio",)],
    )


def test_incremental_archive_matches_full_load(
    spark, tmp_path, instalments, awkward_dir
):
    dataset = ArchivedDataset(spark, str(tmp_path), instalments[0].schema)
    for batch_df in instalments:
        dataset.replace(batch_df)
    columns = (
        "line_no",
        "version_ts",
        "version_label",
        "fetched_at",
        "country",
        "year",
        "estimate",
    )
    assert_matches_sql(
        dataset.retained().select(*columns),
        lake_sql.ARCHIVE_AND_EXPIRE_VERSIONS,
        awkward_dir,
    )
    assert_rows(dataset.current.read(), collect_rows(instalments[-1]))


def test_backup_is_retained_for_exactly_ninety_days(spark, tmp_path, delivery):
    deliveries_df = delivery(MORNING, "old").union(delivery(NEXT_DAY, "new"))
    dataset = ArchivedDataset(spark, str(tmp_path), deliveries_df.schema)
    dataset.replace(deliveries_df)
    retention_end = NEXT_DAY + timedelta(days=90)
    assert_rows(dataset.retained(retention_end).select("country"), [("old",)])
    assert dataset.expired(retention_end) == []
    after_expiry = retention_end + timedelta(microseconds=1)
    assert dataset.retained(after_expiry).isEmpty()
    assert_rows(
        spark.read.parquet(*dataset.expired(after_expiry)).select("country"), [("old",)]
    )


def test_incremental_merge_matches_full_load(lake, instalments, awkward_dir):
    for batch_df in instalments:
        merged_df = snapshots.merge_rollup(lake, batch_df)
    assert_matches_sql(merged_df, lake_sql.MERGE_YEARLY_ROLLUP, awkward_dir)


def test_incremental_upsert_matches_full_load(
    spark, warehouse, instalments, awkward_dir
):
    for batch_df in instalments:
        merged_df = snapshots.merge_countries(
            warehouse, batch_df, Feeds(spark, awkward_dir).lookup()
        )
    columns = (
        "country_name",
        "country_id",
        "region",
        "continent",
        "created_at",
        "updated_at",
    )
    assert_matches_sql(
        merged_df.select(*columns), lake_sql.UPSERT_DIM_COUNTRY, awkward_dir
    )


def test_failed_merge_preserves_tables_and_can_be_retried(
    lake, warehouse, feed, delivery
):
    rollup_table = snapshots.revised_rollup(lake)
    country_table = warehouse.storage("dim_country")
    merges = {
        rollup_table.read: lambda df: snapshots.merge_rollup(lake, df),
        country_table.read: lambda df: snapshots.merge_countries(
            warehouse, df, feed("country_lookup")
        ),
    }
    for read, merge in merges.items():
        merge(delivery(MORNING, "Alba"))
        with pytest.raises(Exception, match="made-up fault"):
            merge(with_failing_column(delivery(NEXT_DAY, "Alba", "Brio"), "country"))
        assert_rows(read().select("country_name"), [("Alba",)])
        assert merge(delivery(NEXT_DAY, "Alba", "Brio")).count() == 2


def assert_matches_full_load(lake, rollup_df, snapshot_df, data_dir):
    data_columns = ("country", "year", "estimate")
    raw_df = lake.dataset("raw", *snapshots.SNAPSHOTS).read()
    raw_df = raw_df.withColumn("date_stamp", date_stamp("snapshot_date"))
    landed_df = raw_df.select("line_no", "snapshot_date", "date_stamp", *data_columns)
    assert_matches_sql(landed_df, lake_sql.LAND_LAKE_SNAPSHOTS, data_dir)
    dataset = snapshots.current_snapshot(lake, snapshot_df.schema)
    backups_df = dataset.retained().select(
        "line_no", "version_ts", "version_label", "fetched_at", *data_columns
    )
    assert_matches_sql(backups_df, lake_sql.ARCHIVE_AND_EXPIRE_VERSIONS, data_dir)
    latest_df = snapshot_df.filter(
        F.col("fetched_at") == snapshot_df.select(F.max("fetched_at")).scalar()
    )
    assert_rows(dataset.current.read(), collect_rows(latest_df))
    assert_matches_sql(rollup_df, lake_sql.MERGE_YEARLY_ROLLUP, data_dir)


def test_partial_deliveries_in_landing_order_match_full_load(spark, lake, sample_dir):
    snapshot_df = Feeds(spark, sample_dir).read("snapshot_rows")
    landed_us = F.unix_micros("landed_at")
    first_landing_times = sorted(
        row[1]
        for row in snapshot_df.groupBy("fetched_at").agg(F.min(landed_us)).collect()
    )
    lower = first_landing_times[-4]
    upper = first_landing_times[-1]
    for batch_filter in (
        landed_us <= lower,
        (landed_us > lower) & (landed_us <= upper),
        landed_us > upper,
    ):
        rollup_df = snapshots.refresh_lake(lake, snapshot_df.filter(batch_filter))
    assert_matches_full_load(lake, rollup_df, snapshot_df, sample_dir)


def test_late_and_replayed_partial_deliveries_match_full_load(spark, lake, awkward_dir):
    snapshot_df = Feeds(spark, awkward_dir).read("snapshot_rows")
    is_even_line = F.col("line_no") % 2 == 0
    is_old = F.col("fetched_at") < LAST_DELIVERY_TIME
    for batch_filter in (
        is_even_line & (F.col("fetched_at") != DELIVERY_TIMES[-2]),
        is_old,
        F.lit(True),
    ):
        rollup_df = snapshots.refresh_lake(lake, snapshot_df.filter(batch_filter))
    assert_matches_full_load(lake, rollup_df, snapshot_df, awkward_dir)
    assert sorted(snapshots.refresh_lake(lake, snapshot_df).inputFiles()) == sorted(
        rollup_df.inputFiles()
    )


def test_rejects_redelivered_line_with_changed_values(lake, delivery):
    raw = lake.land(delivery(MORNING, "Alba"), *snapshots.SNAPSHOTS)
    with pytest.raises(Exception, match="Line 1 of the delivery of .* has changed"):
        lake.land(delivery(MORNING, "Brio", "Cora"), *snapshots.SNAPSHOTS)
    assert_rows(raw.read().select("country"), [("Alba",)])


def test_refresh_preserves_ids_and_backups_across_reruns(lake, warehouse, delivery):
    snapshots.refresh_warehouse(lake, warehouse, delivery(MORNING, "Brio", "China"))
    latest_df = delivery(NEXT_DAY, "Alba", "China", " ", estimate="4")
    for _ in range(2):
        metrics_df = snapshots.refresh_warehouse(lake, warehouse, latest_df)
        assert_rows(metrics_df, [(NEXT_DAY.replace(tzinfo=None), 5, 3, 2, 1, 2, 8)])

    countries_df = warehouse.table("dim_country").select(
        "country_id", "country_name", "region"
    )
    assert_rows(
        countries_df,
        [(1, "Brio", "Other"), (2, "China", "East Asia"), (3, "Alba", "Other")],
    )
    backups_df = snapshots.current_snapshot(lake, latest_df.schema).retained()
    assert_rows(backups_df.select("country"), [("Brio",), ("China",)])
    assert_rows(
        warehouse.table("etl_log").select("job_name"),
        [("etl_countries",), ("etl_migration",)] * 3,
    )


def test_rejects_redelivered_line_with_nulls_in_different_columns(lake, feed):
    original_df = feed("snapshot_rows", (MORNING, MORNING, "A", "2019", None))
    changed_df = feed("snapshot_rows", (MORNING, MORNING, "A", None, "2019"))
    archive = snapshots.current_snapshot(lake, original_df.schema)
    for write in (lambda df: lake.land(df, *snapshots.SNAPSHOTS), archive.replace):
        write(original_df)
        write(original_df)
        with pytest.raises(Exception, match="Line 1 of the delivery of .* has changed"):
            write(changed_df)


def test_late_partial_delivery_writes_only_new_rows(lake, delivery):
    def count_rows_per_file():
        return {
            path: pq.read_metadata(path).num_rows
            for path in Path(lake.root).rglob("*.parquet")
        }

    snapshot_df = delivery(MORNING, *"abcdefgh").union(delivery(NEXT_DAY, *"abcdefgh"))
    dataset = snapshots.current_snapshot(lake, snapshot_df.schema)
    for batch_filter, new_row_count in (
        ("line_no < 7", 12),
        ("line_no < 8", 2),
        ("line_no = 8", 2),
        ("true", 0),
    ):
        counts_before = count_rows_per_file()
        raw = lake.land(snapshot_df.filter(batch_filter), *snapshots.SNAPSHOTS)
        dataset.replace(snapshot_df.filter(batch_filter))
        assert counts_before.items() <= count_rows_per_file().items()
        # Each new row is written twice: to the raw zone and to the history, which the current dataset references.
        assert (
            sum(count_rows_per_file().values()) - sum(counts_before.values())
            == 2 * new_row_count
        )
    assert (raw.read().count(), dataset.current.read().count()) == (16, 8)


def test_refresh_reloads_only_when_latest_delivery_or_lookup_changes(
    lake, warehouse, delivery, feed
):
    def refresh_and_detect_reload(batch_df, lookup_df=None):
        before = warehouse.storage("fact_migration").current()
        snapshots.refresh_warehouse(lake, warehouse, batch_df, lookup_df)
        return warehouse.storage("fact_migration").current() != before

    assert refresh_and_detect_reload(delivery(NEXT_DAY, "Alba"))
    assert not refresh_and_detect_reload(delivery(MORNING, "Brio"))
    assert refresh_and_detect_reload(
        delivery(NEXT_DAY, "Alba"), feed("country_lookup", ("Alba", "North", "Norvia"))
    )
    assert_rows(
        warehouse.table("dim_country").select("country_name", "region"),
        [("Alba", "North")],
    )
