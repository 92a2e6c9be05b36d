"""Test that streaming results match a single batch load, regardless of file batching or restarts."""

from pathlib import Path

import pytest

from statmart.plans.load import WarehouseLoad
from statmart.plans.run_log import RunLog
from statmart.plans.serving import WarehouseAnswers
from statmart.queries import loads_sql, marts_sql, streams_sql
from statmart.sources.feeds import Feeds
from statmart.sources.partitions import BucketedTable, PartitionedTable
from statmart.sources.tables import VersionedTable
from statmart.streaming.fetch_health import FetchHealth
from statmart.streaming.migration import MigrationStream
from statmart.streaming.snapshots import refresh_on_arrival
from tests.awkward_feeds import LAST_DELIVERY_TIME, generate_edge_case_feeds, write_rows
from tests.compare import assert_matches_sql, assert_rows, collect_rows

ROWS = generate_edge_case_feeds(seed=7)


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes each chunk to a new landing file and streams the feed one file per batch."""

    def land_chunks(feed_name, *chunks):
        feed_dir = tmp_path / "landing" / f"{feed_name}.parquet"
        for chunk in chunks:
            write_rows(
                feed_dir / f"piece-{len(list(feed_dir.glob('*')))}.parquet",
                feed_name,
                chunk,
            )
        return Feeds(spark, str(feed_dir.parent)).stream(feed_name, files_per_batch=1)

    return land_chunks


def crash(*arguments, **options):
    raise RuntimeError("made-up crash")


def test_migration_stream_resumes_after_crash(
    spark, warehouse, land, awkward_dir, monkeypatch
):
    def run_stream(*chunks):
        MigrationStream(warehouse, Feeds(spark, awkward_dir).lookup()).run(
            land("migration_feed", *chunks)
        )

    def get_country_ids():
        return set(
            collect_rows(
                warehouse.table("dim_country").select("country_id", "country_name")
            )
        )

    rows = ROWS["migration_feed"]
    run_stream(rows[:30])
    initial_ids = get_country_ids()
    # The log write fails after the rollup is published, so Spark replays an already applied batch.
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(RunLog, "record", crash)
        run_stream(rows[30:200])
    run_stream(rows[200:])
    run_stream()

    columns = (
        "country_name",
        "year",
        "region",
        "continent",
        "fact_rows",
        "total_arrivals",
    )
    rollup_df = WarehouseAnswers(warehouse).yearly().select(*columns)
    assert_matches_sql(rollup_df, streams_sql.STREAM_MIGRATION_LOAD, awkward_dir)
    queries = WarehouseAnswers(warehouse)
    assert_matches_sql(queries.top_countries(), marts_sql.TOP_COUNTRIES, awkward_dir)
    by_country_df = queries.by_country().selectExpr(
        "country_name", "* EXCEPT (country_name)"
    )
    excluded_columns = ("country_id", "agg_id", "last_updated", "region", "continent")
    assert_matches_sql(
        by_country_df.drop(*excluded_columns),
        loads_sql.BUILD_COUNTRY_ROLLUP,
        awkward_dir,
    )
    assert initial_ids < get_country_ids()
    assert sorted(key for key, _ in get_country_ids()) == list(
        range(1, len(get_country_ids()) + 1)
    )
    log_df = warehouse.table("etl_log").selectExpr(
        "records_inserted + records_failed", "records_failed > 0"
    )
    assert_rows(log_df, [(30, True), (170, True), (200, True)])


def test_load_batch_ignores_replays_and_rejects_batch_id_gaps(warehouse, feed):
    stream = MigrationStream(warehouse, feed("country_lookup"))
    batch_df = feed("migration_feed", ("Alba", "2020", "5"))
    stream.load_batch(batch_df, 0)
    stream.load_batch(batch_df, 0)
    with pytest.raises(RuntimeError, match="Batch 2 doesn't follow batch 0"):
        stream.load_batch(batch_df, 2)
    assert_rows(
        warehouse.table("agg_migration_yearly").select("total_arrivals"), [(5,)]
    )
    assert warehouse.table("etl_log").count() == 1


def test_rejected_rows_do_not_overflow_stream_totals(warehouse, feed):
    rejected_rows = [
        (" ", "2020", "9000000000000000000"),
        ("Alba", "1999", "9000000000000000000"),
    ] * 2
    batch_df = feed("migration_feed", *rejected_rows, ("Alba", "2020", "5"))
    MigrationStream(warehouse, feed("country_lookup")).load_batch(batch_df, 0)
    assert_rows(WarehouseAnswers(warehouse).top_countries(), [(1, "Alba", 5, 5)])
    assert_rows(
        warehouse.table("etl_log").select("records_inserted", "records_failed"),
        [(1, 4)],
    )


def test_stream_rejects_rollup_written_by_batch_load(spark, warehouse, feed):
    migration_df = feed("migration_feed", ("Alba", "2020", "5"))
    WarehouseLoad(
        warehouse, Feeds(spark, migration_feed=migration_df), keep_going=False
    ).run()
    with pytest.raises(RuntimeError, match="holds rows that no stream wrote"):
        MigrationStream(warehouse, feed("country_lookup")).load_batch(migration_df, 0)
    assert_rows(
        warehouse.table("agg_migration_yearly").select("total_arrivals"), [(5,)]
    )


def test_load_batch_does_not_rewrite_other_year_partitions_or_existing_countries(
    warehouse, feed
):
    def get_input_files(table_name, partition=""):
        return {
            path
            for path in warehouse.table(table_name).inputFiles()
            if partition in path
        }

    stream = MigrationStream(warehouse, feed("country_lookup"))
    stream.load_batch(
        feed("migration_feed", ("Alba", "2020", "5"), ("Alba", "2021", "1")), 0
    )
    country_files = get_input_files("dim_country")
    files_2020 = get_input_files("agg_migration_yearly", "year=2020")
    stream.load_batch(
        feed("migration_feed", ("Brio", "2021", "2"), ("Alba", "2021", "1")), 1
    )

    assert country_files < get_input_files("dim_country")
    assert files_2020 and files_2020 == get_input_files(
        "agg_migration_yearly", "year=2020"
    )
    rollup_df = warehouse.table("agg_migration_yearly").select(
        "country_id", "year", "total_arrivals"
    )
    assert_rows(rollup_df, [(1, 2020, 5), (1, 2021, 2), (2, 2021, 2)])


@pytest.mark.parametrize(
    "step", [(BucketedTable, "upsert"), (PartitionedTable, "replace_partitions")]
)
def test_retry_after_partial_write_updates_remaining_rollup(
    warehouse, feed, monkeypatch, step
):
    stream = MigrationStream(warehouse, feed("country_lookup"))
    batch_df = feed("migration_feed", ("Alba", "2020", "5"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(*step, crash)
        stream.load_batch(batch_df, 0)
    stream.load_batch(batch_df, 0)
    assert_rows(WarehouseAnswers(warehouse).top_countries(), [(1, "Alba", 5, 5)])
    assert_rows(WarehouseAnswers(warehouse).yearly_totals(), [(2020, 5, 5, 1)])


def test_publishes_complete_latest_snapshot_across_batches(
    spark, lake, land, awkward_dir
):
    latest_rows = [row for row in ROWS["snapshot_rows"] if row[1] == LAST_DELIVERY_TIME]
    older_rows = [row for row in ROWS["snapshot_rows"] if row[1] != LAST_DELIVERY_TIME]

    assert (
        refresh_on_arrival(
            land("snapshot_rows", older_rows[:50], latest_rows[:5]), lake
        ).count()
        == 5
    )
    complete_df = refresh_on_arrival(land("snapshot_rows", latest_rows[5:]), lake)
    published_df = refresh_on_arrival(land("snapshot_rows", older_rows[50:]), lake)

    assert_matches_sql(
        published_df.drop("landed_at"),
        streams_sql.STREAM_REFRESH_ON_ARRIVAL,
        awkward_dir,
    )
    assert sorted(published_df.inputFiles()) == sorted(complete_df.inputFiles())
    raw_df = spark.read.parquet(
        str(Path(lake.root, "raw/migration/deliveries"))
    ).select("line_no")
    assert_rows(raw_df, [row[:1] for row in ROWS["snapshot_rows"]])


def test_fetch_health_deduplicates_late_records_after_crash(
    spark, tmp_path, land, awkward_dir, monkeypatch
):
    def run_stream(*chunks):
        return FetchHealth(spark, str(tmp_path / "health")).run(
            land("feed_payloads", *chunks)
        )

    rows = ROWS["feed_payloads"]
    original_replace = VersionedTable.replace
    run_stream(rows[:100])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(
            VersionedTable,
            "replace",
            lambda *arguments: crash(original_replace(*arguments)),
        )
        run_stream(rows[80:250])
    assert_matches_sql(
        run_stream(rows[200:] + rows[:10]), streams_sql.STREAM_FETCH_HEALTH, awkward_dir
    )
