"""Tests that incremental writes touch only changed partitions and reads avoid listing table history."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from statmart.errors import MissingInputError
from statmart.plans.feed_sums import load_country_rollup
from statmart.plans.load import WarehouseLoad
from statmart.session import parse_schema
from statmart.sources import manifest, partitions
from statmart.sources.feeds import Feeds, read_feed
from statmart.sources.manifest import Manifest
from statmart.sources.partitions import (
    BucketedTable,
    PartitionedTable,
    read_stored_schema,
)
from statmart.sources.star_schema import AUDIT_TIMESTAMP_COLUMNS
from statmart.sources.warehouse import Warehouse
from statmart.streaming.migration import MigrationStream
from tests.compare import assert_rows, collect_rows
from tests.faults import with_failing_column

SCHEMA = "id bigint, part bigint"


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "table"), parse_schema(SCHEMA), "part"
    )


@pytest.fixture
def rows(spark):
    return lambda start, end, part: spark.range(start, end, 1, 1).selectExpr(
        "id", f"{part}L AS part"
    )


@pytest.fixture
def small_buckets(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"), bucket_keys=3)


def get_input_files(df):
    return set(df.inputFiles())


def test_latest_manifest_is_found_with_few_existence_checks(
    spark, tmp_path, monkeypatch
):
    table_manifest = Manifest(spark, str(tmp_path))
    calls = []
    original_exists = manifest.exists
    assert table_manifest.read() == {}
    for version in range(1, 71):
        table_manifest.write({"number": version})
        assert table_manifest.read() == {"number": version}
    monkeypatch.setattr(
        manifest, "exists", lambda *args: calls.append(args) or original_exists(*args)
    )
    assert table_manifest.read() == {"number": 70} and len(calls) <= 14


def test_append_replace_and_drop_partitions(spark, table, rows, monkeypatch):
    with pytest.raises(MissingInputError):
        read_stored_schema(spark, table.path)
    table.append(
        rows(0, 2, 1).union(rows(2, 4, 2)).union(rows(4, 5, 3)),
        labels={"1": "one", "2": "two"},
    )
    initial_df = table.read()
    table.append(rows(5, 6, 1))
    table.replace_partitions(rows(6, 7, 2))
    table.drop([3], mark=9)

    assert (table.mark(), table.labels(), table.written_in()) == (
        9,
        {"1": "one"},
        {"1": 2, "2": 3},
    )
    assert table.superseded() == [
        f"{table.path}/table_version=0000000001/part={part}" for part in (2, 3)
    ]
    monkeypatch.setattr(
        partitions, "children", lambda *args: pytest.fail("A read has listed a folder")
    )
    assert_rows(table.read(), [(0, 1), (1, 1), (5, 1), (6, 2)])
    assert len(get_input_files(table.read([2, 7]))) == 1 and initial_df.count() == 5
    assert read_stored_schema(spark, table.path) == table.schema


def test_write_failure_before_manifest_commit_leaves_table_unchanged(
    table, rows, monkeypatch
):
    table.append(rows(0, 1, 1), mark=1)
    with pytest.raises(Exception, match="made-up fault"):
        table.append(with_failing_column(rows(1, 2, 1), "id"), mark=2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Manifest, "write", lambda *args: 1 / 0)
        table.append(rows(1, 2, 1), mark=2)
    assert (table.read().count(), table.mark()) == (1, 1)
    table.append(rows(1, 2, 1), mark=2)
    assert_rows(table.read(), [(0, 1), (1, 1)])
    assert (
        all(Path(folder).exists() for folder in table.superseded())
        and table.superseded()
    )


def test_fragmented_bucket_is_compacted(spark, tmp_path, rows, monkeypatch):
    monkeypatch.setattr(partitions, "_MOST_PIECES", 2)
    table = BucketedTable(
        spark, str(tmp_path), parse_schema(SCHEMA), key="id", bucket_keys=10
    )
    for row_id in range(3):
        table.insert(rows(row_id, row_id + 1, 0))
    assert len(get_input_files(table.read())) == 1
    BucketedTable(spark, table.path, table.schema, key="id", bucket_keys=2).upsert(
        rows(2, 4, 1)
    )
    assert_rows(table.read(), [(0, 0), (1, 0), (2, 1), (3, 1)])


def test_dimension_upsert_rewrites_only_changed_buckets(spark, small_buckets, feed):
    def load_countries(day, *countries):
        feeds = Feeds(
            spark,
            migration_feed=feed(
                "migration_feed", *((name, "2020") for name in countries)
            ),
        )
        WarehouseLoad(
            small_buckets, feeds, datetime(2024, 1, day, tzinfo=UTC), keep_going=False
        ).countries()
        return get_input_files(small_buckets.table("dim_country"))

    initial_files = load_countries(1, *"abcdefg")
    assert load_countries(1, *"abcdefg") == initial_files and len(initial_files) == 3
    files_after_insert = load_countries(2, "h")
    assert initial_files < files_after_insert and len(files_after_insert) == 4
    assert [
        Path(path).parent.name for path in files_after_insert - load_countries(3, "d")
    ] == ["bucket=1"]
    countries_df = small_buckets.table("dim_country")
    actual_df = countries_df.selectExpr(
        "country_id", "country_name", "updated_at > created_at"
    )
    assert_rows(
        actual_df, [(key, name, name == "d") for key, name in enumerate("abcdefgh", 1)]
    )


def test_micro_batch_rewrites_only_affected_country_rollup_buckets(small_buckets, feed):
    stream = MigrationStream(small_buckets, feed("country_lookup"))
    stream.load_batch(
        feed("migration_feed", *((name, "2020", "1") for name in "abcdefg")), 0
    )
    initial_files = get_input_files(small_buckets.table("agg_migration_by_country"))
    stream.load_batch(feed("migration_feed", ("d", "2021", "5")), 1)

    rollup_df = small_buckets.table("agg_migration_by_country")
    assert {
        Path(path).parent.name for path in initial_files - get_input_files(rollup_df)
    } == {"bucket=1"}
    expected = [(key, 6, 2) if key == 4 else (key, 1, 1) for key in range(1, 8)]
    assert_rows(
        rollup_df.select("country_id", "total_arrivals", "years_count"), expected
    )


def test_direct_rollup_from_feed_matches_full_load(spark, tmp_path, awkward_dir, feed):
    feed_df = read_feed(spark, awkward_dir, "migration_feed")
    lookup_df = Feeds(spark, awkward_dir).lookup()
    initial_feeds = Feeds(
        spark,
        migration_feed=feed("migration_feed", ("Gone",), ("Dune",)),
        country_lookup=lookup_df,
    )
    direct, full = (
        Warehouse(spark, str(tmp_path / name)) for name in ("short", "full")
    )
    for warehouse in (direct, full):
        WarehouseLoad(warehouse, initial_feeds, keep_going=False).countries()
    load_country_rollup(direct, feed_df, lookup_df)
    WarehouseLoad(
        full,
        Feeds(spark, migration_feed=feed_df, country_lookup=lookup_df),
        keep_going=False,
    ).run()
    for name in ("dim_country", "agg_migration_by_country"):
        actual_df, expected_df = (
            target.table(name).drop(*AUDIT_TIMESTAMP_COLUMNS)
            for target in (direct, full)
        )
        assert_rows(actual_df, collect_rows(expected_df))
