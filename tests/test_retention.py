"""Tests that deleting expired backups leaves results unchanged and every retained version can be restored."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from statmart import scratch
from statmart.errors import InputError, MissingInputError
from statmart.functions.times import utc_or_now
from statmart.plans import snapshots
from statmart.plans.retention import Retention
from statmart.session import create_local_df
from statmart.sources.archive import DeliveryLog
from statmart.sources.feeds import FEED_SCHEMAS
from tests.compare import assert_rows, collect_rows

# Rows are (delivery day, country, estimate). The backups for days 0 and 10 have expired by day 200.
EARLY_DELIVERY_ROWS = [
    *[
        (0, "Alba", 1),
        (0, "Brio", 2),
        (0, "Cora", 3),
        (10, "Alba", 1),
        (10, "Brio", 5),
        (10, "Cora", 3),
    ],
    *[
        (20, "Alba", 1),
        (20, "Brio", 5),
        (150, "Alba", 1),
        (150, "Brio", 5),
        (150, "Cora", 3),
    ],
    *[(200, "Alba", 1), (200, "Brio", 6), (200, "Cora", 3)],
]


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(days=offset)


@pytest.fixture
def pieces(spark):
    def create_snapshot_df(rows):
        snapshot_rows = [
            (ord(name[0]), utc_or_now(day(n)), None, name, "2020", str(total))
            for n, name, total in rows
        ]
        return create_local_df(
            spark, snapshot_rows, FEED_SCHEMAS["snapshot_rows"].schema
        )

    return create_snapshot_df


def versions(*rows):
    return [
        (day(start), name, 2020, day(end), total, day(since))
        for start, end, name, total, since in rows
    ]


def list_stored_files(lake):
    return sorted(path for path in Path(lake.root).rglob("*") if path.is_file())


@pytest.mark.parametrize("is_removed", [False, True])
def test_late_rows_produce_same_rollup_with_or_without_expired_backups(
    lake, pieces, is_removed
):
    snapshots.merge_rollup(lake, pieces(EARLY_DELIVERY_ROWS))
    if is_removed:
        expired_dirs = Retention(lake).expire()
        assert len(expired_dirs) == 2
        for path in expired_dirs:
            shutil.rmtree(path)
    rollup_df = snapshots.merge_rollup(lake, pieces([(20, "Cora", 3)]))

    assert_rows(
        rollup_df,
        [
            ("Alba", 2020, 1, day(0)),
            ("Brio", 2020, 6, day(200)),
            ("Cora", 2020, 3, day(0)),
        ],
    )
    expected = versions(
        *[(20, 150, "Alba", 1, 0), (20, 150, "Brio", 5, 10), (20, 150, "Cora", 3, 0)],
        *[
            (150, 200, "Alba", 1, 0),
            (150, 200, "Brio", 5, 10),
            (150, 200, "Cora", 3, 0),
        ],
        *[
            (200, None, "Alba", 1, 0),
            (200, None, "Brio", 6, 200),
            (200, None, "Cora", 3, 0),
        ],
    )
    assert_rows(Retention(lake).rollups(), expected)


def test_late_delivery_is_merged_in_order_and_expired_delivery_is_skipped(lake, pieces):
    snapshots.current_snapshot(lake, pieces([]).schema).replace(
        pieces(EARLY_DELIVERY_ROWS)
    )
    Retention(lake).expire()
    snapshots.merge_rollup(
        lake, pieces([(10, "Dune", 9), (5, "Dune", 9), (30, "Brio", 5)])
    )

    # Day 20 expires because day 30 superseded it before the retention cutoff. Day 30 also omits Alba, leaving a gap.
    expected = versions(
        *[
            (30, 150, "Brio", 5, 10),
            (150, 200, "Alba", 1, 150),
            (150, 200, "Brio", 5, 10),
        ],
        *[
            (150, 200, "Cora", 3, 150),
            (200, None, "Alba", 1, 150),
            (200, None, "Brio", 6, 200),
        ],
        (200, None, "Cora", 3, 150),
    )
    assert_rows(Retention(lake).rollups(), expected)
    assert len(Retention(lake).expire()) == 3
    assert_rows(Retention(lake).rollups(), expected)


def test_restore_and_repeated_expiry_preserve_state_and_expired_versions_are_rejected(
    lake, pieces, monkeypatch
):
    snapshots.merge_rollup(lake, pieces(EARLY_DELIVERY_ROWS))
    with pytest.raises(InputError, match="has expired or never landed"):
        Retention(lake).restore(day(10))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(DeliveryLog, "discard", lambda *args, through: 1 / 0)
        Retention(lake).expire()
    rollups_after_failure = collect_rows(Retention(lake).rollups())
    expired_dirs = Retention(lake).expire()
    stored_files = list_stored_files(lake)

    restored = Retention(lake).restore(day(20))
    assert_rows(
        restored.rows,
        collect_rows(pieces([row for row in EARLY_DELIVERY_ROWS if row[0] == 20])),
    )
    assert_rows(
        restored.rollup, versions((20, 150, "Alba", 1, 0), (20, 150, "Brio", 5, 10))
    )
    assert_rows(Retention(lake).rollups(), rollups_after_failure)
    assert (Retention(lake).expire(), list_stored_files(lake)) == (
        expired_dirs,
        stored_files,
    )
    with pytest.raises(InputError, match="has expired or never landed"):
        Retention(lake, keep=timedelta(days=999)).restore(day(10))


def test_retention_manager_rejects_lake_without_deliveries(lake):
    with pytest.raises(MissingInputError):
        Retention(lake)


def test_remove_rejects_paths_outside_current_run_scratch_stores(spark, tmp_path):
    store = scratch.new_scratch_store(spark, "test")
    for path in (
        str(tmp_path),
        store,
        f"{store}/../other",
        scratch.new_scratch_folder(spark, "test") + "/x",
    ):
        with pytest.raises(ValueError, match="not in a scratch store"):
            scratch.remove_from_store(spark, [path])
    assert tmp_path.exists()
