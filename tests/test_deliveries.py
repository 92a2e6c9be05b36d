"""Tests for diffing and merging deliveries: edge-case correctness and shuffle row counts."""

import re
from datetime import UTC, datetime, timedelta

import pytest

from statmart.domain import CALENDAR_YEARS
from statmart.functions.times import utc_or_now
from statmart.operators.deliveries import (
    apply_changes,
    delivery_changes,
    merge_deliveries,
    rollup_history,
)
from statmart.scratch import stage
from statmart.session import create_local_df
from tests.compare import assert_rows, get_physical_plan

COUNTRIES, DAYS = 10, 4
KEYS = [(f"Land {i}", year) for i in range(COUNTRIES) for year in CALENDAR_YEARS.years]
SUM_ROW_COUNT = len(KEYS) * DAYS
# Ordering the deliveries and finding the earliest one each shuffle one row per delivery.
SEQUENCE_ROWS = 2 * DAYS
STORED_AT = datetime(2024, 1, 10, tzinfo=UTC)

# Synthetic (delivery day, country, year, estimate) rows. All rows for day 3 are invalid.
EDGE_CASE_ROWS = [
    *[
        (1, "Alba", "2013", "1"),
        (1, " Alba ", "2013 P", "2*"),
        (1, "Alba", "2026", None),
    ],
    *[(1, "Brio", "2020", "5"), (1, "Brio", "2020", "-5"), (1, "Brio", "2012", "9")],
    *[
        (2, "Alba", "2013", "3"),
        (2, "alba", "2026", "x"),
        (2, "Brio", "2020", "4"),
        (2, "Brio", "2020", "4"),
    ],
    *[
        (3, None, "2020", "1"),
        (3, " ", "2020", "1"),
        (3, "Alba", None, "1"),
        (3, "Alba", "2027", "1"),
    ],
    (4, "Alba", "2013", "3"),
]
EDGE_CASE_ROLLUP = [
    ("Alba", 2013, 3),
    ("Alba", 2012, 7),
    ("Alba", None, 7),
    (None, 2020, 7),
    ("Brio", 2020, 6),
]
EDGE_CASE_CHANGES = [
    *[(2, "Alba", 2026, "removed", 0, None), (2, "alba", 2026, "added", None, 0)],
    *[(2, "Brio", 2020, "revised", 0, 8), (3, "Alba", 2013, "removed", 3, None)],
    *[(3, "alba", 2026, "removed", 0, None), (3, "Brio", 2020, "removed", 8, None)],
    (4, "Alba", 2013, "added", None, 3),
]


def day(offset):
    return STORED_AT.replace(tzinfo=None) + timedelta(days=offset)


def dated(rows):
    return [(day(offset), *values) for offset, *values in rows]


@pytest.fixture
def deliveries(feed):
    def make_deliveries_df(rows):
        return feed(
            "snapshot_rows",
            *((n and utc_or_now(day(n)), None, *values) for n, *values in rows),
        )

    return make_deliveries_df


@pytest.fixture
def rollup(spark):
    schema = (
        "country_name string, year int, total_arrivals bigint, last_updated timestamp"
    )
    return lambda rows, last_updated=STORED_AT: create_local_df(
        spark, [(*row, last_updated) for row in rows], schema
    )


@pytest.fixture
def sequence(spark):
    rows = [(n, utc_or_now(day(n))) for n in range(1, DAYS + 1)]
    return create_local_df(spark, rows, "position bigint, fetched_at timestamp")


@pytest.fixture
def full_deliveries(deliveries):
    """Daily deliveries that revise every (country, year) key, skewed so that one key has half of the rows."""
    rows = [
        (n, country, str(year), str(n))
        for n in range(1, DAYS + 1)
        for country, year in KEYS
    ]
    rows += [(1, "Land 0", "2020", "1")] * len(rows)
    # Stage the data: Spark knows literal rows are in a single partition and would otherwise skip the shuffle.
    return stage(deliveries(rows), "deliveries")


def count_shuffled_rows(df):
    """Execute the query and return the total number of rows written by its shuffle stages."""
    df.collect()
    counts = re.findall(
        r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=([^,)]+)",
        get_physical_plan(df),
    )
    assert counts
    return sum(map(float, counts))


def test_merge_shuffles_each_total_once_to_aggregate_and_once_to_compare(
    full_deliveries, rollup
):
    merged_df = merge_deliveries(rollup([]), full_deliveries)
    assert count_shuffled_rows(merged_df) <= 2 * SUM_ROW_COUNT + SEQUENCE_ROWS
    assert_rows(merged_df, [(*key, DAYS, day(DAYS)) for key in KEYS])


def test_merge_shuffles_stored_rollup_once_and_does_not_shuffle_changes(
    full_deliveries, rollup
):
    stored_df = stage(rollup([(*key, 0) for key in KEYS]), "rollup")
    merged_df = merge_deliveries(stored_df, full_deliveries)
    assert count_shuffled_rows(merged_df) <= count_shuffled_rows(
        delivery_changes(full_deliveries, stored_df)
    )
    assert_rows(merged_df, [(*key, DAYS, day(DAYS)) for key in KEYS])


def test_changes_shuffle_one_row_per_country_and_delivery(full_deliveries):
    changes_df = delivery_changes(full_deliveries)
    assert count_shuffled_rows(changes_df) <= 2 * COUNTRIES * DAYS + SEQUENCE_ROWS
    expected = [(n, *key, "revised", n) for n in range(2, DAYS + 1) for key in KEYS]
    assert_rows(changes_df.drop("old_estimate"), dated(expected))


def test_history_shuffles_one_row_per_country_and_delivery(
    full_deliveries, sequence, rollup
):
    history_df = rollup_history(full_deliveries, sequence, rollup(EDGE_CASE_ROLLUP))
    assert count_shuffled_rows(history_df) <= 2 * COUNTRIES * DAYS + len(
        EDGE_CASE_ROLLUP
    )
    assert history_df.count() == SUM_ROW_COUNT


@pytest.mark.parametrize("undated", [[], [(None, "Alba", "2013", "1")]])
@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_changes_distinguish_zero_from_missing_and_skip_invalid_rows(
    deliveries, configure, undated, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    assert_rows(
        delivery_changes(deliveries(EDGE_CASE_ROWS + undated)), dated(EDGE_CASE_CHANGES)
    )


def test_changes_handle_baseline_with_nulls_duplicates_and_out_of_range_years(
    deliveries, rollup
):
    duplicates = [("Alba", 2012, 1), ("Brio", 2020, 2), ("Brio", 2020, None)]
    baseline_df = rollup([*EDGE_CASE_ROLLUP, *duplicates, ("Alba", 2026, None)]).drop(
        "last_updated"
    )
    first_day_changes = [
        *[(1, "Alba", 2012, "removed", 7, None), (1, "Alba", None, "removed", 7, None)],
        *[(1, None, 2020, "removed", 7, None), (1, "Brio", 2020, "revised", 6, 0)],
        (1, "Alba", 2026, "added", None, 0),
    ]
    assert_rows(
        delivery_changes(deliveries(EDGE_CASE_ROWS), baseline_df),
        dated(first_day_changes + EDGE_CASE_CHANGES),
    )
    assert delivery_changes(deliveries([]), baseline_df).isEmpty()


@pytest.mark.parametrize(
    ("last_day", "expected"),
    [
        (0, [(0, *row) for row in EDGE_CASE_ROLLUP]),
        (2, [(0, "Alba", 2013, 3), (2, "alba", 2026, 0), (2, "Brio", 2020, 8)]),
        (3, []),
        (4, [(4, "Alba", 2013, 3)]),
    ],
)
def test_merge_preserves_unchanged_rows_and_deletes_missing_keys(
    deliveries, rollup, last_day, expected
):
    stored_df = rollup(
        [*EDGE_CASE_ROLLUP, *EDGE_CASE_ROLLUP, ("Cora", 2020, None)]
    ).union(rollup([("Dune", 2020, 1)], None))
    deliveries_df = deliveries(row for row in EDGE_CASE_ROWS if row[0] <= last_day)
    for merged_df in (
        merge_deliveries(stored_df, deliveries_df),
        apply_changes(stored_df, delivery_changes(deliveries_df, stored_df)),
    ):
        assert_rows(merged_df, [(*row, day(n)) for n, *row in expected])


def test_history_distinguishes_zero_from_missing_and_skips_invalid_rows(
    deliveries, sequence, rollup
):
    deliveries_df = deliveries([*EDGE_CASE_ROWS, (None, "Alba", "2013", "1")])
    expected = [
        *[(1, "Alba", 2013, 3, 0), (1, "Alba", 2026, 0, 1), (1, "Brio", 2020, 0, 1)],
        *[(2, "Alba", 2013, 3, 0), (2, "alba", 2026, 0, 2), (2, "Brio", 2020, 8, 2)],
        (4, "Alba", 2013, 3, 4),
    ]
    assert_rows(
        rollup_history(deliveries_df, sequence, rollup(EDGE_CASE_ROLLUP)),
        [
            (day(n), country, year, n, total, day(updated_day))
            for n, country, year, total, updated_day in expected
        ],
    )
    assert rollup_history(deliveries([]), sequence, rollup(EDGE_CASE_ROLLUP)).isEmpty()
