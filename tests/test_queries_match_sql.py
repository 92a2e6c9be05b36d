"""Tests that every query with reference SQL returns the same columns, types and rows as that SQL."""

import importlib
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from statmart.queries import loads, loads_sql
from statmart.queries.catalog import all_queries
from tests.compare import assert_matches_sql, get_physical_plan


def get_reference_sql(query):
    return getattr(
        importlib.import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


def compare_with_sql(spark, folder, name):
    result_df = QUERIES_WITH_SQL[name](spark, folder)
    assert_matches_sql(result_df, get_reference_sql(QUERIES_WITH_SQL[name]), folder)
    return result_df


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def comparisons(spark, request):
    """Futures for the selected comparisons, run concurrently because each leaves most cores idle."""
    folder = request.getfixturevalue(request.param)
    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_sql, spark, folder, name)
            for name in query_names
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    result_df = comparisons[name].result()
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
    )


def test_full_load_logs_expected_counters(spark, data_dir):
    log_df = loads.warehouse_full_load(spark, data_dir)
    assert_matches_sql(
        log_df.drop("duration_seconds"), loads_sql.FULL_LOAD_COUNTERS, data_dir
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "load_fact_migration",
        "year_ranking",
        "tree_paths",
        "archive_and_expire_versions",
    ],
)
def test_salted_joins_and_range_partitioned_numbering_match_reference_sql(
    spark, awkward_dir, name
):
    compare_with_sql(spark, awkward_dir, name)


@pytest.mark.usefixtures("as_if_large")
def test_summary_report_finds_top_rows_across_partitions(spark, data_dir):
    compare_with_sql(spark, data_dir, "summary_report")


@pytest.mark.parametrize(
    "name",
    [
        "table_counts",
        "export_migration_csv",
        "write_processed_zone",
        "archive_and_expire_versions",
        "merge_yearly_rollup",
        "expire_and_restore_backups",
        "net_migration_by_age",
        "top_countries",
        "check_constraints",
        "dashboard_refresh",
        "tree_totals",
        "stream_refresh_on_arrival",
        "stream_migration_load",
    ],
)
def test_jobs_handle_empty_feeds(spark, empty_dir, name):
    compare_with_sql(spark, empty_dir, name)
