"""Tests for the warehouse load: output tables, ETL logging, reruns, restarts and failure handling."""

import re
from datetime import UTC, datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import ParseException

from statmart.errors import InputError
from statmart.plans.landed_files import load_landed_files
from statmart.plans.load import WarehouseLoad
from statmart.plans.run_log import Counters, Job, RunLog
from statmart.plans.serving import ChartData, WarehouseAnswers
from statmart.queries import loads
from statmart.scratch import new_scratch_folder
from statmart.session import create_local_df
from statmart.sources.feeds import Feeds
from statmart.sources.lake import Lake
from statmart.sources.star_schema import TABLES, get_constraint_rules
from statmart.sources.warehouse import Warehouse
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.faults import with_failing_column, fail_first_task_attempt

RUN_TIME = datetime(2024, 5, 1, 23, 30, tzinfo=UTC)
# All data in these tests is synthetic.
MIGRATION_ROWS = [
    ("China ", "2020", "10"),
    ("Brio", "2012", "99"),
    ("", "2020", "99"),
    ("China", "2020-07", "x"),
    ("Alba", "2021", "5"),
    ("China", "2021", "7"),
]
EXPECTED_FACTS = [(1, 1, 85, 10), (2, 1, 85, 0), (3, 3, 97, 5), (4, 1, 97, 7)]


def read_migration_facts(warehouse):
    return warehouse.table("fact_migration").select(
        "migration_id", "country_id", "time_id", "arrival_count"
    )


def read_job_statuses(warehouse):
    return warehouse.table("etl_log").select("job_name", "status")


@pytest.fixture(scope="module")
def loaded(spark, feed, tmp_path_factory):
    """A warehouse after one full load, with its lake in a sibling directory. Tests must not modify it."""
    root = tmp_path_factory.mktemp("loaded")
    feeds = Feeds(
        spark,
        migration_feed=feed("migration_feed", *MIGRATION_ROWS),
        age_sex_feed=feed(
            "age_sex_feed",
            ("Arrivals", "65+ years", "TOTAL", "2020", "3"),
            ("Arrivals", "TOTAL", "Male", "2020", "4"),
            ("Departures", "0-4 years", "Male", "2020", "5"),
        ),
        tree_nodes=feed(
            "tree_nodes",
            (1, "goods", None, None),
            (1, " wool ", "goods", "2.5"),
            (1, " "),
        ),
    )
    warehouse = Warehouse(spark, str(root / "warehouse"))
    WarehouseLoad(warehouse, feeds, RUN_TIME, keep_going=False).run(
        Lake(spark, str(root / "lake"))
    )
    return warehouse


def test_load_populates_star_schema(loaded):
    countries_df = loaded.table("dim_country").select(
        "country_id", "country_name", "region"
    )
    assert_rows(
        countries_df,
        [(1, "China", "East Asia"), (2, "Brio", "Other"), (3, "Alba", "Other")],
    )
    assert_rows(read_migration_facts(loaded), EXPECTED_FACTS)
    constants_df = loaded.table("fact_migration").select(
        "visa_type_id",
        "age_group_id",
        "gender_id",
        "departure_count",
        "source_file",
        "load_timestamp",
    )
    expected = (None, None, None, 0, "migration_feed", RUN_TIME.replace(tzinfo=None))
    assert_rows(constants_df.distinct(), [expected])
    assert_rows(
        loaded.view("vw_demographics_summary"), [(2020, "70+ years", "Other", 3, None)]
    )


def test_load_logs_one_row_per_job(loaded):
    log_df = loaded.table("etl_log")
    expected = [
        ("etl_countries", 3, 3, 0),
        ("etl_migration", 5, 4, 2),
        ("etl_demographics", 2, 1, 0),
        ("etl_exports", 3, 2, 0),
    ]
    assert_rows(
        log_df.select(
            "job_name", "records_processed", "records_inserted", "records_failed"
        ),
        expected,
    )
    assert_rows(log_df.select("log_id"), [(1,), (2,), (3,), (4,)])


def test_load_writes_dated_input_snapshots_to_raw_zone(spark, loaded):
    raw_dir = Path(loaded.root).with_name("lake") / "raw"
    datasets = ("demographics/age_sex", "economic/exports", "migration/migration")
    snapshots = [
        (path.parents[1], path.name)
        for path in sorted(raw_dir.rglob("snapshot_date=*"))
    ]
    assert snapshots == [
        (raw_dir / name, "snapshot_date=2024-05-01") for name in datasets
    ]
    assert_rows(
        spark.read.parquet(str(raw_dir / datasets[2])).select(
            "country", "year", "estimate"
        ),
        MIGRATION_ROWS,
    )


def test_warehouse_queries_support_filters_and_limits(loaded):
    queries = WarehouseAnswers(loaded)

    def run_query(**options):
        return collect_rows(
            queries.migration(**options)
            .orderBy("position")
            .select("country_name", "year")
        )

    assert (
        run_query()
        == run_query(limit=-1)
        == [("China", 2021), ("Alba", 2021), ("China", 2020)]
    )
    assert (
        run_query(limit=1) == run_query(year=2021, country="China") == [("China", 2021)]
    )
    assert run_query(year=2020, country="Alba") == run_query(country="Nowhere") == []
    assert_rows(queries.top_countries(1), [(1, "China", 17, 17)])
    assert_rows(queries.yearly_totals(), [(2020, 10, 10, 1), (2021, 12, 12, 2)])
    assert_rows(
        queries.year_ranking(2021).select("country_name", "position"),
        [("China", 1), ("Alba", 2)],
    )
    assert_rows(
        queries.exports().select("position", "name"), [(1, "wool"), (2, "goods")]
    )


def test_year_and_country_filters_are_pushed_down_to_rollup_scan(loaded):
    plan = get_physical_plan(
        WarehouseAnswers(loaded).migration(year=2021, country="Alba")
    )
    assert re.search(
        r"PartitionFilters: .* = 2021\)\]\nPushedFilters: .*EqualTo\(country_id,3\)",
        plan,
    )


def test_sql_supports_parameters_and_query_syntax_variants(loaded):
    named_sql = "SELECT total_arrivals FROM vw_migration_summary WHERE country_name = :name AND year = :year;"
    assert_rows(loaded.sql(named_sql, {"name": "China", "year": 2021}), [(7,)])
    positional_sql = "WITH c AS (SELECT * FROM dim_country) SELECT count(*) FROM c WHERE country_id > ? -- note"
    assert_rows(loaded.sql(positional_sql, [1]), [(2,)])


@pytest.mark.parametrize(
    "statement",
    [
        "DROP VIEW dim_country",
        "INSERT OVERWRITE dim_gender VALUES (9, 'X', 'X')",
        "WITH g AS (SELECT * FROM dim_gender) INSERT INTO dim_gender SELECT * FROM g",
        "FROM dim_gender INSERT INTO dim_gender SELECT *",
        "SELECT 1); DROP VIEW dim_country; (SELECT 1",
    ],
)
def test_sql_rejects_non_query_statements(loaded, statement):
    with pytest.raises(ParseException):
        loaded.sql(statement)
    assert loaded.table("dim_gender").count() == 4


def test_charts_fall_back_to_raw_feed_only_when_table_is_missing(
    spark, feed, loaded, warehouse
):
    feeds = Feeds(
        spark,
        migration_feed=feed("migration_feed", *MIGRATION_ROWS),
        tree_nodes=feed("tree_nodes", (1, "raw")),
    )
    before_load = ChartData(warehouse, feeds)
    after_load = ChartData(loaded, feeds)
    assert_rows(
        before_load.series("China"),
        [("raw", "China", 2020, None), ("raw", "China", 2021, 7)],
    )
    assert_rows(
        after_load.series("China"),
        [("warehouse", "China", 2020, 10), ("warehouse", "China", 2021, 7)],
    )
    assert_rows(before_load.year_slice(2012), [("raw", "Brio", 99)])
    assert_rows(after_load.year_slice(2012), [])
    assert (before_load.categories().count(), after_load.categories().count()) == (1, 2)


def test_restart_preserves_surrogate_keys_and_log_history(spark, feed, warehouse):
    first_feeds = Feeds(spark, migration_feed=feed("migration_feed", *MIGRATION_ROWS))
    WarehouseLoad(warehouse, first_feeds, RUN_TIME, keep_going=False).run(
        with_rollups=False
    )
    assert not warehouse.has("agg_migration_yearly")

    restart_time = RUN_TIME + timedelta(days=1)
    second_feeds = Feeds(
        spark,
        migration_feed=feed(
            "migration_feed", ("Dune", "2020", "1"), ("Alba", "2020", "2")
        ),
    )
    WarehouseLoad(warehouse, second_feeds, restart_time, keep_going=False).run()

    old = RUN_TIME.replace(tzinfo=None)
    new = restart_time.replace(tzinfo=None)
    assert_rows(
        warehouse.table("dim_country").select(
            "country_id", "country_name", "created_at", "updated_at"
        ),
        [
            (1, "China", old, old),
            (2, "Brio", old, old),
            (3, "Alba", old, new),
            (4, "Dune", new, new),
        ],
    )
    assert_rows(
        WarehouseAnswers(warehouse).top_countries(),
        [(1, "Alba", 2, 2), (2, "Dune", 1, 1)],
    )
    assert_rows(warehouse.table("etl_log").select("log_id"), [(1,), (2,), (3,), (4,)])


def test_failed_job_is_logged_and_load_continues_with_previous_facts(
    spark, feed, warehouse
):
    migration_df = feed("migration_feed", *MIGRATION_ROWS)
    WarehouseLoad(warehouse, Feeds(spark, migration_feed=migration_df)).run(
        with_rollups=False
    )

    load = WarehouseLoad(
        warehouse,
        Feeds(spark, migration_feed=with_failing_column(migration_df, "estimate")),
    )
    load.run()

    assert list(load.failures) == ["etl_migration"]
    assert (
        "made-up fault"
        in warehouse.table("etl_log").filter("status = 'FAILED'").first().error_message
    )
    assert_rows(read_migration_facts(warehouse), EXPECTED_FACTS)
    assert warehouse.table("agg_migration_by_country").count() == 2


def test_feed_missing_required_column_loads_nothing(spark, feed, warehouse):
    feeds = Feeds(
        spark, migration_feed=feed("migration_feed", *MIGRATION_ROWS).drop("estimate")
    )
    with pytest.raises(InputError, match="estimate"):
        WarehouseLoad(warehouse, feeds, keep_going=False).run()
    assert_rows(
        read_job_statuses(warehouse),
        [("etl_countries", "FAILED"), ("etl_migration", "FAILED")],
    )
    assert not warehouse.has("dim_country")


@pytest.mark.usefixtures("as_if_large")
def test_task_retries_preserve_facts_and_counters_and_leave_no_staging_data(
    spark, feed, warehouse
):
    scratch_root = Path(urlparse(new_scratch_folder(spark, "any")).path).parent
    paths_before = set(scratch_root.glob("*"))
    flaky_df = fail_first_task_attempt(
        feed("migration_feed", *MIGRATION_ROWS).repartition(2)
    )
    load = WarehouseLoad(
        warehouse, Feeds(spark, migration_feed=flaky_df), keep_going=False
    )
    load.migration()
    assert_rows(read_migration_facts(warehouse), EXPECTED_FACTS)
    assert_rows(
        warehouse.table("etl_log").select("records_processed", "records_failed"),
        [(3, 0), (5, 2)],
    )
    assert set(scratch_root.glob("*")) == paths_before


def test_reinitializing_resets_warehouse(spark, feed, warehouse):
    warehouse.initialize(feed("country_lookup", ("Alba", "North", "Norvia")))
    WarehouseLoad(
        warehouse, Feeds(spark, migration_feed=feed("migration_feed", *MIGRATION_ROWS))
    ).countries()
    assert_rows(
        warehouse.table("dim_country").select("region"),
        [("Other",), ("Other",), ("North",)],
    )

    warehouse.initialize()

    assert all(
        warehouse.has(name) and spark.table(name).schema == TABLES[name].schema
        for name in TABLES
    )
    expected_counts = {
        "dim_country": 0,
        "etl_log": 0,
        "vw_migration_summary": 0,
        "dim_time": 168,
        "dim_gender": 4,
    }
    assert {
        name: spark.table(name).count() for name in expected_counts
    } == expected_counts


def test_log_ids_continue_after_appended_runs(feed, warehouse):
    log = RunLog(warehouse)
    log.record(Job("first", None, "table"), RUN_TIME, Counters(inserted=1))
    initial_files = set(log.read().inputFiles())
    log.append(feed("load_runs", (40, "imported")))
    log.record(Job("last", None, "table"), RUN_TIME, Counters(), KeyError())
    expected = [
        (1, "first", 1, None),
        (40, "imported", 0, None),
        (41, "last", 0, "KeyError()"),
    ]
    assert_rows(
        log.read().select("log_id", "job_name", "records_inserted", "error_message"),
        expected,
    )
    assert initial_files < set(log.read().inputFiles())


def test_landed_files_are_parsed_by_their_own_header_or_rejected(feed, warehouse):
    bodies = [
        "year, Country ,estimate\n2020,Brio,1",
        "country,year\nAlba,2020",
        "country,year,estimate",
    ]
    bodies += ["country,year,estimate\nAlba,2020,2\nBrio,2020,3,surplus"]
    payloads_df = feed(
        "feed_payloads",
        *((i, 1, "migration", RUN_TIME, body) for i, body in enumerate(bodies))
    )
    load_landed_files(warehouse, payloads_df)
    rejected_df = warehouse.table("refused_files").drop("load_timestamp")
    assert_rows(rejected_df, [(1, "missing_column", "estimate"), (2, "empty", None)])
    assert_rows(
        read_migration_facts(warehouse), [(1, 1, 85, 1), (2, 2, 85, 2), (3, 1, 85, 3)]
    )


def test_loaded_warehouse_satisfies_declared_constraints(spark, awkward_dir):
    expected = [(rule.table, rule.name, 0) for rule in get_constraint_rules()]
    assert_rows(loads.warehouse_integrity(spark, awkward_dir), expected)


def test_integrity_check_detects_all_injected_violations(spark, warehouse):
    def write_table(table_name, schema, *rows):
        warehouse.replace(table_name, create_local_df(spark, rows, schema), RUN_TIME)

    write_table(
        "dim_country",
        "country_id long, country_name string",
        (1, "Alba"),
        (2, "Alba"),
        (3, None),
    )
    facts = [(1, 1, 1), (1, 9, 1), (2, 9, None), (3, 2, 999)]
    write_table(
        "fact_migration", "migration_id long, country_id long, time_id long", *facts
    )
    expected = [
        ("dim_country", "country_name_not_null", 1),
        ("dim_country", "country_name_unique", 1),
        ("fact_migration", "time_id_not_null", 1),
        ("fact_migration", "migration_id_unique", 1),
        ("fact_migration", "country_id_foreign_key", 2),
        ("fact_migration", "time_id_foreign_key", 1),
    ]
    assert_rows(
        WarehouseAnswers(warehouse).integrity().filter("violations > 0"), expected
    )
