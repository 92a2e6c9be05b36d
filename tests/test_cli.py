"""End-to-end CLI tests, from synthetic CSV files and landing-zone responses to query results."""

import json
from pathlib import Path

import pytest

from statmart.cli import main

MIGRATION_CSV = 'Country ,year,estimate\nChina,2020,10\n"Korea, Republic of",2020,4\nChina,2021,5\n,2021,9\n'
TREE_CSV = "\N{ZERO WIDTH NO-BREAK SPACE}name,parent,value\nage,,\n20-29 years,age,30\n60-69 years,age,10\n"


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a helper that runs a command, asserts success and returns the output rows as dictionaries."""

    def run_command(*args):
        assert (
            main(
                [
                    *map(str, args),
                    "--output",
                    str(tmp_path / "result"),
                    "--format",
                    "json",
                ]
            )
            == 0
        )
        files = sorted(Path(capsys.readouterr().out.strip()).glob("*.json"))
        return [
            json.loads(line) for path in files for line in path.read_text().splitlines()
        ]

    return run_command


@pytest.fixture
def feeds(tmp_path):
    feeds_dir = tmp_path / "feeds"
    feeds_dir.mkdir()
    (feeds_dir / "migration_feed.csv").write_text(MIGRATION_CSV)
    (feeds_dir / "tree_nodes.csv").write_text(TREE_CSV)
    (feeds_dir / "gdp_feed.csv").write_text(
        "Entity,Year,gdp,Pop. (est.)\nChina,2020,100,1\nChina,2021,110,1\n"
    )
    return feeds_dir


def test_loads_csv_files_and_queries_warehouse(run, feeds, tmp_path, capsys):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    run("init", *warehouse_args)
    counts = run(
        "load",
        *warehouse_args,
        "--feeds",
        feeds,
        "--lake",
        tmp_path / "lake",
        "--gdp",
        "--quarantine",
    )
    assert {"table_name": "fact_migration", "row_count": 3} in counts

    assert [
        row["country_name"]
        for row in run("ask", "top-countries", "--limit", 1, *warehouse_args)
    ] == ["China"]
    growth_sql = "SELECT gdp_growth_rate FROM fact_gdp JOIN dim_time USING (time_id) WHERE year = :year"
    assert run("sql", growth_sql, "--param", "year=2021", *warehouse_args) == [
        {"gdp_growth_rate": 10}
    ]
    assert run("sql", "SELECT line_no FROM rejected_rows", *warehouse_args) == [
        {"line_no": 4}
    ]
    assert {
        "folder": f"{warehouse_args[1]}/dim_country/table_version=0000000001"
    } in run("superseded", *warehouse_args)

    assert main(["ask", "countries", *map(str, warehouse_args)]) == 0
    assert "Korea, Republic of|2         |East Asia" in capsys.readouterr().out
    assert main(["ask", "countries", "--year", "2020", *map(str, warehouse_args)]) == 1
    assert "countries takes no --year" in capsys.readouterr().err
    for statement, message in (
        ("DELETE FROM etl_log", "well-formed query"),
        ("SELECT 1 / 0", "DIVIDE_BY"),
    ):
        assert main(["sql", statement, *map(str, warehouse_args)]) == 1
        assert message in capsys.readouterr().err


def test_builds_dashboard_panel_from_csv_files(run, feeds, tmp_path):
    reports_args = ("--reports", tmp_path / "reports")
    run(
        "dashboard",
        *reports_args,
        "--feeds",
        feeds,
        "--feed",
        f"annual_arrivals={feeds}/migration_feed.csv",
    )
    assert (
        run("panel", "position", "China", *reports_args)[0]["value"]
        == "#1 of 2 countries"
    )


def test_ingests_landed_responses_into_warehouse(run, feeds, tmp_path):
    settings = {
        "source": "border",
        "enabled": True,
        "url": "file:x",
        "output_file": "border.csv",
    }
    formats = {"input_format": "json", "output_format": "csv"}
    (feeds / "feed_sources.json").write_text(json.dumps(settings | formats))
    for source in ("border", "unlisted"):
        path = tmp_path / "landing" / source / "1.json"
        path.parent.mkdir(parents=True)
        path.write_text('{"rows": [{"country": "Alba", "year": 2020, "estimate": 2}]}')

    datasets_dir = tmp_path / "datasets"
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    (summary,) = run(
        "ingest",
        "--datasets",
        datasets_dir,
        "--feeds",
        feeds,
        "--landing",
        tmp_path / "landing",
    )
    run(
        "load",
        *warehouse_args,
        "--ingested",
        datasets_dir,
        "--feed",
        "migration_feed=border",
    )

    assert (summary["succeeded"], summary["failed"]) == (1, 1)
    expected = {"country_name": "Alba", "year": 2020, "arrivals": 2, "net_migration": 2}
    assert run("ask", "country-series", "--country", "Alba", *warehouse_args) == [
        expected
    ]


@pytest.mark.parametrize(
    "command",
    [
        "check",
        "query top_countries",
        "snapshots --lake {store}",
        "stream migration --store {store}",
        "stream snapshots --store {store}",
        "stream fetch-health --store {store}",
    ],
)
def test_commands_run_on_parquet_feeds(run, sample_dir, tmp_path, command):
    assert run(*command.format(store=tmp_path / "store").split(), "--feeds", sample_dir)


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("load --warehouse {folder}/new", "migration_feed has not been delivered"),
        (
            "load --warehouse {folder}/new --feeds {folder}",
            "The migration feed has no records",
        ),
        ("ask countries --warehouse {folder}", "There is no warehouse"),
        ("panel year --reports {folder}", "There are no reports"),
    ],
)
def test_failures_print_error_and_exit_nonzero(
    spark, tmp_path, capsys, command, message
):
    (tmp_path / "migration_feed.csv").write_text("country,year,estimate\n")
    assert main(command.format(folder=tmp_path).split()) == 1
    assert message in capsys.readouterr().err


def test_refresh_loads_latest_delivery(run, tmp_path):
    deliveries = "fetched_at,country,year,estimate\n2024-01-01,Alba,2020,1\n2024-02-01,Brio,2020,7\n"
    (tmp_path / "snapshot_rows.csv").write_text(deliveries)
    storage_args = ("--lake", tmp_path / "lake", "--warehouse", tmp_path / "warehouse")
    (metrics,) = run("refresh", *storage_args, "--feeds", tmp_path)
    assert (metrics["lake_rows"], metrics["fact_rows"], metrics["total_arrivals"]) == (
        2,
        1,
        7,
    )


def test_backups_are_expired_and_restored(run, tmp_path, capsys):
    deliveries = [
        f"2024-0{month}-01T12:00:00Z,Alba,2020,{total}"
        for month, total in enumerate([5, 5, 7], 1)
    ]
    (tmp_path / "snapshot_rows.csv").write_text(
        "\n".join(["fetched_at,country,year,estimate", *deliveries])
    )
    lake_args = ("--lake", str(tmp_path / "lake"))
    run("snapshots", *lake_args, "--feeds", tmp_path)

    assert len(run("expire", *lake_args, "--keep-days", 10)) == 1
    assert [
        row["last_updated"][:10] for row in run("restore", "2024-02-01T12", *lake_args)
    ] == ["2024-01-01"]
    assert [
        row["estimate"] for row in run("restore", "2024-03-01T12", "--rows", *lake_args)
    ] == ["7"]
    assert len(run("restore", *lake_args)) == 2
    assert main(["restore", "2024-01-01T12", *lake_args]) == 1
    assert "has expired or never landed" in capsys.readouterr().err
