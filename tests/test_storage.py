"""Tests for versioned tables, staging directories, file I/O and feeds."""

import csv
import json
import os
from datetime import datetime
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import pytest

from statmart import scratch
from statmart.errors import InputError, MissingInputError
from statmart.session import create_local_df, parse_schema, run_concurrently
from statmart.sources import files
from statmart.sources.feeds import Feeds
from statmart.sources.tables import VersionedFolder, VersionedTable
from tests.compare import assert_rows
from tests.faults import with_failing_column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), parse_schema("id bigint"))


def get_staging_folder(staged_df):
    return Path(urlparse(staged_df.inputFiles()[0]).path).parent


def test_table_starts_empty_and_can_be_overwritten_from_itself(spark, table):
    assert (table.read().count(), table.mark(), table.superseded()) == (0, None, [])
    first_version_df = table.replace(spark.range(2), mark=0)
    assert table.mark() == 0
    table.replace(table.read().selectExpr("id + 10 AS id"), mark=-5)
    assert_rows(table.read(), [(10,), (11,)])
    assert_rows(first_version_df, [(0,), (1,)])
    assert (table.mark(), len(table.superseded())) == (-5, 1)


def test_failed_write_preserves_table_data_and_mark(spark, table):
    table.replace(spark.range(2), mark=1)
    with pytest.raises(Exception, match="made-up fault"):
        table.replace(with_failing_column(spark.range(9), "id"), mark=2)
    assert (table.read().count(), table.mark()) == (2, 1)
    table.append(spark.range(5, 6))
    assert_rows(table.read(), [(0,), (1,), (5,)])


def test_staging_uses_configured_checkpoint_directory(spark, configure, tmp_path):
    configure({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False})
    configure({scratch.CHECKPOINT_SETTING: str(tmp_path)})
    assert tmp_path in get_staging_folder(scratch.stage(spark.range(3), "test")).parents


def test_temporary_stages_cleans_up_only_its_own_directories(spark, tmp_path):
    (tmp_path / "annual_arrivals.csv").write_text(
        "country,year,estimate\nAlba,2020,1\n"
    )
    existing_dir = get_staging_folder(scratch.stage(spark.range(1), "test"))
    feeds = Feeds(spark, str(tmp_path))
    with pytest.raises(ZeroDivisionError), scratch.temporary_stages(spark):
        temp_dir = get_staging_folder(scratch.stage(spark.range(1), "test"))
        outer_feed_dir = get_staging_folder(feeds.raw("annual_arrivals"))
        raise ZeroDivisionError
    assert (existing_dir.exists(), temp_dir.exists(), outer_feed_dir.exists()) == (
        True,
        False,
        True,
    )


def test_run_concurrently_completes_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(4).count())]
        )
    assert results == [4]


def test_csv_output_is_standard_and_round_trips_losslessly(spark, tmp_path):
    values = [
        " padded\t",
        "a,b",
        'say "hi"',
        "two\nlines",
        "two\r\nlines",
        "007",
        "back\\slash\\",
        "#1",
        '"',
    ]
    values += [
        "".join(chars)
        for length in range(1, 5)
        for chars in product('a",\0\n\\', repeat=length)
    ]
    df = create_local_df(
        spark,
        [(value, n, 0) for n, value in enumerate(values)],
        "b string, a int, c int",
    )
    output_dir = files.write_csv(df, str(tmp_path), ["a", "absent", "b"])

    (path,) = Path(output_dir).glob("*.csv")
    with path.open(newline="") as csv_file:
        header, *records = csv.reader(csv_file)
    assert header == ["a", "absent", "b"]
    assert records == [[str(n), "", value] for n, value in enumerate(values)]
    assert_rows(
        files.read_csv(spark, output_dir),
        [(str(n), None, value) for n, value in enumerate(values)],
    )


def test_write_csv_overwrites_dataset_unless_input_is_empty(spark, tmp_path):
    dataset = VersionedFolder(spark, str(tmp_path))
    files.write_csv(spark.range(5), dataset.path)
    files.write_csv(spark.range(7, 8), dataset.path)
    with pytest.raises(InputError, match="no records"):
        files.write_csv(spark.range(0), dataset.path)
    assert_rows(files.read_csv(spark, dataset.current()), [("7",)])


def test_json_keeps_null_fields(spark, tmp_path):
    output_dir = files.write_json(
        create_local_df(spark, [(1, None)], "id int, name string"), str(tmp_path)
    )
    (path,) = Path(output_dir).glob("*.json")
    assert json.loads(path.read_text()) == {"id": 1, "name": None}


def test_line_numbers_follow_file_order_across_csv_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": 1000})
    for name, numbers in (("b.csv", range(500, 2000)), ("a.csv", range(500))):
        (tmp_path / name).write_text("\n".join(["n", *map(str, numbers)]))
    df = files.with_file_order(files.read_csv(spark, str(tmp_path), multiline=False))
    assert_rows(df.select("n", "line_no"), [(str(n), n + 1) for n in range(2000)])


def test_csv_feed_resolves_columns_by_normalized_headers_and_aliases(spark, tmp_path):
    header = (
        f'{BYTE_ORDER_MARK}Entity,Code, YEAR ,"GDP (output, multiple price benchmarks)"'
    )
    (tmp_path / "gdp_feed.csv").write_text(
        f'{header}\r\n"Isle, Old",X,2020,5\r\nAlba,,2021,\r\n'
    )
    expected = [(1, "Isle, Old", "2020", "5", None), (2, "Alba", "2021", None, None)]
    assert_rows(Feeds(spark, str(tmp_path)).read("gdp_feed"), expected)


@pytest.mark.parametrize("extension", ["parquet", "json"])
def test_adds_missing_line_numbers_to_parquet_and_json_feeds(
    spark, tmp_path, extension
):
    schema = "Country string, Year int, Estimate int"
    df = create_local_df(spark, [("Brio", 2020, 5), ("Alba", 2021, 7)], schema)
    df.write.save(str(tmp_path / f"annual_arrivals.{extension}"), extension)
    expected = [(1, "Brio", "2020", "5"), (2, "Alba", "2021", "7")]
    assert_rows(Feeds(spark, str(tmp_path)).read("annual_arrivals"), expected)


@pytest.mark.parametrize(
    ("header", "message"),
    [
        ("country,year", "Missing required columns: estimate"),
        ("country,year,estimate,Year ", "Clashing"),
    ],
)
def test_rejects_header_with_missing_or_duplicate_columns(
    spark, tmp_path, header, message
):
    (tmp_path / "migration_feed.csv").write_text(f"{header}\nAlba,2020\n")
    with pytest.raises(InputError, match=message):
        Feeds(spark, str(tmp_path)).read("migration_feed")


def test_reads_one_tree_per_csv_file_and_one_map_per_json_file(spark, tmp_path):
    for dir_name, text in (
        ("tree_nodes.csv", "name,parent,value\nage,,\n"),
        ("map_documents.json", "{\n}"),
    ):
        (tmp_path / dir_name).mkdir()
        for name in ("a", "b"):
            (tmp_path / dir_name / name).write_text(text)
    feeds = Feeds(spark, str(tmp_path))
    assert feeds.read("tree_nodes").select("tree_id").distinct().count() == 2
    assert_rows(feeds.read("map_documents").select("body"), [("{\n}",), ("{\n}",)])


def test_missing_and_unknown_feeds(spark, tmp_path):
    feeds = Feeds(spark, str(tmp_path), gdp_feed=str(tmp_path / "absent.csv"))
    assert not feeds.has("gdp_feed")
    with pytest.raises(MissingInputError):
        feeds.read("visa_feed")
    assert feeds.lookup().filter("country = 'China'").first().region == "East Asia"
    with pytest.raises(ValueError, match="Unknown feeds: weather"):
        Feeds(spark, weather="weather.csv")


def test_scan_responses_returns_one_row_per_landed_file(spark, tmp_path):
    for source, body in (
        ("flows", '{\n"a": 1}'),
        ("a+b census", "a,b\r\n"),
        ("é 5% off", ""),
    ):
        path = tmp_path / source / "answer"
        path.parent.mkdir()
        path.write_bytes(body.encode())
        os.utime(path, (0, 1_709_251_200))
    responses_df = files.scan_responses(spark, str(tmp_path))
    fetch_metadata = (20240301, datetime(2024, 3, 1))
    expected = [
        ("flows", *fetch_metadata, '{\n"a": 1}'),
        ("a+b census", *fetch_metadata, "a,b\r\n"),
    ]
    expected.append(("é 5% off", *fetch_metadata, None))
    assert_rows(responses_df.select("source", "run_id", "fetched_at", "body"), expected)
    assert responses_df.select("payload_id").distinct().count() == 3
