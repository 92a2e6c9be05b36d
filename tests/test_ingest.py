"""Tests for the ingest job's output datasets and versions, using synthetic valid and malformed responses."""

import csv
import io
import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmart.errors import InputError
from statmart.functions.csv_text import join_lines, split_cells, split_lines
from statmart.functions.json_values import first_integer, first_text
from statmart.operators import envelopes
from statmart.operators.documents import explode_block_records, validate_documents
from statmart.operators.responses import csv_outputs
from statmart.plans.ingest import Ingest
from statmart.sources.csv_bundles import CsvBundles
from statmart.sources.tables import VersionedTable
from tests.compare import assert_rows
from tests.faults import fail_first_task_attempt

START = datetime(2024, 1, 1, tzinfo=UTC)


@pytest.fixture
def payloads(feed):
    """Return a factory that builds payloads from (source, body) pairs, fetched on consecutive days."""

    def build(*responses):
        rows = (
            (n, n, source, START + timedelta(days=n), body)
            for n, (source, body) in enumerate(responses)
        )
        return feed("feed_payloads", *rows)

    return build


@pytest.fixture
def sources(feed):
    """Return a factory that builds enabled sources from (input format, output format, headers) tuples."""

    def build(**source_configs):
        rows = (
            (name, True, "file:x", "out", *config)
            for name, config in source_configs.items()
        )
        return feed("feed_sources", *rows)

    return build


def read_part_files(directory):
    return [
        path.read_text().removesuffix("\n")
        for path in sorted(Path(directory).glob("part*"))
    ]


def read_current_texts(ingest):
    return {
        source: text
        for source, folder in ingest.current_folders().items()
        for text in read_part_files(folder)
    }


def test_writes_each_source_in_configured_format(spark, tmp_path, payloads, sources):
    cases = {
        "gdp": (
            ("json", "csv", ["year", "country", "unit"]),
            '{"data": [{"countrycode": "A, B", "year": "2020", "rgdpe": 5}]}',
            'year,country,unit\n2020,"A, B",',
        ),
        "flows": (
            ("json", "csv", None),
            '{"migration": [{"year": 2020, "arrivals": 10, "departures": 4, "net": 0},'
            ' {"in": 10, "out": 4}]}',
            "year,arrivals,departures,net_migration\n2020,10,4,6\n,10,4,0",
        ),
        "radar": (
            ("json", "csv", None),
            '{"z": 1, "y": [{"k": 1}, {"j": 2}], "a": [2]}',
            'k\n1\n""',
        ),
        "notes": (("json", "csv", None), "<html>", "value\n<html>"),
        "ports": (
            ("csv", "csv", ["b", "a", "c"]),
            'a,b,a\r\n1,"x ""y""",2\r\n',
            'b,a,c\n"x ""y""",2,',
        ),
        "census": (
            ("csv", "json", ["ignored"]),
            "a,b\n1,2\n3",
            '{"a":"1","b":"2"}\n{"a":"3","b":null}',
        ),
        "quiet": (("csv", "json", None), "", ""),
        "treemap": (
            ("json", "csv", None),
            '{"categories": [{"subcategories": []}, {"name": "a", "subcategories": [{"name": "b"}, 7]}]}',
            "category_no,child_no,category,subcategory,value\n2,1,a,b,\n2,2,a,,",
        ),
        "outline": (
            ("json", "json", None),
            '{"features": [ 1 ]}',
            '{"features": [ 1 ]}',
        ),
        "indicators": (
            ("json", "json", None),
            '{"dataset": [{"value": 1.5}]}',
            '{"indicator":"","value":1.5,"year":null}',
        ),
    }
    ingest = Ingest(spark, str(tmp_path))
    ingest.run(
        payloads(*((name, body) for name, (_, body, _) in cases.items())),
        sources(**{name: config for name, (config, _, _) in cases.items()}),
    )
    assert read_current_texts(ingest) == {
        name: expected for name, (_, _, expected) in cases.items()
    }


def test_latest_successful_payload_is_current_and_history_is_versioned(
    spark, tmp_path, payloads, sources
):
    payloads_df = payloads(
        ("ports", "n\n1"), ("ports", "n\n2"), ("ports", "n\n"), ("ports", None)
    )
    ingest = Ingest(spark, str(tmp_path), transforms={})
    sources_df = sources(ports=("csv", "csv"))
    ingest.run(payloads_df.filter("payload_id > 0"), sources_df)
    status_df = ingest.run(payloads_df, sources_df)

    assert_rows(
        status_df.select("status"),
        [("ok",), ("ok",), ("no_records",), ("fetch_failed",)],
    )
    assert read_current_texts(ingest) == {"ports": "n\n2"}
    versions = [
        ("2024-01-01T00-00-00-000Z", "n\n1"),
        ("2024-01-02T00-00-00-000Z", "n\n2"),
    ]
    for days, expected in ((90, versions), (91, versions[1:])):
        exported = []
        for version in ingest.versions(
            "ports", now=START + timedelta(days=days)
        ).collect():
            export_dir = tmp_path / f"{days}-{version.version_label}"
            ingest.export(version.payload_id, str(export_dir))
            exported.append((version.version_label, *read_part_files(export_dir)))
        assert sorted(exported) == expected
    with pytest.raises(InputError, match="has not been saved"):
        ingest.export(2, str(tmp_path / "refused"))


def test_splits_large_response_into_ordered_files_with_headers(
    spark, tmp_path, payloads, sources
):
    numbers = range(1, 1301)
    children = [[], [{"name": "x"}, {"name": "y"}]]
    tree = json.dumps(
        {
            "categories": [
                {"name": n, "subcategories": children[n % 3 > 0]} for n in numbers
            ]
        }
    )
    payloads_df = payloads(
        ("treemap", tree),
        ("ports", "\r\n\r\n".join(["n", *(f'"{n}\n"' for n in numbers)])),
    )
    sources_df = sources(
        treemap=("json", "csv", ["category_no", "subcategory"]), ports=("csv", "csv")
    )
    ingest = Ingest(spark, str(tmp_path), records_per_file=500)
    status_df = ingest.run(
        fail_first_task_attempt(payloads_df.union(payloads_df)), sources_df
    )

    expected = {
        "treemap": [[str(n), child] for n in numbers if n % 3 for child in "xy"],
        "ports": [[f"{n}\n"] for n in numbers],
    }
    assert dict(status_df.select("source", "record_count").collect()) == {
        "treemap": 1734,
        "ports": 1300,
    }
    for source, folder in ingest.current_folders().items():
        files = [
            list(csv.reader(io.StringIO(text))) for text in read_part_files(folder)
        ]
        assert len(files) == 3 and files[0][0] == files[1][0] == files[2][0]
        assert [record for records in files for record in records[1:]] == expected.pop(
            source
        )
    assert not expected


def test_small_batch_is_parallelized_and_matches_large_batch_output(
    spark, tmp_path, payloads, sources, configure
):
    responses = [
        ("flows", json.dumps({"migration": [{"in": n}] * n})) for n in range(1, 41)
    ]
    run_args = payloads(*responses), sources(flows=("json", "csv", ["arrivals"]))
    for name, threshold in (("small", "10m"), ("large", -1)):
        configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
        ingest = Ingest(spark, str(tmp_path / name))
        assert_rows(
            ingest.run(*run_args).select("payload_id", "record_count"),
            [(n, n + 1) for n in range(40)],
        )
        assert read_current_texts(ingest) == {"flows": "arrivals" + "\n40" * 40}
    assert len(list(tmp_path.glob("small/lines/*/part*"))) >= min(
        spark.sparkContext.defaultParallelism, 2
    )


def test_ignores_lines_without_committed_status(
    spark, tmp_path, payloads, sources, monkeypatch
):
    ingest = Ingest(spark, str(tmp_path), transforms={})
    run_args = payloads(("ports", "n\n1")), sources(ports=("csv", "csv"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedTable, "append", lambda *args: 1 / 0)
        ingest.run(*run_args)
    assert_rows(ingest.run(*run_args).select("record_count"), [(1,)])
    assert read_current_texts(ingest) == {"ports": "n\n1"}


def test_ingests_selected_sources_with_custom_transform(
    spark, tmp_path, payloads, sources
):
    transform = envelopes.envelope_transform(
        "ships", name=first_text("name", "vessel"), crew=first_integer("crew")
    )
    ingest = Ingest(
        spark, str(tmp_path), {**envelopes.TRANSFORMS, "harbour": transform}
    )
    payloads_df = payloads(
        ("harbour", '{"ships": [{"vessel": "Tern", "crew": "12"}]}'), ("radar", "[1]")
    )

    unknown_source_df = ingest.run(
        payloads_df, sources(radar=("json", "csv")), ["harbour"]
    )
    known_source_df = ingest.run(
        payloads_df,
        sources(radar=("json", "csv"), harbour=("json", "csv")),
        ["harbour"],
    )

    assert_rows(
        unknown_source_df.select("status", "record_count"), [("unknown_source", None)]
    )
    assert_rows(known_source_df.select("status", "record_count"), [("ok", 1)])
    assert read_current_texts(ingest) == {"harbour": "name,crew\nTern,12"}


def test_envelope_mismatch_falls_back_to_default_unwrapping(payloads):
    documents_df = validate_documents(
        payloads(("radar", '{"indicators": 5, "rows": [7, 8]}'))
    )
    blocks_df = envelopes.envelope_blocks(documents_df, envelopes.RADAR)
    assert envelopes.reshape(blocks_df, envelopes.RADAR).isEmpty()
    assert_rows(
        explode_block_records(blocks_df).select("property", "element"),
        [("rows", "7"), ("rows", "8")],
    )


def test_parses_numeric_strings_with_surrounding_whitespace(payloads):
    body = (
        '{"migration": [{"arrivals": "\N{NO-BREAK SPACE}12.9 ", "departures": "+2"}]}'
    )
    blocks_df = envelopes.envelope_blocks(
        validate_documents(payloads(("flows", body))), envelopes.FLOWS
    )
    assert_rows(
        envelopes.reshape(blocks_df, envelopes.FLOWS), [(0, 1, None, 12, 2, 10)]
    )


def test_bundles_are_plain_csv_and_only_overwritten_by_nonempty_input(
    spark, tmp_path, payloads, sources
):
    bundles = CsvBundles(spark, str(tmp_path), bundle_bytes=100)
    sources_df = sources(ports=("csv", "csv", ["b", "a"]))
    bundles.save(csv_outputs(payloads(("ports", "a,b\nold,old")), sources_df))
    payloads_df = payloads(*(("ports", f'a,b\n{n},"x\ny"\n2') for n in range(30)))
    output_dir = bundles.save(csv_outputs(payloads_df, sources_df))
    assert bundles.save(csv_outputs(payloads(("ports", "a,b\n")), sources_df)) is None

    paths = list(Path(output_dir).glob("source=ports/*/part*"))
    files = [list(csv.reader(io.StringIO(path.read_text()))) for path in paths]
    assert len(files) > 1 and len({path.parent for path in paths}) == 1
    assert all(lines[0] == ["b", "a"] for lines in files)
    expected = [
        (n, *record)
        for n in range(30)
        for record in ((1, ["x\ny", str(n)]), (2, ["", "2"]))
    ]
    assert sorted(line for lines in files for line in lines[1:]) == sorted(
        cells for *_, cells in expected
    )
    assert_rows(bundles.read().select("payload_id", "record_no", "cells"), expected)


def test_csv_text_round_trips_even_with_very_long_cells(evaluate):
    tables = [
        [["", ""], ['"', '""'], ["a\r", "\nb"]],
        [[""], [" "]],
        [['",\n' * 200_000, "x" * 500_000]],
    ]
    round_trip_expr = (
        f"transform({split_lines(join_lines('x'))}, line -> {split_cells('line')})"
    )
    assert evaluate(F.expr(round_trip_expr), tables, "array<array<string>>") == tables
