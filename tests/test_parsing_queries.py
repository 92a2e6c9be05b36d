"""Tests comparing the response-parsing queries with Python's standard CSV and JSON parsers."""

import json
import re
from collections import defaultdict
from datetime import UTC

import pytest

from statmart.functions.cells import WHITE_SPACE
from statmart.queries import ingest, loads
from tests import plain_parsing as plain
from tests.compare import assert_rows, collect_rows


def parse_year(record):
    return plain.first_integer(record, "year", bits=32, default=None)


def parse_net_migration(record):
    operands = [
        0 if record[name] in (None, "") else plain.parse_decimal(record[name])
        for name in ("arrivals", "departures")
        if isinstance(record, dict) and name in record
    ]
    is_valid = len(operands) == 2 and all(
        number is not None and abs(number) < 2**63 for number in operands
    )
    return plain.first_integer(
        record, "net", default=int(operands[0] - operands[1]) if is_valid else 0
    )


def leading_integer(cell):
    match = re.match(r"[+-]?[0-9]+", cell.strip(WHITE_SPACE))
    return int(match[0]) if match and abs(int(match[0])) < 2**63 else 0


def fetched_at(response):
    return response["fetched_at"].astimezone(UTC).replace(tzinfo=None)


def to_canonical_json(value):
    """Serialize to JSON with sorted keys and integers as floats, so equal values compare equal as text."""
    return json.dumps(json.loads(json.dumps(value), parse_int=float), sort_keys=True)


NORMALIZATION_CASES = {
    "age_sex": (
        ingest.normalize_age_sex,
        lambda record: (
            plain.first_text(record, "age_group", "ageGroup"),
            *(
                plain.first_integer(record, name, name.title())
                for name in ("male", "female", "total")
            ),
        ),
    ),
    "gdp": (
        ingest.normalize_gdp,
        lambda record: (
            plain.first_text(record, "country", "countrycode"),
            parse_year(record),
            plain.first_float(record, "rgdpe", "gdp"),
            plain.first_float(record, "pop", "population"),
        ),
    ),
    "indicators": (
        ingest.normalize_indicators,
        lambda record: (
            plain.first_text(record, "indicator"),
            plain.first_float(record, "value"),
            parse_year(record),
        ),
    ),
    "flows": (
        ingest.normalize_flows,
        lambda record: (
            parse_year(record),
            plain.first_integer(record, "arrivals", "in"),
            plain.first_integer(record, "departures", "out"),
            parse_net_migration(record),
        ),
    ),
    "radar": (
        ingest.normalize_radar_categories,
        lambda record: (
            plain.first_text(record, "name", "category"),
            plain.first_float(record, "value"),
        ),
    ),
}


def read_envelopes(data_dir, source):
    for response in plain.read_fetched_responses(data_dir, source=source):
        records = plain.get_array(
            plain.parse_json(response["body"]), plain.ENVELOPE_KEYS[source]
        )
        yield response["payload_id"], records or []


@pytest.mark.parametrize("source", NORMALIZATION_CASES)
def test_normalize_envelope_records(spark, data_dir, source):
    query, normalize_record = NORMALIZATION_CASES[source]
    expected = [
        (payload_id, record_no, *normalize_record(record))
        for payload_id, records in read_envelopes(data_dir, source)
        for record_no, record in enumerate(records, 1)
    ]
    assert expected
    assert_rows(query(spark, data_dir), expected)


def test_flatten_categories(spark, data_dir):
    expected = [
        (payload_id, *row)
        for payload_id, categories in read_envelopes(data_dir, "treemap")
        for row in plain.flatten_categories(categories)
    ]
    assert_rows(ingest.flatten_categories(spark, data_dir), expected)


def test_parse_json_payloads(spark, data_dir):
    expected = []
    for response in plain.read_fetched_responses(data_dir, input_format="json"):
        value = plain.parse_json(response["body"])
        member_count = len(value) if isinstance(value, dict | list) else None
        raw_text = response["body"] if value is plain.INVALID else None
        expected.append(
            (response["payload_id"], plain.kind(value), member_count, raw_text)
        )
    assert_rows(ingest.parse_json_payloads(spark, data_dir), expected)


def test_unwrap_records(spark, data_dir):
    expected = []
    for response in plain.read_fetched_responses(data_dir, input_format="json"):
        value = plain.parse_json(response["body"])
        envelope_key, records = (
            (None, [value])
            if response["output_format"] == "json"
            else plain.unwrap_envelope(value)
        )
        for record_no, record in enumerate(records, 1):
            text = (
                response["body"]
                if record is plain.INVALID
                else to_canonical_json(record)
            )
            expected.append(
                (
                    response["payload_id"],
                    record_no,
                    envelope_key,
                    plain.kind(record),
                    text,
                )
            )
    actual = [
        (
            *keys,
            json_type,
            text if json_type == "invalid" else to_canonical_json(json.loads(text)),
        )
        for *keys, json_type, text in collect_rows(
            ingest.unwrap_records(spark, data_dir)
        )
    ]
    assert sorted(actual) == sorted(expected)


def test_scan_csv_payloads(spark, data_dir):
    expected = []
    for response in plain.read_fetched_responses(data_dir, input_format="csv"):
        header, records = plain.parse_csv(response["body"])
        for record_no, cells in enumerate(records, 1):
            for column_no, (name, cell) in enumerate(
                zip(header, cells + [""] * len(header)), 1
            ):
                expected.append(
                    (
                        response["payload_id"],
                        record_no,
                        column_no,
                        name or None,
                        cell or None,
                    )
                )
    assert_rows(ingest.scan_csv_payloads(spark, data_dir), expected)


def test_save_feed_csv(spark, data_dir):
    expected = []
    for response in plain.read_fetched_responses(
        data_dir, input_format="csv", output_format="csv"
    ):
        header, records = plain.parse_csv(response["body"])
        for record_no, cells in enumerate(
            records if plain.ingest_status(response)[0] == "ok" else [], 1
        ):
            cells_by_column = dict(zip(header, cells + [""] * len(header)))
            for column_no, name in enumerate(response["headers"] or cells_by_column, 1):
                cell = cells_by_column.get(name) or None
                expected.append(
                    (response["payload_id"], record_no, column_no, name or None, cell)
                )
    assert_rows(ingest.save_feed_csv(spark, data_dir), expected)


def test_validate_csv_headers(spark, data_dir):
    responses = [
        response
        for response in plain.read_responses(data_dir)
        if response["source"] == "migration"
    ]
    expected = [
        (response["payload_id"], *plain.header_status(response["body"]))
        for response in responses
    ]
    assert_rows(ingest.validate_csv_headers(spark, data_dir), expected)


def test_landed_csv_to_warehouse(spark, data_dir):
    estimates = defaultdict(list)
    for response in plain.read_fetched_responses(data_dir, source="migration"):
        header, records = plain.parse_csv(response["body"])
        for cells in (
            records if plain.header_status(response["body"])[0] == "ok" else []
        ):
            record = defaultdict(
                str, zip((name.strip().lower() for name in header), cells)
            )
            country = record["country"].strip(WHITE_SPACE)
            year = leading_integer(record["year"])
            if country and 2013 <= year <= 2026:
                estimates[country, year].append(leading_integer(record["estimate"]))
    expected = [(*key, len(values), sum(values)) for key, values in estimates.items()]
    assert_rows(loads.landed_csv_to_warehouse(spark, data_dir), expected)


def test_ingest_sources_run(spark, data_dir):
    expected = [
        (
            response["payload_id"],
            response["run_id"],
            response["source"],
            *plain.ingest_status(response),
        )
        for response in plain.read_responses(data_dir)
    ]
    assert_rows(ingest.ingest_sources_run(spark, data_dir), expected)


def test_current_datasets(spark, data_dir):
    versions_by_source = defaultdict(list)
    for response in plain.read_responses(data_dir):
        status, record_count = plain.ingest_status(response)
        if status == "ok":
            version = (
                fetched_at(response),
                response["payload_id"],
                response["output_file"],
                record_count,
            )
            versions_by_source[response["source"]].append(version)
    expected = [
        (source, *max(versions), len(versions))
        for source, versions in versions_by_source.items()
    ]
    assert_rows(ingest.current_datasets(spark, data_dir), expected)


def test_ingest_run_summary(spark, data_dir):
    responses_by_run = defaultdict(list)
    for response in plain.read_responses(data_dir):
        responses_by_run[response["run_id"]].append(response)
    expected = []
    for run_id, responses in responses_by_run.items():
        started_at = min(map(fetched_at, responses))
        success_count = sum(
            plain.ingest_status(response)[0] == "ok" for response in responses
        )
        expected.append(
            (
                run_id,
                started_at,
                success_count,
                len(responses) - success_count,
                len(responses),
            )
        )
    assert_rows(ingest.ingest_run_summary(spark, data_dir), expected)


def test_ingest_geojson_features(spark, data_dir):
    def count_points(coordinates):
        nested_arrays = [item for item in coordinates or [] if isinstance(item, list)]
        return (
            sum(map(count_points, nested_arrays))
            if nested_arrays
            else int(bool(coordinates))
        )

    expected = []
    for document in plain.read_table(data_dir, "map_documents"):
        features = plain.get_array(plain.parse_json(document["body"]), "features") or []
        for feature_no, feature in enumerate(features, 1):
            coordinates = plain.get_member(feature, "geometry", "coordinates")
            attributes = plain.get_member(
                feature, "properties", "name"
            ), plain.get_member(feature, "geometry", "type")
            text = None if coordinates is None else to_canonical_json(coordinates)
            expected.append(
                (
                    document["document_id"],
                    feature_no,
                    *attributes,
                    text,
                    count_points(coordinates),
                )
            )
    actual = [
        (*feature, text and to_canonical_json(json.loads(text)), point_count)
        for *feature, text, point_count in collect_rows(
            ingest.ingest_geojson_features(spark, data_dir)
        )
    ]
    assert sorted(actual) == sorted(expected)
