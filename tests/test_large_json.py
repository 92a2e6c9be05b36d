"""Tests for parsing JSON of arbitrary size, nesting depth and numeric precision. All payloads are synthetic."""

import json
import random
import subprocess
import sys
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from statmart.functions.json_text import element_texts, is_json, member_texts
from statmart.operators import documents
from statmart.operators.maps import geojson_features, with_point_count
from tests import plain_parsing as plain
from tests.awkward_feeds import (
    ENVELOPES,
    EDGE_CASE_JSON,
    generate_edge_case_feeds,
    write_feeds,
)
from tests.compare import assert_rows, collect_rows

EDGE_CASE_FRAGMENTS = [
    *(
        '1,"x":2',
        '1],"x":[2',
        "1}",
        '"abc',
        "01",
        '"\t"',
        '"a\\x" "b"',
        '{"a":1}{"a":1}',
    ),
    *(
        ' [ "a,]\\"" ,\n{"k": ["}"]} , -1.5e3 ] ',
        '{"\\u0061":1,"a":2}',
        '{ "a" : "b" , "c" : [ ] }',
    ),
]
LONG_NUMBER = "9" * 2000
START = datetime(2024, 1, 1, tzinfo=UTC)


def make_nested_array(depth, leaf="1"):
    return "[" * depth + leaf + "]" * depth


# Values rejected by parsers that limit nesting depth, number length or key length.
EXTREME_JSON_VALUES = [
    make_nested_array(33),
    make_nested_array(5000, '"]"'),
    '{"k":' * 5000 + "{}" + "}" * 5000,
    LONG_NUMBER,
    f'{{"{"n" * 60_000}":0.{LONG_NUMBER}e-9999}}',
]


@pytest.fixture
def payloads(feed):
    def build(*bodies):
        rows = (
            (n, n, "gdp", START + timedelta(n), body) for n, body in enumerate(bodies)
        )
        return documents.validate_documents(feed("feed_payloads", *rows))

    return build


def extract_records(validated_df):
    return documents.extract_typed_records(
        documents.record_blocks(documents.find_records(validated_df))
    )


def random_json(rng, depth):
    """Generate JSON text with one deeply nested branch, some large containers and irregular whitespace."""
    if not depth:
        return rng.choice(
            [
                "0",
                "-1.5E+3",
                "null",
                "true",
                '""',
                '"],:{\\"\\\\"',
                '"é😀"',
                "[]",
                "{ }",
            ]
        )
    children = [random_json(rng, depth - 1)]
    children += [
        random_json(rng, rng.choice([0, 0, 0, depth // 2]))
        for _ in range(rng.randrange(3))
    ]
    children += [
        random_json(rng, 0) for _ in range(rng.choice([0] * 12 + [255, 511, 512, 1100]))
    ]
    rng.shuffle(children)
    space = rng.choice(["", " ", "\r\n\t"])
    if rng.random() < 0.5:
        return f"[{space}{f'{space},{space}'.join(children)}{space}]"
    members = (
        f'"k{rng.randrange(2 * len(children))}"{space}:{space}{value}'
        for value in children
    )
    return f"{{{space}{f'{space},'.join(members)}{space}}}"


def test_json_validation_and_splitting_match_python_parser(evaluate):
    rng = random.Random(1)
    generated = [random_json(rng, rng.randrange(1, 14)) for _ in range(200)]
    mutated = [
        text[: (index := rng.randrange(len(text)))] + text[index + 1 :]
        for text in generated
    ]
    values = {
        text: plain.parse_json(text)
        for text in [*EDGE_CASE_JSON, *EDGE_CASE_FRAGMENTS, *generated, *mutated]
    }
    validity_flags = evaluate(F.expr(is_json("x")), list(values))
    assert validity_flags == [value is not plain.INVALID for value in values.values()]
    valid_texts = [text for text, value in values.items() if value is not plain.INVALID]
    results = zip(
        valid_texts,
        *(
            evaluate(F.expr(split("x")), valid_texts)
            for split in (element_texts, member_texts)
        ),
    )
    for text, elements, members in results:
        value = values[text]
        assert (elements and list(map(json.loads, elements))) == (
            value if isinstance(value, list) else None
        )
        parsed = members and {
            name: json.loads(fragment) for name, fragment in members.items()
        }
        assert parsed == (value if isinstance(value, dict) else None)
        assert all(
            fragment in text for fragment in elements or (members or {}).values()
        )


def test_record_extraction_matches_python_reference(payloads):
    values = [
        "0",
        "[]",
        "[1, 2]",
        '{"a": [3]}',
        '"[4]"',
        make_nested_array(8),
        f'{{"b": {make_nested_array(8)}}}',
    ]
    rng = random.Random(2)
    keys = ['"a"', '"b"', '"c"', '""', '"\\u0061"']

    def generate_members():
        return (
            f"{rng.choice(keys)} : {rng.choice(values)}"
            for _ in range(rng.randrange(5))
        )

    bodies = [f" {{ {' , '.join(generate_members())} }} " for _ in range(600)]
    bodies += [random_json(rng, 8) for _ in range(40)]
    unwrapped = enumerate(plain.unwrap_envelope(json.loads(body)) for body in bodies)
    expected = [
        (n, *numbered, name)
        for n, (name, records) in unwrapped
        for numbered in enumerate(records, 1)
    ]
    actual = sorted(collect_rows(extract_records(payloads(*bodies))))
    assert [
        (n, record_no, json.loads(text), name) for n, record_no, name, _, text in actual
    ] == expected
    counts_df = documents.describe_documents(payloads(*bodies)).select(
        "payload_id", "member_count"
    )
    assert_rows(counts_df, enumerate(len(json.loads(body)) for body in bodies))


def test_counts_and_extracts_records_at_extreme_depth_and_length(payloads):
    records = [
        "1e999",
        *EXTREME_JSON_VALUES,
        *map(str, range(1500)),
        *EXTREME_JSON_VALUES * 2,
    ]
    array_json = f"[{' , '.join(records)}]"
    validated_df = payloads(
        array_json,
        f'{{"a":{EXTREME_JSON_VALUES[2]},"b":{array_json},"a":{LONG_NUMBER}}}',
        make_nested_array(5000)[:-1],
    )

    summary_df = documents.describe_documents(validated_df).select(
        "kind", "member_count"
    )
    assert_rows(summary_df, [("array", len(records)), ("object", 2), ("invalid", None)])
    records_df = (
        extract_records(validated_df)
        .filter("payload_id < 2")
        .select("property", "record_no", "record")
    )
    assert_rows(
        records_df,
        [
            (name, *numbered)
            for name in (None, "b")
            for numbered in enumerate(records, 1)
        ],
    )


def test_extracts_many_nested_records_in_linear_time(payloads):
    records_df = extract_records(
        payloads(
            f"[{','.join(make_nested_array(9, str(n)) for n in range(1, 30_001))}]"
        )
    )
    assert (
        records_df.filter("btrim(record, '[]') = string(record_no)").count() == 30_000
    )


def test_records_preserve_values_not_representable_as_double_or_utf8(payloads):
    bodies = [
        "[1e999]",
        r'{"n": 1, "a": [ "\ud800", -1e999 ]}',
        "1e999",
        make_nested_array(101, ""),
    ]
    assert collect_rows(
        extract_records(payloads(*bodies)).select("kind", "record")
    ) == [
        ("number", "1e999"),
        ("string", r'"\ud800"'),
        ("number", "-1e999"),
        ("number", "1e999"),
        ("array", make_nested_array(100, "")),
    ]


def make_padded_feeds(fillers):
    """Return the edge-case feeds plus payloads with each filler as an unrelated member at every nesting level."""
    feeds = generate_edge_case_feeds(seed=7)
    for filler in fillers:
        fields = (
            f'"filler":{filler},"name":"Alba","year":2020,"value":7,"male":2,"in":3'
        )
        for source, (key, *_) in ENVELOPES.items():
            body = f'{{"{key}":[{{{fields},"subcategories":[{{{fields}}},{{}}]}},{{}}],"filler":{filler}}}'
            feeds["feed_payloads"].append(
                (-len(feeds["feed_payloads"]), 0, source, START, body)
            )
        feature = f'{{{fields},"properties":{{{fields}}},"geometry":{{{fields},"type":"Point","coordinates":[1, 2]}}}}'
        body = f'{{{fields},"features":[{feature},{{}}]}}'
        feeds["map_documents"].append((-len(feeds["map_documents"]), body))
    return feeds


def test_preserves_raw_coordinate_text(feed):
    shapes = [make_nested_array(5000), f"[ {LONG_NUMBER}, 1.50, 1e999 ]"]
    features = [f'{{"geometry": {{"coordinates": {shape}}}}}' for shape in shapes]
    body = f'{{"features": [{",".join([*features, make_nested_array(2000)])}]}}'
    features_df = geojson_features(feed("map_documents", (7, body)))
    assert_rows(
        features_df.select("feature_no", "coordinates"), enumerate([*shapes, None], 1)
    )


def test_counts_points_regardless_of_coordinate_formatting(feed):
    counts = {
        "[ ]": 0,
        "[[\r\n\t], [ 1, 2 ], []]": 1,
        '["[1]", "[2]*"]': 1,
        '"[1]"': 0,
        make_nested_array(5000): 1,
    }
    features = ",".join(
        f'{{"geometry": {{"coordinates": {shape}}}}}' for shape in counts
    )
    features_df = with_point_count(
        geojson_features(feed("map_documents", (7, f'{{"features": [{features}]}}')))
    )
    assert_rows(features_df.select("coordinates", "point_count"), counts.items())


def test_extracts_all_features_from_140_mb_geojson_unless_truncated(spark):
    feature_expr = """'{"properties":{"name":"n' || n || '","note":"' || repeat('x', 100000) || '"}}'"""
    body_expr = f"""'{{"features":[' || array_join(transform(sequence(1, id), n -> {feature_expr}), ',') || ']'"""
    for suffix, count in (("}", 1400), ("", 0)):
        maps_df = spark.range(1400, 1401).selectExpr(
            "id AS document_id", f"{body_expr} || '{suffix}' AS body"
        )
        expected = [
            (feature_no, f"n{feature_no}") for feature_no in range(1, count + 1)
        ]
        assert_rows(geojson_features(maps_df).select("feature_no", "name"), expected)


@pytest.mark.parametrize("input_format", ["json", "csv"])
def test_writes_response_over_128_mib_as_csv_with_small_heap(tmp_path, input_format):
    numbers, note = range(600_000), "x" * 220
    lines = [f"{number},{note}" for number in numbers]
    body = "\n".join(["n,note", *lines])
    if input_format == "json":
        body = json.dumps({"rows": [{"n": number, "note": note} for number in numbers]})
    assert len(body) > 128 << 20
    source = ("big", True, "file:x", "big.csv", input_format, "csv", None)
    write_feeds(
        tmp_path,
        {"feed_payloads": [(1, 1, "big", START, body)], "feed_sources": [source]},
    )

    spark_conf = {
        "spark.master": "local[2]",
        "spark.driver.memory": "1800m",
        "spark.sql.shuffle.partitions": 8,
    }
    script = f"from statmart import cli; cli.start_session(settings={spark_conf}); raise SystemExit(cli.main())"
    command = [
        sys.executable,
        "-c",
        script,
        "ingest",
        "--datasets",
        tmp_path / "out",
        "--feeds",
        tmp_path,
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)

    files = [
        path.read_text().splitlines()
        for path in sorted(tmp_path.glob("out/current/*/*/*/part*"))
    ]
    assert len(files) > 1 and all(file_lines[0] == "n,note" for file_lines in files)
    assert [line for file_lines in files for line in file_lines[1:]] == lines
