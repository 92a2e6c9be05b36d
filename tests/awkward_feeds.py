"""Small synthetic test feeds with frequent edge-case values, ties and malformed documents."""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from statmart.session import parse_schema
from statmart.sources.feeds import FEED_SCHEMAS

VALID_COUNTRIES = ["Alba", "Brio", "Cora", "Dune", "Eyre", "Fenn", "TOTAL"]
EDGE_CASE_COUNTRIES = [
    *(
        None,
        "",
        " \t",
        "\xa0",
        "Alba ",
        "\N{ZERO WIDTH NO-BREAK SPACE}Alba\N{LINE SEPARATOR}",
        "alba",
    ),
    *(
        "Total",
        " TOTAL",
        "South Africa",
        "Norvia",
        " europe ",
        "Caf\xe9",
        "Cafe\N{COMBINING ACUTE ACCENT}",
    ),
    *('Isle, "Old"', "Two\nLines", "Two\r\nLines", "Back\\slash", "#hash", "100%"),
    *("\N{EARTH GLOBE AMERICAS}", "\N{FULLWIDTH LATIN CAPITAL LETTER A}"),
]
EDGE_CASE_YEARS = [
    *(
        None,
        "",
        " ",
        "2019 P",
        "2019.0",
        "2019.5",
        "2.02e3",
        "FY2019",
        "2020-07",
        "+2021",
        "02022",
    ),
    *("\xa02023", "2012", "2026", "2027", "-5", "0", "2147483647", "99999999999"),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        "  ",
        "0",
        "-0",
        "-3",
        "-2500",
        "+7",
        "007",
        "12.7",
        ".5",
        "5.",
        "1,234",
        "1e3",
        "1.2E+03",
    ),
    *(
        "1e",
        "42*",
        "<5",
        "..",
        "n/a",
        "NaN",
        "Infinity",
        "0x10",
        "1d",
        "\t42\n",
        "0.005",
        "-0.005",
        "0.0625",
    ),
    *(
        "2.675",
        "999999",
        "1250",
        "1125000",
        "1e999",
        "1e-400",
        "9" * 24,
        "\N{ARABIC-INDIC DIGIT FIVE}",
    ),
]
VISAS = [
    "Citizens",
    "Visitor",
    "Work",
    "Student",
    "Resident",
    "Other",
    "TOTAL",
    "work",
    " Work",
    "",
    None,
]
AGES = [
    "0-4 years",
    "5-9 years",
    " 25-29 years",
    "65-69 years",
    "65+ years",
    "70-74 years",
    "75+ years",
]
EDGE_CASE_AGES = ["20-29", "70+", "80-84 years", "TOTAL", "", None]

# Delivery times that share dates, straddle UTC midnight and fall exactly 90 days before the latest delivery.
LAST_DELIVERY_TIME = datetime(2024, 6, 8, 2, 30, tzinfo=UTC)
DELIVERY_TIMES = [
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2024, 1, 2, tzinfo=UTC),
    LAST_DELIVERY_TIME - timedelta(days=90, microseconds=1),
    LAST_DELIVERY_TIME - timedelta(days=90),
    datetime(2024, 5, 1, 6, 30, 0, 250000, tzinfo=UTC),
    LAST_DELIVERY_TIME,
]

ENVELOPES = {
    "age_sex": (
        "results",
        ["age_group", "ageGroup"],
        ["male", "Male", "female", "Female", "total", "Total"],
    ),
    "gdp": (
        "data",
        ["country", "countrycode"],
        ["year", "rgdpe", "gdp", "pop", "population"],
    ),
    "indicators": ("dataset", ["indicator"], ["value", "year"]),
    "flows": ("migration", [], ["year", "arrivals", "in", "departures", "out", "net"]),
    "radar": ("indicators", ["name", "category"], ["value"]),
    "treemap": ("categories", ["name"], ["value"]),
}
JSON_NUMBERS = [
    *(0, 5, -8, 2.75, -0.5, 2020, 2**62 + 1, 1e30),
    *("12", " 7.9 ", "0", "1e2", "", "n/a", None, True, [1]),
]
EDGE_CASE_JSON = [
    *(None, "", " ", "null", "false", " 404 ", '"text"', '"[1]"', "[]", "{}"),
    *(
        '[1,"a",null,[2],{"k":true},-1.50]',
        '{"z":1,"y":[{"k":1}],"a":[2]}',
        '{"b":[],"a":[1]}',
    ),
    *('{"s":"[1]","t":{"u":[1]}}', '{"a.b\\"":[1],"":[2]}'),
    *(
        '{"a":[1],"b":[2],"a":0}',
        '{"a":0,"b":[2],"a":[3]}',
        '{"results":"[{}]","data":{},"dataset":null}',
    ),
    *(
        '{"results":[{"male":1,"male":2},7,"{\\"male\\":3}",null]}',
        '{"categories":[{"subcategories":[]}]}',
    ),
    *('{"data":[{"year":1}]} trailing', "1,2", "1] ", "{'a':[1]}", "[NaN]", "[1,]"),
    *('{"data":[{"year":20', "<html>"),
]
CSV_HEADERS = [
    *("country,year,estimate", "estimate,country,year", " Country ,YEAR,estimate,visa"),
    *(
        '"country",year,estimate',
        "country,year,estimate,estimate",
        "country,year,estimate,Year ",
    ),
    *("country,period", "year,,estimate"),
]
SOURCES = [
    (
        "migration",
        True,
        "file:migration",
        "migration.csv",
        "csv",
        "csv",
        ["country", "year", "estimate"],
    ),
    ("ports", True, "file:ports", "ports.csv", "csv", "csv", None),
    ("census", True, "file:census", "census.json", "csv", "json", None),
    ("retired", False, "file:retired", "retired.csv", "csv", "csv", None),
    ("unlinked", True, " ", "unlinked.csv", "csv", "csv", None),
    ("bulletin", True, "file:bulletin", "bulletin.csv", "json", "csv", None),
    ("outlines", True, "file:outlines", "outlines.json", "json", "json", None),
    ("tariffs", True, "file:tariffs", "tariffs.xml", "json", "xml", None),
    *(
        (source, True, f"file:{source}", f"{source}.csv", "json", "csv", None)
        for source in ENVELOPES
    ),
]
REGION_LOOKUP = [
    ("Alba", "North Norvia", "Norvia", "Alba Union"),
    ("Brio", "Norvia", "Norvia", None),
    ("Cora", None, "Sudia", "Alba Union"),
    ("Dune", "ALL", None, "Dune"),
    ("Nowhere", "Far", "Away", "Eyre"),
]


def write_feeds(output_dir: Path, feeds: Mapping[str, Sequence[tuple]]) -> str:
    """Write each feed as a single Parquet file and return the output directory."""
    for name, rows in feeds.items():
        write_rows(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_rows(path: Path, feed_name: str, rows: Sequence[tuple]) -> None:
    """Write rows to a Parquet file using the feed's schema."""
    schema = to_arrow_schema(parse_schema(FEED_SCHEMAS[feed_name].schema))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def generate_edge_case_feeds(seed: int) -> dict[str, list[tuple]]:
    """Generate the rows for every feed, keyed by feed name."""
    rng = _RandomRowGenerator(seed)
    return {
        "migration_feed": rng.lines(
            (*rng.figure(), rng.choice(VISAS), None) for _ in range(400)
        ),
        "annual_arrivals": rng.lines(rng.figure() for _ in range(400)),
        "snapshot_rows": rng.lines(
            (
                rng.choice(DELIVERY_TIMES),
                rng.choice(DELIVERY_TIMES),
                rng.place(),
                rng.year(2022),
                rng.number(1),
            )
            for _ in range(250)
        ),
        "age_sex_feed": [rng.movement() for _ in range(300)],
        "gdp_feed": rng.lines(rng.output() for _ in range(400)),
        "visa_feed": rng.lines(
            (rng.choice(VISAS), rng.place(), rng.number()) for _ in range(400)
        ),
        "tree_nodes": rng.lines(
            node for tree_id in range(40) for node in rng.tree(tree_id)
        ),
        "map_documents": list(
            enumerate([*(rng.map_document() for _ in range(12)), *EDGE_CASE_JSON])
        ),
        "feed_payloads": rng.payloads(),
        "feed_sources": SOURCES,
        "load_runs": [rng.job_report(log_id) for log_id in range(80)],
        "country_lookup": REGION_LOOKUP,
    }


class _RandomRowGenerator(random.Random):
    def either(self, default: object, alternatives: Sequence) -> object:
        return self.choice(alternatives) if self.random() < 0.35 else default

    def lines(self, rows) -> list[tuple]:
        rows = list(rows)
        line_numbers = self.sample(range(-50, 10**12), len(rows))
        return [(line_no, *row) for line_no, row in zip(line_numbers, rows)]

    def place(self) -> str | None:
        return self.either(self.choice(VALID_COUNTRIES), EDGE_CASE_COUNTRIES)

    def year(self, min_year: int = 2013) -> str | None:
        return self.either(str(self.randint(min_year, 2023)), EDGE_CASE_YEARS)

    def number(self, max_multiplier: int = 12) -> str | None:
        return self.either(
            str(self.randint(0, max_multiplier) * 125), EDGE_CASE_NUMBERS
        )

    def figure(self) -> tuple:
        return self.place(), self.year(), self.number()

    def movement(self) -> tuple:
        direction = self.either("Arrivals", ["Arrivals ", "Net", None])
        sex = self.choice(["Male", "Female", " Female", "male", "TOTAL", "", None])
        return (
            direction,
            self.either(self.choice(AGES), EDGE_CASE_AGES),
            sex,
            self.year(2022),
            self.number(),
        )

    def output(self) -> tuple:
        gdp = self.either(
            str(self.randint(1, 99) * 125 * 10 ** self.randint(0, 10)),
            EDGE_CASE_NUMBERS,
        )
        return (
            self.either(self.place(), ["Alba Union"]),
            self.year(),
            gdp,
            self.number(),
        )

    def tree(self, tree_id: int) -> list[tuple]:
        names = [
            "age",
            "20-29 years",
            "30-39 or 40-49",
            *(f"node {n}" for n in range(self.randint(0, 25))),
        ]
        names = names[: self.randint(1, len(names))]
        parents = [self.choice([None, ""])]
        parents += [
            self.either(names[index - 1], names[: min(index, 2)])
            for index in range(1, len(names))
        ]
        edge_case_leaves = [
            (self.choice([None, "", " ", "twin"]), "age") for _ in range(tree_id % 7)
        ]
        edges = [*zip(names, parents), *edge_case_leaves]
        cycle = [("x", "y"), ("y", "x"), ("z", "y")]
        invalid_edges = [
            [("x", None)],
            [("x", "absent")],
            [("age", "age")],
            cycle,
            [("x", "x")],
        ]
        return [
            (tree_id, name, parent, self.number())
            for name, parent in edges + self.either([], invalid_edges)
        ]

    def map_document(self) -> str:
        shapes = [
            None,
            [],
            [1.5, -2],
            [[[0, 1e-7], [2.25, 3]], []],
            [[[[1, 2], [3, 4]]], [[[5, 6]]]],
        ]
        features = [
            {
                "properties": self.either(
                    {"name": self.place()}, [None, {}, {"name": self.place()}]
                ),
                "geometry": self.either(
                    {"type": "Shape", "coordinates": self.choice(shapes)}, [None, {}]
                ),
            }
            for _ in range(self.randint(0, 8))
        ]
        features += self.either([], [[None], [3]])
        text = json.dumps({"features": features}, indent=self.choice([None, 1]))
        return self.either(text, [text[:-1], text + "}", text])

    def record(self, source: str, nested: bool = False) -> dict:
        _, text_fields, numeric_fields = ENVELOPES[source]
        record = {name: self.place() for name in text_fields}
        record |= {name: self.choice(JSON_NUMBERS) for name in numeric_fields}
        if source == "treemap" and not nested:
            children = [
                self.record(source, nested=True) for _ in range(self.randint(0, 3))
            ]
            record["subcategories"] = self.either(children, [None])
        return {name: value for name, value in record.items() if self.random() < 0.75}

    def csv_body(self) -> str:
        def escape_field(value: str | None) -> str:
            value = value or ""
            return (
                '"' + value.replace('"', '""') + '"'
                if set(value) & set(',"\r\n')
                else value
            )

        rows = [
            (*self.figure(), "9")[: self.randint(1, 4)]
            for _ in range(self.randint(0, 12))
        ]
        records = [",".join(map(escape_field, row)) for row in rows]
        prefix = self.choice(["", "\n", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        line_break = self.choice(["\n", "\r\n"])
        return prefix + line_break.join(
            [self.choice(CSV_HEADERS), *records, *self.choice([[], [""]])]
        )

    def payloads(self) -> list[tuple]:
        bodies = [
            (source, body)
            for source in ("bulletin", "outlines", *ENVELOPES)
            for body in EDGE_CASE_JSON
        ]
        bodies += [
            (source, "[1]") for source in ("tariffs", "Flows", "retired", "unlinked")
        ]
        for source, (key, _, _) in ENVELOPES.items():
            for size in range(9):
                records = [self.record(source) for _ in range(size)]
                bodies.append(
                    (
                        source,
                        json.dumps(
                            {"notes": ["first"], key: records}, ensure_ascii=size < 5
                        ),
                    )
                )
        for source, num_files in (("migration", 40), ("ports", 15), ("census", 5)):
            bodies += [(source, body) for body in (None, "", "\r\n")]
            bodies += [(source, self.csv_body()) for _ in range(num_files)]
        rows = [
            (n, n % 9, source, self.choice(DELIVERY_TIMES), body)
            for n, (source, body) in enumerate(bodies)
        ]
        return rows + self.sample(rows, 40)

    def job_report(self, log_id: int) -> tuple:
        start = self.choice(DELIVERY_TIMES)
        duration_micros = self.choice(
            [0, 499_999, 500_000, 2_500_000, -2_500_000, -2_500_001]
        )
        end = start + timedelta(microseconds=duration_micros)
        counters = [self.choice([None, 0, 7]) for _ in range(4)]
        outcome = self.choice(
            [("SUCCESS", None), ("FAILED", "first line\nsecond line"), (None, None)]
        )
        timestamps = self.either(start, [None, start]), self.either(end, [None, end])
        return (
            log_id,
            self.choice(["etl_a", "etl_B"]),
            None,
            "some_table",
            *counters,
            *outcome,
            *timestamps,
        )
