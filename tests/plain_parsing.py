"""Reference implementation of the parsing queries, applying Python's csv and json modules to each payload."""

import csv
import io
import json
import re
from decimal import Decimal

import pyarrow.parquet as pq

INVALID = object()
ENVELOPE_KEYS = {
    "age_sex": "results",
    "gdp": "data",
    "indicators": "dataset",
    "flows": "migration",
    "radar": "indicators",
    "treemap": "categories",
}


def read_table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_responses(data_dir: str) -> list[dict]:
    """Return payloads deduplicated by ID, each merged with its source's settings, if any."""
    settings = {row["source"]: row for row in read_table(data_dir, "feed_sources")}
    payloads = {row["payload_id"]: row for row in read_table(data_dir, "feed_payloads")}
    return [row | settings.get(row["source"], {}) for row in payloads.values()]


def read_fetched_responses(data_dir: str, **filters: str) -> list[dict]:
    """Return the rows from `read_responses` that have a non-null body and match all filters."""
    rows = [row for row in read_responses(data_dir) if row["body"] is not None]
    return [
        row
        for row in rows
        if all(row.get(name) == value for name, value in filters.items())
    ]


def parse_csv(body: str | None) -> tuple[list[str], list[list[str]]]:
    text = (body or "").removeprefix("\N{ZERO WIDTH NO-BREAK SPACE}")
    rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
    return (rows[0] if rows else []), rows[1:]


def parse_json(body: str | None) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return INVALID


def kind(value: object) -> str:
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "number",
        float: "number",
    }
    return "null" if value is None else type_names.get(type(value), "invalid")


def get_member(value: object, *keys: str) -> object:
    for key in keys:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def get_array(value: object, key: str | None) -> list | None:
    member = get_member(value, key)
    return member if isinstance(member, list) else None


def unwrap_envelope(value: object) -> tuple[str | None, list]:
    arrays = (
        [item for item in value.items() if isinstance(item[1], list)]
        if isinstance(value, dict)
        else []
    )
    return (
        arrays[0] if arrays else (None, value if isinstance(value, list) else [value])
    )


def parse_decimal(value: object) -> Decimal | None:
    is_number = kind(value) in ("number", "string") and re.fullmatch(
        r" *-?[\d.]+(e[+-]?\d+)? *", str(value)
    )
    return Decimal(str(value).strip()) if is_number else None


def first_float(record: object, *keys: str) -> float:
    return next(
        (
            float(number)
            for key in keys
            if (number := parse_decimal(get_member(record, key)))
        ),
        0.0,
    )


def first_integer(
    record: object, *keys: str, bits: int = 64, default: int | None = 0
) -> int | None:
    numbers = (parse_decimal(get_member(record, key)) for key in keys)
    return next(
        (int(number) for number in numbers if number and abs(number) < 2 ** (bits - 1)),
        default,
    )


def first_text(record: object, *keys: str) -> str:
    return next(
        (get_member(record, key) for key in keys if get_member(record, key)), ""
    )


def flatten_categories(categories: list) -> list[tuple]:
    def get_node_value(node: object) -> float | None:
        number = parse_decimal(get_member(node, "value"))
        return None if number is None else float(number)

    rows = []
    for category_no, category in enumerate(categories, 1):
        name = get_member(category, "name")
        children = get_array(category, "subcategories")
        if children is None:
            rows.append((category_no, 0, name, "", get_node_value(category)))
        for child_no, child in enumerate(children or [], 1):
            rows.append(
                (
                    category_no,
                    child_no,
                    name,
                    get_member(child, "name"),
                    get_node_value(child),
                )
            )
    return rows


def header_status(body: str | None) -> tuple[str, str | None]:
    header, records = parse_csv(body)
    columns = [name.strip().lower() for name in header]
    missing = [name for name in ("country", "year", "estimate") if name not in columns]
    if not records:
        return "empty", None
    if len(set(columns)) < len(columns):
        return "clashing_header", None
    return ("missing_column", missing[0]) if missing else ("ok", None)


def ingest_status(response: dict) -> tuple[str, int | None]:
    rejection_checks = {
        "unknown_source": "enabled" not in response,
        "disabled": not response.get("enabled"),
        "no_url": not (response.get("url") or "").strip(),
        "fetch_failed": response["body"] is None,
        "bad_format": response.get("output_format") not in ("csv", "json"),
    }
    for status, is_rejected in rejection_checks.items():
        if is_rejected:
            return status, None
    if response["output_format"] == "json":
        return "ok", 1
    if response["input_format"] == "csv":
        records = parse_csv(response["body"])[1]
    else:
        document = parse_json(response["body"])
        records = get_array(document, ENVELOPE_KEYS.get(response["source"]))
        if records is None:
            records = unwrap_envelope(document)[1]
        elif response["source"] == "treemap":
            records = flatten_categories(records)
    return ("ok", len(records)) if records else ("no_records", None)
