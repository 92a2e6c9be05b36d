"""Source-specific transforms that normalize a provider's JSON envelope into uniform records.

Transforms are declared in Spark SQL, so all sources are processed in a single pass over the responses.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from types import MappingProxyType

from pyspark.sql import DataFrame

from statmart.functions.cells import double_sql
from statmart.functions.json_text import element_texts, member_texts, member_cell_texts
from statmart.functions.json_values import (
    difference,
    first_double,
    first_integer,
    first_text,
)
from statmart.functions.sql_text import let_binding, comma_separated, quoted
from statmart.operators.documents import (
    explode_block_records,
    find_records,
    record_blocks,
)
from statmart.operators.shaping import filter_by_values, explode_with_position


@dataclass(frozen=True)
class Transform:
    """Maps the array elements under a source's top-level ``key`` to output columns.

    Expressions can reference ``element`` (the element's JSON text), ``record_no`` (its position) and
    ``fields`` (a map of its members as plain strings). ``records`` is an expression for the array of records
    an element produces, by default just its fields. ``count`` is that array's length and may only reference
    ``element``. ``columns`` expressions can reference all of these plus the current ``record``. A body
    without the array falls back to the default unwrapping.
    """

    key: str
    columns: Mapping[str, str]
    records: str = "array(fields)"
    count: str = "1"

    def as_cells(self) -> str:
        """Return SQL that converts an element's records to maps of column name to string value."""
        entries = comma_separated(
            f"{quoted(name)}, string({sql})" for name, sql in self.columns.items()
        )
        return f"transform({self.records}, record -> map({entries}))"

    def as_json(self) -> str:
        """Return SQL that serializes an element's records as JSON objects."""
        struct_expr = f"named_struct({comma_separated(f'{quoted(name)}, {sql}' for name, sql in self.columns.items())})"
        return f"transform({self.records}, record -> to_json({struct_expr}, map('ignoreNullFields', 'false')))"


def envelope_transform(key: str, /, **columns: str) -> Transform:
    """Create a transform for an array of flat objects under a top-level key, where ``record`` is a map."""
    return Transform(key, columns)


_YEAR = first_integer("year", dtype="int", default="NULL")

# The total is read from the source and never recomputed.
AGE_SEX = envelope_transform(
    "results",
    age_group=first_text("age_group", "ageGroup"),
    male=first_integer("male", "Male"),
    female=first_integer("female", "Female"),
    total=first_integer("total", "Total"),
)

GDP = envelope_transform(
    "data",
    country=first_text("country", "countrycode"),
    year=_YEAR,
    gdp=first_double("rgdpe", "gdp"),
    population=first_double("pop", "population"),
)

INDICATORS = envelope_transform(
    "dataset",
    indicator=first_text("indicator"),
    value=first_double("value"),
    year=_YEAR,
)

# A missing ``net`` is derived from ``arrivals`` and ``departures`` only, not from their aliases.
FLOWS = envelope_transform(
    "migration",
    year=_YEAR,
    arrivals=first_integer("arrivals", "in"),
    departures=first_integer("departures", "out"),
    net_migration=first_integer(
        "net", default=f"ifnull({difference('arrivals', 'departures')}, 0)"
    ),
)

RADAR = envelope_transform(
    "indicators", category=first_text("name", "category"), value=first_double("value")
)

_CHILDREN = let_binding(
    f"{member_texts('element')}['subcategories']", "children", element_texts("children")
)

# One record per subcategory. A category with no subcategory array is emitted itself, with ``child_no`` 0.
CATEGORIES = Transform(
    key="categories",
    records=f"""ifnull(
        transform({_CHILDREN}, (child, n) -> struct(n + 1 AS child_no, {member_cell_texts("child")} AS node)),
        array(struct(0 AS child_no, fields AS node)))""",
    count=f"ifnull(array_size({_CHILDREN}), 1)",
    columns={
        "category_no": "record_no",
        "child_no": "record.child_no",
        "category": "fields['name']",
        "subcategory": "if(record.child_no = 0, '', record.node['name'])",
        "value": double_sql("record.node['value']"),
    },
)

# Transforms by source name. To add one, pass ``{**TRANSFORMS, "new_source": ...}`` to the ingest job.
TRANSFORMS: Mapping[str, Transform] = MappingProxyType(
    {
        "age_sex": AGE_SEX,
        "gdp": GDP,
        "indicators": INDICATORS,
        "flows": FLOWS,
        "radar": RADAR,
        "treemap": CATEGORIES,
    }
)


def envelope_blocks(validated: DataFrame, transform: Transform) -> DataFrame:
    """Return the `record_blocks` of each validated body's envelope, falling back to the default unwrapping."""
    return record_blocks(find_records(validated, quoted(transform.key)))


def reshape(blocks: DataFrame, transform: Transform) -> DataFrame:
    """Apply the transform to the `envelope_blocks` found under its envelope key.

    Returns one row per record, where ``record_no`` is the position of its source element.
    """
    elements = explode_block_records(filter_by_values(blocks, property=transform.key))
    with_fields = elements.selectExpr("*", f"{member_cell_texts('element')} AS fields")
    with_records = with_fields.selectExpr("*", f"{transform.records} AS records")
    records = explode_with_position(with_records, "records", "part_no", "record")
    column_exprs = (f"{sql} AS `{name}`" for name, sql in transform.columns.items())
    return records.selectExpr("payload_id", "record_no", *column_exprs)
