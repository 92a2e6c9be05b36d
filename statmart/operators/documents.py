"""Strict validation and record extraction for fetched JSON bodies with an unknown schema.

The task that reads a body splits it on record boundaries into *blocks*. Each block, and later each record,
becomes its own row. This avoids copying a large body through the query plan and allows parallel processing.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.json_text import (
    array_blocks,
    block_elements,
    element_count,
    is_json,
    json_type,
    member_array,
    member_count,
)
from statmart.functions.sql_text import let_binding, comma_separated, running_sums
from statmart.operators.shaping import explode_with_position

BLOCK_KEY = ["payload_id", "first_record"]
# SQL expression for the array of records in a `record_blocks` row.
BLOCK_RECORDS = f"if(is_whole, array(block), {block_elements('block')})"


def validate_documents(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add ``is_json``, true if the entire body is a single standard JSON value, regardless of size or depth."""
    return df.selectExpr("*", f"{is_json(body_col)} AS is_json")


def describe_documents(validated: DataFrame) -> DataFrame:
    """Add ``kind`` and ``member_count`` to `validate_documents` output, plus ``raw_text`` for invalid bodies."""
    when_clauses = f"WHEN 'array' THEN {element_count('body')} WHEN 'object' THEN {member_count('body')}"
    with_kind = validated.selectExpr(
        "*", f"if(is_json, {json_type('body')}, 'invalid') AS kind"
    )
    count_expr = f"CASE kind {when_clauses} END AS member_count"
    return with_kind.selectExpr("*", count_expr, "if(is_json, NULL, body) AS raw_text")


def find_records(
    validated: DataFrame, envelope: str = "NULL", unwrap: str = "true"
) -> DataFrame:
    """Add a ``found`` struct with each body's record ``blocks`` and the ``property`` they came from.

    Records are the elements of the top-level array named by the ``envelope`` expression. If there is none
    and ``unwrap`` is true, they come from the body itself (arrays) or its first array-valued property
    (objects). Any other body, including invalid JSON, is treated as a single record and flagged ``is_whole``.
    """
    source_expr = f"""
        CASE WHEN NOT is_json OR NOT ({unwrap}) AND {envelope} IS NULL THEN NULL
             WHEN {json_type("body")} = 'object' THEN {member_array("body", envelope, unwrap)}
             WHEN {json_type("body")} = 'array' AND {unwrap}
             THEN struct(string(NULL) AS name, {array_blocks("body")} AS blocks)
        END"""
    blocks_expr = "ifnull(chosen.blocks, array(body)) AS blocks"
    found_expr = (
        f"struct(chosen.name AS property, chosen IS NULL AS is_whole, {blocks_expr})"
    )
    return validated.withColumn(
        "found", F.expr(let_binding(source_expr, "chosen", found_expr))
    )


def record_blocks(
    df: DataFrame, split: Callable[[str], str] = block_elements, **shared_cols: str
) -> DataFrame:
    """Explode `find_records` output into one row per ``block``, with its ``first_record`` number.

    ``split`` builds the SQL that splits a block into records. ``property``, ``is_whole`` and ``shared_cols``
    are evaluated once per body and copied to every block. A body with no records yields one row in which
    all of these columns are null.
    """
    increments = f"transform(found.blocks, (block, n) -> if(n = 0, 1, array_size({split('found.blocks[n - 1]')})))"
    shared_cols = {
        "property": "found.property",
        "is_whole": "found.is_whole",
        **shared_cols,
    }
    repeated = {
        name: f"array_repeat({expr}, array_size(found.blocks))"
        for name, expr in shared_cols.items()
    }
    columns = {
        "first_record": running_sums(increments),
        "block": "found.blocks",
        **repeated,
    }
    inline_expr = f"inline_outer(arrays_zip({comma_separated(columns.values())})) AS ({comma_separated(columns)})"
    return df.selectExpr("* EXCEPT (body, found)", inline_expr)


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """Deduplicate the blocks of each ``payload_id``. The shuffle also distributes large bodies across tasks."""
    return blocks.dropDuplicates(BLOCK_KEY)


def explode_block_records(blocks: DataFrame) -> DataFrame:
    """Explode `record_blocks` output into one row per record, with ``record_no`` and raw text in ``element``."""
    with_records = blocks.selectExpr("* EXCEPT (block)", f"{BLOCK_RECORDS} AS records")
    records = explode_with_position(with_records, "records", "record_no", "element")
    return records.withColumn("record_no", F.expr("first_record + record_no - 1")).drop(
        "first_record"
    )


def extract_typed_records(blocks: DataFrame) -> DataFrame:
    """Extract records from payload blocks, with their JSON type as ``kind`` (``invalid`` for invalid bodies)."""
    kind = f"if(is_json, {json_type('element')}, 'invalid') AS kind"
    return explode_block_records(blocks).selectExpr(
        "payload_id", "record_no", "property", kind, "element AS record"
    )
