"""Parse fetched CSV bodies, each using its own header.

The task that reads a body splits it on record boundaries into blocks, one row per block. No single row holds
all the lines or cells of a large body, and the blocks can be processed in parallel after a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.cells import WHITE_SPACE
from statmart.functions.csv_text import (
    BLOCK_LINES,
    block_lines,
    record_blocks,
    header_cells,
    split_cells,
)
from statmart.functions.sql_text import text_array
from statmart.operators.shaping import explode_with_position, with_parsed

# Selects a record's ``cells`` in the column order given to `with_column_indices`.
SELECTED_CELLS = "transform(places, at -> get(cells, at))"


def parse_csv(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Split each body into one row per block, with ``header`` cells and raw ``lines`` from ``first_record`` on.

    A body with no records yields one row, with ``first_record`` set to 1 and null ``header`` and ``lines``.
    """
    split_exprs = (
        f"{header_cells(body_col)} AS header",
        f"{record_blocks(body_col)} AS _blocks",
    )
    blocks = df.selectExpr(f"* EXCEPT ({body_col})", *split_exprs).selectExpr(
        "* EXCEPT (_blocks)", "posexplode_outer(_blocks) AS (_place, _block)"
    )
    first_record = f"ifnull(_place, 0) * {BLOCK_LINES} + 1 AS first_record"
    return blocks.selectExpr(
        "* EXCEPT (_place, _block)", first_record, f"{block_lines('_block')} AS lines"
    )


def first_blocks(parsed: DataFrame) -> DataFrame:
    """Return the first `parse_csv` block of each body, which is enough to validate its header."""
    return parsed.filter("first_record = 1")


def with_column_indices(df: DataFrame, columns_expr: str) -> DataFrame:
    """Add ``columns`` from an array expression, and their ``header`` indices as ``places`` for `SELECTED_CELLS`.

    Each column resolves to the last exact match in the header. Columns with no match yield null cells.
    """
    index_expr = (
        "int(array_size(header) - nullif(array_position(reverse(header), name), 0))"
    )
    with_columns = df.selectExpr("*", f"{columns_expr} AS columns")
    return with_parsed(
        with_columns, places=F.expr(f"transform(columns, name -> {index_expr})")
    )


def with_selected_cells(parsed: DataFrame, columns_expr: str) -> DataFrame:
    """Add ``columns`` (see `with_column_indices`) and ``rows``, holding each record's cells in that order."""
    rows_expr = f"transform(transform(lines, line -> {split_cells('line')}), cells -> {SELECTED_CELLS})"
    return with_column_indices(parsed, columns_expr).selectExpr(
        "* EXCEPT (places)", f"{rows_expr} AS rows"
    )


def csv_records(parsed: DataFrame, keys: Sequence[str] = ("payload_id",)) -> DataFrame:
    """Explode `parse_csv` blocks into one row per record: the keys, ``record_no``, ``header`` and ``cells``."""
    lines = _explode_records(parsed, [*keys, "header"], "lines", "line")
    return lines.selectExpr(
        *keys, "record_no", "header", f"{split_cells('line')} AS cells"
    )


def csv_cells(records: DataFrame) -> DataFrame:
    """Return one row per record and header column. Empty or missing cells are null; extra cells are dropped."""
    return explode_with_position(records, "header", "column_no", "name").selectExpr(
        "payload_id",
        "record_no",
        "column_no",
        "nullif(name, '') AS header",
        "nullif(get(cells, column_no - 1), '') AS cell",
    )


def check_headers(parsed: DataFrame, required_cols: Sequence[str]) -> DataFrame:
    """Trim and lowercase the ``header``, and add the file's ``status`` and first ``missing_column``."""
    normalized_header = (
        f"transform(header, name -> lower(btrim(name, '{WHITE_SPACE}')))"
    )
    status_expr = """
        CASE WHEN ifnull(array_size(lines), 0) = 0 THEN 'empty'
             WHEN array_size(array_distinct(header)) < array_size(header) THEN 'clashing_header'
             WHEN _missing IS NOT NULL THEN 'missing_column'
             ELSE 'ok'
        END"""
    return (
        with_parsed(parsed, header=F.expr(normalized_header))
        .selectExpr(
            "*",
            f"get(array_except({text_array(required_cols)}, header), 0) AS _missing",
        )
        .selectExpr("*", f"{status_expr} AS status")
        .selectExpr(
            "* EXCEPT (_missing)",
            "if(status = 'missing_column', _missing, NULL) AS missing_column",
        )
    )


def extract_valid_records(
    validated: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return the keys, ``record_no`` and requested columns for records in files that passed `check_headers`."""
    valid_blocks = with_selected_cells(
        validated.filter("status = 'ok'"), text_array(columns)
    )
    records = _explode_records(valid_blocks, keys, "rows", "cells")
    cell_exprs = (f"cells[{index}] AS `{name}`" for index, name in enumerate(columns))
    return records.selectExpr(*keys, "record_no", *cell_exprs)


def _explode_records(
    blocks: DataFrame, keep_cols: Sequence[str], array_col: str, alias: str
) -> DataFrame:
    """Explode each block's record array into rows, with ``record_no`` relative to the whole body."""
    records = explode_with_position(
        blocks.select(*keep_cols, "first_record", array_col),
        array_col,
        "record_no",
        alias,
    )
    return records.selectExpr(
        *keep_cols, "first_record + record_no - 1 AS record_no", alias
    )
