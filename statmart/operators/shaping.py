"""Generic DataFrame helpers: header normalization, schema enforcement, optional filters and deduplication."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statmart.errors import InputError
from statmart.functions.cells import WHITE_SPACE
from statmart.functions.sql_text import comma_separated

Keep = Literal["first", "last"]


def header_name(header: str) -> str:
    """Trim and lower-case a header for matching."""
    return header.strip(WHITE_SPACE).lower()


def normalize_headers(
    rows: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim and lower-case the column names, then apply ``aliases``. Raise `InputError` on duplicate names."""
    names = [(aliases or {}).get(name, name) for name in map(header_name, rows.columns)]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise InputError(f"Clashing headers: {', '.join(duplicates)}")
    return rows if names == rows.columns else rows.toDF(*names)


def require_columns(rows: DataFrame, required: Iterable[str]) -> DataFrame:
    """Return ``rows`` unchanged, or raise `InputError` if a required column is missing."""
    missing = [name for name in required if name not in rows.columns]
    if missing:
        raise InputError(f"Missing required columns: {', '.join(missing)}")
    return rows


def require_rows(rows: DataFrame, dataset_name: str = "The dataset") -> DataFrame:
    """Return ``rows`` unchanged, or raise `InputError` if it is empty."""
    if rows.isEmpty():
        raise InputError(f"{dataset_name} has no records")
    return rows


def conform_to_schema(
    rows: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Cast to ``schema``, filling missing columns with their default or null and dropping extra columns."""
    missing = [name for name in schema.names if name not in rows.columns]
    default_columns = {
        name: F.lit(value)
        for name, value in (defaults or {}).items()
        if name in missing
    }

    def cast_expr(name: str) -> str:
        value = (
            "NULL" if name in missing and name not in default_columns else f"`{name}`"
        )
        return f"CAST({value} AS {schema[name].dataType.simpleString()}) AS `{name}`"

    return (rows.withColumns(default_columns) if default_columns else rows).selectExpr(
        *map(cast_expr, schema.names)
    )


def filter_by_values(rows: DataFrame, **filters: object) -> DataFrame:
    """Apply an equality filter to each named column, skipping filters whose value is ``None``."""
    for name, value in filters.items():
        if value is not None:
            rows = rows.filter(F.col(name) == value)
    return rows


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but stop later filters from re-evaluating expensive expressions.

    Predicate pushdown inlines projected expressions into the filter, so a cell would be parsed again for
    every reference. Spark does not push filters on a generator's output below it, so the new columns are
    passed through a single-row generator.
    """
    names = comma_separated(columns)
    return rows.withColumns(columns).selectExpr(
        f"* EXCEPT ({names})", f"inline(array(struct({names})))"
    )


def explode_with_position(
    rows: DataFrame, array_col: str, pos_col: str, value_col: str
) -> DataFrame:
    """Explode ``array_col`` into ``value_col``, with each element's 1-based position in ``pos_col``."""
    # Plain posexplode would make Spark compute the array a second time to check whether it is empty.
    exploded = rows.selectExpr(
        f"* EXCEPT ({array_col})",
        f"posexplode_outer({array_col}) AS ({pos_col}, {value_col})",
    )
    return exploded.filter(f"{pos_col} IS NOT NULL").withColumn(
        pos_col, F.expr(f"{pos_col} + 1")
    )


def first_or_last(
    value: str, keep: Keep, condition: str = "true", order: str = "line_no"
) -> Column:
    """Build an aggregate returning ``value`` from the first or last matching row, even if it is null."""
    agg_function = {"first": "min_by", "last": "max_by"}[keep]
    return F.expr(f"{agg_function}({value}, {order}) FILTER (WHERE {condition})")


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], keep: Keep, order: str = "line_no"
) -> DataFrame:
    """Keep the first or last row per key. Partial aggregation combines duplicates before the shuffle.

    Parse non-key columns first where possible: Spark uses hash aggregation for numbers, but sort
    aggregation for strings.
    """
    value_cols = [name for name in rows.columns if name not in (*keys, order)]
    return rows.groupBy(*keys).agg(
        *(first_or_last(name, keep, order=order).alias(name) for name in value_cols)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)
