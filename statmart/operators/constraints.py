"""Not-null, unique and foreign-key constraint checks, since Parquet enforces none of them.

Each rule declares the keys to count, and all rules share a single aggregation. This scans each table once,
avoids joins between tables, and partially aggregates hot keys before the shuffle.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.sql_text import comma_separated
from statmart.operators.shaping import union_all
from statmart.session import create_local_df


class _KeyExpr(NamedTuple):
    """SQL expression for a row's key in the checked table or its parent. Null keys are ignored."""

    table: str
    sql: str
    is_parent: bool = False


@dataclass(frozen=True)
class NotNull:
    """Counts the rows in which the column is null."""

    table: str
    name: str
    column: str

    violations_per_key: ClassVar[str] = "uses"

    def keys(self) -> list[_KeyExpr]:
        """Return an expression that maps every violating row to the same constant key."""
        return [_KeyExpr(self.table, f"if({self.column} IS NULL, array(''), NULL)")]


@dataclass(frozen=True)
class Unique:
    """Counts the keys that occur more than once. Keys containing a null are never duplicates."""

    table: str
    name: str
    columns: Sequence[str]

    violations_per_key: ClassVar[str] = "bigint(uses > 1)"

    def keys(self) -> list[_KeyExpr]:
        """Return the expression for the table's unique key."""
        return [_KeyExpr(self.table, _key_expr(self.columns))]


@dataclass(frozen=True)
class ForeignKey:
    """Counts the rows with no matching parent key, compared as strings. Keys containing a null pass."""

    table: str
    name: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str] | None = None

    violations_per_key: ClassVar[str] = "if(has_parent, 0, uses)"

    def keys(self) -> list[_KeyExpr]:
        """Return the key expressions for the child and parent tables."""
        parent_key = _KeyExpr(
            self.parent, _key_expr(self.parent_columns or self.columns), is_parent=True
        )
        return [_KeyExpr(self.table, _key_expr(self.columns)), parent_key]


Rule = NotNull | Unique | ForeignKey


def check_constraints(
    tables: Mapping[str, DataFrame], rules: Iterable[Rule]
) -> DataFrame:
    """Return one row per rule with its ``table_name`` and ``violations`` count. Requires at least one rule."""
    rules_by_no = dict(enumerate(rules))
    table_exprs = defaultdict(list)
    for rule_no, rule in rules_by_no.items():
        for key_expr in rule.keys():
            fields = f"{rule_no} AS rule_no, {key_expr.sql} AS key, {key_expr.is_parent} AS is_parent"
            table_exprs[key_expr.table].append(f"struct({fields})")

    all_keys = union_all(
        tables[table].selectExpr(f"inline(array({comma_separated(exprs)}))")
        for table, exprs in table_exprs.items()
    )
    when_clauses = " ".join(
        f"WHEN {no} THEN {rule.violations_per_key}" for no, rule in rules_by_no.items()
    )
    violations = (
        all_keys.filter("key IS NOT NULL")
        .groupBy("rule_no", "key")
        .agg(
            F.expr("count_if(NOT is_parent) AS uses"),
            F.expr("bool_or(is_parent) AS has_parent"),
        )
        .groupBy("rule_no")
        .agg(F.expr(f"sum(CASE rule_no {when_clauses} END) AS violations"))
    )
    rule_rows = [
        (rule_no, rule.table, rule.name) for rule_no, rule in rules_by_no.items()
    ]
    report = create_local_df(
        all_keys.sparkSession, rule_rows, "rule_no int, table_name string, rule string"
    )
    return report.join(violations, "rule_no", "left").fillna(0).drop("rule_no")


def _key_expr(columns: Sequence[str]) -> str:
    all_not_null = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"if({all_not_null}, array({comma_separated(f'string({column})' for column in columns)}), NULL)"
