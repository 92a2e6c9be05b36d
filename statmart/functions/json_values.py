"""SQL expression builders that read typed values from ``record``, a string map of a JSON object's fields."""

from statmart.functions.cells import WHITE_SPACE, decimal_sql, double_sql
from statmart.functions.sql_text import comma_separated, quoted

# Wide enough for any 64-bit integer, plus a fractional part to truncate.
_EXACT_DECIMAL_TYPE = "decimal(37, 18)"


def first_text(*field_names: str) -> str:
    """Return the first non-null, non-empty value among the fields, defaulting to ''."""
    return _coalesce_sql([f"nullif({_field(name)}, '')" for name in field_names], "''")


def first_double(*field_names: str) -> str:
    """Return the first non-zero number among the fields, quoted or unquoted, defaulting to 0."""
    return _coalesce_sql(
        [f"nullif({double_sql(_field(name))}, 0D)" for name in field_names], "0D"
    )


def first_integer(*field_names: str, dtype: str = "bigint", default: str = "0") -> str:
    """Like `first_double`, but truncate fractions and skip values that overflow ``dtype``."""

    def parse_nonzero(text: str) -> str:
        decimal_value = (
            f"try_cast(btrim({text}, '{WHITE_SPACE}') AS {_EXACT_DECIMAL_TYPE})"
        )
        return rf"""
            CASE WHEN {text} RLIKE r'^[1-9][0-9]{{0,8}}\z' THEN CAST({text} AS {dtype})
                 WHEN {double_sql(text)} != 0 THEN try_cast({decimal_value} AS {dtype})
            END"""

    return _coalesce_sql([parse_nonzero(_field(name)) for name in field_names], default)


def difference(left_field: str, right_field: str) -> str:
    """Subtract two fields and truncate. Null or empty counts as 0; missing or non-numeric returns null."""

    def parse_operand(name: str) -> str:
        is_empty = f"map_contains_key(record, {quoted(name)}) AND ifnull({_field(name)}, '') = ''"
        return f"if({is_empty}, 0, {decimal_sql(_field(name), _EXACT_DECIMAL_TYPE)})"

    return f"try_cast({parse_operand(left_field)} - {parse_operand(right_field)} AS bigint)"


def _field(name: str) -> str:
    return f"record[{quoted(name)}]"


def _coalesce_sql(expressions: list[str], default: str) -> str:
    return f"coalesce({comma_separated(expressions)}, {default})"
