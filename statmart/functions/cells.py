"""Parse string cells, referenced by column name, into labels and numbers.

Published statistics contain footnote markers, padding and placeholders, so there are two numeric parsing
modes. *Leading* parsing reads the numeric prefix (``'42*'`` is 42, ``'1,234'`` is 1). *Whole-cell* parsing
rejects trailing text. Values that can't be parsed or that overflow the target type become null; bad values
never fail a job.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.functions.sql_text import quoted

# ASCII and Unicode whitespace plus the byte-order mark, as literal characters and as a regex class.
_UNICODE_SPACES = (
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
    0xFEFF,
)
WHITE_SPACE = "\t\n\v\f\r " + "".join(map(chr, _UNICODE_SPACES))
_SPACES = r"\s\p{Z}\x{FEFF}"

_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_LEADING_INTEGER = rf"^[{_SPACES}]*+([+-]?[0-9]++)"
_LEADING_NUMBER = rf"^[{_SPACES}]*+({_NUMBER})"
_WHOLE_NUMBER = rf"{_LEADING_NUMBER}[{_SPACES}]*+\z"


def trim_whitespace(cell: str) -> Column:
    """Trim leading and trailing whitespace."""
    # Trimming a character set is slow and rarely needed, so check the first and last bytes beforehand.
    ends_in_ascii = (
        f"substr(binary({cell}), -1) > X'20' AND substr(binary({cell}), -1) < X'7F'"
    )
    is_trimmed = f"{_starts_with_ascii_sql(cell)} AND {ends_in_ascii}"
    return F.expr(f"if({is_trimmed}, {cell}, btrim({cell}, '{WHITE_SPACE}'))")


def label(cell: str) -> Column:
    """Return the trimmed cell, or null if it is blank."""
    return F.when(has_text(cell), trim_whitespace(cell))


def has_text(cell: str) -> Column:
    """Check whether the cell has non-whitespace text. Intended for filters, as null input returns null."""
    return F.expr(_has_text_sql(cell))


def is_blank(cell: str) -> Column:
    """Check whether the cell is null, empty or only whitespace."""
    return F.expr(f"({_has_text_sql(cell)}) IS NOT TRUE")


def contains_any(text: str, keywords: Iterable[str]) -> Column:
    """Check whether a string expression contains any of the keywords as a substring."""
    return F.expr(
        " OR ".join(f"contains({text}, {quoted(keyword)})" for keyword in keywords)
        or "false"
    )


def leading_integer(cell: str, dtype: str = "bigint") -> Column:
    """Parse the optionally signed integer at the start of the cell."""
    # Convert non-matches to null first, or try_cast would throw and catch an exception for every ''.
    return F.expr(
        f"try_cast(nullif(regexp_extract({cell}, r'{_LEADING_INTEGER}'), '') AS {dtype})"
    )


def parse_leading_year(cell: str) -> Column:
    """Parse the year at the start of the cell: ``'2019-07'`` and ``'2019 P'`` both return 2019."""
    return leading_integer(cell, "int")


def leading_number(cell: str) -> Column:
    """Parse the number at the start of the cell, with an optional fraction and exponent."""
    return F.expr(double_sql(cell, _LEADING_NUMBER))


def parse_number(cell: str) -> Column:
    """Parse the entire cell as a double; blank cells return null."""
    return F.expr(double_sql(cell))


def whole_number(cell: str) -> Column:
    """Parse the entire cell as a double; blank cells return 0."""
    return F.expr(f"if({_has_text_sql(cell)}, {double_sql(cell)}, 0D)")


def parse_year(cell: str) -> Column:
    """Parse the entire cell as a year: ``'2019.0'`` is 2019; ``'2019 P'`` and ``'2019.5'`` are null."""
    number = double_sql(cell)
    return F.expr(rf"""
        CASE WHEN {cell} RLIKE r'^[0-9]{{4}}\z' THEN int({cell})
             WHEN {number} % 1 = 0 THEN try_cast({number} AS int)
        END""")


def parse_leading_decimal(cell: str, dtype: str) -> Column:
    """Parse the numeric prefix directly to a rounded decimal; 0 if there is none, null on overflow."""
    return F.expr(decimal_sql(cell, dtype, _LEADING_NUMBER, unreadable="0"))


def parse_decimal(cell: str, dtype: str) -> Column:
    """Parse the entire cell directly to a rounded decimal; null if blank, invalid or too large."""
    return F.expr(decimal_sql(cell, dtype))


def double_sql(text: str, pattern: str = _WHOLE_NUMBER) -> str:
    """Build SQL that parses a string as a finite double, returning null on failure."""
    # Using an array of at most one match removes infinities without evaluating the input twice.
    matches = f"CAST(regexp_extract_all({text}, r'{pattern}') AS array<double>)"
    return (
        f"get(array_remove(array_remove({matches}, double('inf')), double('-inf')), 0)"
    )


def decimal_sql(
    text: str, dtype: str, pattern: str = _WHOLE_NUMBER, unreadable: str = "NULL"
) -> str:
    """Build SQL that parses a string as a decimal, returning null if it overflows ``dtype``."""
    # Parse as a double first to rule out extreme exponents, which a decimal cast would expand digit by digit.
    number = double_sql(text, pattern)
    return f"""
        CASE WHEN {number} != 0 THEN try_cast(regexp_extract({text}, r'{pattern}') AS {dtype})
             ELSE CAST(ifnull({number}, {unreadable}) AS {dtype})
        END"""


def _has_text_sql(cell: str) -> str:
    return f"{_starts_with_ascii_sql(cell)} OR {cell} RLIKE r'[^{_SPACES}]'"


def _starts_with_ascii_sql(cell: str) -> str:
    """Build SQL that checks whether the first character is visible ASCII."""
    return f"{cell} >= '!' AND {cell} < '~'"
