"""Number formatting for panel, tooltip and axis labels.

Every function takes a column name or any numeric SQL expression. All of them round the exact binary
value of the double half away from zero, as browsers do: 0.25 formats as ``0.3``, but 1.45, whose
stored value is slightly lower, formats as ``1.4``.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNDEFINED = "N/A"

# (scale, decimal places, suffix) in descending order of scale.
_UnitScales = Sequence[tuple[float, int, str]]
_MONEY_SCALES = ((1e12, 2, " trillion"), (1e9, 2, " billion"), (1e6, 2, " million"))
_AXIS_AMOUNT_SCALES = ((1e3, 1, "k"),)
_AXIS_MONEY_SCALES = ((1e12, 1, "T"), (1e9, 0, "B"))


def format_fixed(number: str, places: int) -> Column:
    """Format a number with exactly ``places`` decimals; small negatives keep their sign (``-0.0``)."""
    return F.expr(_fixed_sql(number, places))


def round_as_displayed(number: str, places: int = 1) -> Column:
    """Round a number to its displayed value, for comparisons that must agree with the formatted output."""
    return F.expr(f"double({_fixed_sql(number, places)})")


def grouped(number: str) -> Column:
    """Format a number with thousands separators and up to three decimals: ``1,234.5``."""
    return F.expr(_thousands_separated_sql(number))


def percent_text(number: str, places: int = 1) -> Column:
    """Format a percentage like ``-12.5%``; null becomes ``N/A``."""
    return F.expr(f"ifnull({_fixed_sql(number, places)} || '%', '{UNDEFINED}')")


def amount_text(integer: str) -> Column:
    """Format a head count like ``1.23M``, ``1.2K`` or ``999``. Negative amounts are never abbreviated."""
    return F.expr(f"""
        CASE WHEN ({integer}) >= 1000000 THEN {_short_digits_sql(f"({integer}) / 1e6", 2, "0.00")} || 'M'
             WHEN ({integer}) >= 1000 THEN {_short_digits_sql(f"({integer}) / 1e3", 1, "0.0")} || 'K'
             WHEN ({integer}) >= 0 THEN string({integer})
             ELSE format_number({integer}, 0)
        END""")


def money_text(number: str) -> Column:
    """Format a dollar amount like ``$1.23 billion`` or ``$12,345``."""
    return F.expr(
        f"'$' || {_abbreviated_sql(number, _MONEY_SCALES, _thousands_separated_sql(number))}"
    )


def axis_amount_text(number: str) -> Column:
    """Format a head count as a compact axis label: ``1.2k`` or ``12``."""
    return F.expr(_abbreviated_sql(number, _AXIS_AMOUNT_SCALES, _fixed_sql(number, 0)))


def axis_money_text(number: str) -> Column:
    """Format a dollar amount as a compact axis label: ``$1.2T``, ``$12B`` or ``$12M``."""
    millions = f"{_fixed_sql(f'({number}) / 1e6', 0)} || 'M'"
    return F.expr(f"'$' || {_abbreviated_sql(number, _AXIS_MONEY_SCALES, millions)}")


def _abbreviated_sql(number: str, scales: _UnitScales, otherwise: str) -> str:
    cases = []
    for scale, places, suffix in scales:
        # Only the largest scale has no upper bound.
        formatter = _short_digits_sql if cases else _digits_sql
        formatted = formatter(
            f"({number}) / {scale}D", places, _decimal_pattern(places)
        )
        cases.append(f"WHEN ({number}) >= {scale}D THEN {formatted} || '{suffix}'")
    return f"CASE {' '.join(cases)} ELSE {otherwise} END"


def _fixed_sql(number: str, places: int) -> str:
    return _signed_sql(number, places, _decimal_pattern(places))


def _thousands_separated_sql(number: str) -> str:
    return _signed_sql(number, 3, "#,##0.###")


def _decimal_pattern(places: int) -> str:
    return f"0.{'0' * places}" if places else "0"


def _signed_sql(number: str, places: int, pattern: str) -> str:
    return f"concat(if(({number}) < 0, '-', ''), {_digits_sql(f'abs(double({number}))', places, pattern)})"


def _digits_sql(size: str, places: int, pattern: str) -> str:
    """Build SQL that formats a non-negative double."""
    # format_number is limited to 17 digits, so larger numbers are expanded from their binary representation.
    exact_decimal = f"CAST(bigint({size}) AS decimal(19, 0)) + CAST({size} % 1 AS decimal(4, {places}))"
    if "," in pattern:
        big_integer = rf"regexp_replace({_big_integer_digits_sql(size)}, r'\B(?=(\d{{3}})+$)', ',')"
    else:
        big_integer = (
            f"{_big_integer_digits_sql(size)} || '{pattern.removeprefix('0')}'"
        )
    return f"""
        CASE WHEN {size} < 1e12 OR {size} >= double('inf') THEN {_short_digits_sql(size, places, pattern)}
             WHEN {size} < {2**62}D THEN format_number({exact_decimal}, '{pattern}')
             ELSE {big_integer}
        END"""


def _big_integer_digits_sql(size: str) -> str:
    """Build SQL that formats a double beyond 64 bits: scale it to a bigint, then double back digit-wise."""
    exponent = f"(int(log2({size})) - 60)"
    initial = f"CAST(split(lpad(string(bigint({size} / pow(2, {exponent}))), 310, '0'), '') AS array<int>)"
    doubled = "transform(digits, (digit, at) -> digit * 2 % 10 + if(get(digits, at + 1) > 4, 1, 0))"
    digits = f"aggregate(sequence(1, {exponent}), {initial}, (digits, n) -> {doubled})"
    return f"ltrim('0', array_join({digits}, ''))"


def _short_digits_sql(size: str, places: int, pattern: str) -> str:
    """Build SQL that formats a non-negative double whose output has at most 15 digits."""
    # format_number rounds the exact binary value but uses half-even rounding, so round ties beforehand.
    # A double is a tie if and only if multiplying it by 2 ** (places + 1) gives an odd integer.
    ties_rounded = (
        f"if({size} * {2 ** (places + 1)} % 2 = 1, round({size}, {places}), {size})"
    )
    return f"format_number({ties_rounded}, '{pattern}')"
