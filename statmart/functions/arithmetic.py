"""Percentage, rounding and scaling helpers for columns or numeric SQL expressions.

Undefined results are null, never an error or infinity.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from statmart.domain import COLOUR_THRESHOLDS


def percent(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0."""
    return F.expr(f"try_divide({part}, {total}) * 100")


def percent_change(old: str, new: str) -> Column:
    """Return the percentage change from ``old`` to ``new``, or null if ``old`` is 0."""
    return percent(f"double({new}) - ({old})", old)


def rounded_mean(total: str, count: str) -> Column:
    """Divide an integer total by a positive count and round, with ties going up: 2.5 to 3, -2.5 to -2."""
    twice_rem = f"({total}) % ({count}) * 2"
    return F.expr(
        f"({total}) DIV ({count}) + int({twice_rem} >= ({count})) - int({twice_rem} < -({count}))"
    )


def rounded_quotient(dividend: str, divisor: str, precision: int, scale: int) -> Column:
    """Divide two decimals exactly and round once, half away from zero.

    This avoids double rounding: built-in decimal division first rounds to its own scale, which can create a
    tie. Returns null unless the divisor is positive and the quotient fits ``decimal(precision, scale)``.
    """
    in_range = f"({divisor}) > 0 AND abs({dividend}) < double({divisor}) * 1e{precision - scale + 1}"
    unscaled = (
        f"(abs({dividend}) * {2 * 10**scale} + ({divisor})) DIV (({divisor}) * 2)"
    )
    signed = f"CAST({unscaled} * int(signum({dividend})) AS decimal(19, 0))"
    return F.expr(
        f"if({in_range}, try_cast({signed} / {10**scale} AS decimal({precision}, {scale})), NULL)"
    )


def bucketize(value: str, thresholds: Sequence[float] = COLOUR_THRESHOLDS) -> Column:
    """Return the bucket index: the number of thresholds at or below the value. Null stays null."""
    return F.expr(
        " + ".join(f"int(({value}) >= {threshold})" for threshold in thresholds)
    )


def rescale(
    value: str, source_range: tuple[float, float], target_range: tuple[float, float]
) -> Column:
    """Linearly rescale a value from ``source_range`` to ``target_range``, without clamping."""
    (low, high), (start, end) = source_range, target_range
    return F.expr(f"{start}D + {end - start}D * (({value}) - ({low}D)) / {high - low}D")
