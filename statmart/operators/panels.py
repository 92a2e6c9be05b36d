"""Render metrics as the display lines of a panel.

All text is templated, and ``{column}`` inserts an unformatted column value. A line's value may also contain
one ``{column:amount}`` and, after it, one ``{column:percent}``. A null percentage renders as ``N/A``,
or as a custom fallback, as in ``{column:percent or 0%}``.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.labels import UNDEFINED, amount_text, format_fixed
from statmart.functions.sql_text import comma_separated, quoted

LINE_COLUMNS = ("section_no", "row_no", "title", "heading", "label", "value")

_VALUE = re.compile(
    r"(?:(?P<lead>.*)\{(?P<amount>\w+):amount\})?"
    r"(?P<middle>.*?)"
    r"(?:\{(?P<percent>\w+):percent(?: or (?P<undefined>[^}]+))?\}(?P<tail>.*))?"
)


@dataclass(frozen=True)
class Section:
    """A heading and its label/value lines. A ranked section repeats its single line for each ranked row."""

    heading: str
    lines: Mapping[str, str]
    ranked: bool = False


def panel(
    metrics: DataFrame, keys: Sequence[str], title: str, sections: Sequence[Section]
) -> DataFrame:
    """Unpivot metrics into one row per display line, with the key columns and `LINE_COLUMNS`.

    ``metrics`` must have one row per key. If any section is ranked, it must have one row per key and
    ``position``, and the top-ranked row populates the unranked sections.
    """
    is_top_row = (
        "position = 1" if any(section.ranked for section in sections) else "true"
    )
    lines = [
        {
            "is_shown": "true" if section.ranked else is_top_row,
            "section_no": section_no,
            "row_no": "position" if section.ranked else row_no,
            "heading": _template_to_sql(section.heading),
            "label": _template_to_sql(label),
            **_value_parts(value),
        }
        for section_no, section in enumerate(sections, 1)
        for row_no, (label, value) in enumerate(section.lines.items(), 1)
    ]
    stack_args = comma_separated(expr for line in lines for expr in line.values())
    unpivoted = metrics.selectExpr(
        *keys,
        f"{_template_to_sql(title)} AS title",
        f"stack({len(lines)}, {stack_args}) AS ({comma_separated(lines[0])})",
    )
    # Format after unpivoting so each formatter appears only once in the generated code.
    percent = F.ifnull(F.concat(format_fixed("percent", 1), F.lit("%")), "undefined")
    value = F.concat_ws("", "lead", amount_text("amount"), "middle", percent, "tail")
    return (
        unpivoted.filter("is_shown")
        .withColumn("value", value)
        .select(*keys, *LINE_COLUMNS)
    )


def _value_parts(template: str) -> dict[str, str]:
    """Parse a value template into SQL expressions for its amount, percentage and surrounding text."""
    parts = _VALUE.fullmatch(template).groupdict("")
    return {
        "lead": _template_to_sql(parts["lead"]),
        "amount": parts["amount"] or "bigint(NULL)",
        "middle": _template_to_sql(parts["middle"]),
        "percent": parts["percent"] or "double(NULL)",
        "undefined": (
            quoted(parts["undefined"] or UNDEFINED) if parts["percent"] else "''"
        ),
        "tail": _template_to_sql(parts["tail"]),
    }


def _template_to_sql(template: str) -> str:
    """Convert a template to a SQL expression. Format specifiers are not allowed."""
    exprs = []
    for literal, column, format_spec, _ in Formatter().parse(template):
        if format_spec:
            raise ValueError(f"{{{column}:{format_spec}}} can't stand in {template!r}")
        exprs += [quoted(literal)] if literal else []
        exprs += [f"ifnull(string({column}), '')"] if column else []
    return " || ".join(exprs) or "''"
