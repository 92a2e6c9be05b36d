"""Helpers for rendering Python values as SQL and building constructs that SQL lacks."""

from collections.abc import Iterable


def quoted(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def comma_separated(expressions: Iterable[object]) -> str:
    """Join SQL expressions into an argument list."""
    return ", ".join(map(str, expressions))


def text_array(texts: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    return f"array({comma_separated(map(quoted, texts))})"


def let_binding(value: str, name: str, expression: str) -> str:
    """Bind ``value`` to ``name`` within ``expression``, so that it is evaluated only once."""
    # Unlike transform on a one-element array, aggregate on an empty array doesn't copy its result.
    return f"aggregate(array(), {value}, ({name}, nothing) -> {name}, {name} -> {expression})"


def running_sums(numbers: str) -> str:
    """Build SQL for the inclusive prefix sums of an integer array. Each pass doubles the summed window."""
    passes = "sequence(0, int(log2(array_size(numbers) + 1)))"
    scan_step = "transform(sums, (own, at) -> own + ifnull(get(sums, at - shiftleft(1, pass)), 0))"
    return let_binding(
        numbers, "numbers", f"aggregate({passes}, numbers, (sums, pass) -> {scan_step})"
    )
