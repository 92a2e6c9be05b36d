"""Tests for parsing text cells into labels and numbers."""

from decimal import Decimal

import pytest

from statmart.functions import cells

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"

# Maps input text to its expected (leading integer, leading number, whole-cell number).
NUMBER_PARSING_CASES = {
    "42": (42, 42.0, 42.0),
    "12.7": (12, 12.7, 12.7),
    "1,234": (1, 1.0, None),
    " 42x": (42, 42.0, None),
    f"{NO_BREAK_SPACE}-5\t": (-5, -5.0, -5.0),
    "+007": (7, 7.0, 7.0),
    "1e3": (1, 1000.0, 1000.0),
    "1e": (1, 1.0, None),
    ".5": (None, 0.5, 0.5),
    "5.": (5, 5.0, 5.0),
    "12.5 est": (12, 12.5, None),
    "1e999": (1, None, None),
    "9223372036854775807": (2**63 - 1, 2.0**63, 2.0**63),
    "9223372036854775808": (None, 2.0**63, 2.0**63),
    "0x10": (0, 0.0, None),
    "1d": (1, 1.0, None),
    "- 5": (None, None, None),
    "<5": (None, None, None),
    "NaN": (None, None, None),
    "Infinity": (None, None, None),
    "\N{ARABIC-INDIC DIGIT FIVE}": (None, None, None),
    "": (None, None, 0.0),
    f" {NO_BREAK_SPACE}": (None, None, 0.0),
    None: (None, None, 0.0),
}


@pytest.mark.parametrize(
    ("place", "read"),
    list(enumerate([cells.leading_integer, cells.leading_number, cells.whole_number])),
)
def test_number_parsers(evaluate, place, read):
    expected = {
        text: parsed_values[place]
        for text, parsed_values in NUMBER_PARSING_CASES.items()
    }
    assert (
        dict(zip(NUMBER_PARSING_CASES, evaluate(read("x"), list(NUMBER_PARSING_CASES))))
        == expected
    )


def test_year_parsers(evaluate):
    texts = [
        "2019",
        "2019-07",
        "2019 P",
        " 2019.0",
        "2019.5",
        "2.02e3",
        "FY2019",
        "2147483648",
        "",
        None,
    ]
    assert evaluate(cells.parse_leading_year("x"), texts) == [
        *[2019] * 5,
        2,
        None,
        None,
        None,
        None,
    ]
    assert evaluate(cells.parse_year("x"), texts) == [
        2019,
        None,
        None,
        2019,
        None,
        2020,
        *[None] * 4,
    ]


def test_all_whitespace_characters_are_trimmed_and_treated_as_blank(evaluate):
    spaces = list(cells.WHITE_SPACE)
    padded = [
        text
        for space in spaces
        for text in (f"{space}a b", f"a b{space}", f" {space}a b{space} ")
    ]
    assert set(evaluate(cells.trim_whitespace("x"), padded)) == {"a b"}
    assert set(evaluate(cells.is_blank("x"), [*spaces, "", None])) == {True}
    assert set(evaluate(cells.label("x"), [*spaces, "", None])) == {None}
    assert set(
        evaluate(cells.whole_number("x"), [f"{space}7{space}" for space in spaces])
    ) == {7.0}


def test_non_whitespace_characters_are_preserved(evaluate):
    texts = [
        "~",
        "!",
        "\x00",
        "\x1f",
        "\x7f",
        "\x85",
        "\N{ZERO WIDTH SPACE}",
        "\xe9t\xe9",
        "voil\xe0",
    ]
    assert evaluate(cells.label("x"), texts) == texts
    assert set(evaluate(cells.is_blank("x"), texts)) == {False}


def test_decimals_round_without_floating_point_error(evaluate):
    texts = ["2.675", "-0.005", "12.5 est", "n/a", None, "1e-999999999", "1e18"]
    expected_leading = [
        Decimal("2.68"),
        Decimal("-0.01"),
        Decimal("12.5"),
        0,
        0,
        0,
        None,
    ]
    expected_strict = [Decimal("2.68"), Decimal("-0.01"), None, None, None, 0, None]
    assert (
        evaluate(cells.parse_leading_decimal("x", "decimal(20, 2)"), texts)
        == expected_leading
    )
    assert (
        evaluate(cells.parse_decimal("x", "decimal(20, 2)"), texts) == expected_strict
    )


def test_words_are_matched_literally(evaluate):
    words = ["it's", "a.c", "\\"]
    assert evaluate(cells.contains_any("x", words), ["it's so", "abc", "b\\"]) == [
        True,
        False,
        True,
    ]
    assert evaluate(cells.contains_any("x", []), ["any"]) == [False]
