"""Tests for number formatting and the related arithmetic and timestamp functions."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest

from statmart.functions import arithmetic, labels, times


@pytest.mark.parametrize("places", [0, 1, 2])
def test_format_fixed_rounds_exact_double_value(evaluate, places):
    rng = random.Random(places)
    numbers = [thousandths / 1000 for thousandths in range(-2000, 2001, 5)]
    numbers += [rng.uniform(-1, 1) * 10 ** rng.randint(-3, 30) for _ in range(2000)]
    numbers += [
        10**digits + eighths / 8 for digits in range(10, 16) for eighths in range(8)
    ]
    numbers += [1.1 * 10.0**power for power in (18, 19, 32, 33, 34, 100, 308)] + [
        2.0**62,
        -(2.0**200),
    ]
    quantum = Decimal(10) ** -places
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [f"{context.quantize(Decimal(number), quantum):f}" for number in numbers]
    assert evaluate(labels.format_fixed("x", places), numbers, "double") == expected


@pytest.mark.parametrize(
    ("text_of", "dtype", "texts"),
    [
        (
            labels.amount_text,
            "bigint",
            {
                0: "0",
                999: "999",
                1000: "1.0K",
                1250: "1.3K",
                1450: "1.4K",
                999_999: "1000.0K",
            },
        ),
        (
            labels.amount_text,
            "bigint",
            {
                1_125_000: "1.13M",
                2**63 - 1: "9223372036854.78M",
                -5000: "-5,000",
                None: None,
            },
        ),
        (
            labels.grouped,
            "double",
            {1.1e32: f"{int(1.1e32):,}", 1.1e33: f"{int(1.1e33):,}"},
        ),
        (labels.percent_text, "double", {-0.04: "-0.0%", 12.25: "12.3%", None: "N/A"}),
        (
            labels.grouped,
            "double",
            {1234.5: "1,234.5", 0.0625: "0.063", -1e6: "-1,000,000", None: None},
        ),
        (
            labels.money_text,
            "double",
            {
                12345.0: "$12,345",
                1.125e6: "$1.13 million",
                1e9: "$1.00 billion",
                2.5e12: "$2.50 trillion",
            },
        ),
        (labels.axis_amount_text, "double", {12.5: "13", 1250.0: "1.3k", -0.4: "-0"}),
        (
            labels.axis_money_text,
            "double",
            {4e5: "$0M", 12.5e9: "$13B", 1.25e12: "$1.3T"},
        ),
    ],
)
def test_label_formatters(evaluate, text_of, dtype, texts):
    assert evaluate(text_of("x"), list(texts), dtype) == list(texts.values())


@pytest.mark.parametrize("count", [1, 2, 3, 4])
def test_rounded_mean_rounds_half_toward_positive_infinity(evaluate, count):
    totals = [*range(-12, 13), 2**63 - 1, -(2**63)]
    expected = [math.floor(Fraction(total, count) + Fraction(1, 2)) for total in totals]
    assert (
        evaluate(arithmetic.rounded_mean("x", f"{count}L"), totals, "bigint")
        == expected
    )


def test_rounded_quotient_avoids_double_rounding(evaluate):
    def divide(dividend, divisor):
        expression = arithmetic.rounded_quotient(
            "x", f"CAST({divisor} AS decimal(15, 0))", 5, 2
        )
        return evaluate(expression, [Decimal(dividend)], "decimal(20, 2)")[0]

    assert divide("-1", 200) == Decimal("-0.01")
    assert divide("999999999999.99", 2 * 10**14) == 0
    assert divide("1000", 1) is None
    assert divide("1", 0) is None
    assert divide("1", -1) is None


def test_percent_change_bucketize_and_rescale(evaluate):
    assert evaluate(
        arithmetic.percent_change("x", "150"), [100, 0, None], "bigint"
    ) == [50.0, None, None]
    assert evaluate(arithmetic.bucketize("x"), [9, 10, 10000, 20000, None], "int") == [
        0,
        1,
        8,
        8,
        None,
    ]
    assert evaluate(
        arithmetic.rescale("x", (-10, 10), (0.5, 1.0)), [-10, 0, 30], "int"
    ) == [0.5, 0.75, 1.5]


def test_timestamps_use_utc_during_session_timezone_dst_gap(evaluate):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 250999, tzinfo=UTC),
        datetime(2024, 1, 1, tzinfo=UTC),
        None,
    ]
    expected = ["2024-03-10T02:30:00.250Z", "2024-01-01T00:00:00.000Z", None]
    assert (
        evaluate(times.format_iso_timestamp("x"), timestamps, "timestamp") == expected
    )
    assert (
        evaluate(times.format_file_timestamp("x"), timestamps, "timestamp")[0]
        == "2024-03-10T02-30-00-250Z"
    )
    assert evaluate(times.utc_date("x"), timestamps, "timestamp") == [
        date(2024, 3, 10),
        date(2024, 1, 1),
        None,
    ]


def test_elapsed_seconds_rounds_half_toward_positive_infinity(evaluate):
    end_times = [
        datetime(1970, 1, 1, tzinfo=UTC) + timedelta(seconds=offset)
        for offset in (2.4999, 2.5, -2.5, -2.501)
    ]
    assert evaluate(
        times.elapsed_seconds("timestamp_micros(0)", "x"), end_times, "timestamp"
    ) == [2, 3, -2, -3]
