"""Tests for user-defined constraints on arbitrary tables."""

from statmart.operators.constraints import (
    ForeignKey,
    NotNull,
    Unique,
    check_constraints,
)
from statmart.session import create_local_df
from tests.compare import assert_rows


def test_not_null_unique_and_foreign_key_constraints_with_composite_keys(spark):
    visits = [
        ("a", 1),
        ("a", 1),
        ("a", 1),
        ("a", 2),
        ("b", 1),
        ("b", 1),
        ("z", None),
        ("z", None),
        (None, 1),
    ]
    tables = {
        "visits": create_local_df(spark, visits, "port string, berth int"),
        "berths": create_local_df(
            spark, [("a", 1), ("a", 1), (None, 1)], "code string, number int"
        ),
    }
    constraints = [
        NotNull("visits", "port isn't null", "port"),
        NotNull("visits", "berth_not_null", "berth"),
        Unique("visits", "one_visit_per_berth", ["port", "berth"]),
        ForeignKey(
            "visits", "known_berth", ["port", "berth"], "berths", ["code", "number"]
        ),
        ForeignKey("visits", "known_port", ["port"], "berths", ["code"]),
        NotNull("berths", "number_not_null", "number"),
    ]
    expected = [
        (constraint.table, constraint.name, count)
        for constraint, count in zip(constraints, [1, 2, 2, 3, 4, 0])
    ]
    assert_rows(check_constraints(tables, constraints), expected)
