"""Detect and filter subtotal rows, whose labels appear in the same column as country names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.domain import SUBTOTAL_KEYWORDS
from statmart.functions.cells import contains_any, has_text, trim_whitespace
from statmart.operators.joins import join_lookup
from statmart.operators.shaping import with_parsed


def mentions_subtotal(words: Sequence[str] = SUBTOTAL_KEYWORDS) -> Column:
    """Check whether the lower-cased ``country`` contains any of ``words`` as a substring."""
    return contains_any("lower(country)", words)


def exclude_subtotals(
    rows: DataFrame, words: Sequence[str] = SUBTOTAL_KEYWORDS
) -> DataFrame:
    """Drop subtotal rows using the dashboard's substring match, which also drops names like 'South Africa'."""
    return (
        with_parsed(rows, _dropped=mentions_subtotal(words))
        .filter("NOT _dropped")
        .drop("_dropped")
    )


def exclude_exact_subtotals(
    rows: DataFrame, lookup: DataFrame, words: Sequence[str] = SUBTOTAL_KEYWORDS
) -> DataFrame:
    """Drop rows whose normalized ``country`` exactly matches a subtotal keyword, region or continent."""
    flagged = _with_exact_flag(rows, lookup, words)
    return flagged.filter("NOT dropped_by_exact").select(*rows.columns)


def subtotal_labels(
    arrivals: DataFrame, lookup: DataFrame, words: Sequence[str] = SUBTOTAL_KEYWORDS
) -> DataFrame:
    """Count rows per ``country`` label and flag whether the substring and exact-match rules drop it."""
    label_counts = (
        arrivals.filter(has_text("country"))
        .groupBy("country")
        .agg(F.expr("count(*) AS row_count"))
    )
    return _with_exact_flag(label_counts, lookup, words).select(
        "country",
        "row_count",
        mentions_subtotal(words).alias("dropped_by_substring"),
        "dropped_by_exact",
    )


def _with_exact_flag(
    rows: DataFrame, lookup: DataFrame, words: Sequence[str]
) -> DataFrame:
    areas = lookup.selectExpr(
        "explode(array(lower(region), lower(continent))) AS _label", "true AS _is_area"
    )
    normalized = rows.withColumn("_label", F.lower(trim_whitespace("country")))
    joined = join_lookup(
        normalized, areas.distinct(), ["_label"], spread_by=rows.columns
    )
    return joined.withColumn(
        "dropped_by_exact", F.isnotnull("_is_area") | F.col("_label").isin(list(words))
    )
