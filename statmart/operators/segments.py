"""Segment shares among a parent's direct children. Trees are not traversed, so invalid ones are included."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.domain import AGE_ROOT, WORKING_AGE_BANDS, YOUNG_ADULT_BANDS
from statmart.functions.arithmetic import percent
from statmart.functions.cells import contains_any, leading_integer
from statmart.operators.numbering import top_per_group
from statmart.operators.shaping import filter_by_values, with_parsed

TOP_SEGMENTS = 5


def children_with_values(nodes: DataFrame, parent: str | None = None) -> DataFrame:
    """Return child nodes whose ``value`` parses to a leading integer, optionally filtered by ``parent``."""
    children = filter_by_values(nodes.filter("parent != ''"), parent=parent)
    return with_parsed(children, value=leading_integer("value")).filter(
        "value IS NOT NULL"
    )


def segment_shares(nodes: DataFrame, parent: str | None = AGE_ROOT) -> DataFrame:
    """Sum child values per tree and parent, with the working-age and young-adult subtotals and shares."""
    segment_flags = {
        "is_working_age": contains_any("name", WORKING_AGE_BANDS),
        "is_young_adult": contains_any("name", YOUNG_ADULT_BANDS),
    }
    totals = (
        children_with_values(nodes, parent)
        .withColumns(segment_flags)
        .groupBy("tree_id", "parent")
        .agg(
            F.expr("sum(value) AS total"),
            F.expr("sum(if(is_working_age, value, 0)) AS working_age"),
            F.expr("sum(if(is_young_adult, value, 0)) AS young_adults"),
        )
    )
    return totals.withColumns(
        {
            "working_age_share": percent("working_age", "total"),
            "young_adult_share": percent("young_adults", "total"),
        }
    )


def top_segments(
    nodes: DataFrame, parent: str | None = None, k: int = TOP_SEGMENTS
) -> DataFrame:
    """Return the top ``k`` children of one or every parent, with their ``share`` and its `segment_shares`."""
    group_keys = ["tree_id", "parent"]
    top_k = top_per_group(
        children_with_values(nodes, parent),
        group_keys,
        [F.desc("value"), "name", "line_no"],
        k,
    )
    joined = top_k.drop("line_no").join(segment_shares(nodes, parent), group_keys)
    return joined.withColumn("share", percent("value", "total"))
