"""Connected components of a graph that is too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.operators.joins import join_lookup
from statmart.scratch import stage


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with the smallest id in its ``component``.

    The smallest ids themselves are omitted. Every edge points from a larger id to a smaller one, its parent.
    Each iteration applies pointer jumping: a node's edge to its smallest parent is redirected to that parent's
    smallest parent, and each of its other edges is rewired to connect two parents. The edge count never grows
    and path lengths halve, until every component is a star. High-degree nodes are salted to avoid join skew.
    """
    edges = _orient_edges(edge_list)
    while not (
        non_star := stage(_find_non_star_nodes(edges), "unsettled-nodes")
    ).isEmpty():
        multi_parent = non_star.filter("parents > 1").selectExpr(
            "node AS id", "lowest AS own", "parents AS count"
        )
        internal = non_star.filter("children > 0").selectExpr(
            "node AS parent", "lowest", "children AS count"
        )
        for join_key, nodes in ("parent", internal), ("id", multi_parent):
            lookup = nodes.drop("count")
            edges = join_lookup(
                edges, lookup, [join_key], spread_by=["id", "parent"], key_counts=nodes
            )
        edges = _orient_edges(
            edges.selectExpr("if(own < parent, own, id)", "ifnull(lowest, parent)")
        )
    return edges.withColumnRenamed("parent", "component")


def _orient_edges(edge_list: DataFrame) -> DataFrame:
    edges = (
        edge_list.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS id", "least(a, b) AS parent")
    )
    return stage(edges.distinct(), "edges")


def _find_non_star_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.selectExpr("stack(2, id, parent, parent, NULL) AS (node, parent)")
    nodes = endpoints.groupBy("node").agg(
        F.expr("min(parent) AS lowest"),
        F.expr("count(parent) AS parents"),
        F.expr("count_if(parent IS NULL) AS children"),
    )
    return nodes.filter("parents > 0 AND parents + children > 1")
