"""Validation, paths, subtree totals and leaves for category trees stored as adjacency lists.

A single aggregation reduces the rows to *families*: one row per parent name, with the count and sum of
its children. Leaves are excluded from the traversal, however many a parent has. Each family is then
resolved to its root by pointer jumping: every iteration points a node at its ancestor's ancestor, so depth
``d`` takes at most about ``log2(d)`` iterations, and resolved nodes are dropped from later ones. No tree is
ever collected into a single task, and the transitive closure is never materialized.
"""

import logging
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.functions.arithmetic import rescale, bucketize
from statmart.functions.cells import parse_number, whole_number
from statmart.operators.joins import fits_broadcast, join_lookup
from statmart.operators.shaping import union_all
from statmart.scratch import stage

logger = logging.getLogger(__name__)

PATH_SEPARATOR = " > "
# A tile's opacity is value / 10, rescaled from OPACITY_DOMAIN to OPACITY_RANGE.
OPACITY_DOMAIN = (1000, 100000)
OPACITY_RANGE = (0.5, 1.0)

_NODE = ["tree_id", "name"]
_ANCESTOR = ["tree_id", "ancestor"]
# Jumps per iteration once the ancestor lookup is small enough to broadcast and a jump needs no shuffle.
_BROADCAST_JUMPS = 3


class Forest:
    """All trees of a node table (``line_no``, ``tree_id``, ``name``, ``parent``, ``value``).

    A tree is valid if it has one root, every other row's parent is the name of exactly one row, and it
    has no cycles. Results include only valid trees; the others are logged and listed in `invalid_trees`.
    Set ``track_paths`` to accumulate node names during traversal, which `paths` requires.
    """

    def __init__(self, nodes: DataFrame, *, track_paths: bool = False):
        self._nodes = nodes.withColumn("own_value", F.zeroifnull(parse_number("value")))
        self._families = stage(_families(self._nodes), "tree-families")
        self._parents = self._families.filter("matches = 1")
        self._track_paths = track_paths

        path_exprs = (
            ["int(ancestor IS NOT NULL) AS depth", "name AS path"]
            if track_paths
            else []
        )
        merge_exprs = {
            "depth": "upper_depth + depth",
            "path": f"upper_path || '{PATH_SEPARATOR}' || path",
        }
        start_nodes = self._parents.selectExpr(*_NODE, "ancestor", *path_exprs)
        self._passes = _traverse_ancestors(
            start_nodes, merge_exprs if track_paths else {}
        )

    def validation(self) -> DataFrame:
        """Count each tree's nodes, roots, missing and ambiguous parents and cycle rows, and add ``is_valid``."""
        unresolved = (
            self._passes[-1]
            .filter("ancestor IS NOT NULL")
            .selectExpr(*_NODE, "true AS is_endless")
        )
        counts = (
            self._families.join(unresolved, _NODE, "left")
            .groupBy("tree_id")
            .agg(
                F.expr("sum(children) AS node_count"),
                F.expr("sum(if(name = '', children, 0)) AS root_count"),
                F.expr(
                    "sum(if(name != '' AND matches = 0, children, 0)) AS missing_parents"
                ),
                F.expr("sum(if(matches > 1, children, 0)) AS ambiguous_parents"),
                F.expr("sum(if(is_endless, children, 0)) AS cycle_rows"),
            )
        )
        is_valid = (
            "root_count = 1 AND missing_parents + ambiguous_parents + cycle_rows = 0"
        )
        return counts.selectExpr("*", f"{is_valid} AS is_valid")

    @cached_property
    def invalid_trees(self) -> DataFrame:
        """The `validation` rows of the invalid trees, which are excluded from the results."""
        invalid = stage(self.validation().filter("NOT is_valid"), "invalid-trees")
        tree_count, node_count, first_id = invalid.selectExpr(
            "count(*)", "sum(node_count)", "min(tree_id)"
        ).first()
        if tree_count:
            logger.warning(
                "Leaving out %d invalid trees with %d nodes; the first is %d",
                tree_count,
                node_count,
                first_id,
            )
        return invalid

    def paths(self) -> DataFrame:
        """Return every node with its ``depth``, its ``path`` of names from the root, and whether it is a leaf."""
        if not self._track_paths:
            raise ValueError("Paths need Forest(nodes, track_paths=True)")
        parent_paths = _resolved_nodes(self._passes).withColumnRenamed("name", "parent")
        joined = join_lookup(
            self._valid_nodes(),
            parent_paths,
            ["tree_id", "parent"],
            spread_by=["line_no"],
        )
        return joined.join(
            self._parents.select("line_no", "children"), "line_no", "left"
        ).selectExpr(
            "line_no",
            *_NODE,
            "parent",
            "ifnull(depth + 1, 0) AS depth",
            f"concat_ws('{PATH_SEPARATOR}', path, ifnull(name, '')) AS path",
            "children IS NULL AS is_leaf",
        )

    def totals(self) -> DataFrame:
        """Return every node with its ``own_value``, its subtree ``total`` and its number of ``descendants``."""
        # Each node starts with the totals of its direct children. If its totals cover the next r levels,
        # the nodes that jumped over it from r, 2r, ... levels below supply the totals of the deeper levels.
        subtree_totals = self._parents.selectExpr(
            *_NODE, "line_no", "children_value AS below", "children AS size"
        )
        for iteration in self._passes[1:]:
            subtree_totals = (
                subtree_totals.join(iteration.select(*_NODE, "passed"), _NODE, "left")
                .selectExpr(
                    "*",
                    "posexplode(array(name) || ifnull(passed, array())) AS (jump, receiver)",
                )
                .groupBy("tree_id", F.expr("receiver AS name"))
                .agg(
                    F.expr("max(line_no) FILTER (WHERE jump = 0) AS line_no"),
                    F.expr("sum(below) AS below"),
                    # Counts can overflow in a cycle. A null is harmless, as cyclic trees are excluded.
                    F.expr("try_sum(size) AS size"),
                )
            )
        return (
            self._valid_nodes()
            .join(subtree_totals.drop(*_NODE), "line_no", "left")
            .selectExpr(
                "line_no",
                *_NODE,
                "own_value",
                "own_value + ifnull(below, 0) AS total",
                "ifnull(size, 0) AS descendants",
            )
        )

    def leaves(self) -> DataFrame:
        """Return the nodes that have no children."""
        leaves = self._valid_nodes().join(self._parents, "line_no", "left_anti")
        return leaves.select("line_no", *_NODE, "value")

    def _valid_nodes(self) -> DataFrame:
        invalid_ids = self.invalid_trees.select("tree_id")
        return join_lookup(
            self._nodes,
            invalid_ids,
            ["tree_id"],
            spread_by=["line_no"],
            how="left_anti",
        )


def treemap_tiles(leaves: DataFrame) -> DataFrame:
    """Parse each leaf's ``value`` as a number and add its ``colour_class`` and ``opacity``."""
    return leaves.withColumn("value", whole_number("value")).withColumns(
        {
            "colour_class": bucketize("value"),
            "opacity": rescale("value / 10", OPACITY_DOMAIN, OPACITY_RANGE),
        }
    )


def _families(nodes: DataFrame) -> DataFrame:
    """Aggregate nodes to one row per parent ``name``, treating roots as children of ''.

    ``matches`` counts the nodes with that name. If there is exactly one, ``line_no`` and ``ancestor`` are
    its line number and its parent.
    """
    child_fields = "ifnull(parent, ''), own_value, bigint(NULL), string(NULL)"
    parent_fields = "nullif(name, ''), double(NULL), line_no, nullif(parent, '')"
    return (
        nodes.selectExpr(
            "tree_id",
            f"stack(2, {child_fields}, {parent_fields}) AS (name, value, line_no, ancestor)",
        )
        .filter("name IS NOT NULL")
        .groupBy(*_NODE)
        .agg(
            F.expr("count(value) AS children"),
            F.expr("sum(value) AS children_value"),
            F.expr("count(line_no) AS matches"),
            F.expr("min(line_no) AS line_no"),
            F.expr("min(ancestor) AS ancestor"),
        )
        .filter("children > 0")
    )


def _traverse_ancestors(
    start_nodes: DataFrame, merge_exprs: Mapping[str, str]
) -> list[DataFrame]:
    """Run pointer jumping and return one DataFrame per iteration, beginning with ``start_nodes``.

    Each iteration records the ancestors a node has ``passed`` and the ``ancestor`` it now points to. That
    pointer is null once the node has passed the root; the node is then resolved and omitted from later
    iterations. ``merge_exprs`` maps a column to the SQL that combines it with the ancestor's value,
    ``upper_<column>``.

    While any node can still be resolved, every jump resolves at least one. Traversal therefore stops when
    an iteration's last jump resolves none, and any remaining nodes are in or below a cycle.
    """
    iterations = [start_nodes]
    while True:
        unresolved = iterations[-1].filter("ancestor IS NOT NULL").drop("passed")
        # Resolved ancestors are needed only when there are column values to merge.
        targets = (
            _jump_targets(unresolved, _resolved_nodes(iterations))
            if merge_exprs
            else unresolved
        )
        ancestor_lookup = targets.selectExpr(
            "tree_id",
            "name AS ancestor",
            *(f"{name} AS upper_{name}" for name in ("ancestor", *merge_exprs)),
        )
        updated = unresolved.selectExpr("*", "CAST(array() AS array<string>) AS passed")
        num_jumps = _BROADCAST_JUMPS if fits_broadcast(ancestor_lookup) else 1
        for _ in range(num_jumps):
            updated = join_lookup(
                updated, ancestor_lookup, _ANCESTOR, spread_by=["name"]
            ).selectExpr(
                *_NODE,
                "upper_ancestor AS ancestor",
                *(
                    f"ifnull({sql}, {name}) AS {name}"
                    for name, sql in merge_exprs.items()
                ),
                "if(ancestor IS NULL, passed, passed || array(ancestor)) AS passed",
            )
        iterations.append(stage(updated, "tree-pass"))
        if (
            iterations[-1]
            .filter(f"ancestor IS NULL AND array_size(passed) = {num_jumps}")
            .isEmpty()
        ):
            return iterations


def _jump_targets(unresolved: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return candidate ancestors, pruned to those ``unresolved`` references if only its keys fit a broadcast."""
    nodes = unresolved.unionByName(resolved)
    ancestor_keys = unresolved.selectExpr("tree_id", "ancestor AS name")
    if fits_broadcast(nodes) or not fits_broadcast(ancestor_keys):
        return nodes
    return stage(
        nodes.join(F.broadcast(ancestor_keys), _NODE, "left_semi"), "tree-ancestors"
    )


def _resolved_nodes(iterations: list[DataFrame]) -> DataFrame:
    return union_all(iteration.drop("passed") for iteration in iterations).filter(
        "ancestor IS NULL"
    )
