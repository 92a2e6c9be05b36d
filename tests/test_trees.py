"""Tests for edge-case tree shapes, using both few and many pointer jumps per pass."""

import pytest

from statmart.operators.trees import Forest
from tests.compare import assert_rows


@pytest.fixture(params=["broadcast", "shuffled", "shuffled at first"])
def any_way(request, configure):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_large")
    elif request.param == "shuffled at first":
        configure({"spark.sql.autoBroadcastJoinThreshold": 2000})


def make_linear_tree(tree_id, depth):
    """Build a tree with one node per level, using each node's depth as its name and value."""
    return [
        (tree_id, str(n), str(n - 1) if n else None, str(n))
        for n in range(depth, -1, -1)
    ]


@pytest.mark.usefixtures("any_way")
def test_linear_trees_of_varying_depth_have_complete_paths_and_totals(feed):
    depths = [*range(19), 33]
    forest = Forest(
        feed("tree_nodes", *(node for n in depths for node in make_linear_tree(n, n))),
        track_paths=True,
    )
    nodes = [(depth, level) for depth in depths for level in range(depth + 1)]
    assert_rows(
        forest.paths().select("tree_id", "depth", "path", "is_leaf"),
        [
            (depth, level, " > ".join(map(str, range(level + 1))), level == depth)
            for depth, level in nodes
        ],
    )
    assert_rows(
        forest.totals().select("tree_id", "name", "total", "descendants"),
        [
            (depth, str(level), float(sum(range(level, depth + 1))), depth - level)
            for depth, level in nodes
        ],
    )


def test_depth_is_unlimited(feed):
    totals_df = Forest(feed("tree_nodes", *make_linear_tree(1, 1500))).totals()
    assert_rows(
        totals_df.select("name", "descendants"),
        [(str(level), 1500 - level) for level in range(1501)],
    )


def test_validation_counts_each_error_type_and_keeps_valid_trees(feed, caplog):
    cycle_nodes = [(5, f"r{n}", f"r{(n + 1) % 4}") for n in range(4)]
    cycle_descendants = [(5, f"t{n}", f"t{n - 1}" if n else "r0") for n in range(20)]
    nodes_df = feed(
        "tree_nodes",
        *[
            (1, "root", ""),
            (1, "twin", "root", "2"),
            (1, "twin", "root", "x"),
            (1, None, "root", "-0.5"),
        ],
        *[(2, "a", None), (2, "b", None)],
        *[(3, "a", None), (3, "b", "a "), (3, "c", "b")],
        *[(4, "a", None), (4, "b", "a"), (4, "b", "a"), (4, "c", "b"), (4, "d", "c")],
        *[(5, "a", None), *cycle_nodes, *cycle_descendants],
        (6, "self", "self"),
        (7, None, None, "4"),
    )
    forest = Forest(nodes_df)
    assert_rows(
        forest.validation(),
        [
            (1, 4, 1, 0, 0, 0, True),
            (2, 2, 2, 0, 0, 0, False),
            (3, 3, 1, 1, 0, 0, False),
            (4, 5, 1, 0, 1, 0, False),
            (5, 25, 1, 0, 0, 24, False),
            (6, 1, 0, 0, 0, 1, False),
            (7, 1, 1, 0, 0, 0, True),
        ],
    )
    expected = [
        (1, "root", 1.5),
        (1, "twin", 2.0),
        (1, "twin", 0.0),
        (1, None, -0.5),
        (7, None, 4.0),
    ]
    assert_rows(forest.totals().select("tree_id", "name", "total"), expected)
    assert_rows(forest.leaves().select("tree_id"), [(1,), (1,), (1,), (7,)])
    assert_rows(forest.invalid_trees.select("tree_id"), [(2,), (3,), (4,), (5,), (6,)])
    assert "Leaving out 5 invalid trees with 36 nodes; the first is 2" in caplog.text
    with pytest.raises(ValueError, match="track_paths"):
        forest.paths()
