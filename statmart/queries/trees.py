"""Queries over the category trees."""

from pyspark.sql import DataFrame, SparkSession

from statmart.operators import segments
from statmart.operators.trees import Forest, treemap_tiles
from statmart.sources.feeds import read_feed


def tree_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tree for root, parent and cycle errors, and flag whether it is valid."""
    return Forest(_nodes(spark, data_dir)).validation()


def tree_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node in the valid trees with its depth and path from the root."""
    return Forest(_nodes(spark, data_dir), track_paths=True).paths()


def tree_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node in the valid trees with its subtree total."""
    return Forest(_nodes(spark, data_dir)).totals()


def treemap_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaves of each valid tree as treemap tiles with value, colour class and opacity."""
    return treemap_tiles(Forest(_nodes(spark, data_dir)).leaves())


def top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parent's top five children by value, with their shares of the sibling total."""
    top_children = segments.top_segments(_nodes(spark, data_dir))
    return top_children.select(
        "tree_id", "parent", "position", "name", "value", "share"
    )


def segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the working-age and young-adult shares for each age tree."""
    return segments.segment_shares(_nodes(spark, data_dir)).drop("parent")


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, data_dir, "tree_nodes")
