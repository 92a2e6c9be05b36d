"""Tests comparing distributed row numbering and skew-safe lookup joins with naive equivalents."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from statmart.operators import numbering
from statmart.operators.joins import join_lookup
from statmart.session import create_local_df
from tests.compare import assert_rows, get_physical_plan, collect_rows
from tests.faults import fail_first_task_attempt


@pytest.fixture(scope="module")
def scores(spark):
    """3000 unsorted rows with many tied scores, skewed so that a third belong to one group."""
    df = spark.range(3000, numPartitions=5)
    return df.selectExpr(
        "id", "if(id % 3 = 0, 0, id % 50) AS team", "pmod(hash(id), 40) AS score"
    )


def sort_by_score_desc(df):
    return sorted(collect_rows(df), key=lambda row: (-row[2], row[0]))


@pytest.mark.usefixtures("as_if_large")
def test_rows_are_numbered_across_range_partitions_despite_task_retries(scores):
    numbered_df = numbering.number_rows(
        fail_first_task_attempt(scores), [F.desc("score"), "id"]
    )
    assert_rows(
        numbered_df,
        [
            (*row, position)
            for position, row in enumerate(sort_by_score_desc(scores), 1)
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_running_sum(scores):
    sorted_rows = sort_by_score_desc(scores)
    expected = [
        (*row, total)
        for row, total in zip(
            sorted_rows, accumulate(row[2] - 20 for row in sorted_rows)
        )
    ]
    assert_rows(
        numbering.running_sum(scores, [F.desc("score"), "id"], "score - 20", "total"),
        expected,
    )


@pytest.mark.usefixtures("as_if_large")
def test_row_numbers_restart_per_group(scores):
    expected_df = scores.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY score DESC, id)"
    )
    assert_rows(
        numbering.number_rows_per_group(scores, ["team"], [F.desc("score"), "id"]),
        collect_rows(expected_df),
    )


@pytest.mark.parametrize(
    ("k", "kept"), [(0, 0), (7, 7), (1000, 1000), (-1, 3000), (10_001, 3000)]
)
def test_top_rows(scores, k, kept):
    expected = [
        (*row, position)
        for position, row in enumerate(sort_by_score_desc(scores)[:kept], 1)
    ]
    top_df = numbering.top_rows(scores, [F.desc("score"), "id"], k)
    assert top_df.dtypes[-1] == ("position", "int")
    assert_rows(top_df, expected)


@pytest.mark.usefixtures("as_if_large")
def test_top_per_group_avoids_window_for_large_k(scores):
    df = scores.withColumn("team", F.expr("nullif(team % 2, 0)"))
    ranked_df = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY team ORDER BY score, id) AS position"
    )
    top_df = numbering.top_per_group(df, ["team"], ["score", "id"], 1001)
    assert (
        "Window" not in get_physical_plan(top_df) and top_df.dtypes == ranked_df.dtypes
    )
    assert_rows(top_df, collect_rows(ranked_df.filter("position <= 1001")))


@pytest.mark.usefixtures("as_if_large")
def test_line_index_handles_dense_sparse_and_extreme_line_numbers(spark):
    rng = random.Random(5)
    lines = [
        *range(-200, 700),
        *(rng.randrange(2**20, 2**62) for _ in range(200)),
        -(2**63),
        2**63 - 1,
    ]
    rows = [
        (line, abs(line) > 2**62 or 64 <= line < 192 or rng.random() < 0.7)
        for line in lines
    ]
    rng.shuffle(rows)
    df = create_local_df(spark, rows, "line_no bigint, chosen boolean").repartition(4)

    index = numbering.LineIndex(df, "chosen", rows="count(*)")

    selected_lines = sorted(line for line, is_selected in rows if is_selected)
    expected = [
        (line, True, row_number) for row_number, line in enumerate(selected_lines, 1)
    ]
    assert_rows(index.number(df.filter("chosen"), "number"), expected)
    assert index.totals() == {"rows": len(rows)}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, scores, how):
    df = scores.withColumn("team", F.expr("if(id % 4 = 1, NULL, team)"))
    teams_df = spark.range(0, 40, 2).selectExpr("id AS team", "-id AS code")
    joined_df = join_lookup(
        df, teams_df, ["team"], spread_by=["id"], how=how, costly=how == "inner"
    )
    assert_rows(joined_df, collect_rows(df.join(teams_df, "team", how)))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("hot_key", "is_counted"), [("0", False), ("NULL", False), ("0", True)]
)
def test_hot_key_is_distributed_across_partitions(spark, hot_key, is_counted):
    df = spark.range(60_000).selectExpr("id", f"if(id % 3 = 0, {hot_key}, id) AS key")
    counts_df = df.groupBy("key").count() if is_counted else None
    joined_df = join_lookup(
        df,
        spark.range(60_000).toDF("key"),
        ["key"],
        spread_by=["id"],
        key_counts=counts_df,
    )
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 60_000
    assert max(partition_sizes) < 60_000 / 4


def test_lookup_is_broadcast_only_within_threshold(spark, scores, configure):
    teams_df = spark.range(50).toDF("team")
    assert "SortMergeJoin" not in get_physical_plan(
        join_lookup(scores, teams_df, ["team"], spread_by=["id"])
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": 100})
    assert "SortMergeJoin" in get_physical_plan(
        join_lookup(scores, teams_df, ["team"], spread_by=["id"])
    )
