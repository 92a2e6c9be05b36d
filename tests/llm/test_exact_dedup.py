"""Test exact deduplication against a pure Python reference implementation."""

import hashlib
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from statmart.llm import exact_dedup, queries, queries_sql
from statmart.llm.exact_dedup import (
    ContentHashTable,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from statmart.scratch import stage
from tests.compare import assert_rows, collect_rows
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import assert_matches_corpus_sql, with_extra_columns

LONG_TEXT = "word " * 300_000
ROWS = [
    *enumerate(
        ["a b", "a \t\r\n b", "a\x0b\x0cb", " a b", "a b", "A b", None, "", " ", "\n\n"]
    ),
    *[(20, LONG_TEXT + "x"), (19, LONG_TEXT + "x"), (21, LONG_TEXT + "y")],
    *[(30, "twice"), (30, "twice"), (31, "twice"), (31, "an id with two texts")],
    *[(None, "a b"), (None, "no id"), (None, "no id")],
]


def group_by_text(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0])):
        groups[re.sub(r"[ \t-\r]+", " ", row[1] or "")].append(row)
    return groups


def expected_dedup_rows(rows):
    return [
        (
            doc_id,
            group[0][0],
            len(group),
            index == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_by_text(rows).items()
        for index, (doc_id, _) in enumerate(group)
    ]


@pytest.fixture
def levels(monkeypatch):
    """Capture the DataFrame staged at each partitioning level."""
    staged_dfs = []

    def stage_and_capture(df, purpose):
        staged_dfs.append(stage(df, purpose))
        return staged_dfs[-1]

    monkeypatch.setattr(exact_dedup, "stage", stage_and_capture)
    return staged_dfs


@pytest.mark.parametrize("partitions", [1, 7])
def test_find_duplicates_matches_reference_on_edge_case_rows(corpus, partitions):
    docs_df = with_extra_columns(
        corpus(ROWS, partitions), "id", "kept", "digest", "content"
    )
    assert_rows(find_exact_duplicates(docs_df), expected_dedup_rows(ROWS))


def test_drop_duplicates_keeps_one_row_per_text_with_all_columns(corpus):
    deduplicated_df = drop_exact_duplicates(
        with_extra_columns(corpus(ROWS), "id", "key", "row")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "id", "key", "row", "a.b c"]
    assert_rows(
        deduplicated_df,
        [(*group[0], *["clutter"] * 4) for group in group_by_text(ROWS).values()],
    )


def test_overflowing_buckets_are_repartitioned(corpus, levels):
    rows = [(doc_id, f"text {doc_id % 400}") for doc_id in range(1000)]
    assert_rows(
        find_exact_duplicates(corpus(rows), table_bytes=20_000),
        expected_dedup_rows(rows),
    )
    assert len(levels) > 1


def test_hash_collisions_do_not_merge_distinct_texts(corpus, levels):
    rows = [(doc_id, f"text {doc_id % 9}") for doc_id in range(40)]
    result_df = find_exact_duplicates(
        corpus(rows), digest=lambda _: F.lit("same"), table_bytes=1000
    )
    assert_rows(
        result_df.drop("digest"), [row[:-1] for row in expected_dedup_rows(rows)]
    )
    assert len(levels) == 3


def test_skewed_duplicate_group_is_distributed_across_tasks(
    corpus, levels, as_if_large, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    rows = [
        (doc_id, "copy" if doc_id % 2 else f"text {doc_id}") for doc_id in range(4000)
    ]
    assert_rows(
        find_exact_duplicates(corpus(rows, partitions=3)), expected_dedup_rows(rows)
    )
    rows_per_task = collect_rows(levels[0].groupBy(F.input_file_name()).count())
    assert max(count for _, count in rows_per_task) < len(rows) / 5
    assert levels[0].filter("weight > 1").count() == 3


def test_task_retries_do_not_change_results(corpus):
    assert_rows(
        find_exact_duplicates(fail_first_task_attempt(corpus(ROWS))),
        expected_dedup_rows(ROWS),
    )


def test_empty_input_returns_no_rows(corpus):
    assert find_exact_duplicates(corpus([])).isEmpty()
    assert drop_exact_duplicates(corpus([])).isEmpty()


def test_hash_table_finds_entries_after_resizing():
    table = ContentHashTable()
    contents = [str(i).encode() for i in range(500)]
    assert [
        table.find(-len(content), content, add=True) for content in contents * 2
    ] == [*range(500)] * 2
    assert table.find(-1, b"x", add=False) == -1


def test_exact_duplicates_query_matches_sql(spark, sample_dir):
    result_df = queries.exact_duplicates(spark, sample_dir)
    assert_matches_corpus_sql(result_df, queries_sql.EXACT_DUPLICATES, sample_dir)
