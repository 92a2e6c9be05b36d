"""Test that the batching and splitting helpers neither drop nor duplicate data."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statmart.llm.batches import balanced_blocks, rebatch_by_key, text_or_empty
from statmart.llm.selection import semi_join_ids, anti_join_ids
from statmart.llm.tokenizer_files import word_cuts
from statmart.llm.words import (
    WordCache,
    Words,
    split_at_boundaries,
    split_on_whitespace,
)
from statmart.session import create_local_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.helpers import generate_edge_case_texts


def words_by_text(words: Words) -> list[list[str]]:
    return [
        words.distinct.take(codes).to_pylist()
        for codes in np.split(words.codes, words.offsets[1:-1])
    ]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 50)), st.integers(1, 60))
def test_blocks_cover_all_items_and_exceed_limit_by_at_most_one_item(sizes, limit):
    blocks = [
        sizes[block] for block in balanced_blocks(np.array(sizes, np.int64), limit)
    ]
    assert [size for block in blocks for size in block] == sizes
    assert all(block and sum(block[:-1]) <= limit + max(block) for block in blocks)


@settings(database=None, deadline=None)
@given(st.lists(st.integers(-3, 6), min_size=1), st.integers(1, 4))
def test_rebatch_by_key_keeps_each_group_in_one_batch(keys, batch_size):
    keys.sort()
    batches = (
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert [key for batch in rebatched for key in batch] == keys
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_word_splitting_handles_sliced_arrays():
    texts = generate_edge_case_texts(300)
    block = pa.array(["before", *texts, "after"])[1:-1]
    assert [
        "".join(words)
        for words in words_by_text(split_at_boundaries(block, word_cuts()))
    ] == texts
    assert words_by_text(split_on_whitespace(block)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]


def test_word_cache_computes_only_cache_misses():
    computed = []

    def compute_lengths(words):
        computed.extend(words)
        return list(map(len, words))

    large_cache = WordCache(compute_lengths, pa.int32())
    small_cache = WordCache(compute_lengths, pa.int32(), limit=1)
    for cache, expected in (large_cache, ["a", "ccc", "bb"]), (
        small_cache,
        ["a", "ccc", "a", "bb", "ccc"],
    ):
        computed.clear()
        assert cache(pa.array(["ccc", "a"])).to_pylist() == [3, 1]
        assert cache(pa.array(["a", "bb", "ccc"])).to_pylist() == [1, 2, 3]
        assert computed == expected


def test_invalid_utf8_decodes_to_replacement_character(spark):
    df = create_local_df(spark, [(b"a\xffb",), (None,)], "text binary")
    assert_rows(df.select(text_or_empty("text")), [("a�b",), ("",)])


@pytest.mark.parametrize(
    "threshold, join", [("10m", "BroadcastHashJoin"), ("-1", "SortMergeJoin")]
)
def test_semi_and_anti_joins_filter_by_id_with_and_without_broadcast(
    spark, configure, threshold, join
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    matched_ids = [-(2**63), -65, -1, 63, 64, 2**63 - 1, None]
    unmatched_ids = [-64, 0, 1, 62, 127]
    df = create_local_df(
        spark,
        [(id_, "x") for id_ in matched_ids + unmatched_ids],
        "id long, _bitmap_bits string",
    )
    ids_df = create_local_df(spark, [(id_,) for id_ in matched_ids * 2], "id long")
    matched_df = semi_join_ids(df, F.col("id"), ids_df)
    assert join in get_physical_plan(matched_df)
    assert_rows(matched_df, [(id_, "x") for id_ in matched_ids])
    assert_rows(
        anti_join_ids(df, F.col("id"), ids_df), [(id_, "x") for id_ in unmatched_ids]
    )
