"""Tests for the prefix trie against brute-force enumeration across shard layouts. All turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from statmart.llm import prefix_trie as tries
from statmart.llm.prefix_trie import ending_digests, build_prefix_trie
from statmart.llm.queries import read_table, trie_nodes
from statmart.session import create_local_df
from tests.compare import assert_rows, collect_rows
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import with_extra_columns

STAT_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


@pytest.fixture(scope="module")
def table(spark):
    schema = "conv_id long, turn long, role string, text string"
    return lambda rows: create_local_df(spark, rows, schema).repartition(3)


def make_turn_rows(conversations):
    return [
        (id_, index, *turn)
        for id_, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]


def generate_branching_conversations(count, seed=1):
    rng = random.Random(seed)
    turns = [
        ("user", "hi"),
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "why😀"),
        ("", ""),
    ]
    return {
        id_: rng.choices(turns, k=rng.randint(1, 6))
        for id_ in rng.sample(range(-999, 999), count)
    }


def brute_force_trie(conversations):
    ids_by_prefix = defaultdict(list)
    for id_, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(id_)
    child_counts = {
        prefix: sum(node[:-1] == prefix for node in ids_by_prefix if node)
        for prefix in ids_by_prefix
    }
    for prefix, ids in ids_by_prefix.items():
        subtree = [node for node in ids_by_prefix if node[: len(prefix)] == prefix]
        ending_ids = ",".join(
            str(id_) for id_ in ids if len(conversations[id_]) == len(prefix)
        )
        yield (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
            len(ids),
            child_counts[prefix],
            sum(not child_counts[node] for node in subtree),
            sum(
                (len(ids_by_prefix[node]) - 1) * len(node[-1][1])
                for node in subtree
                if node
            ),
            hashlib.sha256(ending_ids.encode()).hexdigest(),
        )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_turns": 40}, {"sample_turns": 20}, {"sample_turns": 1}]
)
def test_trie_matches_brute_force_regardless_of_shard_boundaries(table, sizes):
    conversations = generate_branching_conversations(400)
    trie = build_prefix_trie(
        with_extra_columns(table(make_turn_rows(conversations)), "id", "path", "sizes"),
        **sizes,
    )
    nodes_df = trie.nodes.join(ending_digests(trie.endings), "node_id", "left")
    digest_col = F.coalesce("digest", F.sha2(F.lit(""), 256))
    assert_rows(
        nodes_df.select(*STAT_COLUMNS, digest_col), brute_force_trie(conversations)
    )


def test_distributes_identical_conversations_across_shards_and_tolerates_task_retries(
    table, monkeypatch
):
    conversations = generate_branching_conversations(200) | dict.fromkeys(
        range(1000, 1600), [("user", "hi"), ("assistant", "ho")]
    )
    turns_df = table(make_turn_rows(conversations))
    map_batches = tries.map_batches
    run_sizes_df = build_prefix_trie(turns_df).endings.select(F.size("conv_ids"))
    assert max(collect_rows(run_sizes_df))[0] < len(conversations) / 4

    monkeypatch.setattr(
        tries, "map_batches", lambda *args: fail_first_task_attempt(map_batches(*args))
    )
    assert_rows(trie_nodes(turns_df), brute_force_trie(conversations))


def test_handles_nulls_duplicates_and_empty_conversations(spark, table):
    rows = [
        (1, 5, "user", "b"),
        (1, None, None, None),
        (1, 5, "user", "b"),
        (1, 5, "assistant", "z"),
    ]
    rows += [
        (2, 0, "", ""),
        (3, 0, "a:", "b"),
        (4, 0, "a", ":b"),
        (None, 0, "user", "nobody's"),
    ]
    conversations = {
        1: [("", ""), ("assistant", "z"), ("user", "b"), ("user", "b")],
        2: [("", "")],
    }
    conversations |= {3: [("a:", "b")], 4: [("a", ":b")], 0: [], 10: []}
    conv_ids_df = create_local_df(
        spark, [(0,), (10,), (10,), (1,), (None,)], "conv_id long"
    )
    assert_rows(trie_nodes(table(rows), conv_ids_df), brute_force_trie(conversations))


def test_breaks_turn_number_ties_deterministically(table):
    rows = [
        (id_, 0, "user", text)
        for id_, texts in enumerate(["abc", "cab", "bca"])
        for text in texts
    ]
    assert_rows(
        trie_nodes(table(rows)).select("depth", "n_convs"),
        [(depth, 3) for depth in range(4)],
    )


def test_compares_long_texts_and_conversations_without_truncation(table):
    long_text = "word " * 400_000
    many_turns = [("user", "go on")] * 5000
    conversations = {
        1: [("user", long_text + "a")],
        2: [("user", long_text + "b")],
        3: many_turns,
        4: many_turns[1:],
    }
    nodes_df = trie_nodes(table(make_turn_rows(conversations)))
    assert_rows(
        nodes_df.filter("depth = 0").select(*STAT_COLUMNS),
        [(1, 0, None, 4, 3, 3, 5 * 4999)],
    )
    assert nodes_df.count() == 5003


def test_saved_tokens_uses_size_column(table):
    turns_df = table([(id_, 0, "user", "hello") for id_ in range(3)]).withColumn(
        "tokens", F.lit(2)
    )
    assert_rows(
        build_prefix_trie(turns_df, size_column="tokens").nodes.select("saved_tokens"),
        [(4,), (4,)],
    )


def test_empty_input_returns_no_nodes(table):
    assert trie_nodes(table([])).isEmpty()


def test_trie_matches_brute_force_on_sample_data(spark, sample_dir):
    turns_df = read_table(spark, sample_dir, "conversations")
    conversations = defaultdict(list)
    for row in turns_df.orderBy("turn").collect():
        conversations[row.conv_id].append((row.role or "", row.text or ""))
    assert_rows(trie_nodes(turns_df), brute_force_trie(conversations))
