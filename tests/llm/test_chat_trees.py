"""Test prefix sharing and lossless round trips for chat trees. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest

from statmart.llm import chat_trees
from statmart.llm.batches import map_batches
from statmart.llm.chat_trees import format_chat_trees, read_chat_trees
from statmart.llm.queries import BYTE_TOKENIZER, chat_round_trip, read_table
from statmart.session import create_local_df
from tests.compare import assert_rows
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import FRAGMENTS, reference_encode, with_extra_columns

CONTROL_STRINGS = [
    *("<turn>", "</turn>", "<text>", r"<\turn>", r"<\\/turn>", r"<\|endoftext|>"),
    *("<", "\\", "turn>", "$0"),
]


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


def generate_branching_conversations(count):
    rng = random.Random(1)
    roles = ["user", "assistant"] * 3
    texts = ["hi there", "hi there", "why?"]
    return {
        id_: [(role, rng.choice(texts)) for role in roles[: rng.randint(1, 6)]]
        for id_ in range(count)
    }


def summary(conv_id, turns):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assistant_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        conv_id,
        len(turns),
        hash_text(transcript),
        len(assistant_text),
        hash_text(assistant_text),
    )


def test_round_trip_preserves_control_strings_in_texts_and_roles(table):
    rng = random.Random(2)

    def generate_text():
        return "".join(rng.choices(FRAGMENTS + CONTROL_STRINGS * 4, k=rng.randrange(8)))

    conversations = {
        id_: [
            (rng.choice(["assistant", generate_text()]), generate_text())
            for _ in range(4)
        ]
        for id_ in range(300)
    }
    conversations[-1] = [
        ("assistant", "a long answer " * 50_000),
        *[("user", "go on")] * 2000,
    ]
    turns_df = with_extra_columns(
        table(make_turn_rows(conversations)), "id", "turns", "path"
    )
    expected = [summary(*conversation) for conversation in conversations.items()]
    assert_rows(chat_round_trip(turns_df).drop("formatted_chars"), expected)


def test_escapes_turn_markers_and_special_tokens_in_text(table):
    trees_df = format_chat_trees(
        table([(1, 0, "user", r"a<b \ </turn><\turn><|endoftext|>")]), BYTE_TOKENIZER
    )
    formatted = read_chat_trees(trees_df, BYTE_TOKENIZER).first().formatted
    assert (
        formatted
        == r"<turn>user<text>a<b \ <\/turn><\\turn><\|endoftext|></turn>" + "\n"
    )
    assert (
        reference_encode(BYTE_TOKENIZER, ["<|endoftext|>"])[0][0]
        not in trees_df.first().input_ids
    )


def test_shared_prefixes_are_deduplicated_and_paths_match_standalone_encoding(table):
    conversations = generate_branching_conversations(60)
    parts = [
        ["<turn>user<text>", "<turn>assistant<text>", "</turn>\n"],
        ["hi there", "why?"],
    ]
    ids_by_text = {
        text: ids
        for texts in parts
        for text, ids in zip(texts, reference_encode(BYTE_TOKENIZER, texts))
    }
    trees = format_chat_trees(
        table(make_turn_rows(conversations)), BYTE_TOKENIZER
    ).collect()

    prefixes = {
        tuple(turns[: end + 1])
        for turns in conversations.values()
        for end in range(len(turns))
    }
    assert (len(trees), sum(len(tree.turns) for tree in trees)) == (2, len(prefixes))
    assert sum(turn.uses for tree in trees for turn in tree.turns) == sum(
        map(len, conversations.values())
    )
    for tree in trees:
        for conv_id, last_turn in tree.conversations:
            indices = [
                index
                for start, end in tree.turns[last_turn].attends
                for index in range(start, end)
            ]
            expected = [
                (id_, part == text and role == "assistant")
                for role, text in conversations.pop(conv_id)
                for part in (f"<turn>{role}<text>", text, "</turn>\n")
                for id_ in ids_by_text[part]
            ]
            assert [
                (tree.input_ids[index], tree.loss_mask[index]) for index in indices
            ] == expected
            assert [tree.position_ids[index] for index in indices] == list(
                range(len(expected))
            )
    assert not conversations


def test_skewed_prefix_is_split_across_tasks_and_size_limited_trees(table, as_if_large):
    conversations = generate_branching_conversations(300) | dict.fromkeys(
        range(300, 800), [("user", "hi there")]
    )
    turns_df = table(make_turn_rows(conversations))
    trees_df = format_chat_trees(
        turns_df, BYTE_TOKENIZER, max_tokens=150, max_conversations=40
    )
    sizes = trees_df.selectExpr(
        "spark_partition_id() task", "size(input_ids) tokens", "size(conversations) n"
    )
    sizes = sizes.toPandas()
    assert sizes.tokens.max() <= 150 and sizes.n.max() <= 40
    assert sizes.groupby("task").n.sum().max() < len(conversations) / 4
    decoded = read_chat_trees(trees_df, BYTE_TOKENIZER).collect()
    actual = {row.conv_id: list(map(tuple, row.turns)) for row in decoded}
    assert actual == conversations


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(table):
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        *[(1, 2, "user", "a")] * 2,
        (1, 0, None, None),
    ]
    expected_turns = [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    result_df = chat_round_trip(table([*rows, (None, 0, "assistant", None)])).drop(
        "formatted_chars"
    )
    assert_rows(
        result_df, [summary(1, expected_turns), summary(None, [("assistant", "")])]
    )


def test_round_trip_preserves_very_long_whitespace_runs(table):
    conversations = {
        id_: [("assistant", f"hello{char * 2_000_000}x")]
        for id_, char in enumerate(" \n")
    }
    result_df = chat_round_trip(table(make_turn_rows(conversations))).drop(
        "formatted_chars"
    )
    assert_rows(
        result_df, [summary(*conversation) for conversation in conversations.items()]
    )


def test_output_batch_size_is_bounded_for_long_conversations(spark, monkeypatch):
    def map_batches_with_size_check(df, transform, schema):
        def check_batch_sizes(batches):
            for columns in transform(batches):
                if max(map(len, columns.values())) > 3:
                    raise MemoryError("The batch holds more than 300,000 tokens")
                yield columns

        return map_batches(df, check_batch_sizes, schema)

    monkeypatch.setattr(chat_trees, "map_batches", map_batches_with_size_check)
    turn_exprs = (
        "id AS conv_id",
        "0 AS turn",
        "'assistant' AS role",
        "id || repeat(' word', 100000) AS text",
    )
    turns_df = spark.range(10, 40, numPartitions=1).selectExpr(*turn_exprs)
    assert_rows(chat_round_trip(turns_df).select("loss_chars"), [(500_002,)] * 30)


def test_sample_conversations_round_trip_with_task_retries(
    spark, sample_dir, monkeypatch
):
    turns_df = read_table(spark, sample_dir, "conversations")
    conversations = defaultdict(list)
    for row in turns_df.orderBy("turn").collect():
        conversations[row.conv_id].append((row.role or "", row.text or ""))
    monkeypatch.setattr(
        chat_trees,
        "map_batches",
        lambda *args: fail_first_task_attempt(map_batches(*args)),
    )
    expected = [summary(*conversation) for conversation in conversations.items()]
    assert_rows(chat_round_trip(turns_df).drop("formatted_chars"), expected)


def test_empty_input_returns_no_rows(table):
    assert chat_round_trip(table([])).isEmpty()
