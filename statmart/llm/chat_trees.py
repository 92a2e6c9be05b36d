"""Format chats as prefix trees, so that turns shared between conversations are trained on only once.

Conversations that share their first turn with another are range-partitioned and sorted by their turns.
This makes conversations with a common prefix adjacent, while spreading a very common prefix over as many
tasks as it needs. In sorted order, each conversation adds only the turns after its common prefix with the
previous one, giving every tree a depth-first layout. Any other conversation skips the sort and forms its own tree.

A turn is formatted as ``<turn>role<text>text</turn>`` plus a newline. A marker or tokenizer special token
inside a role or text is escaped by inserting a backslash after its first character; if backslashes are already
there, one more is added, so escaping is always reversible. All other text is unchanged.
"""

import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import (
    Batches,
    column_named,
    integer_id,
    list_array,
    map_batches,
    sizes_to_offsets,
    text_blocks,
    text_or_empty,
)
from statmart.llm.tokens import ByteTokenizer, byte_tokenizer, read_lossless_tokenizer
from statmart.scratch import stage

TURN_START = "<turn>"
TEXT_START = "<text>"
TURN_END = "</turn>"

_TREE = """tree_id long, input_ids array<int>, position_ids array<int>, loss_mask array<boolean>,
    turns array<struct<start: int, end: int, uses: int, attends: array<struct<start: int, end: int>>>>,
    conversations array<struct<conv_id: long, last_turn: int>>"""
# Building the output arrays takes about 60 bytes per token.
_TOKENS_AT_ONCE = 1 << 18

T = TypeVar("T")


def format_chat_trees(
    turns: DataFrame,
    tokenizer: str,
    *,
    max_tokens: int = 16_384,
    max_conversations: int = 1024,
    trained_role: str = "assistant",
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Convert one row per turn into one row per prefix tree of conversations that share their first turn.

    ``input_ids`` holds the tree's tokens, ``position_ids`` their positions within their own conversations, and
    ``loss_mask`` marks the text of ``trained_role``, excluding markers. Each entry in ``turns`` has ``start``
    and ``end`` offsets, the number of conversations that include it (``uses``), and the intervals that its
    tokens causally attend to: its ancestors and itself. ``conversations`` maps each conversation to its last
    turn. ``tree_id`` is the integer id of the first conversation.

    A new tree starts at ``max_tokens`` or ``max_conversations`` and repeats the shared prefix. A single
    conversation is never split, so it must fit in one task. Null roles and texts are treated as empty. Every
    row is a turn, including duplicates. Ties on turn number are broken by role and text, null turn numbers sort
    last, and turns with a null id form one conversation. Empty input produces no trees.
    """
    tokenizer_content = read_lossless_tokenizer(tokenizer)
    turn_number = column_named(order_column)
    rows = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct(integer_id(id_column)).alias("key"),
        turn_number.isNull().alias("last"),
        turn_number.alias("number"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    shared_keys = _find_shared_first_turn_keys(rows)
    unshared, shared = (
        _group_conversations(rows.join(shared_keys, "key", how))
        for how in ("left_anti", "left_semi")
    )
    paths = shared.withColumn(
        "path", F.expr("transform(turns, turn -> xxhash64(turn.role, turn.text))")
    )
    ordered = (
        paths.repartitionByRange("path", "key")
        .sortWithinPartitions("path", "key")
        .drop("path")
    )
    roles, texts = (
        F.transform(
            f"turns.{name}",
            lambda text: _escape_control_strings(text, tokenizer_content),
        ).alias(f"{name}s")
        for name in ("role", "text")
    )

    def build_tree_batches(batches: Batches) -> Iterator[dict]:
        encoded = _encode_conversations(
            batches, byte_tokenizer(tokenizer_content), trained_role
        )
        trees = _build_trees(encoded, max_tokens, max_conversations)
        return map(_tree_columns, _batch_by_tokens(trees, lambda tree: tree.n_tokens))

    return map_batches(
        ordered.union(unshared).select("key.id", roles, texts),
        build_tree_batches,
        _TREE,
    )


def read_chat_trees(trees: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each conversation as a model would see it, from the tokens that its last turn attends to.

    Returns ``conv_id``, the ``formatted`` text, the ``turns`` parsed from it as ``role`` and ``text``, and
    ``loss_text``, the concatenated text selected by the loss mask. The last two columns are unescaped.
    """
    tokenizer_content = read_lossless_tokenizer(tokenizer)
    projected = trees.select("input_ids", "loss_mask", "turns", "conversations")
    schema = "conv_id long, formatted string, trained array<string>"
    decoded = map_batches(projected, partial(_decode_paths, tokenizer_content), schema)

    def parse_turn(turn: Column) -> Column:
        parts = F.split(turn, f"{TEXT_START}|{TURN_END}")
        role, text = (
            _unescape_control_strings(parts[i], tokenizer_content) for i in (0, 1)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    turns = F.transform(
        F.filter(F.split("formatted", TURN_START), lambda _, i: i > 0), parse_turn
    )
    loss_text = F.array_join(
        F.transform(
            "trained", lambda s: _unescape_control_strings(s, tokenizer_content)
        ),
        "",
    )
    return decoded.select(
        "conv_id", "formatted", turns.alias("turns"), loss_text.alias("loss_text")
    )


def _find_shared_first_turn_keys(rows: DataFrame) -> DataFrame:
    """Return the ``key`` of each conversation that shares its first turn, shuffling digests instead of text.

    Ties for the first turn are broken by the smallest digest, which at worst misses a shared prefix.
    """
    first_turn = F.min(
        F.struct("last", "number", F.xxhash64("role", "text").alias("digest"))
    )
    first_digests = rows.groupBy("key").agg(first_turn["digest"].alias("digest"))
    digest_counts = first_digests.groupBy("digest").agg(
        F.expr("min(key) AS key"), F.expr("count(*) AS count")
    )
    shared_keys = first_digests.select("key").join(
        digest_counts.filter("count = 1"), "key", "left_anti"
    )
    return stage(shared_keys, "related-conversations")


def _group_conversations(rows: DataFrame) -> DataFrame:
    turn = F.struct("last", "number", "role", "text")
    return rows.groupBy("key").agg(F.sort_array(F.collect_list(turn)).alias("turns"))


def _escape_control_strings(text: Column, tokenizer_content: bytes) -> Column:
    return F.regexp_replace(text, _escape_pattern(tokenizer_content, ""), r"$0\\")


def _unescape_control_strings(text: Column, tokenizer_content: bytes) -> Column:
    return F.regexp_replace(
        text, rf"({_escape_pattern(tokenizer_content, r'\\')})\\", "$1"
    )


def _escape_pattern(tokenizer_content: bytes, escape: str) -> str:
    """Build a regex matching a control string's first character when followed by ``escape`` and any backslashes."""
    special_tokens = [
        token["content"] for token in json.loads(tokenizer_content)["added_tokens"]
    ]
    control_strings = [TURN_START, TEXT_START, TURN_END, *special_tokens]
    regex_parts = (
        (re.escape(control[0]), re.escape(control[1:])) for control in control_strings
    )
    return "|".join(rf"{first}(?={escape}\\*+{rest})" for first, rest in regex_parts)


@dataclass(frozen=True)
class _Turn:
    """A tokenized turn. Tokens from ``loss_start`` up to ``loss_end`` contribute to the loss."""

    ids: np.ndarray
    loss_start: int
    loss_end: int


@dataclass
class _Node:
    """A turn and its position in a prefix tree."""

    turn: _Turn
    number: int
    start: int
    position: int
    attends: list[tuple[int, int]]
    uses: int = 0

    @property
    def end(self) -> int:
        return self.start + len(self.turn.ids)


@dataclass
class _Tree:
    nodes: list[_Node] = field(default_factory=list)
    conversations: list[tuple[int | None, int]] = field(default_factory=list)
    # The nodes of the most recently added conversation.
    path: list[_Node] = field(default_factory=list)

    @property
    def n_tokens(self) -> int:
        return self.nodes[-1].end if self.nodes else 0

    def shared_with(self, turns: list[_Turn]) -> int:
        """Return the number of leading turns shared with the most recently added conversation."""
        matches = (
            np.array_equal(node.turn.ids, turn.ids)
            for node, turn in zip(self.path, turns)
        )
        return next(
            i for i, is_equal in enumerate(chain(matches, [False])) if not is_equal
        )

    def add(self, conv_id: int | None, turns: list[_Turn], prefix_length: int) -> None:
        del self.path[prefix_length:]
        for turn in turns[prefix_length:]:
            start, spans = self.n_tokens, (
                list(self.path[-1].attends) if self.path else []
            )
            position = sum(end - begin for begin, end in spans)
            merged_start = spans.pop()[0] if spans and spans[-1][1] == start else start
            spans.append((merged_start, start + len(turn.ids)))
            node = _Node(turn, len(self.nodes), start, position, spans)
            self.nodes.append(node)
            self.path.append(node)
        for node in self.path:
            node.uses += 1
        self.conversations.append((conv_id, self.path[-1].number))


def _encode_conversations(
    batches: Batches, tokenizer: ByteTokenizer, trained_role: str
) -> Iterator[tuple[int | None, list[_Turn]]]:
    """Tokenize conversations, encoding markers and text separately so no token crosses a loss mask boundary."""

    def encode_texts(texts: pa.Array) -> Iterator[np.ndarray]:
        for block in text_blocks(texts):
            ids = tokenizer.encode(texts[block])
            yield from np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    for batch in batches:
        roles = batch["roles"].flatten().to_pylist()
        distinct_roles = list(set(roles))
        markers = [
            f"{TURN_END}\n",
            *(TURN_START + role + TEXT_START for role in distinct_roles),
        ]
        footer, *headers = encode_texts(pa.array(markers))
        header_by_role = dict(zip(distinct_roles, headers))
        turns = []
        for role, text_ids in zip(roles, encode_texts(batch["texts"].flatten())):
            start = len(header_by_role[role])
            end = start + len(text_ids) * (role == trained_role)
            turns.append(
                _Turn(
                    np.concatenate([header_by_role[role], text_ids, footer]), start, end
                )
            )
        offsets = sizes_to_offsets(batch["roles"].value_lengths().to_numpy()).tolist()
        for conv_id, start, end in zip(batch["id"].to_pylist(), offsets, offsets[1:]):
            yield conv_id, turns[start:end]


def _build_trees(
    conversations: Iterator[tuple[int | None, list[_Turn]]],
    max_tokens: int,
    max_conversations: int,
) -> Iterator[_Tree]:
    tree = _Tree()
    for conv_id, turns in conversations:
        prefix_length = tree.shared_with(turns)
        n_added = sum(len(turn.ids) for turn in turns[prefix_length:])
        is_full = (
            len(tree.conversations) >= max_conversations
            or n_added
            and tree.n_tokens + n_added > max_tokens
        )
        if tree.nodes and (is_full or not prefix_length):
            yield tree
            tree, prefix_length = _Tree(), 0
        tree.add(conv_id, turns, prefix_length)
    if tree.nodes:
        yield tree


def _batch_by_tokens(
    items: Iterator[T], count_tokens: Callable[[T], int]
) -> Iterator[list[T]]:
    """Group consecutive items into batches that exceed `_TOKENS_AT_ONCE` by at most their last item."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += count_tokens(item)
        if total >= _TOKENS_AT_ONCE:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def _tree_columns(trees: list[_Tree]) -> dict:
    nodes = [node for tree in trees for node in tree.nodes]
    lengths = [len(node.turn.ids) for node in nodes]
    offset_in_turn = np.arange(sum(lengths)) - np.repeat(
        sizes_to_offsets(lengths)[:-1], lengths
    )
    node_offsets = [
        (node.position, node.turn.loss_start, node.turn.loss_end) for node in nodes
    ]
    position, loss_start, loss_end = np.repeat(node_offsets, lengths, axis=0).T
    split_by_tree = partial(
        list_array, sizes_to_offsets([tree.n_tokens for tree in trees])
    )
    return {
        "tree_id": [tree.conversations[0][0] for tree in trees],
        "input_ids": split_by_tree(np.concatenate([node.turn.ids for node in nodes])),
        "position_ids": split_by_tree((position + offset_in_turn).astype(np.int32)),
        "loss_mask": split_by_tree(
            (loss_start <= offset_in_turn) & (offset_in_turn < loss_end)
        ),
        "turns": [
            [(node.start, node.end, node.uses, node.attends) for node in tree.nodes]
            for tree in trees
        ],
        "conversations": [tree.conversations for tree in trees],
    }


def _decode_paths(tokenizer_content: bytes, batches: Batches) -> Iterator[dict]:
    def decode(seqs: list[np.ndarray]) -> pa.Array:
        ids = list_array(
            sizes_to_offsets(list(map(len, seqs))),
            np.concatenate([np.empty(0, np.int32), *seqs]),
        )
        return byte_tokenizer(tokenizer_content).decode(ids)

    for paths in _batch_by_tokens(_iter_paths(batches), lambda path: len(path[1])):
        conv_ids, attended_ids, spans = zip(*paths)
        loss_texts = list_array(
            sizes_to_offsets(list(map(len, spans))),
            decode(list(chain.from_iterable(spans))),
        )
        yield {
            "conv_id": conv_ids,
            "formatted": decode(attended_ids),
            "trained": loss_texts,
        }


def _iter_paths(
    batches: Batches,
) -> Iterator[tuple[int | None, np.ndarray, list[np.ndarray]]]:
    """Yield each conversation's id, the tokens its last turn attends to, and the spans its loss mask selects."""
    for batch in batches:
        for ids, mask, turns, conversations in zip(*batch.columns):
            ids = ids.values.to_numpy()
            mask = mask.values.to_numpy(zero_copy_only=False)
            for conversation in conversations.as_py():
                attention_spans = turns[conversation["last_turn"]]["attends"].as_py()
                indices = np.concatenate(
                    [np.arange(span["start"], span["end"]) for span in attention_spans]
                )
                boundaries = np.flatnonzero(np.diff(mask[indices], prepend=False))
                yield conversation["conv_id"], ids[indices], np.split(
                    ids[indices], boundaries
                )[1::2]
