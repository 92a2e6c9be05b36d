"""Prefix trie over conversation turns, used to measure the savings from prefix caching or tree packing.

Conversations are range-partitioned by path into shards, each starting at a *splitter*: a sampled
conversation. A node's conversations are contiguous in sort order, so any node that spans shards contains a
splitter. The trie of the splitters' paths is broadcast. Nodes outside it are fully computed within one shard,
in a single stack-based pass. For nodes in the splitter trie, shards emit partial aggregates to be merged.

Ties are broken by id, so even identical conversations can be spread across shards. Raw text is never
shuffled: each turn is represented by 128 bits of its SHA-256 digest.
"""

import hashlib
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, groupby
from operator import attrgetter, itemgetter
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import (
    Batches,
    column_named,
    integer_id,
    map_batches,
    text_or_empty,
)
from statmart.scratch import stage
from statmart.session import parse_schema

_DIGEST_BYTES = 16
ROOT_ID = bytes(_DIGEST_BYTES)

_SAMPLED_PER_SHARD = 16
_ROWS_AT_ONCE = 4096
# A conversation's weight is its turn count, plus one for the conversation itself.
_WEIGHT = "ifnull(sum(size(sizes) + 1), 0)"
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODE = """node_id binary, parent_id binary, depth long, conv_id long, parent_conv_id long, n_convs long,
    n_children long, n_leaves long, saved_tokens long, ends array<long>, is_partial boolean"""


class PrefixTrie(NamedTuple):
    """A prefix trie stored as two DataFrames.

    ``nodes`` has ``node_id``, ``parent_id`` and ``depth``; the minimum conversation id of the node
    (``conv_id``) and of its parent (``parent_conv_id``); ``n_convs`` and ``n_children``; and the subtree
    totals ``n_leaves`` and ``saved_tokens``. The latter counts each turn's size once for every conversation
    that shares it, excluding the first.

    ``endings`` lists the conversations that end at each ``node_id``, as sorted, non-overlapping runs of
    ``conv_ids``. A node has one run per shard that contains such conversations.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    size_column: str | None = None,
    shard_turns: int = 1 << 20,
    sample_turns: int = 1 << 20,
) -> PrefixTrie:
    """Build a trie from one row per turn, with a node for each distinct prefix of (role, text) pairs.

    The root is the empty prefix and contains all conversations; ``conversations`` may supply additional ids
    that have no turns. A turn's size comes from ``size_column``, or defaults to its length in code points.

    Null roles and texts are treated as empty, and texts are compared without truncation. Duplicate rows count
    as separate turns. Turns are sorted by ``order_column`` (nulls first), then by role and digest. Rows with
    a null id are dropped. Empty input produces no nodes, not even a root.

    Each shard holds up to roughly ``shard_turns`` turns, and one conversation's digests must fit in task
    memory. ``sample_turns`` caps the sample and therefore the splitter trie. Neither affects the result.
    """
    paths = _build_paths(
        turns,
        conversations,
        id_column,
        order_column,
        role_column,
        text_column,
        size_column,
    )
    splitters = sample_splitters(paths, shard_turns, sample_turns)
    splitter_trie = paths.sparkSession.sparkContext.broadcast(SplitterTrie(splitters))
    field_names = parse_schema(_NODE).names

    def assign_shards(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            shard_ids = map(
                splitter_trie.value.shard_of,
                batch["path"].to_pylist(),
                batch["id"].to_pylist(),
            )
            yield {
                "shard": list(shard_ids),
                **{name: batch[name] for name in batch.column_names},
            }

    def build_node_batches(batches: Batches) -> Iterator[dict]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter(0)):
            for nodes in batched(
                _build_shard_nodes(splitter_trie.value, shard, rows), _ROWS_AT_ONCE
            ):
                yield dict(zip(field_names, zip(*map(attrgetter(*field_names), nodes))))

    assigned = map_batches(
        paths, assign_shards, "shard int, path binary, id long, sizes array<long>"
    )
    shards = assigned.repartitionById(len(splitters) + 1, "shard").sortWithinPartitions(
        "shard", "path", "id"
    )
    shard_nodes = stage(map_batches(shards, build_node_batches, _NODE), "trie-nodes")
    splitter_trie.unpersist()
    endings = shard_nodes.filter("size(ends) > 0").selectExpr(
        "node_id", "ends AS conv_ids"
    )
    return PrefixTrie(_merge_partial_nodes(shard_nodes), endings)


def ending_digests(endings: DataFrame) -> DataFrame:
    """Compute the SHA-256 ``digest`` of the sorted, comma-joined conversation ids ending at each ``node_id``.

    Hashing is sequential, so each node's runs are streamed in order through a single task.
    """

    def iter_digests(batches: Batches) -> Iterator[tuple[bytes, str]]:
        for node_id, runs in groupby(_iter_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for run_index, (_, ids) in enumerate(runs):
                digest.update(
                    ("," * bool(run_index) + ",".join(map(str, ids))).encode()
                )
            yield node_id, digest.hexdigest()

    def iter_digest_batches(batches: Batches) -> Iterator[dict]:
        for rows in batched(iter_digests(batches), _ROWS_AT_ONCE):
            yield dict(zip(("node_id", "digest"), zip(*rows)))

    ordered = endings.repartition("node_id").sortWithinPartitions(
        "node_id", F.col("conv_ids")[0]
    )
    return map_batches(
        ordered.select("node_id", "conv_ids"),
        iter_digest_batches,
        "node_id binary, digest string",
    )


def sample_splitters(
    paths: DataFrame, shard_turns: int, sample_turns: int
) -> list[tuple[bytes, int]]:
    """Return the (``path``, ``id``) lower bound of each shard after the first, evenly spaced in a sample.

    The sampling rate is halved until the sample fits within ``sample_turns``, before anything is collected.
    """
    count, total_weight = paths.selectExpr("count(*)", _WEIGHT).first()
    shuffle_partitions = int(
        paths.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(shuffle_partitions, math.ceil(total_weight / shard_turns))
    sample_modulus = max(
        count // (_SAMPLED_PER_SHARD * n_shards), total_weight // sample_turns, 1
    )
    sample = paths.filter(F.xxhash64("id") % sample_modulus == 0)
    while sample.selectExpr(_WEIGHT).first()[0] > sample_turns:
        sample_modulus *= 2
        sample = paths.filter(F.xxhash64("id") % sample_modulus == 0)
    keys = sorted(
        (bytes(path), conv_id)
        for path, conv_id in sample.select("path", "id").collect()
    )
    return sorted(
        {keys[len(keys) * shard // n_shards] for shard in range(1, n_shards) if keys}
    )


class SplitterTrie:
    """Trie of the splitters' paths, mapping each node to its *owner*: the shard of its last splitter.

    Only the owner counts the node itself. It can also determine whether the node is a leaf: either its
    splitter continues into a child, or no splitter does and all descendants are in the owner's shard.
    """

    def __init__(self, splitters: list[tuple[bytes, int]]):
        self._splitters = splitters
        self.owners = {ROOT_ID: len(splitters)}
        for shard, (path, _) in enumerate(splitters, 1):
            node_id = ROOT_ID
            for turn in _iter_turn_digests(path):
                node_id = _child_id(node_id, turn)
                self.owners[node_id] = shard

    def shard_of(self, path: bytes, conv_id: int) -> int:
        return bisect_right(self._splitters, (path, conv_id))


@dataclass(slots=True)
class _Node:
    """Per-shard node state. Completed children are buffered until its minimum conversation id is known."""

    node_id: bytes
    parent_id: bytes | None
    depth: int
    turn: bytes
    size: int
    is_partial: bool
    is_own: bool
    conv_id: int | None = None
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    ends: list[int] = field(default_factory=list)
    waiting: list["_Node"] = field(default_factory=list)

    def add_members(self, count: int, min_conv_id: int) -> None:
        self.conv_id = min(self.conv_id, min_conv_id) if self.n_convs else min_conv_id
        self.n_convs += count


def _build_shard_nodes(
    splitter_trie: SplitterTrie, shard: int, rows: Iterable[tuple]
) -> Iterator[_Node]:
    """Yield the trie nodes for a shard's sorted conversations, keeping the current path on a stack."""

    def create_node(
        node_id: bytes, parent_id: bytes | None, depth: int, turn: bytes, size: int
    ) -> _Node:
        owner = splitter_trie.owners.get(node_id)
        return _Node(
            node_id,
            parent_id,
            depth,
            turn,
            size,
            owner is not None,
            owner in (None, shard),
        )

    stack = [create_node(ROOT_ID, None, 0, b"", 0)]
    for _, path, conv_id, sizes in rows:
        for depth, (turn, size) in enumerate(zip(_iter_turn_digests(path), sizes), 1):
            if depth == len(stack) or stack[depth].turn != turn:
                yield from _pop_nodes(stack, depth)
                parent_id = stack[-1].node_id
                stack.append(
                    create_node(
                        _child_id(parent_id, turn), parent_id, depth, turn, size
                    )
                )
        # A prefix sorts before its extensions, so this path ends at the top of the stack.
        stack[-1].add_members(1, conv_id)
        stack[-1].ends.append(conv_id)
    yield from _pop_nodes(stack, 0)


def _pop_nodes(stack: list[_Node], depth: int) -> Iterator[_Node]:
    """Pop nodes at ``depth`` or deeper, roll their counts up into their parents, and yield completed nodes."""
    while len(stack) > depth:
        node = stack.pop()
        node.saved_tokens += (node.n_convs - node.is_own) * node.size
        node.n_leaves += node.is_own and not node.n_children
        for child in node.waiting:
            child.parent_conv_id = node.conv_id
            yield child
        node.waiting.clear()
        if not stack:
            yield node
            return
        parent = stack[-1]
        parent.add_members(node.n_convs, node.conv_id)
        parent.n_children += node.is_own
        parent.n_leaves += node.n_leaves
        parent.saved_tokens += node.saved_tokens
        if parent.is_partial:
            yield node
        else:
            parent.waiting.append(node)


def _merge_partial_nodes(shard_nodes: DataFrame) -> DataFrame:
    """Merge partial nodes across shards and fill in their children's ``parent_conv_id``."""
    partials = shard_nodes.filter("is_partial").groupBy("node_id", "parent_id", "depth")
    merged = partials.agg(
        F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in _SUMS)
    )
    nodes = shard_nodes.filter("NOT is_partial").unionByName(
        merged, allowMissingColumns=True
    )
    # Safe to broadcast: the splitter trie's node count is bounded by the measured sample size.
    parents = F.broadcast(
        merged.selectExpr("node_id AS parent_id", "conv_id AS smallest")
    )
    parent_conv_id = "ifnull(parent_conv_id, smallest) AS parent_conv_id"
    return nodes.join(parents, "parent_id", "left").selectExpr(
        "node_id", "parent_id", "depth", "conv_id", parent_conv_id, *_SUMS
    )


def _build_paths(
    turns: DataFrame,
    conversations: DataFrame | None,
    id_column: str,
    order_column: str,
    role_column: str,
    text_column: str,
    size_column: str | None,
) -> DataFrame:
    """Return each conversation's ``id``, concatenated turn digests (``path``) and turn ``sizes``."""
    role = text_or_empty(role_column)
    text = text_or_empty(text_column)
    digest = F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256).substr(
        1, 2 * _DIGEST_BYTES
    )
    size = (
        F.length(text)
        if size_column is None
        else F.zeroifnull(column_named(size_column))
    )
    fields = {
        "number": column_named(order_column),
        "role": role,
        "digest": digest,
        "size": size.cast("long"),
    }
    turn = F.struct(*(column.alias(name) for name, column in fields.items()))
    rows = turns.select(integer_id(id_column), turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select(integer_id(id_column)), allowMissingColumns=True
        )
    sorted_turns = F.sort_array(F.collect_list("turn")).alias("turns")
    grouped = rows.filter("id IS NOT NULL").groupBy("id").agg(sorted_turns)
    path = "unhex(array_join(turns.digest, '')) AS path"
    return stage(grouped.selectExpr(path, "id", "turns.size AS sizes"), "trie-paths")


def _iter_turn_digests(path: bytes) -> Iterator[bytes]:
    return (
        path[start : start + _DIGEST_BYTES]
        for start in range(0, len(path), _DIGEST_BYTES)
    )


def _child_id(parent_id: bytes, turn: bytes) -> bytes:
    return hashlib.blake2b(parent_id + turn, digest_size=_DIGEST_BYTES).digest()


def _iter_rows(batches: Batches) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))
