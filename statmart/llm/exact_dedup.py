"""Exact deduplication by Grace hashing.

Records are hash-partitioned into buckets by digest. Each task loads its bucket into an open-addressing hash table
that compares full contents, so a digest collision can't merge different texts. Records that don't fit in the
table are spilled to shared storage and repartitioned with a new seed, until every bucket fits.

Before the first shuffle, a map-side combine collapses each task's duplicates into one *leader*. Only leaders are
shuffled with their content, and the other duplicates are spread evenly, so large groups don't cause skew.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import Batches, column_named, integer_id, map_batches
from statmart.llm.selection import anti_join_ids
from statmart.scratch import stage

TABLE_BYTES = 128 << 20
# Bytes of task memory per leader, excluding its content.
_ENTRY_OVERHEAD = 256

_RECORD = "id long, digest string, hash long, leader long, weight long, content binary"
_VERDICT = f"{_RECORD}, keep_id long, group_size long, kept boolean"

TextTransform = Callable[[Column], Column]


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of whitespace (spaces and U+0009 to U+000D) with a single space."""
    return F.regexp_replace(text, r"[\t-\r ]{2,}|[\t-\r]", " ")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest in lower-case hexadecimal."""
    return F.sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: TextTransform = collapse_whitespace,
    digest: TextTransform = sha256,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and the ``digest`` of its normalised text.

    Rows with the same normalised text form a group, and the one with the smallest integer id is kept.
    Null text is treated as empty, and null ids sort last. Identical rows are all counted, and exactly
    one row per group is kept, even if its id is duplicated. Empty input produces empty output.

    Each task's hash table holds ``table_bytes`` of content, or a single text if that is larger.
    """
    content = _normalised_content(text_column, normalise)
    records = docs.select(integer_id(id_column), content.alias("content"))
    records = records.withColumn("digest", digest(F.col("content"))).withColumn(
        "hash", F.xxhash64("digest")
    )
    records = records.selectExpr(
        "id", "digest", "hash", "id AS leader", "1L AS weight", "content"
    )
    # Sort so that a retried task picks the same leaders regardless of input order.
    pending = map_batches(
        records.sortWithinPartitions("hash", F.asc_nulls_last("id")),
        _combine_duplicates,
        _RECORD,
    )

    level_results, partition_args = [], []
    for level in count():
        bucketed = pending.repartition(
            *partition_args,
            F.expr(f"xxhash64({level}, hash, if(weight = 0, leader, 0))"),
        )
        staged = stage(
            map_batches(bucketed, partial(_resolve_bucket, table_bytes), _VERDICT),
            "grace-level",
        )
        level_results.append(
            staged.filter("kept IS NOT NULL OR weight = 0").drop("content")
        )
        pending = staged.filter("content IS NOT NULL").select(pending.columns)
        spilled_bytes = pending.select(
            F.sum(F.length("content") + _ENTRY_OVERHEAD)
        ).first()[0]
        if spilled_bytes is None:
            break
        partition_args = [math.ceil(2 * spilled_bytes / table_bytes)]

    results = _propagate_to_duplicates(reduce(DataFrame.unionByName, level_results))
    return results.select(
        F.col("id").alias(id_column), "keep_id", "group_size", "kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    normalise: TextTransform = collapse_whitespace,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """Deduplicate by normalised text, returning the rows that `find_exact_duplicates` keeps, unchanged."""
    row_id = column_named(id_column)
    records = docs.select(row_id.alias("id"), column_named(text_column).alias("text"))
    results = find_exact_duplicates(
        records, id_column="id", normalise=normalise, table_bytes=table_bytes
    )
    dropped_ids = stage(
        results.filter("NOT kept").select("id").distinct(), "dropped-ids"
    )
    kept_docs = anti_join_ids(docs, row_id, dropped_ids)

    # An id that is kept in one row and dropped in another is ambiguous, so also match on the text digest.
    ambiguous = results.filter("kept").join(
        dropped_ids.toDF("loser"), F.expr("id <=> loser"), "left_semi"
    )
    ambiguous = stage(
        ambiguous.select(F.struct("id", "digest").alias("key")), "shared-ids"
    )
    if ambiguous.isEmpty():
        return kept_docs
    join_key = F.struct(
        integer_id(id_column),
        sha256(_normalised_content(text_column, normalise)).alias("digest"),
    )
    keyed = docs.select(join_key.alias("key"), F.struct("*").alias("row"))
    return kept_docs.union(
        keyed.join(ambiguous, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


class ContentHashTable:
    """An open-addressing hash table with linear probing that indexes distinct contents sequentially from 0."""

    def __init__(self):
        self._slots = [-1] * 64
        self._hashes: list[int] = []
        self._contents: list[bytes] = []
        self.size_in_bytes = 0

    def find(self, hash_value: int, content: bytes, *, add: bool) -> int:
        """Return the entry index for ``content``. If absent, insert it when ``add`` is true, else return -1."""
        slot = self._slot_of(hash_value, content)
        entry = self._slots[slot]
        if entry < 0 and add:
            entry = self._slots[slot] = len(self._contents)
            self._hashes.append(hash_value)
            self._contents.append(content)
            self.size_in_bytes += len(content) + _ENTRY_OVERHEAD
            if 2 * len(self._contents) > len(self._slots):
                self._grow()
        return entry

    def _slot_of(self, hash_value: int, content: bytes) -> int:
        slot = hash_value % len(self._slots)
        while (entry := self._slots[slot]) >= 0:
            if self._hashes[entry] == hash_value and self._contents[entry] == content:
                break
            slot = (slot + 1) % len(self._slots)
        return slot

    def _grow(self) -> None:
        self._slots = [-1] * (4 * len(self._slots))
        for entry, (hash_value, content) in enumerate(
            zip(self._hashes, self._contents)
        ):
            self._slots[self._slot_of(hash_value, content)] = entry


def _normalised_content(text_column: str, normalise: TextTransform) -> Column:
    return normalise(
        F.coalesce(column_named(text_column).cast("string"), F.lit(""))
    ).cast("binary")


def _lookup_or_insert(
    table: ContentHashTable, records: pa.RecordBatch, limit: float = math.inf
) -> np.ndarray:
    """Return each record's entry index. New contents are inserted until the table is full, then map to -1."""
    pairs = zip(records["hash"].to_pylist(), records["content"])
    entries = (
        table.find(hash_value, text.as_py(), add=table.size_in_bytes < limit)
        for hash_value, text in pairs
    )
    return np.fromiter(entries, np.int64, len(records))


def _combine_duplicates(batches: Batches) -> Iterator[dict]:
    """Sum each duplicate group's weights into its first record. The rest get zero weight and null content.

    Duplicates are adjacent in the input, so only the leader of a batch's last record carries over to the next.
    """
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        records = pa.concat_batches([*carryover, batch])
        entries = _lookup_or_insert(ContentHashTable(), records)
        leader_indices = np.unique(entries, return_index=True)[1][entries]
        rank = np.arange(len(records)) - leader_indices
        updates = {
            "hash": records["hash"].to_numpy() ^ rank,
            "leader": records["id"].take(leader_indices),
            "weight": np.bincount(
                leader_indices, records["weight"].to_numpy(), len(records)
            ).astype(np.int64),
            "content": records["content"].take(pa.array(leader_indices, mask=rank > 0)),
        }
        combined = pa.record_batch(_batch_to_dict(records) | updates, records.schema)
        carryover = [combined.take([leader_indices[-1]])]
        yield _batch_to_dict(
            combined.filter(np.arange(len(records)) != leader_indices[-1])
        )
    yield from map(_batch_to_dict, carryover)


def _resolve_bucket(table_bytes: int, batches: Batches) -> Iterator[dict]:
    """Mark leaders that fit in the hash table as kept or dropped, and pass all other records through."""
    table, buffered = ContentHashTable(), []
    for batch in batches:
        is_leader = pc.greater(batch["weight"], 0)
        leaders = batch.filter(is_leader)
        entries = _lookup_or_insert(table, leaders, table_bytes)
        indexed = leaders.drop_columns("content").append_column(
            "entry", pa.array(entries)
        )
        buffered.append(indexed.filter(entries >= 0))
        for pending in batch.filter(pc.invert(is_leader)), leaders.filter(entries < 0):
            yield _batch_to_dict(pending) | dict.fromkeys(
                ("keep_id", "group_size", "kept"), pa.nulls(len(pending))
            )
    if not table.size_in_bytes:
        return
    leaders = pa.concat_batches(buffered).sort_by(
        [("entry", "ascending"), ("id", "ascending")]
    )
    entries = leaders["entry"].to_numpy()
    is_kept = np.diff(entries, prepend=-1) > 0
    group_starts = np.flatnonzero(is_kept)
    yield _batch_to_dict(leaders) | {
        "content": pa.nulls(len(leaders)),
        "keep_id": leaders["id"].take(group_starts[entries]),
        "group_size": np.add.reduceat(leaders["weight"].to_numpy(), group_starts)[
            entries
        ],
        "kept": is_kept,
    }


def _batch_to_dict(batch: pa.RecordBatch) -> dict:
    return dict(zip(batch.column_names, batch.columns))


def _propagate_to_duplicates(records: DataFrame) -> DataFrame:
    """Join each leader's result onto its duplicates. The fan-out per leader is bounded by one task's input."""
    keyed = records.withColumn("key", F.struct("digest", "leader"))
    groups = (
        keyed.filter("weight > 1").select("key", "keep_id", "group_size").distinct()
    )
    duplicates = keyed.filter("weight = 0").select(
        "key", "id", "digest", F.lit(False).alias("kept")
    )
    return keyed.filter("weight > 0").unionByName(
        duplicates.join(groups, "key"), allowMissingColumns=True
    )
