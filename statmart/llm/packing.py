"""Pack documents into training sequences using minimum bin slack.

A document is initially split only if it is longer than a sequence. The remainders are buffered in a pool.
Each sequence starts with the longest buffered piece, and a subset-sum table over the multiset of the other
lengths, stored as an integer bitset, selects the pieces that best fill the remaining capacity.

Each partition is packed independently, so no tokens are shuffled, and only its last sequence may be
substantially underfilled.
"""

from bisect import bisect_right, insort
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import Batches, select_id_and_text, map_batches, text_blocks
from statmart.llm.tokens import byte_tokenizer, read_lossless_tokenizer

ID_TYPE = np.dtype("<u4")
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary,"
    " pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# Approximate number of token ids in each batch returned to Spark.
_IDS_PER_BATCH = 1 << 18


class Piece(NamedTuple):
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    pad_id: int = 0,
    pad_powers_of_two: bool = True,
    capacity: int = 2048,
    max_slack: int = 8,
    pool_size: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack documents into one row per sequence: ``sequence_id``, ``n_tokens``, ``ids`` and ``pieces``.

    A document is encoded as its token ids followed by ``end_id``, and each token is in exactly one piece.
    ``ids`` holds ``capacity`` little-endian uint32 values, padded with ``pad_id`` after the first
    ``n_tokens``. If ``pad_powers_of_two`` is false, sequences whose length is a power of two are left
    unpadded, for trainers that batch by length. Sequence ids are unique, but not consecutive.

    If the best fit among ``pool_size`` buffered pieces leaves more than ``max_slack`` positions unused, one
    more piece is split to fill them. Setting ``max_slack`` to ``capacity`` disables these splits.

    A null or empty text is encoded as just ``end_id``. Every row is a document, even if its id is null or
    duplicated. Among pieces of equal length, the one with the smaller id is placed first. Empty input
    produces no sequences. Texts are encoded in full regardless of length, including long runs of whitespace,
    so each text's token ids must fit in a task's memory.
    """
    if capacity < 1 or max_slack < 0:
        raise ValueError("capacity must be positive, and max_slack can't be negative")
    content = read_lossless_tokenizer(tokenizer)
    bin_pack = partial(
        fill_sequences, capacity=capacity, max_slack=max_slack, pool_size=pool_size
    )
    assemble = partial(
        _assemble_sequence,
        capacity=capacity,
        pad_id=pad_id,
        pad_powers_of_two=pad_powers_of_two,
    )

    def pack_partition(batches: Batches) -> Iterator[dict]:
        if (first_batch := next(batches, None)) is None:
            return
        base_id = first_batch["partition"][0].as_py() << 32
        sequences = enumerate(
            bin_pack(_encode_documents(chain([first_batch], batches), content, end_id)),
            base_id,
        )
        for sequence_batch in batched(sequences, _IDS_PER_BATCH // capacity + 1):
            rows = [
                (sequence_id, *assemble(pieces))
                for sequence_id, pieces in sequence_batch
            ]
            yield dict(zip(("sequence_id", "n_tokens", "ids", "pieces"), zip(*rows)))

    rows = select_id_and_text(docs, id_column, text_column)
    # Sort so that a retried task builds the same sequences regardless of input order.
    sorted_rows = rows.sortWithinPartitions("id", "text").withColumn(
        "partition", F.spark_partition_id()
    )
    return map_batches(sorted_rows, pack_partition, _SEQUENCE_SCHEMA)


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its ``sequence_id`` and its slice of ``ids``."""
    pieces = sequences.select("sequence_id", "ids", F.inline("pieces"))
    first_byte = F.col("offset") * ID_TYPE.itemsize + 1
    n_bytes = F.col("length") * ID_TYPE.itemsize
    return pieces.withColumn(
        "ids", F.substring("ids", first_byte.cast("int"), n_bytes.cast("int"))
    )


def subset_sum_fill(
    length_counts: Iterable[tuple[int, int]], max_total: int
) -> Counter[int]:
    """Return the piece counts by length with the largest sum up to ``max_total``.

    ``length_counts`` lists the available ``(length, count)`` pairs. Bit ``s`` of ``reachable`` is set if the
    lengths seen so far can sum to ``s``. The search stops at an exact fit, and backtracking uses as few of
    the later lengths as possible.
    """
    reachable = 1
    mask = (2 << max_total) - 1
    history = []
    for length, count in length_counts:
        history.append((length, reachable))
        remaining = min(count, max_total // length)
        chunk_size = 1
        while remaining:
            n_pieces = min(chunk_size, remaining)
            reachable |= (reachable << n_pieces * length) & mask
            remaining = remaining - n_pieces
            chunk_size = 2 * chunk_size
        if reachable >> max_total:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            total -= length
            selected[length] += 1
    return selected


class PiecePool:
    """Buffer of pieces that have not been packed yet, indexed by length."""

    def __init__(self):
        self._pieces: dict[int, deque[Piece]] = {}
        self._lengths: list[int] = []
        self.size = self.tokens = 0

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._pieces:
            self._pieces[length] = deque()
            insort(self._lengths, length)
        # Copy the slice so that a buffered piece doesn't keep its whole block's token ids in memory.
        self._pieces[length].append(piece._replace(ids=piece.ids.copy()))
        self.size, self.tokens = self.size + 1, self.tokens + length

    def take_sequence(self, capacity: int, max_slack: int) -> list[Piece]:
        """Remove and return the longest piece and the pieces that best fill the rest of its sequence."""
        sequence = [self._take(self._lengths[-1])]
        slack = capacity - len(sequence[0].ids)
        n_oversized = len(self._lengths) - bisect_right(self._lengths, slack)
        lengths = islice(reversed(self._lengths), n_oversized, None)
        length_counts = ((length, len(self._pieces[length])) for length in lengths)
        for length in sorted(
            subset_sum_fill(length_counts, slack).elements(), reverse=True
        ):
            sequence.append(self._take(length))
            slack -= length
        if slack > max_slack and self.size:
            head, remainder = self._take(self._lengths[-1]).cut(slack)
            sequence.append(head)
            self.add(remainder)
        return sequence

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].popleft()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.size, self.tokens = self.size - 1, self.tokens - length
        return piece


def fill_sequences(
    documents: Iterable[Piece], *, capacity: int, max_slack: int, pool_size: int
) -> Iterator[list[Piece]]:
    """Yield the pieces of each sequence, refilling the pool from ``documents`` as sequences are emitted."""
    pool = PiecePool()
    for remainder in documents:
        while len(remainder.ids) >= capacity:
            full_piece, remainder = remainder.cut(capacity)
            yield [full_piece]
        if len(remainder.ids):
            pool.add(remainder)
        while pool.size >= pool_size and pool.tokens >= capacity:
            yield pool.take_sequence(capacity, max_slack)
    while pool.size:
        yield pool.take_sequence(capacity, max_slack)


def _encode_documents(
    batches: Batches, tokenizer_content: bytes, end_id: int
) -> Iterator[Piece]:
    tokenizer = byte_tokenizer(tokenizer_content)
    for batch in batches:
        for block in text_blocks(batch["text"]):
            encoded = tokenizer.encode(batch["text"][block])
            offsets = encoded.offsets.to_numpy()
            token_ids = np.insert(
                encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], end_id
            )
            bounds = (offsets + np.arange(len(offsets))).tolist()
            for doc_id, start, end in zip(
                batch["id"][block].to_pylist(), bounds, bounds[1:]
            ):
                yield Piece(doc_id, end - start, 0, token_ids[start:end])


def _assemble_sequence(
    pieces: list[Piece], capacity: int, pad_id: int, pad_powers_of_two: bool
) -> tuple[int, bytes, list[tuple]]:
    """Concatenate pieces into a sequence and return its token count, padded ids and piece metadata."""
    token_ids = np.full(capacity, pad_id, ID_TYPE)
    offset = 0
    piece_metadata = []
    for piece in pieces:
        length = len(piece.ids)
        token_ids[offset : offset + length] = piece.ids
        piece_metadata.append(
            (piece.doc_id, piece.start, length, piece.doc_tokens, offset)
        )
        offset += length
    should_pad = pad_powers_of_two or offset.bit_count() > 1
    return (
        offset,
        token_ids[: capacity if should_pad else offset].tobytes(),
        piece_metadata,
    )
