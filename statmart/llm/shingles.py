"""Conversion of texts to sets of hashed word shingles."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from statmart.llm.batches import sizes_to_offsets, text_blocks
from statmart.llm.words import split_on_whitespace

# Shingling gains little from large blocks, and small ones fit in the CPU cache.
SHINGLE_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class ShingleSets:
    """Sets of sorted 64-bit shingle hashes. Set ``i`` is ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.hashes[self.offsets[index] : self.offsets[index + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Return the distinct shingles of ``width`` words in each text, after ASCII lowercasing.

    A text with fewer words yields a single shingle of all its words, and a text with no words yields none.
    """
    blocks = text_blocks(texts, SHINGLE_BLOCK_BYTES)
    sets = [
        shingles for block in blocks for shingles in _shingle_block(texts[block], width)
    ]
    return ShingleSets(
        np.concatenate([np.empty(0, np.uint64), *sets]),
        sizes_to_offsets(list(map(len, sets))),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _shingle_block(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_on_whitespace(pc.ascii_lower(texts))
    distinct_words = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[words.codes]
    words_remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        1, len(hashes) + 1
    )
    shingles = hashes
    for step in range(1, width):
        shingles = np.where(
            words_remaining >= step, mix64(shingles) + np.roll(hashes, -step), shingles
        )
    bounds = pairwise(words.offsets.tolist())
    return [
        _deduplicate_sorted(shingles[start:end][: max(end - start - width + 1, 1)])
        for start, end in bounds
    ]


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
