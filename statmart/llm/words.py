"""Tokenise blocks of text into dictionary-encoded words, so each distinct word is processed only once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmart.llm.batches import list_array, sizes_to_offsets

# Texts are split only after Basic Multilingual Plane (BMP) characters, and only before ASCII characters.
BMP_SIZE = 0x10000
# Maximum number of words materialised as Python objects at once.
_WORDS_PER_SLICE = 4096
_CACHE_BYTES = 12 << 20


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def concatenated(self, per_word: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word lists for each text, in word order."""
        lists = per_word.take(self.codes)
        return list_array(lists.offsets.to_numpy()[self.offsets], lists.values)

    def summed(self, per_word: np.ndarray) -> np.ndarray:
        """Sum the per-word integers for each text."""
        return np.diff(sizes_to_offsets(per_word[self.codes])[self.offsets])

    def n_distinct(self) -> np.ndarray:
        """Count the distinct words in each text."""
        keys = np.repeat(
            np.arange(len(self.offsets) - 1, dtype=np.int64) << 32,
            np.diff(self.offsets),
        )
        keys |= self.codes
        keys.sort()
        return np.diff(
            sizes_to_offsets(np.append(True, keys[1:] != keys[:-1]))[self.offsets]
        )


class WordCache:
    """LRU cache for the results of a per-word function, bounded by size in bytes."""

    def __init__(
        self,
        compute: Callable[[list[str]], Sequence],
        dtype: pa.DataType,
        limit: int = _CACHE_BYTES,
    ):
        self._compute = compute
        self._dtype = dtype
        self._limit = limit
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "result": pa.array([], dtype)}
        )

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        """Return the result for each word. Cache misses are computed in alphabetical order."""
        indices = pc.index_in(self._known["word"], distinct_words)
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_words)), hits)
        misses = misses[
            pc.sort_indices(pc.ascii_lower(distinct_words.take(misses))).to_numpy()
        ]
        chunks = [self._known["result"].filter(indices.is_valid())]
        for start in range(0, len(misses), _WORDS_PER_SLICE):
            words = as_strings(
                distinct_words.take(misses[start : start + _WORDS_PER_SLICE])
            )
            chunks.append(pa.array(self._compute(words), self._dtype))
        results = pa.concat_arrays(chunks).take(
            np.argsort(np.concatenate([hits, misses]))
        )

        latest = pa.record_batch({"word": distinct_words, "result": results})
        entries = pa.concat_batches([latest, self._known.filter(indices.is_null())])
        self._known = entries[
            : len(entries) * self._limit // max(entries.nbytes, self._limit)
        ]
        return results


def as_strings(words: pa.Array) -> list[str]:
    """Convert the words to Python strings via NumPy, which is many times faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space and U+0009 to U+000D), dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    empty = np.flatnonzero(pc.binary_length(tokens.values).to_numpy() == 0)
    offsets = tokens.offsets.to_numpy()
    words = Words.of(tokens.values, offsets)
    return Words(
        words.distinct,
        np.delete(words.codes, empty),
        offsets - np.searchsorted(empty, offsets),
    )


def split_at_boundaries(texts: pa.Array, boundary_table: np.ndarray) -> Words:
    """Split texts losslessly wherever ``boundary_table[next_char, previous_char]`` is true."""
    texts = texts.cast(pa.string())
    offsets = np.frombuffer(
        texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset
    )
    content = (texts.buffers()[2] or pa.py_buffer(b""))[
        int(offsets[0]) : int(offsets[-1])
    ]
    data = np.frombuffer(content, np.uint8)
    offsets = offsets - offsets[0]

    can_start_word = np.zeros(256, bool)
    can_start_word[: len(boundary_table)] = boundary_table.any(axis=1)
    is_start = np.append(can_start_word[data], False)
    is_start[offsets] = False
    positions = np.flatnonzero(is_start)
    is_start[positions] = boundary_table[
        data[positions], _code_points_before(data, positions)
    ]
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), content)
    return Words.of(words, np.searchsorted(starts, offsets))


def build_boundary_table(rules: dict[str, Callable[[str], bool]]) -> np.ndarray:
    """Build a `split_at_boundaries` table from ASCII characters and predicates on the preceding character."""
    table = np.zeros((128, BMP_SIZE + 1), bool)
    for characters, predicate in rules.items():
        table[list(characters.encode()), :-1] = [
            predicate(chr(code_point)) for code_point in range(BMP_SIZE)
        ]
    return table


def _code_points_before(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Decode the code point before each byte position in UTF-8 data, or `BMP_SIZE` if it is outside the BMP."""
    code_points = data[positions - 1].astype(np.int32)
    multibyte = np.flatnonzero(code_points >= 0x80)
    second_last, third_last = (
        data[positions[multibyte] - offset].astype(np.int32) for offset in (2, 3)
    )
    low_bits = (second_last & 0x3F) << 6 | code_points[multibyte] & 0x3F
    code_points[multibyte] = np.select(
        [second_last >= 0xC0, third_last >= 0xE0],
        [low_bits, (third_last & 0x0F) << 12 | low_bits],
        BMP_SIZE,
    )
    return code_points
