"""Line and word statistics for a block of texts, with exact symbol and repetition counts."""

from dataclasses import replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from statmart.llm.batches import sizes_to_offsets
from statmart.llm.words import split_on_whitespace

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8


class Lines:
    """Non-blank lines, split on line feeds. Text ``i`` spans lines ``offsets[i]:offsets[i + 1]``.

    ``places`` holds their indices among all lines, including blank ones; ``all_offsets`` holds the text
    boundaries in that full list.
    """

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        words = split_on_whitespace(lines_by_text.values)
        self.all_offsets = lines_by_text.offsets.to_numpy()
        self.places = np.flatnonzero(np.diff(words.offsets))
        self.offsets = np.searchsorted(self.places, self.all_offsets)
        self._lines = lines_by_text.values
        self._words = replace(
            words, offsets=np.append(words.offsets[self.places], len(words.codes))
        )
        self.n_words = np.diff(self._words.offsets)

    def per_text(self, line_values: np.ndarray) -> np.ndarray:
        """Sum per-line integer values for each text."""
        return np.diff(sizes_to_offsets(line_values)[self.offsets])

    @cached_property
    def word_chars(self) -> np.ndarray:
        """The number of code points in each line's words."""
        return self._words.summed(pc.utf8_length(self._words.distinct).to_numpy())

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """The number of `SYMBOLS` matches in each line."""
        return self._words.summed(
            pc.count_substring_regex(self._words.distinct, SYMBOLS).to_numpy()
        )

    @cached_property
    def is_duplicate(self) -> np.ndarray:
        """Whether each line duplicates an earlier line in the same text."""
        line_codes = (
            self._lines.take(self.places).dictionary_encode().indices.to_numpy()
        )
        first_indices = np.unique(
            _pair_codes(_group_indices(self.offsets), line_codes), return_index=True
        )[1]
        return np.bincount(first_indices, minlength=len(line_codes)) == 0

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """The number of words per line covered by a `REPEAT_WINDOW`-word n-gram repeated in the same text.

        N-grams can span lines. Prefix doubling encodes each from its two halves, so no n-gram is hashed.
        """
        text_indices = _group_indices(self._words.offsets[self.offsets])
        ngram_codes = _pair_codes(text_indices, self._words.codes)
        length = 1
        while length < REPEAT_WINDOW:
            shift = min(length, REPEAT_WINDOW - length)
            ngram_codes = _pair_codes(ngram_codes[:-shift], ngram_codes[shift:])
            length = length + shift
        # An n-gram that crosses a text boundary has a unique code, so it never counts as a repeat.
        cumulative_repeats = sizes_to_offsets(np.bincount(ngram_codes)[ngram_codes] > 1)
        padded = np.pad(cumulative_repeats, REPEAT_WINDOW - 1, "edge")
        return self._per_line(
            (padded[REPEAT_WINDOW:] > padded[:-REPEAT_WINDOW])[: len(text_indices)]
        )

    def n_echoes(self) -> np.ndarray:
        """Count the words in each line that repeat one of the previous two, as in separators and spam."""
        codes = self._words.codes
        line_indices = _group_indices(self._words.offsets)
        is_repeat = np.zeros(len(codes), bool)
        for lag in (1, 2):
            is_repeat[lag:] |= (codes[lag:] == codes[:-lag]) & (
                line_indices[lag:] == line_indices[:-lag]
            )
        return self._per_line(is_repeat)

    def n_matching(self, pattern: str) -> np.ndarray:
        """Count the words in each line that contain a regex match."""
        return self._words.summed(self._matches(pattern))

    def ends_with(self, pattern: str) -> np.ndarray:
        """Check whether each line's last word ends with a regex match."""
        return self._matches(f"{pattern}$")[
            self._words.codes[self._words.offsets[1:] - 1]
        ]

    def _matches(self, pattern: str) -> np.ndarray:
        return pc.match_substring_regex(self._words.distinct, pattern).to_numpy(
            zero_copy_only=False
        )

    def _per_line(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(word_values)[self._words.offsets])


def _group_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the group index of each item."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def _pair_codes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dictionary-encode integer pairs, so that codes are equal if and only if both components are."""
    return (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )
