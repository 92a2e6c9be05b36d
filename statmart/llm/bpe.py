"""Exact BPE encoding by dynamic programming over prefixes, and decoding.

Removing the last token of a BPE encoding leaves the encoding of the remaining prefix. A token sequence is
a valid encoding if and only if every adjacent pair, re-encoded in isolation, gives the same two tokens. So
of the tokens that end at a position, found with an automaton, exactly one is compatible with the last token
of the preceding prefix. A forward pass records that token for every prefix; backtracking recovers the ids.
"""

import json
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statmart.errors import InputError
from statmart.llm.batches import (
    BLOCK_BYTES,
    column_named,
    balanced_blocks,
    list_array,
    map_texts,
    sizes_to_offsets,
    ship_library,
    text_or_empty,
)
from statmart.llm.tokenizer_files import (
    STABLE_CHARACTERS,
    WORD_PATTERN,
    read_tokenizer,
    get_split_pattern,
    get_pipeline_steps,
    token_bytes,
    word_cuts,
)
from statmart.llm.words import WordCache, split_at_boundaries

# A symbol is a byte value, plus this offset if the tokenizer marks it as end-of-word.
_WORD_END = 256
_SYMBOLS = 512
_PAIR_CACHE_SIZE = 1 << 18


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    text_column: str = "text",
    ids_column: str = "ids",
    decoded_column: str | None = None,
) -> DataFrame:
    """Add the token ids of each full text, matching the ``tokenizers`` library for the given JSON file.

    No special tokens are added, but any that appear in a text are mapped to their ids. Null or empty text
    has no ids. If ``decoded_column`` is set, the same pass also adds the output of `decode_ids`.
    Duplicate rows are each encoded, empty input gives empty output, and each text must fit in task memory.
    """
    content = _read_validated_tokenizer(tokenizer_path)
    text = text_or_empty(text_column)
    spark = docs.sparkSession
    if decoded_column is None:
        ids = map_texts(
            spark, text, lambda texts: load_codec(content).encode(texts), "array<int>"
        )
        return docs.withColumn(ids_column, ids)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = load_codec(content).encode(texts)
        return pa.StructArray.from_arrays(
            [ids, load_codec(content).decode(ids)], ["ids", "decoded"]
        )

    encoded_df = docs.withColumn(
        ids_column, map_texts(spark, text, round_trip, "ids array<int>, decoded string")
    )
    result = column_named(ids_column)
    return encoded_df.withColumns(
        {ids_column: result["ids"], decoded_column: result["decoded"]}
    )


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    *,
    ids_column: str = "ids",
    decoded_column: str = "decoded",
) -> DataFrame:
    """Add the decoded text of each id list, matching the ``tokenizers`` library with special tokens kept.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """
    content = _read_validated_tokenizer(tokenizer_path)
    ship_library(df.sparkSession)

    def decode(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(load_codec(content).decode, arrays)

    ids = F.coalesce(
        column_named(ids_column).cast("array<long>"), F.array().cast("array<long>")
    )
    return df.withColumn(decoded_column, F.arrow_udf(decode, "string")(ids))


class MergeTable:
    """A vocabulary's merge rules, used to check which tokens can be adjacent."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        # The symbols of each token that BPE can produce.
        self.symbols: dict[int, tuple[int, ...]] = {}
        for token, token_id in vocabulary.items():
            if len(char := token.removesuffix(suffix)) == 1:
                self.symbols[token_id] = (
                    token_bytes(char)[0] + _WORD_END * (char != token),
                )
        if len(self.symbols) != (_SYMBOLS if suffix else _WORD_END):
            raise InputError("The vocabulary must have a token for every byte")

        self._ranks: dict[tuple[int, int], int] = {}
        # For each token, the (rank, left, right) of the merge that produces it.
        self._origins = dict.fromkeys(self.symbols, (-1, -1, -1))
        for rank, merge in enumerate(model["merges"]):
            first, second = merge.split(" ") if isinstance(merge, str) else merge
            left = vocabulary[first]
            right = vocabulary[second]
            merged = vocabulary[first + second]
            if left not in self._origins or right not in self._origins:
                raise InputError(
                    "The vocabulary must list every merge after those that make its parts"
                )
            self._origins.setdefault(merged, (rank, left, right))
            if (
                left in self.symbols
                and right in self.symbols
                and self.compatible(left, right)
            ):
                self.symbols[merged] = self.symbols[left] + self.symbols[right]
                self._origins[merged] = (rank, left, right)
            self._ranks[left, right] = rank

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the two tokens' concatenated bytes as the same two tokens.

        Their merges are undone in reverse order. At each step, the pair at the boundary must not
        have a merge that takes priority over the one that consumed either of its tokens.
        """
        rank_limit = math.inf
        while self._ranks.get((left, right), math.inf) >= rank_limit:
            left_rank, _, left_inner = self._origins[left]
            right_rank, right_inner, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_inner, left_rank
            elif right_rank >= 0:
                # Merges of equal rank are applied left to right.
                right, rank_limit = right_inner, right_rank + 1
            else:
                return True
        return False


class SuffixMatcher:
    """An Aho-Corasick automaton whose state identifies all tokens that are suffixes of the input so far."""

    def __init__(self, symbols: dict[int, tuple[int, ...]]):
        self._edges: dict[int, int] = {}
        self._fallbacks = [0]
        # For each state, the (token, length) pairs that end there, longest first.
        self.matches: list[tuple[tuple[int, int], ...]] = [()]
        # States are built breadth-first, so a new state's failure link points to a completed state.
        queue = deque(
            (token, 0, 0)
            for token in sorted(symbols, key=lambda token: len(symbols[token]))
        )
        while queue:
            token, state, depth = queue.popleft()
            symbol = symbols[token][depth]
            is_last = depth + 1 == len(symbols[token])
            if (edge := state * _SYMBOLS + symbol) not in self._edges:
                fallback = self.step(self._fallbacks[state], symbol) if depth else 0
                self._edges[edge] = len(self.matches)
                self._fallbacks.append(fallback)
                self.matches.append(
                    ((token, depth + 1),) * is_last + self.matches[fallback]
                )
            if not is_last:
                queue.append((token, self._edges[edge], depth + 1))

    def step(self, state: int, symbol: int) -> int:
        while (next_state := self._edges.get(state * _SYMBOLS + symbol)) is None:
            state = self._fallbacks[state]
        return next_state


class PrefixEncoder:
    """A BPE encoder for words that are already normalised and pre-tokenized."""

    def __init__(self, model: dict):
        merges = MergeTable(model)
        self._compatible = lru_cache(_PAIR_CACHE_SIZE)(merges.compatible)
        self._matcher = SuffixMatcher(merges.symbols)
        self._word_end = _WORD_END if model.get("end_of_word_suffix") else 0

    def encode(self, words: Iterable[bytes]) -> dict[bytes, list[int]]:
        """Return the ids of each distinct word. Words are sorted so shared prefixes are computed once."""
        step = self._matcher.step
        matches = self._matcher.matches
        compatible = self._compatible
        # One entry per prefix: (automaton state, last token, start offset of that token).
        table, prev_word, encoded = [(0, -1, 0)], b"", {}
        for word in sorted(set(words)):
            prefix_len = min(len(table), len(word)) - 1
            while word[:prefix_len] != prev_word[:prefix_len]:
                prefix_len = prefix_len - 1 if prefix_len < 64 else prefix_len // 2
            del table[prefix_len + 1 :]
            state = table[-1][0]
            for end, symbol in enumerate(
                [*word[prefix_len:-1], word[-1] + self._word_end], prefix_len + 1
            ):
                state = step(state, symbol)
                for token, length in matches[state]:
                    if (
                        length == end
                        or length == 1
                        or compatible(table[end - length][1], token)
                    ):
                        break
                table.append((state, token, end - length))
            ids = encoded[word] = []
            while end:
                _, token, end = table[end]
                ids.append(token)
            ids.reverse()
            # The last entry may depend on the end-of-word marker, so the next word can't reuse it.
            table.pop()
            prev_word = word
        return encoded


class Codec:
    """An encoder and decoder for blocks of texts, built from a tokenizer file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        self._encoder = PrefixEncoder(spec["model"])
        self._ids_of = WordCache(self._encode_words, pa.list_(pa.int32()))
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        specials = (
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_specials = re.compile(f"({specials})").split
        self._is_unusual = re.compile(f"[^{STABLE_CHARACTERS}]|{specials}").search
        self._split = regex.compile(get_split_pattern(spec)).findall
        self._lowers = {"type": "Lowercase"} in get_pipeline_steps(spec, "normalizer")
        preprocessing_spec = spec | {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._text_rules = Tokenizer.from_str(json.dumps(preprocessing_spec))

        self._joins_bytes = spec["decoder"] is not None
        to_bytes = token_bytes if self._joins_bytes else str.encode
        bytes_by_id = {
            token_id: to_bytes(token)
            for token, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 2)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        words = split_at_boundaries(texts, word_cuts())
        return words.concatenated(self._ids_of(words.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        blocks = balanced_blocks(ids.value_lengths().to_numpy(), BLOCK_BYTES // 16)
        texts = [self._decode_block(ids[block]) for block in blocks]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    def _decode_block(self, ids: pa.ListArray) -> pa.Array:
        """Decode a block of id lists. If the file has no decoder, the raw tokens are joined with spaces."""
        unknown_id = len(self._spellings) - 1
        flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._spellings.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
        offsets = sizes_to_offsets(ids.value_lengths().to_numpy())
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        )
        joined = pc.binary_join(
            list_array(offsets, tokens.drop_null()), b"" if self._joins_bytes else b" "
        )
        if self._joins_bytes:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
        return joined.cast(pa.string())

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        parts = [self._parts_of(word) for word in words]
        ids = {token: [token_id] for token, token_id in self._special_ids.items()}
        ids |= self._encoder.encode(
            part for word in parts for part in word if part not in ids
        )
        return [[id_ for part in word for id_ in ids[part]] for word in parts]

    def _parts_of(self, word: str) -> list[bytes | str]:
        """Pre-tokenize a word into parts to encode separately (bytes) and special tokens (strings).

        Characters outside `STABLE_CHARACTERS` are normalised and split by the ``tokenizers`` library, since
        its Unicode tables are authoritative.
        """
        if not self._is_unusual(word):
            return [
                part.encode()
                for part in self._split(word.lower() if self._lowers else word)
            ]
        parts, tokenizer = [], self._text_rules
        for text in self._around_specials(word):
            if text in self._special_ids:
                parts.append(text)
            else:
                normalised = (
                    tokenizer.normalizer.normalize_str(text)
                    if tokenizer.normalizer
                    else text
                )
                parts.extend(
                    token_bytes(part)
                    for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
                )
        return parts


@lru_cache(maxsize=1)
def load_codec(content: bytes) -> Codec:
    """Build a codec from a tokenizer file's content, cached across a Python worker's tasks."""
    return Codec(content)


def _read_validated_tokenizer(path: str) -> bytes:
    """Read a tokenizer file and validate that `Codec` can reproduce its behaviour exactly."""
    content = read_tokenizer(path)
    spec = json.loads(content)
    normalisers = [{"type": "NFC"}, {"type": "Lowercase"}]
    if get_split_pattern(spec) == WORD_PATTERN:
        normalisers.append(
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
        )
    decoder = (spec["decoder"] or {"type": "ByteLevel"})["type"]
    if decoder != "ByteLevel" or any(
        step not in normalisers for step in get_pipeline_steps(spec, "normalizer")
    ):
        raise InputError(
            f"The tokenizer {path} has a normaliser or decoder that isn't supported"
        )
    return content
