"""Token ids matching the ``tokenizers`` library, for operators that arrange tokens into sequences."""

import json
import re
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from statmart.errors import InputError
from statmart.llm.batches import list_array
from statmart.llm.tokenizer_files import (
    BYTE_LEVEL_PATTERN,
    STABLE_CHARACTERS,
    read_tokenizer,
    get_split_pattern,
    token_bytes,
    word_cuts,
)
from statmart.llm.words import WordCache, split_at_boundaries

# tiktoken's regex engine overflows its stack on a run of about a million characters.
_MAX_FAST_PATH_WORD_LENGTH = 4096


def read_lossless_tokenizer(path: str) -> bytes:
    """Read a byte-level BPE tokenizer file and validate that its encoding is lossless."""
    content = read_tokenizer(path)
    spec = json.loads(content)
    if (
        get_split_pattern(spec) != BYTE_LEVEL_PATTERN
        or spec["normalizer"]
        or spec["model"]["end_of_word_suffix"]
    ):
        raise InputError(
            f"The tokenizer {path} changes its texts, so they couldn't be read back"
        )
    return content


class ByteTokenizer:
    """Byte-level BPE tokenizer that encodes each distinct word in a block once.

    Ordinary words use ``tiktoken``, which is several times faster. Words fall back to ``tokenizers`` if they
    are very long, or contain a special token or characters that the two libraries might classify differently.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        added_tokens = {token["id"]: token["content"] for token in spec["added_tokens"]}
        vocabulary = spec["model"]["vocab"]
        ranks = {
            token_bytes(token): token_id
            for token, token_id in vocabulary.items()
            if token_id not in added_tokens
        }
        bytes_by_id = {token_id: token for token, token_id in ranks.items()}
        bytes_by_id |= {
            token_id: token.encode() for token_id, token in added_tokens.items()
        }
        self._spellings = pa.array(
            map(bytes_by_id.get, range(max(bytes_by_id) + 1)), pa.binary()
        )
        self._library = Tokenizer.from_buffer(content)
        self._quick = tiktoken.Encoding(
            "same-vocabulary",
            pat_str=BYTE_LEVEL_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

        merged_ids = [
            vocabulary["".join(merge).replace(" ", "")]
            for merge in spec["model"]["merges"]
        ]
        ids_are_ranks = merged_ids == sorted(set(merged_ids)) and len(
            merged_ids
        ) + 256 == len(ranks)
        fallback_patterns = [
            f"[^{STABLE_CHARACTERS}]",
            *map(re.escape, added_tokens.values()),
        ]
        self._needs_library = re.compile(
            "|".join(fallback_patterns) if ids_are_ranks else ""
        ).search
        self._ids_of = WordCache(self._encode_words, pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to token ids without adding special tokens."""
        words = split_at_boundaries(texts, word_cuts())
        return words.concatenated(self._ids_of(words.distinct))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        decoded_tokens = list_array(ids.offsets, self._spellings.take(ids.values))
        return pc.binary_join(decoded_tokens, b"").cast(pa.string())

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        needs_fallback = self._needs_library
        encode_fast = self._quick.encode_ordinary
        fallback = self._library.encode
        return [
            (
                fallback(word, add_special_tokens=False).ids
                if len(word) > _MAX_FAST_PATH_WORD_LENGTH or needs_fallback(word)
                else encode_fast(word)
            )
            for word in words
        ]


@lru_cache(maxsize=1)
def byte_tokenizer(content: bytes) -> ByteTokenizer:
    """Build a tokenizer from a file's content, cached across tasks in each Python worker."""
    return ByteTokenizer(content)
