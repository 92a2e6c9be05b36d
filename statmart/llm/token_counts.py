"""SentencePiece BPE token counting with a finite-state transducer, without materialising the tokens.

A state is the suffix of the input read so far whose tokens may still change. A transition consumes one
character and emits the number of tokens it finalises. The full transducer would have many millions of
states, so transitions are compiled lazily on first use.

Texts are split into fixed-size chunks, and each chunk is processed independently. This yields a map from
the chunk's entry state to its exit state and token count. These maps compose associatively, so a prefix
scan turns them into running counts for the whole text.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple, TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from statmart.errors import InputError
from statmart.llm.batches import column_named, map_texts, text_or_empty
from statmart.llm.tokenizer_files import read_tokenizer
from statmart.llm.words import (
    WordCache,
    as_strings,
    build_boundary_table,
    split_at_boundaries,
)

T = TypeVar("T")

# SentencePiece's space marker.
_SPACE_MARK = "▁"
# A worker clears its transition cache at this size to bound memory usage.
_MAX_TRANSITIONS = 600_000
_PAIR_CACHE_SIZE = 1 << 17


def count_tokens(
    docs: DataFrame,
    model_path: str,
    *,
    text_column: str = "text",
    count_column: str = "n_tokens",
    running_column: str = "running_tokens",
    chunk_chars: int = 4096,
) -> DataFrame:
    """Add the SentencePiece token count of each full text, excluding BOS and EOS tokens.

    Element ``i`` of ``running_column`` is the count for the first ``(i + 1) * chunk_chars`` characters,
    which shows where a long text can be split. A null or empty text has 0 tokens and no chunks. Strings like
    ``<s>`` are treated as ordinary text. The model must be BPE with byte fallback and no normalisation.
    Duplicate rows are counted independently, empty input yields empty output, and each text must fit in a
    task's memory.
    """
    if chunk_chars < 1:
        raise ValueError("chunk_chars must be positive")
    content = read_tokenizer(model_path)
    _piece_scores(SentencePieceProcessor(model_proto=content))

    def compute_running_counts(texts: pa.Array) -> pa.Array:
        return pa.array(
            load_transducer(content).running_counts(texts, chunk_chars),
            pa.list_(pa.int64()),
        )

    running_counts = map_texts(
        docs.sparkSession,
        text_or_empty(text_column),
        compute_running_counts,
        "array<long>",
    )
    total = F.coalesce(
        F.try_element_at(column_named(running_column), F.lit(-1)), F.lit(0)
    )
    return docs.withColumn(running_column, running_counts).withColumn(
        count_column, total
    )


def prefix_scan(items: Sequence[T], combine: Callable[[T, T], T]) -> list[T]:
    """Compute an inclusive prefix scan with linear work. The steps within each level are independent."""
    if len(items) < 2:
        return list(items)
    prefixes = list(items)
    prefixes[1::2] = prefix_scan(list(map(combine, items[::2], items[1::2])), combine)
    prefixes[2::2] = list(map(combine, prefixes[1::2], items[2::2]))
    return prefixes


class StateMap(NamedTuple):
    """A chunk's mapping from any entry state to its exit state and token count.

    All states converge at the first pair of adjacent characters that occurs in no token. To apply the map,
    read ``head``, count the pending tokens, add ``count`` and exit in ``state``. If the chunk has no such
    reset point, ``head`` is the whole chunk and ``state`` is None.
    """

    head: str
    count: int = 0
    state: str | None = None


class Transducer:
    """Deterministic finite-state transducer that counts tokens for a SentencePiece BPE model."""

    def __init__(self, content: bytes, max_transitions: int = _MAX_TRANSITIONS):
        model = SentencePieceProcessor(model_proto=content)
        self._scores = _piece_scores(model)
        self._openings = {
            piece[:end] for piece in self._scores for end in range(1, len(piece))
        }
        self._inner_pairs = {
            first + second
            for piece in self._scores
            for first, second in pairwise(piece)
        }
        self._cuts = build_boundary_table(
            {delimiter: self._parts_from(delimiter) for delimiter in " \n,."}
        )
        self._stay_apart = lru_cache(_PAIR_CACHE_SIZE)(self._encode_as_themselves)
        self._counts_of = WordCache(
            lambda words: [self.finish("", word) for word in words], pa.int32()
        )
        self._max_transitions = max_transitions
        # Maps state + input character to (next state, number of tokens emitted).
        self._transitions: dict[str, tuple[str, int]] = {}
        self._targets: dict[tuple[str, int], tuple[str, int]] = {}
        state, count = self.read(
            "", model.normalize("a").removesuffix("a").replace(_SPACE_MARK, " ")
        )
        self._start = StateMap("", count, state)

    def running_counts(self, texts: pa.Array, chunk_chars: int) -> list[list[int]]:
        """Return, for each text, the token count of the prefix ending at each chunk boundary."""
        chunks, offsets = [], [0]
        for text in as_strings(texts):
            text = text.replace(_SPACE_MARK, " ")
            chunks.extend(
                text[start : start + chunk_chars]
                for start in range(0, len(text), chunk_chars)
            )
            offsets.append(len(chunks))
        maps = self.state_maps(chunks)
        maps_by_text = (
            [self._start, *maps[start:end]] for start, end in pairwise(offsets)
        )
        scans = (prefix_scan(text_maps, self.compose) for text_maps in maps_by_text)
        return [
            [prefix.count + self.finish(prefix.state) for prefix in scan[1:]]
            for scan in scans
        ]

    def state_maps(self, chunks: list[str]) -> list[StateMap]:
        """Build each chunk's state map. Words start in the empty state, so each distinct word is read once."""
        heads = [chunk[: self._first_reset(chunk)] for chunk in chunks]
        bodies = pa.array(
            (chunk[len(head) :] for chunk, head in zip(chunks, heads)), pa.string()
        )
        words = split_at_boundaries(bodies, self._cuts)
        totals = words.summed(self._counts_of(words.distinct).to_numpy()).tolist()
        maps = []
        for head, total, (start, end) in zip(
            heads, totals, pairwise(words.offsets.tolist())
        ):
            state = (
                self.read("", words.distinct[words.codes[end - 1]].as_py())[0]
                if start < end
                else None
            )
            maps.append(StateMap(head, total - self.finish(state or ""), state))
        return maps

    def compose(self, first: StateMap, second: StateMap) -> StateMap:
        """Compose the state maps of two consecutive chunks."""
        if first.state is None:
            return second._replace(head=first.head + second.head)
        if second.state is None:
            state, count = self.read(first.state, second.head)
            return StateMap(first.head, first.count + count, state)
        count = first.count + self.finish(first.state, second.head) + second.count
        return StateMap(first.head, count, second.state)

    def read(self, state: str, text: str) -> tuple[str, int]:
        """Consume ``text`` and return the resulting state and the number of tokens emitted."""
        transitions, total = self._transitions, 0
        for character in text:
            state, count = transitions.get(state + character) or self._compile(
                state + character
            )
            total += count
        return state, total

    def finish(self, state: str, text: str = "") -> int:
        """Return the number of tokens left to emit if the input ends after ``text``."""
        return self.read(state, text + _SPACE_MARK)[1]

    def _compile(self, pending: str) -> tuple[str, int]:
        """Compile and cache a transition. The space marker never occurs in text, so it marks end of input."""
        text = pending.removesuffix(_SPACE_MARK)
        starts = self._last_token_starts(text)
        # Every continuation has a token boundary at one of these offsets, and so at their common ancestor.
        boundaries = {len(text)} | {
            offset for offset in range(len(text)) if pending[offset:] in self._openings
        }
        while len(boundaries) > 1:
            boundaries.remove(last_boundary := max(boundaries))
            boundaries.add(starts[last_boundary])
        end = stable_boundary = boundaries.pop()
        count = 0
        while end:
            token = text[starts[end] : end]
            count += 1 if token in self._scores else len(token.encode())
            end = starts[end]
        if len(self._transitions) >= self._max_transitions:
            self._transitions.clear()
            self._targets.clear()
        target = (text[stable_boundary:], count)
        self._transitions[pending] = self._targets.setdefault(target, target)
        return target

    def _last_token_starts(self, text: str) -> list[int]:
        """Find the start of each prefix's last token: the only one that won't merge with its predecessor."""
        starts = [0]
        for end in range(1, len(text) + 1):
            for start in range(end):
                token = text[start:end]
                prev_token = text[starts[start] : start]
                if (
                    len(token) == 1
                    or token in self._scores
                    and self._stay_apart(prev_token, token)
                ):
                    break
            starts.append(start)
        return starts

    def _encode_as_themselves(self, first: str, second: str) -> bool:
        """Check whether ``second`` remains a separate token after ``first``, which may be empty.

        Merges the highest-scoring adjacent pair first, with ties going to the leftmost, as in SentencePiece.
        """
        symbols = list(first + second)
        scores = self._scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(symbols))
            if a + b in scores
        ]:
            i = min(merges)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return symbols[-1] == second

    def _first_reset(self, chunk: str) -> int:
        reset_offsets = (
            i
            for i in range(1, len(chunk))
            if chunk[i - 1 : i + 1] not in self._inner_pairs
        )
        return next(reset_offsets, len(chunk))

    def _parts_from(self, delimiter: str) -> Callable[[str], bool]:
        return lambda prev_char: prev_char + delimiter not in self._inner_pairs


@lru_cache(maxsize=1)
def load_transducer(content: bytes) -> Transducer:
    """Build a transducer from a model file's content, cached across tasks in each Python worker."""
    return Transducer(content)


def _piece_scores(model: SentencePieceProcessor) -> dict[str, float]:
    """Validate the model and return each mergeable piece's score, with space markers replaced by spaces."""
    piece_ids = range(model.get_piece_size())
    reserved_checks = (model.is_byte, model.is_control, model.is_unknown)
    scores = {
        model.id_to_piece(piece_id).replace(_SPACE_MARK, " "): model.get_score(piece_id)
        for piece_id in piece_ids
        if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
    }
    probe = "A  ﬁ\t "
    preserves_text = model.normalize(probe).replace(_SPACE_MARK, " ") in (
        probe,
        f" {probe}",
    )
    # BPE scores are ranks. User-defined pieces are not produced by merges and have a score of 0.
    is_plain_bpe = all(
        score.is_integer() and (score or len(piece) < 3)
        for piece, score in scores.items()
    )
    if not (
        preserves_text and is_plain_bpe and sum(map(model.is_byte, piece_ids)) == 256
    ):
        raise InputError(
            "The model must be BPE with byte fallback, no normaliser and no user-defined pieces"
        )
    return scores
