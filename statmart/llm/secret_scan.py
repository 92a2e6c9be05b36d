"""Secret detection and redaction using only built-in Spark functions.

Regex patterns detect secrets with a known format. Other keys are detected by entropy: every long run of a
character class is a candidate, and is reported if any window reaches the class's Shannon entropy threshold
and the candidate is not allow-listed. Character counts are updated incrementally as the window slides.

Each text is scanned within its own row, so no shuffle is needed.
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, or_
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import column_named, text_or_empty

# Fixed-point scale for sums of count * log2(count), so sliding the window accumulates no rounding error.
_ENTROPY_SCALE = 1 << 20
# Long texts and candidates are split into blocks of this size rather than into individual characters.
_BLOCK_CHARS = 1024


@dataclass(frozen=True)
class Shape:
    """Pattern rule: matches a Java regex whose ``group`` captures at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule: matches ASCII ``alphabet`` runs where a ``window`` reaches ``min_entropy`` bits/char."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def pattern(self) -> str:
        char_pattern = f"[{''.join(_character_ranges(self.alphabet))}]"
        return f"(?<!{char_pattern}){char_pattern}{{{self.window},}}"


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""

SECRET_PATTERNS = (
    Shape("assign", _ASSIGNMENT, group=2, min_length=12),
    Shape("access", "AKIA[A-Z0-9]{14,}"),
    Shape("hex", "[0-9a-f]{16,}"),
)
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", hexdigits, 24, 3.0),
    CharacterClass("entropy_upper", ascii_uppercase + digits, 20, 3.5),
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.0),
)
# Known high-entropy false positives. Each pattern must match the whole candidate.
ALLOW_LIST = (
    # Words, camelCase names, slugs and paths, with short numbers between separators
    r"(?:[A-Z]?[a-z]{2,}+|[+/_-]\d{0,4}+)++",
    # Constants and numbers
    r"[A-Z_-]+|[\d+/_-]+",
    # UUIDs
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
)
# Case-insensitive markers of placeholders and alphabets. Each exempts only its enclosing alphanumeric run.
PLACEHOLDERS = ("example", "placeholder", "changeme", "abcdefgh", "0123456789")


@dataclass(frozen=True)
class ScanRules:
    """Secret detection rules. The allow-list and placeholders apply to entropy rules, never pattern rules."""

    shapes: Sequence[Shape] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    placeholders: Sequence[str] = PLACEHOLDERS


def scan_secrets(
    docs: DataFrame,
    rules: ScanRules = ScanRules(),
    *,
    text_column: str = "text",
    spans_column: str = "secrets",
) -> DataFrame:
    """Add a column of the secrets in each full text, as an array of ``kind``, ``start``, ``end`` structs.

    Offsets are zero-based code points, and the end is exclusive. Spans of the same kind don't overlap. They
    are sorted by start, then by rule order. A null or empty text yields an empty array. Duplicate rows are
    scanned independently, and empty input yields empty output. Each text must fit in a task's memory; a
    32 MB text fits in a 1,800 MB heap.
    """
    return docs.withColumn(
        spans_column,
        _let(text_or_empty(text_column), lambda text: _find_secret_spans(text, rules)),
    )


def redact_secrets(
    docs: DataFrame,
    rules: ScanRules = ScanRules(),
    *,
    text_column: str = "text",
    mark: str = "<redacted>",
) -> DataFrame:
    """Replace each contiguous range flagged by `scan_secrets` with a single ``mark``.

    Nulls and texts without secrets are unchanged. All rows are kept, and empty input yields empty output.
    Very long texts have the same memory requirements as in `scan_secrets`.
    """

    def redact_text(text: Column) -> Column:
        def redact_if_found(spans: Column) -> Column:
            return F.when(F.size(spans) > 0, _redact_spans(text, spans, mark))

        return F.coalesce(
            _let(_find_secret_spans(text, rules), redact_if_found),
            column_named(text_column),
        )

    return docs.withColumn(text_column, _let(text_or_empty(text_column), redact_text))


def meets_entropy_threshold(
    candidate: Column, character_class: CharacterClass
) -> Column:
    """Check whether any window of ``candidate`` reaches the character class's entropy threshold.

    The candidate must contain only characters from the class. A window of ``w`` characters with counts ``c``
    has an entropy of ``log2(w) - sum(c * log2(c)) / w`` bits per character. Each slide changes two counts,
    and therefore two terms of that sum, which is stored in the ``clumping`` field.
    """
    alphabet = character_class.alphabet
    window = character_class.window
    terms = [
        round(count * math.log2(max(count, 1)) * _ENTROPY_SCALE)
        for count in range(window + 1)
    ]
    increments = F.lit(
        [after - before for before, after in zip(terms, terms[1:])]
    ).cast("array<long>")
    max_term_sum = (
        round(
            window * (math.log2(window) - character_class.min_entropy) * _ENTROPY_SCALE
        )
        + window
    )

    def build_state(counts: Column, term_sum: Column, found: Column) -> Column:
        return F.struct(
            counts.alias("counts"), term_sum.alias("clumping"), found.alias("found")
        )

    def slide_window(acc: Column, step: Column) -> Column:
        incoming = step["enters"]
        outgoing = step["leaves"]
        counts = acc["counts"]
        decrement = F.coalesce(F.get(increments, F.get(counts, outgoing) - 1), F.lit(0))
        delta = F.when(
            incoming != outgoing, F.get(increments, F.get(counts, incoming)) - decrement
        ).otherwise(0)
        new_counts = F.transform(
            counts,
            lambda n, i: n + (i == incoming).cast("int") - (i == outgoing).cast("int"),
        )
        term_sum = acc["clumping"] + delta
        found = step["full"] & (term_sum <= max_term_sum)
        return F.when(acc["found"], acc).otherwise(
            build_state(new_counts, term_sum, found)
        )

    def build_steps(symbols: Column) -> Column:
        def build_step(symbol: Column, i: Column) -> Column:
            outgoing = F.coalesce(F.get(symbols, i - window), F.lit(-1))
            return F.struct(
                symbol.alias("enters"),
                outgoing.alias("leaves"),
                (i + 1 >= window).alias("full"),
            )

        return F.transform(symbols, build_step)

    def has_high_entropy_window(block: Column) -> Column:
        symbols = F.transform(
            F.split(block, ""),
            lambda character: F.instr(F.lit(alphabet), character) - 1,
        )
        initial = build_state(
            F.array_repeat(F.lit(0), len(alphabet)), F.lit(0).cast("long"), F.lit(False)
        )
        return F.aggregate(
            _let(symbols, build_steps), initial, slide_window, lambda acc: acc["found"]
        )

    # Overlap the blocks so that every window is fully contained in one of them.
    block_pattern = (
        f"(?=(.{{{window},{_BLOCK_CHARS + window - 1}}})).{{1,{_BLOCK_CHARS}}}"
    )
    return F.exists(
        F.regexp_extract_all(candidate, F.lit(block_pattern), 1),
        has_high_entropy_window,
    )


def _find_secret_spans(text: Column, rules: ScanRules) -> Column:
    def build_length_predicate(rule: Shape) -> Callable[[Column], Column]:
        return (
            lambda match: F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    def build_entropy_predicate(
        character_class: CharacterClass,
    ) -> Callable[[Column], Column]:
        def is_secret(segment: Column) -> Column:
            allow_matches = (
                segment.rlike(f"^(?:{pattern})$") for pattern in rules.allow_list
            )
            return ~reduce(or_, allow_matches, F.lit(False)) & meets_entropy_threshold(
                segment, character_class
            )

        words = "|".join(map(re.escape, rules.placeholders)) or "(?!)"
        placeholder_pattern = (
            rf"(?i)(?<!\p{{Alnum}})\p{{Alnum}}*?(?:{words})\p{{Alnum}}*+"
        )
        return lambda candidate: F.exists(
            F.split(candidate, placeholder_pattern), is_secret
        )

    all_rules = [*rules.shapes, *rules.classes]
    predicates = [
        *map(build_length_predicate, rules.shapes),
        *map(build_entropy_predicate, rules.classes),
    ]
    spans_by_rule = [
        _matches(text, rule.pattern, predicates[i], i)
        for i, rule in enumerate(all_rules)
    ]
    kinds = F.lit([rule.kind for rule in all_rules])

    def label_span(span: Column) -> Column:
        kind = F.get(kinds, span["rule"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return F.transform(F.sort_array(F.concat(*spans_by_rule)), label_span)


def _matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column], rule_index: int
) -> Column:
    """Return the ``start`` and ``end`` of the leftmost non-overlapping matches that satisfy ``predicate``.

    Spark doesn't expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def evaluate_match(match: Column) -> Column:
        return F.struct(
            F.length(match).alias("length"), predicate(match).alias("passes")
        )

    def build_span(match: Column, end: Column) -> Column:
        span = F.struct(
            (end - match["length"]).alias("start"),
            F.lit(rule_index).alias("rule"),
            end.alias("end"),
        )
        return F.when(match["passes"], span)

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + match["length"]
            ),
            add,
        )
        spans = F.filter(
            F.zip_with(matches, ends, build_span), lambda span: span.isNotNull()
        )
        return F.when(F.array_contains(matches["passes"], True), spans).otherwise(
            F.array()
        )

    return _let(
        F.transform(F.regexp_extract_all(text, F.lit(pattern), 0), evaluate_match),
        locate_matches,
    )


def _redact_spans(text: Column, spans: Column, mark: str) -> Column:
    """Join the text segments outside all spans, using ``mark`` as the separator."""

    def find_gaps(running_max_ends: Column) -> Column:
        starts = F.array_prepend(running_max_ends, 0)
        ends = F.array_append(spans["start"], F.length(text))
        all_gaps = F.zip_with(
            starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a).alias("size"))
        )
        return F.filter(
            all_gaps, lambda gap, i: (gap["size"] > 0) | (i == 0) | (i == F.size(spans))
        )

    def extract_segments(blocks: Column) -> Column:
        gaps = _let(_prefix_scan(spans["end"], F.greatest), find_gaps)
        return F.transform(
            gaps, lambda gap: _substring_from_blocks(blocks, gap["start"], gap["size"])
        )

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    return F.array_join(_let(blocks, extract_segments), mark)


def _substring_from_blocks(blocks: Column, start: Column, size: Column) -> Column:
    """Extract a substring from only the blocks it spans; plain ``substring`` scans from the text's start."""
    first_block, last_block = (
        F.floor(offset / _BLOCK_CHARS).cast("int") for offset in (start, start + size)
    )
    selected_blocks = F.transform(
        F.sequence(first_block, last_block), lambda i: F.get(blocks, i)
    )
    return F.substring(
        F.array_join(selected_blocks, ""), start % _BLOCK_CHARS + 1, size
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of non-negative numbers, doubling the stride on each pass."""

    def apply_pass(acc: Column, stride: Column) -> Column:
        def combine_at_stride(value: Column, i: Column) -> Column:
            return combine(value, F.coalesce(F.get(acc, i - stride), F.lit(0)))

        return F.transform(acc, combine_at_stride)

    def scan(values: Column) -> Column:
        passes = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))
        return F.aggregate(
            F.transform(passes, lambda power: F.pow(2, power).cast("int")),
            values,
            apply_pass,
        )

    return _let(numbers, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _character_ranges(alphabet: str) -> list[str]:
    """Convert an alphabet to regex character class ranges."""
    starts = sorted(
        char for char in set(alphabet) if chr(ord(char) - 1) not in alphabet
    )
    ends = sorted(char for char in set(alphabet) if chr(ord(char) + 1) not in alphabet)
    return [f"{re.escape(start)}-{re.escape(end)}" for start, end in zip(starts, ends)]
