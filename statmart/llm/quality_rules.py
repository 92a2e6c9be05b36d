"""Document quality filtering based on count heuristics and the share of non-boilerplate content.

A linear-chain conditional random field (CRF) labels each line from its features and its neighbours' labels,
so the same short sentence can be content within prose and boilerplate within a menu. Viterbi decoding finds
the most likely label sequence. The features cover word shape and repetition, and are largely
language-independent. Each row is scored independently, so no shuffle is needed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import (
    Batches,
    column_named,
    select_id_and_text,
    integer_id,
    list_array,
    map_batches,
    map_texts,
    sizes_to_offsets,
    text_blocks,
    text_or_empty,
)
from statmart.llm.chain_crf import ChainCrf, fit_chain_crf
from statmart.llm.text_lines import SYMBOLS, Lines
from statmart.session import create_local_df

_PLAIN_WORD = r"^[\p{Ps}\p{Pi}\"'¿¡]?[\p{L}\p{M}'’-]+[\p{Pe}\p{Pf}\"']?[.,;:?!]?$"
_BOILERPLATE_WORD = r"(?i)^\W*(?:©|copyright|cookies?|javascript|login|subscribe|newsletter|privacy|https?://.*)\W*$"

# Per-line features, each in the range [0, 1].
FEATURES: dict[str, Callable[[Lines], np.ndarray]] = {
    "bias": lambda lines: np.ones(len(lines.n_words)),
    "length": lambda lines: np.minimum(np.log2(lines.word_chars) / 8, 1),
    "plain_words": lambda lines: lines.n_matching(_PLAIN_WORD) / lines.n_words,
    "symbol_words": lambda lines: lines.n_matching(SYMBOLS) / lines.n_words,
    "number_words": lambda lines: lines.n_matching(r"\p{N}") / lines.n_words,
    "capitalised_words": lambda lines: lines.n_matching(r"^\p{Lu}") / lines.n_words,
    "shouted_words": lambda lines: lines.n_matching(r"^\P{Ll}*\p{Lu}\p{Lu}\P{Ll}*$|!!")
    / lines.n_words,
    "echoed_words": lambda lines: lines.n_echoes() / lines.n_words,
    "repeated_words": lambda lines: lines.n_repeat_words / lines.n_words,
    "ends_sentence": lambda lines: lines.ends_with(r"[.?!…。？！][\p{Pe}\p{Pf}\"']?"),
    "has_cue_word": lambda lines: lines.n_matching(_BOILERPLATE_WORD) > 0,
    "is_duplicate": lambda lines: lines.is_duplicate,
}

# Default model. Training starts from these weights and is regularised towards them.
PRIOR = ChainCrf(
    weights={
        "bias": -3.0,
        "length": 4.0,
        "plain_words": 1.5,
        "symbol_words": -5.0,
        "number_words": -1.5,
        "capitalised_words": -2.0,
        "shouted_words": -4.0,
        "echoed_words": -4.0,
        "repeated_words": -1.0,
        "ends_sentence": 1.5,
        "has_cue_word": -2.0,
        "is_duplicate": -3.0,
    },
    transitions=[[0.5, -0.5], [-0.5, 0.5]],
)

_QUALITY_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, content_share double, is_content array<boolean>"""
# Keep blocks small: each word needs several values in memory, and larger blocks are no faster.
_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A text is rejected if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them are in repeated n-grams. Otherwise it is kept if content lines account for at least
    ``min_content_share`` of its word characters.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_content_share: float = 0.5


@dataclass(frozen=True)
class LineTrainingConfig:
    """Training settings for the line classifier.

    Up to ``max_examples`` texts with at most ``max_lines`` lines are sampled by hash. Their line features are
    collected to the driver, but their text is not. ``ridge`` regularises the weights towards `PRIOR`.
    """

    max_examples: int = 2000
    max_lines: int = 256
    ridge: float = 10.0


def assess_quality(
    docs: DataFrame,
    model: ChainCrf = PRIOR,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
    quality_column: str = "quality",
) -> DataFrame:
    """Add a struct column with each text's counts, line labels and filter result.

    Words are delimited by spaces and U+0009 to U+000D. The counts are ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``, as defined by `Lines`, and ``base_failed`` flags
    texts that fail the count-based rules. ``is_content`` has one label per line, null for blank lines.
    ``content_share`` and ``kept`` are derived from these.

    Null, empty and whitespace-only texts have zero counts and a zero content share. Results depend only on
    the row's text, so duplicates get the same result, and empty input returns no rows. Labelling ties favour
    content. Long texts are not truncated, so a few values per word must fit in task memory.
    """
    assess = partial(_assess_texts, model, rules)
    quality = map_texts(
        docs.sparkSession,
        text_or_empty(text_column),
        assess,
        _QUALITY_SCHEMA,
        _BLOCK_BYTES,
    )
    return docs.withColumn(quality_column, quality)


def filter_and_strip_boilerplate(
    docs: DataFrame,
    model: ChainCrf = PRIOR,
    rules: QualityRules = QualityRules(),
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with boilerplate lines removed from their text."""
    extract = partial(_extract_content, model, rules)
    content = map_texts(
        docs.sparkSession, text_or_empty(text_column), extract, "string", _BLOCK_BYTES
    )
    # explode() blocks predicate pushdown, which would copy the UDF into the filter and evaluate it twice.
    assessed = docs.select(
        F.struct("*").alias("row"), F.explode(F.array(content)).alias("content")
    )
    cleaned = F.col("row").withField(f"`{text_column}`", F.col("content"))
    return (
        assessed.filter("content IS NOT NULL")
        .select(cleaned.alias("row"))
        .select("row.*")
    )


def fit_line_model(
    examples: DataFrame,
    config: LineTrainingConfig = LineTrainingConfig(),
    *,
    text_column: str = "text",
    labels_column: str = "is_content",
) -> ChainCrf:
    """Fit the line classifier on texts with an array of per-line content labels.

    Texts are skipped if their label and line counts differ, or if a non-blank line has a null label.
    Examples are not deduplicated. With no examples, the model equals `PRIOR`.
    """
    inputs = examples.select(
        text_or_empty(text_column), column_named(labels_column)
    ).toDF("text", "labels")
    valid = inputs.filter(
        f"size(labels) = {_line_count_sql('text')} AND size(labels) <= {config.max_lines}"
    )
    hashed = valid.withColumn("draw", F.xxhash64("text", "labels"))
    schema = "draw long, labels array<boolean>, " + ", ".join(
        f"{name} array<double>" for name in FEATURES
    )
    featurised = map_batches(hashed, _featurise_examples, schema).filter(
        "forall(labels, x -> x IS NOT NULL)"
    )
    sample = featurised.orderBy("draw").limit(config.max_examples).toArrow()
    labels = sample["labels"].combine_chunks()
    features = {
        name: sample[name].combine_chunks().flatten().to_numpy() for name in FEATURES
    }
    offsets = np.append(0, np.cumsum(labels.value_lengths().to_numpy()))
    return fit_chain_crf(
        features, labels.flatten().to_numpy(False), offsets, PRIOR, config.ridge
    )


def build_spliced_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = LineTrainingConfig.max_examples,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
    max_lines: int = LineTrainingConfig.max_lines,
) -> DataFrame:
    """Build up to ``max_examples`` examples for `fit_line_model` from document labels (1 = good, 0 = bad).

    Each example splices a bad document's lines into a good document, so it also contains label transitions.
    Documents are paired by a hash of their integer ids. Other label values and null ids are ignored,
    conflicting labels resolve to 0, and duplicate ids use the lexicographically greatest text. The result is
    empty unless both classes are present. Pairs with more than ``max_lines`` lines are dropped.
    """
    doc_labels = labels.select(
        integer_id(id_column), column_named(label_column).cast("int").alias("label")
    )
    valid_labels = doc_labels.filter("id IS NOT NULL AND label IN (0, 1)")
    hash_ordered = (
        valid_labels.groupBy("id")
        .agg(F.min("label").alias("label"))
        .orderBy(F.xxhash64("id"), "id")
    )
    samples = (
        hash_ordered.filter(F.col("label") == label).head(max_examples)
        for label in (0, 1)
    )
    pair_rows = [
        (*document, pair_id)
        for pair_id, pair in enumerate(zip(*samples))
        for document in pair
    ]
    pair_lookup = F.broadcast(
        create_local_df(docs.sparkSession, pair_rows, "id long, label int, pair int")
    )
    pairs = (
        select_id_and_text(docs, id_column, text_column)
        .join(pair_lookup, "id")
        .groupBy("pair")
    )
    pair_texts = pairs.agg(
        F.expr("max(text) FILTER (WHERE label = 1) AS good"),
        F.expr("max(text) FILTER (WHERE label = 0) AS bad"),
    )
    valid_pairs = pair_texts.filter(
        f"{_line_count_sql('good')} + {_line_count_sql('bad')} <= {max_lines}"
    )
    lines = valid_pairs.selectExpr(
        "pair", r"split(good, '\n') AS good", r"split(bad, '\n') AS bad"
    )
    with_splice_index = lines.selectExpr("*", "pmod(hash(pair), size(good) + 1) AS cut")
    return with_splice_index.selectExpr(
        r"array_join(slice(good, 1, cut) || bad || slice(good, cut + 1, size(good)), '\n') AS text",
        """array_repeat(true, cut) || array_repeat(false, size(bad)) || array_repeat(true, size(good) - cut)
           AS is_content""",
    )


def _assess_texts(
    model: ChainCrf, rules: QualityRules, texts: pa.Array
) -> pa.StructArray:
    lines = Lines(texts)
    scores = sum(
        weight * FEATURES[name](lines) for name, weight in model.weights.items()
    )
    is_content = model.best_labels(scores, lines.offsets)

    line_stats = (
        lines.n_words,
        lines.word_chars,
        lines.n_symbols,
        lines.is_duplicate,
        lines.n_repeat_words,
    )
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = map(
        lines.per_text, line_stats
    )
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    content_share = lines.per_text(lines.word_chars * is_content) / np.maximum(
        word_chars, 1
    )
    all_labels = np.full(lines.all_offsets[-1], -1, np.int8)
    all_labels[lines.places] = is_content
    fields = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & (content_share >= rules.min_content_share),
        "content_share": content_share,
        "is_content": list_array(
            lines.all_offsets, pa.array(all_labels > 0, mask=all_labels < 0)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _extract_content(model: ChainCrf, rules: QualityRules, texts: pa.Array) -> pa.Array:
    """Return each text without its boilerplate lines, or null if it fails the quality filter."""
    quality = _assess_texts(model, rules, texts)
    lines = pc.split_pattern(texts, "\n")
    keep_mask = quality.field("is_content").flatten().fill_null(True)
    offsets = sizes_to_offsets(keep_mask.to_numpy(zero_copy_only=False))[
        lines.offsets.to_numpy()
    ]
    joined = pc.binary_join(
        list_array(offsets, lines.values.filter(keep_mask)), pa.scalar("\n", texts.type)
    )
    return pc.if_else(quality.field("kept"), joined, None)


def _line_count_sql(text_column: str) -> str:
    """Return a SQL expression that counts lines, avoiding the per-line allocations of ``split``."""
    return rf"(1 + octet_length({text_column}) - octet_length(replace({text_column}, '\n')))"


def _featurise_examples(batches: Batches) -> Iterator[dict]:
    """Yield the labels and features of each example's non-blank lines."""
    for batch in batches:
        for block in text_blocks(batch["text"], _BLOCK_BYTES):
            lines = Lines(batch["text"][block])
            columns = {
                name: feature(lines).astype(float) for name, feature in FEATURES.items()
            }
            columns["labels"] = batch["labels"][block].flatten().take(lines.places)
            per_text = {
                name: list_array(lines.offsets, values)
                for name, values in columns.items()
            }
            yield {"draw": batch["draw"][block], **per_text}
