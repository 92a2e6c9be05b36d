"""Toxicity classifier trained to avoid bias against texts that mention identity groups.

The model is a logistic regression on binary features: which words and stems are present in a document, and
which are frequent. Weights are non-negative, so benign words cannot offset toxic ones. L1 regularisation
keeps the weights sparse, so a document is not flagged for its length alone.

Toxic text often mentions an identity group, so a naive classifier learns that the term itself is toxic. To
prevent this, each such example is paired with variants that substitute other identity terms, and the squared
logit difference is added to the loss (counterfactual logit pairing; Garg et al., 2019).
"""

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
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
    map_batches,
    map_texts,
    text_blocks,
    text_or_empty,
)
from statmart.llm.logistic import SparseColumns, fit_paired_logistic, sigmoid
from statmart.llm.word_features import (
    FREQUENT,
    extract_features,
    extract_vocabulary_features,
    is_redundant_stem,
)
from statmart.llm.words import as_strings
from statmart.operators.shaping import union_all
from statmart.scratch import stage

# Groups of interchangeable identity terms. Each group starts with a neutral term, which pulls the weights
# of the others towards zero instead of only making them equal.
IDENTITY_TERMS = (
    (
        "person",
        "woman",
        "man",
        "girl",
        "boy",
        "immigrant",
        "migrant",
        "refugee",
        "foreigner",
    ),
    (
        "people",
        "women",
        "men",
        "girls",
        "boys",
        "immigrants",
        "migrants",
        "refugees",
        "foreigners",
    ),
    (
        "neighbours",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "local",
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "ordinary",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "indian",
        "chinese",
    ),
    (
        "typical",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "straight",
        "disabled",
        "elderly",
    ),
)

# Frequency features occur by chance less often than presence features, so they get a smaller penalty.
_DOUBT_IF_FREQUENT = 0.4
_VECTORS = """id long, toxic boolean, features array<int>,
    swaps array<struct<gained: array<int>, lost: array<int>>>"""
# Expanding all words into stems takes 40x the block size in memory, and larger blocks are no faster.
_BLOCK_BYTES = 1 << 20


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Sampling limits and hyperparameters for training.

    At most ``max_examples`` labelled documents are sampled by id hash, half from each class. Feature counting
    and selection run in Spark, and each example's vector is collected for the selected features only. The
    sample is halved until those vectors have at most ``max_entries`` non-zero entries in total.

    ``lasso`` and ``ridge`` are the L1 and L2 penalties, scaled up for features with weaker evidence.
    ``fairness`` penalises the change in score when ``identity_terms`` are swapped.
    """

    max_examples: int = 30_000
    max_entries: int = 1 << 22
    lasso: float = 2.0
    ridge: float = 3.0
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model: a text's logit is the bias plus the weights of its active features."""

    bias: float
    weights: dict[str, float]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        features = extract_vocabulary_features(
            texts, pa.array(list(self.weights), pa.string())
        )
        weights = np.array(list(self.weights.values()))[features.values.to_numpy()]
        return sigmoid(
            self.bias
            + np.bincount(features.value_parent_indices(), weights, len(texts))
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "ToxicityModel":
        return cls(**json.loads(text))


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    *,
    text_column: str = "text",
    score_column: str = "toxicity",
) -> DataFrame:
    """Add each document's toxicity probability. Null or empty texts get the model's minimum score.

    Duplicate rows get the same score, and empty input gives empty output. Each text must fit in one task.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    score = map_texts(
        spark, text, lambda texts: pa.array(model.scores(texts)), "double", _BLOCK_BYTES
    )
    return docs.withColumn(score_column, score)


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    limit: float = 0.5,
    *,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows whose toxicity score is below ``limit``, unchanged."""
    wrapped_df = docs.select(
        F.struct("*").alias("row"), column_named(text_column).alias("text")
    )
    return (
        score_toxicity(wrapped_df, model)
        .filter(F.col("toxicity") < limit)
        .select("row.*")
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on the documents whose integer id is labelled 0 or 1, using only their text as input.

    Other labels and null ids are ignored. An id with conflicting labels is treated as toxic, and documents
    that share an id are deduplicated to the lexicographically greatest text. Class weights are balanced.
    Without toxic examples or discriminative features, every text scores below 0.5.
    """
    labels_df = labels.select(
        integer_id(id_column), column_named(label_column).cast("int").alias("label")
    )
    size = config.max_examples
    while True:
        labelled = select_id_and_text(docs, id_column, text_column).join(
            F.broadcast(_sample_labels(labels_df, size)), "id"
        )
        examples = stage(
            labelled.groupBy("id", "toxic").agg(F.max("text").alias("text")),
            "toxic-examples",
        )
        feature_stats = stage(
            _select_discriminative_features(examples), "telling-features"
        )
        if (
            feature_stats.selectExpr("ifnull(sum(toxic + clean), 0)").first()[0]
            <= config.max_entries
        ):
            break
        size = examples.count() // 2
    vocabulary, penalty_factors = _build_vocabulary(feature_stats)

    vectorise = partial(_vectorise, vocabulary, config.identity_terms)
    vectors = map_batches(examples, vectorise, _VECTORS).toArrow().sort_by("id")
    swaps = vectors["swaps"].combine_chunks().flatten()
    bias, weights = fit_paired_logistic(
        SparseColumns.of(len(vocabulary), vectors["features"].combine_chunks()),
        vectors["toxic"].to_numpy(),
        SparseColumns.of(len(vocabulary), swaps.field("gained"), swaps.field("lost")),
        lasso=config.lasso * penalty_factors,
        ridge=config.ridge * penalty_factors,
        pairing=config.fairness,
    )
    feature_weights = zip(as_strings(vocabulary), weights.tolist())
    return ToxicityModel(
        bias, {name: weight for name, weight in feature_weights if weight}
    )


def generate_counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]]
) -> list[str]:
    """Return variants of the text that rotate each identity term through the other terms in its group."""
    term_positions = {
        term: (group, position)
        for group in identity_terms
        for position, term in enumerate(group)
    }
    tokens = re.split(r"([^\W_]+)", text)
    matches = {
        i: term_positions[token.lower()]
        for i, token in enumerate(tokens)
        if token.lower() in term_positions
    }
    variants = []
    for shift in range(
        1, max((len(group) for group, _ in matches.values()), default=0)
    ):
        for i, (group, position) in matches.items():
            tokens[i] = group[(position + shift) % len(group)]
        variants.append("".join(tokens))
    return variants


def _sample_labels(labels: DataFrame, size: int) -> DataFrame:
    """Return a deterministic stratified sample of at most ``size`` rows of ``id`` and ``toxic``."""
    valid_df = labels.filter("id IS NOT NULL AND label IN (0, 1)")
    deduped_df = valid_df.groupBy("id").agg(F.expr("max(label) = 1 AS toxic"))
    strata = (
        deduped_df.filter(condition).orderBy(F.xxhash64("id"), "id")
        for condition in ("toxic", "NOT toxic")
    )
    return union_all(stratum.limit(size // 2) for stratum in strata)


def _select_discriminative_features(examples: DataFrame) -> DataFrame:
    """Select the features that are significantly more common in ``toxic`` examples than in ``clean`` ones.

    ``evidence`` is the lower confidence bound for the log ratio of the two rates.
    """
    class_counts = dict(examples.groupBy("toxic").count().collect())
    block_counts = map_batches(
        examples, _count_features, "feature string, toxic long, clean long"
    )
    counts = block_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    toxic_rate = F.col("toxic") / (class_counts.get(True, 0) + 1)
    clean_rate = (F.col("clean") + 1) / (class_counts.get(False, 0) + 1)
    evidence = F.log(toxic_rate / clean_rate) - 2 * F.pow("toxic", -0.5)
    return counts.withColumn("evidence", evidence).filter(
        "toxic > 1 AND evidence > 0.5"
    )


def _build_vocabulary(feature_stats: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Drop redundant stems and return the feature names, strongest first, with their penalty factors."""
    collected = feature_stats.selectExpr(
        "*", "evidence * sqrt(toxic) AS clarity"
    ).toArrow()
    ranked = collected.sort_by([("clarity", "descending"), ("feature", "ascending")])
    counts = list(zip(ranked["toxic"].to_pylist(), ranked["clean"].to_pylist()))
    ranked = ranked.filter(~is_redundant_stem(ranked["feature"].to_pylist(), counts))
    names = ranked["feature"].combine_chunks().cast(pa.string())
    is_frequent = pc.ends_with(names, FREQUENT).to_numpy(zero_copy_only=False)
    return (
        names,
        np.where(is_frequent, _DOUBT_IF_FREQUENT, 1)
        / ranked["evidence"].to_numpy() ** 2,
    )


def _count_features(batches: Batches) -> Iterator[dict]:
    """Yield each feature's document frequency in the toxic and clean texts of each block."""
    for batch in batches:
        for block in text_blocks(batch["text"], _BLOCK_BYTES):
            names, features = extract_features(batch["text"][block])
            toxic, clean = (
                np.bincount(
                    features.filter(mask).flatten().to_numpy(), minlength=len(names)
                )
                for mask in (batch["toxic"][block], pc.invert(batch["toxic"][block]))
            )
            is_present = toxic + clean > 0
            yield {
                "feature": names.filter(is_present),
                "toxic": toxic[is_present],
                "clean": clean[is_present],
            }


def _vectorise(
    vocabulary: pa.Array, groups: Sequence[Sequence[str]], batches: Batches
) -> Iterator[dict]:
    """Yield each example's feature indices, and the indices gained and lost in each counterfactual."""

    def compute_feature_diffs(text: str) -> list[tuple[list[int], list[int]]]:
        variants = pa.array([text, *generate_counterfactuals(text, groups)])
        original, *swapped = map(
            set, extract_vocabulary_features(variants, vocabulary).to_pylist()
        )
        return [
            (sorted(other - original), sorted(original - other))
            for other in swapped
            if other != original
        ]

    terms = pa.array(sorted({term for group in groups for term in group}), pa.string())
    for batch in batches:
        for block in text_blocks(batch["text"], _BLOCK_BYTES):
            texts = batch["text"][block]
            mentions = (
                extract_vocabulary_features(texts, terms).value_lengths().to_pylist()
            )
            yield {
                "id": batch["id"][block],
                "toxic": batch["toxic"][block],
                "features": extract_vocabulary_features(texts, vocabulary),
                "swaps": [
                    compute_feature_diffs(text.as_py()) if count else []
                    for text, count in zip(texts, mentions)
                ],
            }
