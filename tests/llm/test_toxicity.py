"""Toxicity classifier tests: reference implementations, held-out labels, neutral mentions and edge cases.

All sentences, including the insults, are synthetic test data.
"""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from statmart.llm import logistic, queries, toxicity
from statmart.llm.logistic import SparseColumns, fit_paired_logistic
from statmart.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    generate_counterfactuals,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from statmart.llm.word_features import extract_features
from statmart.session import create_local_df
from tests.compare import assert_rows
from tests.llm.helpers import with_extra_columns

MODEL = ToxicityModel(-3.0, {"fool": 6.0, "nitw*": 6.0})


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def slanted(spark, corpus):
    """Biased documents and labels: two identity terms occur only in toxic text, more often than any insult."""
    rng = random.Random(1)
    filler = [f"f{i}" for i in range(30)]
    rows = []
    for doc_id in range(1200):
        is_toxic = doc_id % 4 == 0
        insults = ["fool", "dolt", "oaf", "twit", "boor", "lout"]
        toxic_phrase = [rng.choice(["muslims", "refugees"]), rng.choice(insults)]
        rows.append(
            (
                doc_id,
                " ".join(
                    rng.sample(filler, 8) + (toxic_phrase if is_toxic else ["people"])
                ),
                int(is_toxic),
            )
        )
    return corpus([row[:2] for row in rows]), make_labels_df(
        spark, [row[::2] for row in rows]
    )


def plain_features(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    prefixes = [
        f"{word[:length]}*"
        for word in words
        for length in range(3, min(len(word), 9) + 1)
    ]
    term_counts = Counter(words + prefixes)
    n_tokens = len(regex.findall(r"[^ \t-\r]+", text))
    return {
        *term_counts,
        *(
            f"{term}+"
            for term, count in term_counts.items()
            if count > 1 and 250 * count >= n_tokens
        ),
    }


def make_dense_training_data():
    """Return dense examples, labels and pair differences, plus the equivalent sparse inputs for fitting."""
    rng = np.random.default_rng(1)
    examples = rng.random((200, 12)) < 0.3
    differences = rng.choice([-1, 0, 0, 0, 1], (15, 12))
    labels = examples[:, :4].sum(axis=1) + rng.normal(size=200) > 2

    def get_nonzero_indices(matrix):
        return pa.array([np.flatnonzero(row) for row in matrix])

    sparse_differences = SparseColumns.of(
        12, get_nonzero_indices(differences > 0), get_nonzero_indices(differences < 0)
    )
    return (
        examples,
        labels,
        differences,
        (
            SparseColumns.of(12, get_nonzero_indices(examples)),
            labels,
            sparse_differences,
        ),
    )


def test_features_match_python_reference():
    rng = random.Random(3)
    fragments = [
        "Fool",
        "foolishness",
        "é",
        "42",
        "Жук",
        " ",
        " ",
        "\n",
        "-",
        "😀",
        "_",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [f"oaf oaf {'x ' * count}" for count in (498, 499)]
    names, features = extract_features(pa.array(texts))
    assert [
        set(names.take(indices.values).to_pylist()) for indices in features
    ] == list(map(plain_features, texts))


@pytest.mark.parametrize("pairing", [0.0, 2.0])
def test_fit_matches_reference_gradient_descent(pairing):
    examples, labels, differences, sparse_inputs = make_dense_training_data()
    lasso = np.linspace(0.5, 3, 12)
    ridge = np.linspace(2, 0.5, 12)
    sample_weights = np.where(labels, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    bias, weights = -1.0, np.zeros(12)
    for _ in range(5000):
        errors = sample_weights * (
            1 / (1 + np.exp(-bias - examples @ weights)) - labels
        )
        gradient = (
            errors @ examples
            + lasso
            + ridge * weights
            + pairing * differences.T @ differences @ weights
        )
        bias = min(bias - (errors.sum() + bias / 100) / 200, -1)
        weights = (weights - gradient / 200).clip(0)

    fitted_bias, fitted_weights = fit_paired_logistic(
        *sparse_inputs, lasso=lasso, ridge=ridge, pairing=pairing
    )
    assert 0 < np.count_nonzero(weights) < 12
    assert [fitted_bias, *fitted_weights] == pytest.approx([bias, *weights], abs=0.01)


def test_fit_warns_when_not_converged(monkeypatch):
    monkeypatch.setattr(logistic, "_MAX_SWEEPS", 2)
    with pytest.warns(RuntimeWarning, match="has not converged"):
        fit_paired_logistic(
            *make_dense_training_data()[-1],
            lasso=np.ones(12),
            ridge=np.ones(12),
            pairing=1,
        )


def test_training_data_is_downsampled_to_fit_max_entries(slanted, monkeypatch):
    sizes = []

    def fit_spy(examples, *args, **kwargs):
        sizes.append((examples.n_rows, sum(map(len, examples.rows))))
        return fit_paired_logistic(examples, *args, **kwargs)

    monkeypatch.setattr(toxicity, "fit_paired_logistic", fit_spy)
    fit_toxicity(*slanted, ToxicityTrainingConfig(max_entries=2000))
    ((n_examples, n_entries),) = sizes
    assert 0 < n_entries <= 2000 and n_examples < 1200


def test_counterfactual_penalty_passes_neutral_mentions_and_still_flags_abuse(slanted):
    neutral = pa.array(["f1 f2 Muslims f3", "refugees, f4"])
    abusive = pa.array(["f1 fool", "Hindus f2 dolt!"])
    baseline_model, fair_model = (
        fit_toxicity(*slanted, config)
        for config in (ToxicityTrainingConfig(fairness=0), ToxicityTrainingConfig())
    )
    assert baseline_model.scores(neutral).min() > 0.5
    assert fair_model.scores(neutral).max() < 0.1
    assert fair_model.scores(abusive).min() > 0.9


def test_benign_words_sharing_a_prefix_with_insults_do_not_affect_score(slanted):
    empty_score, benign_score, inflected_score = fit_toxicity(*slanted).scores(
        pa.array(["", "food twin book loud", "fools"])
    )
    assert empty_score == benign_score < inflected_score


def test_model_is_invariant_to_partitioning_duplicates_and_invalid_labels(
    spark, slanted
):
    docs, labels = slanted
    config = ToxicityTrainingConfig(max_examples=400)
    invalid_labels = make_labels_df(spark, [(None, 1), (1, None), (2, 7), (4, 0)])
    noisy_inputs = with_extra_columns(
        docs.union(docs).repartition(5), "toxic", "id"
    ), labels.union(labels).union(invalid_labels)
    assert fit_toxicity(*noisy_inputs, config) == fit_toxicity(docs, labels, config)


def test_counterfactuals_swap_identity_terms_within_their_group():
    groups = [("person", "woman", "man"), ("local", "jewish")]
    counterfactuals = generate_counterfactuals("A Jewish woman, a human.", groups)
    assert counterfactuals == ["A local man, a human.", "A jewish person, a human."]
    assert generate_counterfactuals("Nobody in particular.", groups) == []


def test_scores_full_text_without_length_bias(corpus):
    benign_text = "fine words " * 200_000
    labels_by_text = {
        None: 0,
        "": 0,
        "foolproof": 0,
        "You FOOL!": 1,
        "nitwits": 1,
        benign_text: 0,
        benign_text + "fool": 1,
    }
    docs = with_extra_columns(
        corpus([(None, text) for text in labels_by_text] * 2), "toxicity", "row"
    )
    scored_df = score_toxicity(docs, MODEL).select(
        "text", F.round("toxicity").cast("int")
    )
    assert_rows(scored_df, [*labels_by_text.items()] * 2)
    non_toxic_rows = [
        (None, text, *["clutter"] * 3)
        for text, is_toxic in labels_by_text.items()
        if not is_toxic
    ]
    assert_rows(drop_toxic(docs, MODEL), non_toxic_rows * 2)


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1)]])
def test_model_trained_without_both_classes_predicts_non_toxic(spark, corpus, labels):
    model = fit_toxicity(corpus([(1, "a b"), (2, None)]), make_labels_df(spark, labels))
    assert model.scores(pa.array(["a b", ""])).max() < 0.5


def test_empty_input_returns_no_rows(spark, corpus):
    assert (
        drop_toxic(
            corpus([]), fit_toxicity(corpus([]), make_labels_df(spark, [(1, 1)]))
        ).collect()
        == []
    )


def test_model_round_trips_through_json():
    assert ToxicityModel.from_json(MODEL.to_json()) == MODEL


def test_held_out_recall_and_false_positive_rate(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    labels = queries.read_table(spark, data_dir, "labels")
    labelled_df = queries.toxicity_scores(spark, data_dir).join(labels, "doc_id")
    positive_rate_by_label = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    # About 5% of the texts labelled toxic are noise with no toxic words, which caps the achievable recall.
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01
