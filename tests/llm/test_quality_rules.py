"""Tests for quality rules: counts and labels against brute force, and held-out accuracy. Texts are synthetic."""

import os
import random
import re
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from statmart.llm import queries, queries_sql
from statmart.llm.chain_crf import ChainCrf, fit_chain_crf, negative_log_likelihood
from statmart.llm.quality_rules import (
    PRIOR,
    LineTrainingConfig,
    fit_line_model,
    assess_quality,
    filter_and_strip_boilerplate,
    build_spliced_examples,
)
from statmart.session import create_local_df
from tests.compare import assert_rows
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import (
    assert_matches_corpus_sql,
    generate_edge_case_texts,
    with_extra_columns,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
OFFSETS = np.array([0, 1, 1, 3, 10, 16])
PROSE = [
    "The ferry left the harbour at dawn, and nobody on board knew how long the crossing would take.",
    "By noon the wind had dropped, so the crew sat on deck and mended the nets that had torn.",
]
MENU = ["Home | News | Sport | Weather", "Login | Subscribe | Privacy"]


def reference_counts(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for i in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def score_label_sequence(labels, scores, transitions):
    return scores @ labels + sum(
        transitions[prev][curr] for prev, curr in pairwise(labels)
    )


def test_counts_match_python_reference(corpus):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b\t", "a\n", "\n", " \n", "<é#>\r\n"]
    repetitive = [
        "".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)
    ]
    words = [f"w{i}" for i in range(60)]
    # 18 repeated words out of 60 is exactly at the 30% threshold; 18 out of 59 exceeds it.
    boundary_texts = map(
        " ".join, [words[:19], words[:20], *(words[:n] + words[:9] for n in (50, 51))]
    )
    texts = [
        None,
        *generate_edge_case_texts(200),
        *repetitive,
        *boundary_texts,
        "x\n" * 200_000,
        " " * 2_000_000,
    ]
    texts += ["a b c d"] * 9
    docs = with_extra_columns(
        corpus([(None, text) for text in texts]), "quality", "n_words", "kept"
    )
    assessed_df = assess_quality(docs).select(
        "text", *(f"quality.{name}" for name in COUNT_COLUMNS)
    )
    assert_rows(assessed_df, [(text, *reference_counts(text)) for text in texts])


@pytest.mark.parametrize("text", [None, "", "\n \n", "one", "a a a a a a a"])
def test_handles_batch_with_few_or_no_words(corpus, text):
    assessed_df = assess_quality(corpus([(1, text)])).select("quality.*")
    assert_rows(
        assessed_df.select(*COUNT_COLUMNS, "kept"), [(*reference_counts(text), False)]
    )


@pytest.mark.parametrize("seed", range(20))
def test_viterbi_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=OFFSETS[-1])
    transitions = rng.normal(size=(2, 2)).tolist()
    predicted = ChainCrf({}, transitions).best_labels(scores, OFFSETS)
    for start, end in pairwise(OFFSETS):
        candidates = product((0, 1), repeat=end - start)
        expected = max(
            candidates,
            key=lambda labels: score_label_sequence(
                labels, scores[start:end], transitions
            ),
        )
        assert tuple(predicted[start:end]) == expected


def test_viterbi_breaks_ties_in_favour_of_content():
    assert (
        ChainCrf({}, [[0, 0], [0, 0]]).best_labels(np.zeros(OFFSETS[-1]), OFFSETS).all()
    )


def test_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(OFFSETS[-1], 3))
    labels = rng.integers(2, size=OFFSETS[-1])

    def reference_loss(params):
        scores = features @ params[:3]
        transitions = params[3:].reshape(2, 2)
        loss = 0
        for start, end in pairwise(OFFSETS):
            sequences = [labels[start:end], *product((0, 1), repeat=end - start)]
            gold_score, *all_scores = (
                score_label_sequence(seq, scores[start:end], transitions)
                for seq in sequences
            )
            loss += np.logaddexp.reduce(all_scores) - gold_score
        return loss

    def numerical_gradient(params):
        diffs = [
            reference_loss(params + step) - reference_loss(params - step)
            for step in 1e-5 * np.eye(7)
        ]
        return np.array(diffs) / 2e-5

    params = rng.normal(size=7)
    loss, grad = negative_log_likelihood(params, features, labels, OFFSETS)
    assert loss == pytest.approx(reference_loss(params)) and grad == pytest.approx(
        numerical_gradient(params), abs=1e-6
    )

    zero_prior = ChainCrf(dict.fromkeys("xyz", 0.0), [[0.0, 0.0], [0.0, 0.0]])
    fitted = fit_chain_crf(
        dict(zip("xyz", features.T)), labels, OFFSETS, zero_prior, ridge=0.5
    )
    fitted_params = np.append(list(fitted.weights.values()), fitted.transitions)
    assert numerical_gradient(fitted_params) + 0.5 * fitted_params == pytest.approx(
        0, abs=1e-3
    )


def test_ambiguous_line_gets_label_of_neighbouring_lines(corpus):
    texts = [
        "\n".join([first, "Nothing more", "", last]) for first, last in (PROSE, MENU)
    ]
    assessed_df = assess_quality(corpus(enumerate(texts))).select(
        "doc_id", "quality.is_content"
    )
    assert_rows(
        assessed_df, [(0, [True, True, None, True]), (1, [False, False, None, False])]
    )


def test_filters_by_content_ratio_and_strips_boilerplate(corpus):
    links = [f"Topic{i} | Archive{i} | Page {i}" for i in range(12)]
    pages = [[MENU[0], PROSE[0], "", PROSE[1], MENU[1]]] * 2 + [
        [*links, *PROSE],
        [PROSE[0]],
        PROSE * 2,
    ]
    docs = fail_first_task_attempt(
        corpus([*((1, "\n".join(lines)) for lines in pages), (2, None)])
    )
    cleaned_df = filter_and_strip_boilerplate(with_extra_columns(docs, "row", "kept"))
    assert_rows(cleaned_df, [(1, "\n\n".join(PROSE), *["clutter"] * 3)] * 2)


def test_training_on_labelled_lines_overrides_prior(spark, corpus):
    def make_page(number):
        return "\n".join(
            [
                PROSE[0],
                *(f"{number} {row} {number * row}" for row in range(2, 6)),
                "",
                *MENU,
            ]
        )

    labels = [True] * 5 + [None, False, False]
    invalid_examples = [
        (None, None),
        (make_page(1), [True]),
        (make_page(1), [None] * 8),
        ("a\n" * 300, [False] * 301),
    ]
    examples = [(make_page(number), labels) for number in range(10, 210)]
    schema = "text string, is_content array<boolean>"
    model = fit_line_model(create_local_df(spark, examples, schema))
    noisy_model = fit_line_model(
        create_local_df(spark, invalid_examples + examples, schema).repartition(3)
    )
    assert noisy_model == model == ChainCrf.from_json(model.to_json())
    before, after = (
        assess_quality(corpus([(1, make_page(777))]), crf).first().quality
        for crf in (PRIOR, model)
    )
    assert before.is_content != after.is_content == labels

    capped_model = fit_line_model(
        create_local_df(spark, examples, schema), LineTrainingConfig(max_examples=1)
    )
    assert (
        PRIOR.weights["number_words"]
        < capped_model.weights["number_words"]
        < model.weights["number_words"]
    )


def test_splices_low_quality_document_into_high_quality_document(spark, corpus):
    docs = corpus(
        [(1, "good\ngood"), (1, "also"), (2, "bad\nbad"), (3, None), (None, "x")]
    )
    labels_df = create_local_df(
        spark, [(1, 1), (2, 0), (2, 1), (3, 7), (None, 0)], "doc_id long, quality int"
    )
    ((text, is_content),) = build_spliced_examples(
        with_extra_columns(docs, "pair"), labels_df
    ).collect()
    assert "bad\nbad" in text
    assert (
        sorted(zip(text.split("\n"), is_content))
        == [("bad", False)] * 2 + [("good", True)] * 2
    )


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (2, 1)]])
def test_falls_back_to_prior_when_either_class_is_missing(spark, corpus, labels):
    examples_df = build_spliced_examples(
        corpus([(1, "a b")]), create_local_df(spark, labels, "doc_id long, quality int")
    )
    assert fit_line_model(examples_df) == PRIOR


def test_empty_input_returns_no_rows(corpus):
    assert filter_and_strip_boilerplate(corpus([])).isEmpty()


def test_job_counts_match_sql(spark, sample_dir):
    counts_df = queries.quality_verdicts(spark, sample_dir).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert_matches_corpus_sql(counts_df, queries_sql.QUALITY_COUNTS, sample_dir)


def test_accuracy_on_held_out_documents_that_pass_base_rules(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    held_out_df = queries.read_table(spark, data_dir, "labels").filter(
        "crc32(binary(string(doc_id))) % 5 = 0"
    )
    assessed_df = (
        queries.quality_verdicts(spark, data_dir)
        .join(held_out_df, "doc_id")
        .filter("NOT base_failed")
    )
    keep_rates = dict(
        assessed_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
