"""Tests for the token-counting transducer against the ``sentencepiece`` library."""

from itertools import accumulate
from operator import add

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from statmart.llm import queries
from statmart.llm.queries import PIECE_TOKENIZER
from statmart.llm.token_counts import (
    Transducer,
    count_tokens,
    load_transducer,
    prefix_scan,
)
from statmart.llm.tokenizer_files import read_tokenizer
from tests.compare import assert_rows, get_physical_plan
from tests.llm.helpers import (
    generate_edge_case_texts,
    tokenizer_path,
    with_extra_columns,
)


@pytest.fixture(scope="module")
def library_count():
    model = SentencePieceProcessor(model_file=tokenizer_path(PIECE_TOKENIZER))
    return lambda text: len(model.encode(text or ""))


@pytest.fixture(scope="module")
def short_texts():
    return [text for text in generate_edge_case_texts(600) if len(text) < 200]


def test_counts_match_sentencepiece_on_edge_cases(corpus, library_count):
    texts = [None, "twice", "twice", *generate_edge_case_texts(2000)]
    docs = with_extra_columns(
        corpus((None, text) for text in texts), "n_tokens", "running_tokens"
    )
    result_df = count_tokens(docs, PIECE_TOKENIZER)
    assert result_df.columns == docs.columns
    assert_rows(
        result_df.select("text", "n_tokens"),
        [(text, library_count(text)) for text in texts],
    )


@pytest.mark.parametrize("size", [1, 2, 5, 16])
def test_running_counts_match_sentencepiece_across_chunk_sizes(
    short_texts, library_count, size
):
    running_counts = load_transducer(read_tokenizer(PIECE_TOKENIZER)).running_counts(
        pa.array(short_texts), size
    )
    for text, counts in zip(short_texts, running_counts, strict=True):
        assert counts == [
            library_count(text[: start + size]) for start in range(0, len(text), size)
        ]


def test_state_maps_compose_associatively(short_texts):
    transducer = load_transducer(read_tokenizer(PIECE_TOKENIZER))
    compose = transducer.compose
    maps = transducer.state_maps([text[:4] for text in short_texts])
    for first, second, third in zip(maps, maps[1:], maps[2:]):
        assert compose(compose(first, second), third) == compose(
            first, compose(second, third)
        )


def test_transition_cache_eviction_does_not_change_counts(short_texts, library_count):
    transducer = Transducer(read_tokenizer(PIECE_TOKENIZER), max_transitions=5)
    texts = short_texts[1:100]
    assert transducer.running_counts(pa.array(texts), 1000) == [
        [library_count(text)] for text in texts
    ]


@pytest.mark.parametrize("length", range(12))
def test_prefix_scan_preserves_order(length):
    letters = list("abcdefghijk"[:length])
    assert prefix_scan(letters, add) == list(accumulate(letters))


def test_empty_input_returns_no_rows(corpus):
    assert count_tokens(corpus([]), PIECE_TOKENIZER).collect() == []


def test_job_counts_tokens_in_full_documents_without_shuffle(
    spark, sample_dir, sample_texts, library_count
):
    result_df = queries.token_counts(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    counts = {id_: library_count(text) for id_, text in sample_texts.items()}
    assert_rows(
        result_df,
        [
            (id_, len(sample_texts[id_].encode()), n, n > 4096)
            for id_, n in counts.items()
        ],
    )
