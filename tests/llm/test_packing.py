"""Tests that sequence packing preserves document tokens exactly and adds little padding."""

from collections import Counter, defaultdict
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statmart.errors import InputError
from statmart.llm import queries
from statmart.llm.packing import (
    ID_TYPE,
    Piece,
    subset_sum_fill,
    fill_sequences,
    pack_documents,
)
from statmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.compare import get_physical_plan
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import (
    generate_edge_case_texts,
    reference_encode,
    with_extra_columns,
)


def get_packed_lengths(lengths, **options):
    documents = (
        Piece(doc_id, length, 0, np.arange(length))
        for doc_id, length in enumerate(lengths)
    )
    return [
        [len(piece.ids) for piece in pieces]
        for pieces in fill_sequences(documents, **options)
    ]


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 6), max_size=4),
    st.integers(0, 70),
)
def test_subset_sum_fill_matches_brute_force(length_counts, capacity):
    selected = subset_sum_fill(length_counts.items(), capacity)
    sums = map(
        sum,
        product(
            *(
                range(0, length * count + 1, length)
                for length, count in length_counts.items()
            )
        ),
    )
    assert sum(selected.elements()) == max(total for total in sums if total <= capacity)
    assert selected <= Counter(length_counts)


def test_fills_sequences_where_greedy_packing_would_leave_a_gap():
    packed = get_packed_lengths(
        [5, 4, 4, 3, 2, 2], capacity=10, max_slack=10, pool_size=100
    )
    assert packed == [[5, 3, 2], [4, 4, 2]]


def test_splits_pieces_only_when_gap_exceeds_max_slack():
    assert (
        get_packed_lengths([6] * 3, capacity=10, max_slack=4, pool_size=100)
        == [[6]] * 3
    )
    assert get_packed_lengths([6] * 3, capacity=10, max_slack=3, pool_size=100) == [
        [6, 4],
        [6, 2],
    ]


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(1, 50)),
    st.integers(1, 20),
    st.integers(0, 3),
    st.integers(1, 9),
)
def test_only_last_sequence_may_exceed_max_slack(
    lengths, capacity, max_slack, pool_size
):
    packed = get_packed_lengths(
        lengths, capacity=capacity, max_slack=max_slack, pool_size=pool_size
    )
    totals = list(map(sum, packed))
    assert sum(totals) == sum(lengths)
    assert all(capacity - max_slack <= total <= capacity for total in totals[:-1])


def test_documents_can_be_reconstructed_from_sequences(corpus):
    texts = [None, *generate_edge_case_texts(1500)]
    docs = with_extra_columns(corpus(enumerate(texts)), "id", "ids", "partition")
    sequences = pack_documents(
        docs, BYTE_TOKENIZER, end_id=1, pad_id=9, capacity=64, pool_size=50
    ).collect()
    pieces_by_doc = defaultdict(dict)
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, ID_TYPE).tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            pieces_by_doc[piece.doc_id][piece.start] = (
                piece.doc_tokens,
                ids[offset : offset + piece.length],
            )
            offset += piece.length
        assert (sequence.n_tokens, ids[offset:]) == (offset, [9] * (64 - offset))
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for doc_id, expected in enumerate(reference_encode(BYTE_TOKENIZER, texts)):
        reconstructed = []
        for start, (doc_tokens, ids) in sorted(pieces_by_doc[doc_id].items()):
            assert (start, doc_tokens) == (len(reconstructed), len(expected) + 1)
            reconstructed += ids
        assert reconstructed == [*expected, 1]


@pytest.mark.parametrize(("n_tokens", "stored"), [(1, 1), (4, 4), (5, 16), (16, 16)])
def test_padding_can_be_disabled_for_power_of_two_lengths(corpus, n_tokens, stored):
    docs = corpus([(1, " word" * (n_tokens - 1))], 1)
    options = {"end_id": 1, "capacity": 16}
    sequence = pack_documents(
        docs, BYTE_TOKENIZER, pad_powers_of_two=False, **options
    ).first()
    assert (sequence.n_tokens, len(sequence.ids) // ID_TYPE.itemsize) == (
        n_tokens,
        stored,
    )


def test_packs_duplicate_rows_and_null_ids_independently_of_input_order(corpus):
    rows = [(2, "b"), (1, "a"), (1, "a"), (None, "c")]
    forward_df = pack_documents(corpus(rows, 1), BYTE_TOKENIZER, end_id=1)
    reversed_df = pack_documents(corpus(rows[::-1], 1), BYTE_TOKENIZER, end_id=1)
    assert [piece.doc_id for piece in forward_df.first().pieces] == [None, 1, 1, 2]
    assert forward_df.collect() == reversed_df.collect()


def test_long_whitespace_runs_match_reference_ids_with_task_retries(corpus):
    texts = [f"hello{whitespace * 2_000_000}x" for whitespace in " \n"]
    pieces = fail_first_task_attempt(
        queries.training_pieces(corpus(enumerate(texts)))
    ).collect()
    for doc_id, expected in enumerate(reference_encode(BYTE_TOKENIZER, texts)):
        doc_pieces = sorted(
            (piece.start, piece.ids) for piece in pieces if piece.doc_id == doc_id
        )
        assert (
            b"".join(ids for _, ids in doc_pieces)
            == np.array([*expected, 1], ID_TYPE).tobytes()
        )


def test_empty_input_returns_no_sequences(corpus):
    assert pack_documents(corpus([]), BYTE_TOKENIZER, end_id=1).isEmpty()


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, "absent.json"])
def test_rejects_unsupported_or_missing_tokenizer(corpus, tokenizer):
    with pytest.raises(InputError):
        pack_documents(corpus([]), tokenizer, end_id=1)


def test_job_checksums_match_reference_ids_without_shuffle(
    spark, sample_dir, sample_texts
):
    manifest_df = queries.packed_pieces(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(manifest_df)
    encoded = reference_encode(BYTE_TOKENIZER, list(sample_texts.values()))
    ids = {
        doc_id: np.array([*token_ids, 1], ID_TYPE)
        for doc_id, token_ids in zip(sample_texts, encoded)
    }
    pieces = manifest_df.collect()
    n_tokens = sum(map(len, ids.values()))
    assert all(
        piece.ids_crc32 == crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(piece.length for piece in pieces) == n_tokens
    assert len({piece.sequence_id for piece in pieces}) <= n_tokens // 2040 + 1
