"""Test the BPE prefix encoder and the decoder against the ``tokenizers`` library."""

import hashlib
import json
import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from statmart.errors import InputError
from statmart.llm import queries
from statmart.llm.bpe import Codec, decode_ids, encode_texts
from statmart.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from statmart.llm.tokenizer_files import read_tokenizer
from statmart.session import create_local_df
from tests.compare import assert_rows, get_physical_plan
from tests.llm.helpers import (
    generate_edge_case_texts,
    reference_encode,
    tokenizer_path,
    with_extra_columns,
)


def reference_decode(tokenizer_name, ids):
    return Tokenizer.from_file(tokenizer_path(tokenizer_name)).decode_batch(
        ids, skip_special_tokens=False
    )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_encode_and_decode_match_reference_on_edge_case_texts(corpus, name):
    texts = [None, "twice", "twice", *generate_edge_case_texts(3000)]
    docs_df = with_extra_columns(
        corpus((None, text) for text in texts), "ids", "decoded"
    )
    ids = reference_encode(name, texts)
    encoded_df = encode_texts(docs_df, name, decoded_column="decoded")
    assert encoded_df.columns == docs_df.columns
    assert_rows(
        encoded_df.select("text", "ids", "decoded"),
        zip(texts, ids, reference_decode(name, ids)),
    )


def test_byte_level_round_trip_is_lossless(corpus):
    texts = generate_edge_case_texts(200)
    decoded_df = decode_ids(
        encode_texts(corpus(enumerate(texts)), BYTE_TOKENIZER), BYTE_TOKENIZER
    )
    assert_rows(decoded_df.select("doc_id", "decoded"), enumerate(texts))


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_decode_matches_reference_on_invalid_id_sequences(spark, name):
    id_lists = [None, [], [None], [-1, 70, 99_999, None, 71], [127], [172, 253, 70]]
    filtered_ids = [
        [id_ for id_ in ids or [] if id_ is not None and id_ >= 0] for ids in id_lists
    ]
    df = create_local_df(spark, enumerate(id_lists), "number int, ids array<int>")
    assert_rows(
        decode_ids(df, name).drop("ids"),
        enumerate(reference_decode(name, filtered_ids)),
    )


@pytest.mark.parametrize("seed", range(10))
def test_random_merges_match_reference_on_all_short_words(seed):
    """Unlike trained merge lists, random ones contain tokens that BPE can never produce."""
    rng, spec = random.Random(seed), json.loads(read_tokenizer(BYTE_TOKENIZER))
    vocabulary = {
        token: token_id
        for token, token_id in spec["model"]["vocab"].items()
        if token_id < 256
    }
    tokens, merges = ["a", "b"], []
    while len(merges) < 30:
        pair = rng.choices(tokens, k=2)
        if len(merged := "".join(pair)) < 7 and merged not in vocabulary:
            vocabulary[merged] = len(vocabulary)
            tokens.append(merged)
            merges.append(pair)
    spec |= {
        "added_tokens": [],
        "model": spec["model"] | {"vocab": vocabulary, "merges": merges},
    }
    words = [
        "".join(letters)
        for length in range(1, 11)
        for letters in product("ab", repeat=length)
    ]
    reference_tokenizer = Tokenizer.from_str(json.dumps(spec))
    ids = Codec(json.dumps(spec).encode()).encode(pa.array(words))
    assert ids.to_pylist() == [reference_tokenizer.encode(word).ids for word in words]


def test_rejects_unsupported_tokenizer_config(corpus, tmp_path):
    spec = json.loads(read_tokenizer(BYTE_TOKENIZER)) | {"normalizer": {"type": "NFKC"}}
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(InputError):
        encode_texts(corpus([]), str(tmp_path / "other.json"))


def test_empty_input_returns_no_rows(corpus):
    assert (
        decode_ids(encode_texts(corpus([]), WORD_TOKENIZER), WORD_TOKENIZER).collect()
        == []
    )


def test_round_trip_query_matches_reference_digests_without_shuffle(
    spark, sample_dir, sample_texts
):
    def hash_text(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = reference_encode(WORD_TOKENIZER, list(sample_texts.values()))
    documents = zip(sample_texts, encoded, reference_decode(WORD_TOKENIZER, encoded))
    result_df = queries.bpe_round_trip(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [
        (id_, len(ids), hash_text(" ".join(map(str, ids))), hash_text(decoded))
        for id_, ids, decoded in documents
    ]
    assert_rows(result_df, expected)
