"""Test the pipeline stages on a small corpus. The texts, insults and password are synthetic test data."""

import random
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from statmart.llm.packing import ID_TYPE
from statmart.llm.queries import BYTE_TOKENIZER
from statmart.session import create_local_df
from tests.compare import assert_rows
from tests.llm.helpers import reference_encode, with_extra_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def generate_text(seed):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(40)], k=120))


@pytest.fixture
def folder_of(spark, tmp_path):
    def write_input_tables(rows, labels):
        docs_df = create_local_df(
            spark,
            [(*row, None, "web", len(row[1] or "")) for row in rows],
            DOCUMENTS_SCHEMA,
        )
        with_extra_columns(docs_df, "id", "kept", "toxicity", "secrets").write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        return str(tmp_path)

    return write_input_tables


def test_pipeline_applies_all_stages_and_retains_clean_documents(spark, folder_of):
    clean_docs = {id_: generate_text(id_) for id_ in range(100)} | {
        300: None,
        400: generate_text(400) * 500,
        None: "no id",
    }
    toxic_docs = {id_: f"{generate_text(id_)} nitwit" for id_ in range(100, 130)}
    duplicates = [
        (1, clean_docs[1]),
        (200, clean_docs[2].replace(" ", "\n")),
        (201, clean_docs[3] + " more"),
        (301, ""),
    ]
    rows = [
        *clean_docs.items(),
        *toxic_docs.items(),
        *duplicates,
        (500, "use password=made-up-for-a-test today"),
    ]
    input_dir = folder_of(
        rows, [(id_, int(id_ in toxic_docs)) for id_ in range(10, 120)]
    )

    expected_docs = clean_docs | {500: "use <redacted> today"}
    packed_ids = defaultdict(list)
    for segment in corpus_pipeline.run(spark, input_dir).orderBy("start").collect():
        packed_ids[segment.doc_id] += np.frombuffer(segment.ids, ID_TYPE).tolist()
    encoded = reference_encode(BYTE_TOKENIZER, list(expected_docs.values()))
    assert packed_ids == {id_: [*ids, 1] for id_, ids in zip(expected_docs, encoded)}


def test_toxicity_filter_uses_stored_labels_to_classify_unlabelled_documents(
    spark, folder_of, corpus
):
    training_rows = [
        (id_, generate_text(id_) + " nitwit" * (id_ < 20)) for id_ in range(80)
    ]
    input_dir = folder_of(training_rows, [(id_, int(id_ < 20)) for id_ in range(80)])
    clean_rows = [(0, "harmless"), (0, "harmless"), (None, None), (900, "")]
    assert_rows(
        corpus_pipeline.without_toxic(
            spark, corpus([*clean_rows, (50, "Nitwit!")]), input_dir
        ),
        clean_rows,
    )


def test_redaction_preserves_schema_and_recomputes_n_chars(spark):
    rows = [(1, "é 00112233445566778899", "en", "web", 22), (2, None, None, None, None)]
    docs_df = create_local_df(spark, rows, DOCUMENTS_SCHEMA)
    redacted_df = corpus_pipeline.without_secrets(spark, docs_df, "")
    assert redacted_df.dtypes == docs_df.dtypes
    assert_rows(
        redacted_df, [(1, "é <redacted>", "en", "web", 12), (2, None, None, None, None)]
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert corpus_pipeline.run(spark, folder_of([], [])).isEmpty()
