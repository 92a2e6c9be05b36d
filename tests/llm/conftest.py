"""Fixtures for small test corpora. All texts are synthetic."""

from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from statmart.session import create_local_df


@pytest.fixture(scope="session")
def corpus(spark: SparkSession) -> Callable[..., DataFrame]:
    """Return a factory that builds a repartitioned DataFrame from ``(doc_id, text)`` rows."""

    def create_corpus_df(rows: Iterable[tuple], partitions: int = 3) -> DataFrame:
        return create_local_df(spark, rows, "doc_id long, text string").repartition(
            partitions
        )

    return create_corpus_df


@pytest.fixture(scope="session")
def sample_texts(sample_dir: str) -> dict[int, str]:
    """Return the sample document texts, keyed by ``doc_id``."""
    documents = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    return {document["doc_id"]: document["text"] or "" for document in documents}
