"""Build training sequences from raw documents: filter toxic text, deduplicate, redact secrets, and pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``documents`` and ``labels``
tables. All stages except the last preserve the input columns. Only ``doc_id`` and ``text`` affect the
outcome, text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.exact_dedup import drop_exact_duplicates
from statmart.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from statmart.llm.queries import (
    TOXICITY_THRESHOLD,
    read_table,
    toxicity_model,
    training_pieces,
)
from statmart.llm.secret_scan import redact_secrets
from statmart.llm.toxicity import drop_toxic
from statmart.scratch import new_scratch_folder, temporary_stages


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, using a classifier trained on the labelled documents in ``sf_dir``.

    Predictions depend only on the text, so duplicates get the same result. Null and empty texts are kept.
    """
    model = toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the smallest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster, and all rows with no words or a null id."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` if present. No rows are dropped, and null text stays null."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each sequence's segments with their token ids.

    Null or empty text yields only the end token. Rows with a null or duplicate id are packed as usual.
    """
    return training_pieces(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("secret_scan", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_dir = new_scratch_folder(spark, stage_name)
        with temporary_stages(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(output_dir)
        docs = spark.read.schema(result_df.schema).parquet(output_dir)
    return docs
