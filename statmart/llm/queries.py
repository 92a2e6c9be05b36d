"""Predefined jobs over a directory of corpus tables, each a function ``(spark, data_dir) -> DataFrame``.

Each job applies one operator to a full table. Large outputs, such as token ids, are summarised as counts and
digests so that runs or implementations can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statmart.llm.bpe import encode_texts
from statmart.llm.chat_trees import format_chat_trees, read_chat_trees
from statmart.llm.exact_dedup import find_exact_duplicates
from statmart.llm.filter_audit import TEXT_FILTERS, audit_filters, screen_texts
from statmart.llm.near_dedup import SimilarityConfig, find_near_duplicates
from statmart.llm.neighbours import nearest_neighbours
from statmart.llm.packing import pack_documents, explode_pieces
from statmart.llm.prefix_trie import ending_digests, build_prefix_trie
from statmart.llm.quality_rules import (
    fit_line_model,
    assess_quality,
    build_spliced_examples,
)
from statmart.llm.secret_scan import SECRET_PATTERNS, scan_secrets
from statmart.llm.token_counts import count_tokens
from statmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from statmart.llm.url_filter import apply_blocklist

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 1
SEQUENCE_TOKENS = 2048
TOKEN_LIMIT = 4096
TOXICITY_THRESHOLD = 0.5
N_FOLDS = 5
N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalisation and flag the one to keep."""
    dedup_results = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return dedup_results.withColumnRenamed("digest", "text_sha256")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to connected components, linking those with word-bigram Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return training_pieces(read_table(spark, data_dir, "documents")).drop("ids")


def training_pieces(docs: DataFrame, tokenizer: str = BYTE_TOKENIZER) -> DataFrame:
    """Pack documents and return one row per piece with its position, token ``ids`` and their CRC-32."""
    sequences = pack_documents(
        docs,
        tokenizer,
        end_id=END_OF_DOCUMENT_ID,
        capacity=SEQUENCE_TOKENS,
        pad_powers_of_two=False,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return explode_pieces(sequences).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"),
        WORD_TOKENIZER,
        decoded_column="decoded",
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), PIECE_TOKENIZER
    ).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def page_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Return whether each page was blocked as of its fetch time, and the blocklist rule that applied."""
    return apply_blocklist(pages, blocklist).select(
        "page_id", "url", "fetched_at", "blocked", "rule.*"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    pattern_kinds = [pattern.kind for pattern in SECRET_PATTERNS]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained without the ``held_out`` fold's labels."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    scored = score_toxicity(docs, model, score_column="score")
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a toxicity model, holding out one of five folds for evaluation."""
    return fit_toxicity(docs, labels.filter(~_is_held_out()))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20, excluding itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), vectors, N_NEIGHBOURS
    )


def chat_round_trip(turns: DataFrame, tokenizer: str = BYTE_TOKENIZER) -> DataFrame:
    """Round-trip conversations through chat trees and return digests of their turns and loss text."""
    conversations = read_chat_trees(format_chat_trees(turns, tokenizer), tokenizer)
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return conversations.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def trie_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Return each prefix trie node with a digest of the ids of the conversations that end there."""
    trie = build_prefix_trie(turns, conversations)
    ends_digest = F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(ending_digests(trie.endings), "node_id", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        ends_digest,
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document quality metrics and filter results from a model trained without the held-out fold."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_line_model(build_spliced_examples(docs, labels.filter(~_is_held_out())))
    assessed = assess_quality(docs, model).select("doc_id", "quality.*")
    n_boilerplate_lines = F.size(
        F.filter("is_content", lambda is_content: ~is_content)
    ).cast("long")
    return assessed.withColumn("n_boilerplate_lines", n_boilerplate_lines).drop(
        "is_content"
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, good and toxic documents removed per source by every ordering of five text filters."""
    screened = screen_texts(read_table(spark, data_dir, "documents"))
    by_id = read_table(spark, data_dir, "labels").groupBy(F.col("doc_id").alias("id"))
    labels = by_id.agg(
        F.expr("bool_or(quality = 1) AS is_good"),
        F.expr("bool_or(toxic = 1) AS is_toxic"),
    )
    return audit_filters(
        screened.join(labels, "id", "left"),
        {name: F.col(name) for name in TEXT_FILTERS},
        part=F.col("part"),
        losses={"good_lost": F.col("is_good"), "toxic_lost": F.col("is_toxic")},
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0
