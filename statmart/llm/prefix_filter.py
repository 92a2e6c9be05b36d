"""Prefix filtering: prune dissimilar pairs of sets without false negatives, even if they overlap heavily.

Shingles are ordered globally, rarest first. If two sets share ``n`` shingles, the first of these comes before
the last ``n - 1`` elements of each set. At threshold ``t``, a similar pair shares at least ``t`` of the
larger set and ``2t / (1 + t)`` of the smaller, so the smaller set's *short* prefix must intersect the larger
set's *long* prefix. Pages that share a template but otherwise differ enough have only page-specific shingles
in their short prefixes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import Batches, list_array, map_batches, text_blocks
from statmart.llm.near_pairs import SimilarityConfig
from statmart.llm.shingles import SHINGLE_BLOCK_BYTES, shingle_sets
from statmart.operators.joins import join_lookup
from statmart.scratch import stage


def find_shared_prefixes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``id``, ``shingle`` and ``is_short`` for each long-prefix shingle that another text also has.

    Any two texts that meet the threshold share such a shingle, in the short prefix of at least one of them.
    """
    sets = map_batches(
        texts,
        partial(_iter_shingle_sets, similarity.shingle_words),
        "id long, shingles array<long>",
    )
    # An id may have several texts, so hash each shingle set to distinguish them.
    hashed_sets = sets.selectExpr(
        "*", "xxhash64(shingles) AS own", "bigint(size(shingles)) AS size"
    )
    shingles = stage(hashed_sets, "shingles").selectExpr(
        "id", "own", "size", "explode(shingles) AS shingle"
    )
    doc_freqs = stage(
        shingles.groupBy("shingle").count().filter("count > 1"), "common-shingles"
    )
    with_freqs = join_lookup(
        shingles,
        doc_freqs,
        ["shingle"],
        spread_by=["id"],
        how="inner",
        key_counts=doc_freqs,
    )
    # The rank is the maximum possible overlap if this were the first shared shingle in rarest-first order.
    rank = F.expr(
        "bigint(row_number() OVER (PARTITION BY id, own ORDER BY count DESC, shingle))"
    )
    ranked = with_freqs.withColumn("onward", rank)
    max_overlap = F.col("onward")
    size = F.col("size")
    is_short = F.bool_or(
        similarity.reached_by(max_overlap, 2 * size - max_overlap)
    ).alias("is_short")
    return (
        ranked.filter(similarity.reached_by(max_overlap, size))
        .groupBy("id", "shingle")
        .agg(is_short)
    )


def _iter_shingle_sets(width: int, batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for block in text_blocks(batch["text"], SHINGLE_BLOCK_BYTES):
            sets = shingle_sets(batch["text"][block], width)
            yield {
                "id": batch["id"][block],
                "shingles": list_array(sets.offsets, sets.hashes.view(np.int64)),
            }
