"""Nearest neighbour search by inner product, implemented as a block matrix join.

Queries are split into blocks of bounded size, and each block is broadcast to the corpus partitions in one
pass (a *wave*). A task multiplies the block by one Arrow batch of corpus vectors at a time. The vectors are
quantised to int8 with known errors, which gives lower and upper bounds on every inner product. A pair is
pruned if its upper bound is below the query's current k-th best score. The few remaining pairs are rescored
in double precision, and each query's sorted candidate lists from all tasks are combined with a heap merge.

Only the candidate lists are shuffled. To keep them short, each wave scans the corpus in *phases* that grow
eightfold, using each query's k-th best score as the pruning threshold for the next phase. About ``7 * k``
pairs exceed that threshold in the next phase, regardless of the number of tasks.

Because the bounds always hold, the result is identical to that of a brute-force search.
"""

import heapq
import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statmart.llm.batches import (
    Batches,
    column_named,
    integer_id,
    list_array,
    map_batches,
)
from statmart.operators.numbering import running_sum
from statmart.scratch import new_scratch_folder, stage, temporary_stages
from statmart.session import create_local_df

_LISTS = "query_id long, ids array<long>, scores array<double>"
_LARGEST_CODE = 127
_PHASE_GROWTH = 8
# Approximate limit on elements held in memory for a tile's inner products or its candidate pairs' vectors.
_TILE_NUMBERS = 1 << 20
# Floating-point tolerance added to the bounds, relative to the product of the norms.
_ROUNDING = 1e-9
_LISTS_AT_ONCE = 256


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    skip_own_id: bool = True,
    block_numbers: int = 1 << 21,
) -> DataFrame:
    """Return each query's top ``k`` vectors by inner product as ``query_id``, ``rank``, the id and ``score``.

    Ranks start at 1, and ties go to the smaller integer id. A query with fewer than ``k`` candidates returns
    all of them. Vectors of a different dimension are excluded, as are self-matches if ``skip_own_id`` is set.

    Rows are dropped if their id is null, or their vector is null, empty, all zeros or contains a null or
    non-finite value. Rows are deduplicated by id, keeping the greatest vector. Empty input returns no rows.

    ``block_numbers`` is the target number of elements per query block, counting each query's vector and its
    ``k`` results. A block ends with the query that reaches the target. Larger blocks need fewer corpus scans
    but use more memory on the driver and in each task.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = vectors.sparkSession
    output_dir = new_scratch_folder(vectors.sparkSession, "neighbours")
    with temporary_stages(spark):
        query_df, corpus_df = (
            _select_valid_vectors(df, id_column, vector_column)
            for df in (queries, vectors)
        )
        cumulative_df = running_sum(query_df, ["id"], f"length + {k}", "numbers")
        blocks_df = cumulative_df.withColumn(
            "wave", F.expr(f"(numbers - length - {k}) DIV {block_numbers}")
        )
        phases = _split_into_phases(corpus_df, _PHASE_GROWTH * block_numbers)
        # Only one row per wave is collected. Filtering on its id range lets Spark skip the other waves' files.
        waves = blocks_df.groupBy("wave").agg(F.min("id"), F.max("id")).collect()
        for _, min_id, max_id in waves:
            block = (
                blocks_df.filter(F.col("id").between(min_id, max_id))
                .select("id", "vector", "length")
                .toArrow()
            )
            _wave(block, phases, k, skip_own_id).write.parquet(
                output_dir, mode="append"
            )
    top_k_df = (
        spark.read.schema(_LISTS).parquet(output_dir)
        if waves
        else create_local_df(spark, [], _LISTS)
    )
    hits_df = top_k_df.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "hit")
    )
    rank = (F.col("place") + 1).alias("rank")
    hit_columns = F.col("hit.ids").alias(id_column), F.col("hit.scores").alias("score")
    return hits_df.select("query_id", rank, *hit_columns)


class Quantised:
    """Vectors quantised to int8 ``codes``, with per-vector scales, norms and quantisation error norms."""

    def __init__(self, vectors: np.ndarray):
        max_abs = np.abs(vectors).max(axis=1)
        scaled = vectors / max_abs[:, None] * _LARGEST_CODE
        self.scales = max_abs / _LARGEST_CODE
        self.codes = np.rint(scaled).astype(np.int8)
        self.norms = np.linalg.norm(scaled, axis=1) * self.scales
        self.errors = np.linalg.norm(scaled - self.codes, axis=1) * self.scales
        # NumPy has no fast integer matmul, but floats represent these sums of small integers exactly.
        fits_float32 = vectors.shape[1] * _LARGEST_CODE**2 < 2**24
        self._exact_codes = self.codes.astype(
            np.float32 if fits_float32 else np.float64
        )

    def product_bounds(self, other: "Quantised") -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper Cauchy-Schwarz bounds on the pairwise inner products with ``other``."""
        products = (self._exact_codes @ other._exact_codes.T) * self.scales[:, None]
        products *= other.scales
        error_coefficients = np.column_stack(
            [self.errors + _ROUNDING * self.norms, self.norms + self.errors]
        )
        margins = error_coefficients @ np.stack([other.norms, other.errors])
        return products - margins, products + margins


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = rows.select(
        integer_id(id_column), column_named(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = vectors_df.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.max("vector").alias("vector"))
    return stage(deduplicated_df.withColumn("length", F.size("vector")), "vectors")


def _split_into_phases(corpus_df: DataFrame, first_phase_size: int) -> list[DataFrame]:
    """Split the corpus by id hash into growing phases, the first of up to about ``first_phase_size`` elements."""
    total_elements = corpus_df.selectExpr("ifnull(sum(length), 1)").first()[0]
    num_splits = max(
        math.ceil(math.log(total_elements / first_phase_size, _PHASE_GROWTH)), 0
    )
    phases = []
    for power in range(1, num_splits + 1):
        in_earlier_phase = F.xxhash64("id") % _PHASE_GROWTH**power == 0
        phases.append(corpus_df.filter(~in_earlier_phase))
        corpus_df = stage(corpus_df.filter(in_earlier_phase), "earlier-vectors")
    return [corpus_df, *reversed(phases)]


def _wave(
    block: pa.Table, phases: list[DataFrame], k: int, skip_own_id: bool
) -> DataFrame:
    """Return the top ``k`` neighbours of each query in the block as sorted lists."""
    sc = phases[0].sparkSession.sparkContext
    top_k_df = None
    thresholds = pa.repeat(-math.inf, len(block))
    for phase_df in phases:
        if top_k_df is not None:
            kth_scores = top_k_df.selectExpr(
                "query_id", f"get(scores, {k - 1}) AS floor"
            ).toArrow()
            thresholds = (
                kth_scores["floor"]
                .take(pc.index_in(block["id"], kth_scores["query_id"]))
                .fill_null(-math.inf)
            )
        broadcast_block = sc.broadcast(block.append_column("floor", thresholds))
        candidates_df = map_batches(
            phase_df, partial(_search_stripes, broadcast_block, k, skip_own_id), _LISTS
        )
        partitioned_df = (
            candidates_df if top_k_df is None else candidates_df.union(top_k_df)
        ).repartition("query_id")
        merged_df = map_batches(
            partitioned_df.sortWithinPartitions("query_id"),
            partial(_merge_top_k, k),
            _LISTS,
        )
        top_k_df = stage(merged_df, "nearest-so-far")
        broadcast_block.destroy()
    return top_k_df


def _search_stripes(
    block: Broadcast, k: int, skip_own_id: bool, stripes: Batches
) -> Iterator[dict]:
    """Search one partition's batches for the top ``k`` candidates of each query in the block."""
    searches = {
        dim: _TopKSearch(queries, k, skip_own_id)
        for dim, queries in _group_by_dimension(block.value)
    }
    for batch in stripes:
        for dim, rows in _group_by_dimension(pa.table(batch)):
            if dim in searches:
                searches[dim].add(rows)
    return (search.lists() for search in searches.values())


def _group_by_dimension(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    dims = rows["length"].unique().to_pylist()
    return ((dim, rows.filter(pc.equal(rows["length"], dim))) for dim in dims)


class _TopKSearch:
    """Track the running top ``k`` candidates for queries of the same dimension.

    A query's ``floor`` is its pruning threshold: a score that at least ``k`` candidates are known to reach.
    """

    def __init__(self, queries: pa.Table, k: int, skip_own_id: bool):
        self._query_ids, self._queries = _to_matrix(queries)
        self._floors = queries.sort_by("id")["floor"].to_numpy().copy()
        self._k, self._skip_own_id = k, skip_own_id
        # Parallel arrays of query row index, candidate id and score, sorted by descending score per query.
        self._pairs = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)

    def add(self, batch: pa.Table) -> None:
        # A self-match may be in the top k, so keep one extra candidate until it has been filtered out.
        limit = self._k + self._skip_own_id
        ids, vectors = _drop_excess_duplicates(*_to_matrix(batch), limit)
        quantised = Quantised(vectors)
        step = _TILE_NUMBERS // len(ids) + 1
        candidates = [self._pairs]
        kth = max(len(ids) - limit, 0)
        for start in range(0, len(self._queries), step):
            lower, upper = Quantised(
                self._queries[start : start + step]
            ).product_bounds(quantised)
            thresholds = np.fmax(
                np.partition(lower, kth, axis=1)[:, kth],
                self._floors[start : start + step],
            )
            rows, columns = np.nonzero(~(upper < thresholds[:, None]))
            rows += start
            scores = _inner_products(self._queries, vectors, rows, columns)
            is_self_match = self._skip_own_id & (self._query_ids[rows] == ids[columns])
            is_candidate = ~is_self_match & ~(scores < self._floors[rows])
            candidates.append(
                self._best(
                    rows[is_candidate], ids[columns[is_candidate]], scores[is_candidate]
                )
            )
        rows, _, scores = self._pairs = self._best(
            *map(np.concatenate, zip(*candidates))
        )
        is_kth = _places(rows) == self._k - 1
        self._floors[rows[is_kth]] = scores[is_kth]

    def lists(self) -> dict:
        rows, ids, scores = self._pairs
        query_indices, offsets = np.unique(rows, return_index=True)
        to_lists = partial(list_array, np.append(offsets, len(rows)))
        return {
            "query_id": self._query_ids[query_indices],
            "ids": to_lists(ids),
            "scores": to_lists(scores),
        }

    def _best(
        self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        order = np.lexsort((ids, -scores, rows))
        top_indices = order[_places(rows[order]) < self._k]
        return rows[top_indices], ids[top_indices], scores[top_indices]


def _places(groups: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its group. ``groups`` must be sorted in ascending order."""
    return np.arange(len(groups)) - np.searchsorted(groups, groups)


def _to_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and their vectors as a float64 matrix."""
    rows = rows.sort_by("id")
    values = rows["vector"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    return rows["id"].to_numpy(), values.reshape(len(rows), -1)


def _drop_excess_duplicates(
    ids: np.ndarray, vectors: np.ndarray, max_copies: int
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the first ``max_copies`` occurrences of each vector.

    Identical vectors tie, so the bounds cannot separate them, but only the first few can be in any top k.
    """
    _, groups = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.argsort(groups, kind="stable")
    keep_indices = order[_places(groups[order]) < max_copies]
    return ids[keep_indices], vectors[keep_indices]


def _inner_products(
    queries: np.ndarray, vectors: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the given pairs' inner products, summing each separately so identical pairs get equal scores."""
    scores = np.empty(len(rows))
    step = _TILE_NUMBERS // vectors.shape[1] + 1
    for start in range(0, len(rows), step):
        chunk = slice(start, start + step)
        scores[chunk] = (queries[rows[chunk]] * vectors[columns[chunk]]).sum(axis=1)
    return scores


def _merge_top_k(k: int, batches: Batches) -> Iterator[dict]:
    """Merge each query's sorted candidate lists into its top ``k``. A query's rows must be contiguous."""

    def merge_by_query() -> Iterator[tuple]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for query_id, candidate_lists in groupby(rows, itemgetter(0)):
            top_k = []
            for chunk in batched(candidate_lists, _LISTS_AT_ONCE):
                hits = [zip(ids, scores) for _, ids, scores in chunk]
                top_k = list(
                    islice(
                        heapq.merge(top_k, *hits, key=lambda hit: (-hit[1], hit[0])), k
                    )
                )
            yield query_id, [id_ for id_, _ in top_k], [score for _, score in top_k]

    for result_batch in batched(merge_by_query(), _LISTS_AT_ONCE):
        yield dict(zip(("query_id", "ids", "scores"), zip(*result_batch)))
