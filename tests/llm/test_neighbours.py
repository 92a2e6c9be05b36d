"""Tests for the block matrix join against a brute-force nearest-neighbour search."""

import math

import numpy as np
import pytest

from statmart.llm import neighbours, queries, queries_sql
from statmart.llm.neighbours import Quantised, nearest_neighbours
from statmart.session import create_local_df
from tests.compare import assert_rows
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import assert_matches_corpus_sql, with_extra_columns


@pytest.fixture(scope="module")
def table(spark):
    return lambda rows: create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def brute_force_knn(query_rows, corpus_rows, k):
    for query_id, query in query_rows:
        hits = sorted(
            (-math.sumprod(query, vector), id_)
            for id_, vector in corpus_rows
            if id_ != query_id
        )
        yield from (
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(hits[:k], 1)
        )


def generate_edge_case_vectors():
    """Return vectors with widely varying norms, a cluster tighter than int8 resolution, and many duplicates."""
    rng = np.random.default_rng(1)
    scaled = rng.normal(size=(300, 16)) * 10.0 ** rng.integers(-6, 1, size=(300, 1))
    cluster = 3 * rng.normal(size=16) + 1e-4 * rng.normal(size=(150, 16))
    return rng.permutation(
        np.vstack([scaled, cluster, np.tile(3 * rng.normal(size=16), (250, 1))])
    )


@pytest.mark.parametrize("block_numbers", [800, 1 << 19])
def test_knn_matches_brute_force_across_block_sizes(table, block_numbers):
    rows = list(enumerate(generate_edge_case_vectors().tolist()))
    query_df, corpus_df = (
        with_extra_columns(table(subset), "id", "score", "block")
        for subset in (rows[::5], rows)
    )
    result_df = nearest_neighbours(query_df, corpus_df, 7, block_numbers=block_numbers)
    assert_rows(result_df, brute_force_knn(rows[::5], rows, 7))


def test_dot_product_bounds_are_valid_and_tight():
    vectors = generate_edge_case_vectors()
    quantised = Quantised(vectors)
    exact = vectors @ vectors.T
    lower, upper = quantised.product_bounds(quantised)
    assert quantised.codes.dtype == np.int8
    assert ((lower <= exact) & (exact <= upper)).all()
    assert (upper - lower < 0.05 * np.outer(quantised.norms, quantised.norms)).all()


def test_ignores_invalid_rows_and_counts_duplicates_once(table):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [-2.0, 1.0]),
        (3, [0.0, 1.0]),
        (3, [0.0, 4.0]),
    ]
    df = table([*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)])
    expected = [(1, 1, 3, 0.0), (1, 2, 2, -2.0), (2, 1, 3, 4.0), (2, 2, 1, -2.0)]
    expected += [(3, 1, 2, 4.0), (3, 2, 1, 0.0)]
    assert_rows(nearest_neighbours(df, df, 5), expected)
    assert_rows(
        nearest_neighbours(table(valid_rows[:1]), df, 1, skip_own_id=False),
        [(1, 1, 1, 1.0)],
    )


def test_empty_input_or_single_vector_returns_no_rows(table):
    single, empty = table([(1, [1.0])]), table([])
    assert all(
        nearest_neighbours(*dfs, 3).isEmpty()
        for dfs in [(single, empty), (empty, single), (single, single)]
    )


def test_job_matches_sql(spark, sample_dir):
    result_df = queries.embedding_neighbours(spark, sample_dir)
    assert_matches_corpus_sql(result_df, queries_sql.EMBEDDING_NEIGHBOURS, sample_dir)


def test_wave_size_and_later_phase_shuffles_stay_bounded_with_task_retries(
    table, monkeypatch
):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(6000, 4)).tolist()))
    wave_sizes = []
    pair_counts = []
    wave = neighbours._wave
    map_batches = neighbours.map_batches

    def wave_spy(block, phases, *args):
        wave_sizes.append((len(block), len(phases)))
        return wave(
            block, [phases[0], *(phase.repartition(40) for phase in phases[1:])], *args
        )

    def map_batches_spy(source_df, func, schema):
        mapped_df = map_batches(source_df, func, schema)
        if "vector" not in source_df.columns:
            return fail_first_task_attempt(mapped_df)
        pair_counts.append(mapped_df.selectExpr("sum(size(ids))").first()[0])
        return mapped_df

    monkeypatch.setattr(neighbours, "_wave", wave_spy)
    monkeypatch.setattr(neighbours, "map_batches", map_batches_spy)
    result_df = nearest_neighbours(table(rows[:100]), table(rows), 5, block_numbers=450)
    assert_rows(result_df, brute_force_knn(rows[:100], rows, 5))
    assert wave_sizes == [(50, 2)] * 2 and max(pair_counts) < 50 * 5 * 10
