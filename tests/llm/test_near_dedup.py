"""Tests for near-duplicate detection against an all-pairs comparison, and for set sketch properties."""

import math
import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from statmart.llm import near_dedup, queries, queries_sql
from statmart.llm.batches import sizes_to_offsets
from statmart.llm.components import connected_components
from statmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from statmart.llm.near_pairs import BOTH, LEFT, RIGHT
from statmart.llm.prefix_filter import find_shared_prefixes
from statmart.llm.set_sketch import JointLikelihood, merge, sketch
from statmart.llm.shingles import ShingleSets, shingle_sets
from statmart.session import create_local_df
from tests.compare import assert_rows
from tests.faults import fail_first_task_attempt
from tests.llm.helpers import (
    assert_matches_corpus_sql,
    generate_edge_case_texts,
    with_extra_columns,
)


def reference_shingles(text, width):
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def reference_component_ids(edges):
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(id_, ()) for id_ in edge))
        components.update(dict.fromkeys(merged, merged))
    return {id_: min(component) for id_, component in components.items()}


def brute_force_near_dedup(rows, width):
    sets = [(doc_id, reference_shingles(text, width)) for doc_id, text in rows]
    eligible = [
        (doc_id, shingles)
        for doc_id, shingles in sets
        if shingles and doc_id is not None
    ]
    edges = [
        (i, j)
        for (i, a), (j, b) in combinations(eligible, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    min_ids = reference_component_ids(edges)
    return [
        (id_, len(shingles), min_ids.get(id_, id_), min_ids.get(id_, id_) == id_)
        for id_, shingles in sets
    ]


def words(start, end):
    return " ".join(f"w{i}" for i in range(start, end))


def generate_near_duplicates(count, length, max_edits, seed):
    """Yield variants of one synthetic text, each with 1 to ``max_edits`` words replaced."""
    rng = random.Random(seed)
    for _ in range(count):
        tokens = [f"s{seed}w{position}" for position in range(length)]
        for position in rng.sample(range(length), rng.randint(1, max_edits)):
            tokens[position] = f"edit{rng.random()}"
        yield " ".join(tokens)


def to_shingle_sets(*sets):
    return ShingleSets(np.concatenate(sets), sizes_to_offsets(list(map(len, sets))))


EDGE_CASE_ROWS = [
    *enumerate([None, "", " \n", "One", "one\t", "É", "é", "a b", "b a", "a b a b a"]),
    # A bigram Jaccard similarity of 8/10 is exactly at the threshold; 7/9 is below it.
    *[(10, words(0, 9)), (11, words(0, 11)), (12, words(20, 28)), (13, words(20, 30))],
    # A transitive chain of near duplicates whose endpoints barely overlap.
    *[(40 - step, words(100 + 4 * step, 150 + 4 * step)) for step in range(12)],
    *[(50, words(1000, 60_000)), (51, words(1000, 55_000)), (52, words(1000, 30_000))],
    *[
        (60, words(200, 250)),
        (60, words(200, 250)),
        (61, words(200, 249)),
        (61, words(300, 350)),
    ],
    *[(62, words(300, 351)), (None, words(200, 250)), (-5, "ONE")],
]


def test_components_match_brute_force_on_edge_cases(corpus):
    docs = with_extra_columns(corpus(EDGE_CASE_ROWS), "id", "size", "kept", "component")
    assert_rows(
        find_near_duplicates(docs, SimilarityConfig(shingle_words=2)),
        brute_force_near_dedup(EDGE_CASE_ROWS, 2),
    )


def test_deduplication_keeps_min_id_per_component(corpus):
    expected = [
        row
        for row, result in zip(
            EDGE_CASE_ROWS, brute_force_near_dedup(EDGE_CASE_ROWS, 5)
        )
        if result[-1]
    ]
    docs = with_extra_columns(corpus(EDGE_CASE_ROWS), "id")
    assert_rows(
        drop_near_duplicates(docs), [(*row, "clutter", "clutter") for row in expected]
    )


def test_large_clusters_near_threshold_match_brute_force(
    corpus, as_if_large, monkeypatch
):
    texts = [
        *generate_near_duplicates(400, 80, 2, seed=1),
        *generate_near_duplicates(200, 80, 12, seed=2),
        *["a copy"] * 200,
    ]
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts))
    pending_pair_counts = []

    class OpenBucketsSpy(near_dedup.OpenBuckets):
        def __init__(self, *args):
            super().__init__(*args)
            pending_pair_counts.append(self.n_pairs)

    monkeypatch.setattr(near_dedup, "OpenBuckets", OpenBucketsSpy)
    result_df = find_near_duplicates(
        corpus(rows), SimilarityConfig(shingle_words=2), block_members=32
    )
    assert_rows(result_df, brute_force_near_dedup(rows, 2))
    assert pending_pair_counts[-1] < pending_pair_counts[0] / 10


def generate_templated_pages(count):
    """Return synthetic pages with a pairwise similarity of 0.71, plus a near duplicate of every tenth page."""
    body_starts = [1000 + 100 * page for page in range(count)]
    body_starts += [start + 20 for start in body_starts[::10]]
    return list(
        enumerate(
            f"{words(0, 200)} {words(start, start + 40)}" for start in body_starts
        )
    )


def test_templated_pages_match_brute_force_with_linear_comparison_count(
    corpus, monkeypatch
):
    rows = generate_templated_pages(800)
    pair_counts = []
    all_tiles = near_dedup.OpenBuckets.all_tiles

    def all_tiles_spy(buckets, *args):
        tiles = all_tiles(buckets, *args)
        side_counts = (
            tiles.groupBy("tile")
            .pivot("side", [BOTH, LEFT, RIGHT])
            .count()
            .fillna(0)
            .collect()
        )
        pair_counts.append(
            (
                buckets.n_pairs,
                sum(math.comb(both, 2) + a * b for _, both, a, b in side_counts),
            )
        )
        return tiles

    monkeypatch.setattr(near_dedup.OpenBuckets, "all_tiles", all_tiles_spy)
    expected = brute_force_near_dedup(rows, 2)
    assert_rows(
        find_near_duplicates(
            fail_first_task_attempt(corpus(rows)), SimilarityConfig(shingle_words=2)
        ),
        expected,
    )
    ((n_bucket_pairs, n_tile_pairs),) = pair_counts
    assert sum(not is_kept for *_, is_kept in expected) == 80
    assert n_bucket_pairs > 1000 * len(rows) and n_tile_pairs < 10 * len(rows)


def test_every_similar_pair_shares_a_short_prefix_shingle(corpus):
    rng = random.Random(5)
    texts = [
        " ".join(rng.sample("abcdefghijklmn", rng.randint(1, 14))) for _ in range(300)
    ]
    rows = [(i % 290, text) for i, text in enumerate(texts)]
    long_prefix = defaultdict(set)
    short_prefix = defaultdict(set)
    for id_, shingle, is_short in find_shared_prefixes(
        corpus(rows).toDF("id", "text"), SimilarityConfig(1)
    ).collect():
        long_prefix[id_].add(shingle)
        short_prefix[id_].update([shingle] * is_short)
    sets = [(id_, reference_shingles(text, 1)) for id_, text in rows]
    similar = [
        (i, j)
        for (i, a), (j, b) in combinations(sets, 2)
        if 5 * len(a & b) >= 4 * len(a | b)
    ]
    assert similar and all(
        short_prefix[i] & long_prefix[j] or short_prefix[j] & long_prefix[i]
        for i, j in similar
    )


def test_empty_input_returns_no_rows(corpus):
    assert find_near_duplicates(corpus([])).isEmpty()


def test_job_matches_sql(spark, sample_dir):
    result_df = queries.near_duplicates(spark, sample_dir)
    assert_matches_corpus_sql(result_df, queries_sql.NEAR_DUPLICATES, sample_dir)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    ids = random.Random(4).sample(range(-500, 500), 300)
    path = list(zip(ids[:150], ids[1:150]))
    star = [(1000, leaf) for leaf in ids[150:280]]
    edges = [
        *path,
        *star,
        *zip(ids[280:], [*ids[281:], ids[280]]),
        (7000, 7000),
        *path[:5],
    ]
    expected = [
        (id_, min_id)
        for id_, min_id in reference_component_ids(edges).items()
        if id_ != min_id
    ]
    assert_rows(
        connected_components(create_local_df(spark, edges, "a long, b long")), expected
    )


@pytest.mark.parametrize("width", [1, 2, 5])
def test_shingle_set_sizes_match_reference(width):
    texts = generate_edge_case_texts(300)
    expected = [len(reference_shingles(text, width)) for text in texts]
    assert shingle_sets(pa.array(texts), width).sizes.tolist() == expected


@pytest.mark.parametrize("sizes", [(0, 3), (1, 1), (2, 40), (300, 5000)])
def test_merged_sketches_equal_sketch_of_union(sizes):
    rng = np.random.default_rng(1)
    first, second = (rng.integers(2**64, size=size, dtype=np.uint64) for size in sizes)
    first_sketch, second_sketch, union_sketch = sketch(
        to_shingle_sets(first, second, np.append(first, second)), 240
    )
    assert np.array_equal(merge(first_sketch, second_sketch), union_sketch)


@pytest.mark.parametrize(
    ("shared", "only_first", "only_second"),
    [(8, 1, 1), (400, 100, 0), (300, 200, 500), (0, 50, 50)],
)
def test_jaccard_estimate_is_unbiased_and_no_noisier_than_register_match_rate(
    shared, only_first, only_second
):
    union_size = shared + only_first + only_second
    hashes = np.random.default_rng(5).integers(
        2**64, size=(400, union_size), dtype=np.uint64
    )
    first = to_shingle_sets(*hashes[:, : only_first + shared])
    second = to_shingle_sets(*hashes[:, only_first:])
    registers = sketch(first, 240), sketch(second, 240)
    estimates = JointLikelihood(*registers, first.sizes, second.sizes).estimate()
    match_rates = np.equal(*registers).mean(axis=1)
    assert estimates.mean() == pytest.approx(shared / union_size, abs=0.005)
    assert match_rates.mean() == pytest.approx(shared / union_size, abs=0.005)
    assert estimates.std() <= match_rates.std() + 0.001


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=80)
