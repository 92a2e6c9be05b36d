"""Executor-side processing of near-duplicate candidate tiles: screen pairs by sketch, then verify them.

A tile is a bounded subset of one or more buckets. Its `LEFT` members are compared with its `RIGHT`
members, and members marked `BOTH` are compared with each other.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from statmart.llm.batches import (
    Batches,
    balanced_blocks,
    list_array,
    sizes_to_offsets,
    text_blocks,
    rebatch_by_key,
)
from statmart.llm.set_sketch import REGISTER_DTYPE, JointLikelihood, count_true, sketch
from statmart.llm.shingles import SHINGLE_BLOCK_BYTES, ShingleSets, shingle_sets

BOTH, LEFT, RIGHT = range(3)
# The bands that placed a member in a tile are stored as a bitmask in a single integer.
MAX_BANDS, ALL_BANDS = 64, -1

_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair with similarity ``s`` shares no band with probability
    ``(1 - s ** band_size) ** bands``, which by default is 5e-6 at 0.8 and 6e-9 at 0.85. ``screen_risk`` is
    the approximate false negative rate of screening for a pair at the threshold.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_size: int = 6
    screen_risk: float = 1e-6

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1")
        if (
            min(self.shingle_words, self.band_size, self.bands) < 1
            or self.bands > MAX_BANDS
        ):
            raise ValueError(
                f"All sizes must be positive, and there can be at most {MAX_BANDS} bands"
            )

    @property
    def registers(self) -> int:
        return self.bands * self.band_size

    def reached_by(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` is at least the threshold, using integer arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator

    def fewest_equal_registers(self) -> int:
        """Return the minimum number of equal registers required to pass screening.

        A pair at the threshold falls below this with a probability of less than ``screen_risk / 2``.
        """
        n, p = self.registers, self.threshold
        binomial_pmf = (
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return sum(tail < self.screen_risk / 2 for tail in accumulate(binomial_pmf))


def sketch_texts(similarity: SimilarityConfig, batches: Batches) -> Iterator[dict]:
    """Yield the size, 128-bit hash key and sketch registers of each text's shingle set."""
    for batch in batches:
        for block in text_blocks(batch["text"], SHINGLE_BLOCK_BYTES):
            sets = shingle_sets(batch["text"][block], similarity.shingle_words)
            yield {
                "id": batch["id"][block],
                "size": sets.sizes,
                "set_key": [xxh3_128_digest(sets[index]) for index in range(len(sets))],
                "registers": [
                    row.tobytes() for row in sketch(sets, similarity.registers)
                ],
            }


def screen_tiles(similarity: SimilarityConfig, batches: Batches) -> Iterator[dict]:
    """Yield both members of each pair that passes screening. Only one lists the other in ``partners``."""
    min_equal_registers = similarity.fewest_equal_registers()
    for members in rebatch_by_key(batches, "tile"):
        tiles, sides, bands, labels, sizes = (
            members[name].to_numpy()
            for name in ("tile", "side", "bands", "label", "size")
        )
        register_bytes = b"".join(members["registers"].to_numpy(zero_copy_only=False))
        registers = np.frombuffer(register_bytes, REGISTER_DTYPE).reshape(
            len(tiles), -1
        )
        candidates = [np.empty((2, 0), np.int32)]
        for pairs in _iter_candidate_pairs(tiles, sides):
            passes_size_filter = similarity.reached_by(
                sizes[pairs].min(axis=0), sizes[pairs].max(axis=0)
            )
            pairs = pairs[
                :, passes_size_filter & (labels[pairs[0]] != labels[pairs[1]])
            ]
            is_equal = registers[pairs[0]] == registers[pairs[1]]
            has_enough_matches = count_true(is_equal) >= min_equal_registers
            pairs = pairs[:, has_enough_matches].astype(np.int32)
            # Deduplicate pairs that share several bands: only the tile for the first shared band keeps them.
            first_band = _first_shared_band(is_equal[has_enough_matches], similarity)
            candidates.append(pairs[:, bands[pairs[0]] >> first_band & 1 == 1])
        left, right = _filter_likely_pairs(
            np.concatenate(candidates, axis=1), registers, sizes, similarity
        )
        paired_rows = np.flatnonzero(
            np.bincount(np.concatenate([left, right]), minlength=1)
        )
        offsets = np.append(np.searchsorted(left, paired_rows), len(left))
        partners = {"partners": list_array(offsets, members["id"].take(right))}
        yield {
            name: members[name].take(paired_rows) for name in ("tile", "id", "label")
        } | partners


def verify_tiles(similarity: SimilarityConfig, batches: Batches) -> Iterator[dict]:
    """Verify pairs by exact Jaccard similarity and yield edges between labels (a forest, not all pairs)."""
    for members in rebatch_by_key(batches, "tile"):
        sets = shingle_sets(members["text"], similarity.shingle_words)
        tiles = members["tile"].to_numpy()
        bounds = [
            0,
            *(np.flatnonzero(tiles[1:] != tiles[:-1]) + 1).tolist(),
            len(tiles),
        ]
        edges = defaultdict(list)
        for start, end in pairwise(bounds):
            tile_sets = ShingleSets(sets.hashes, sets.offsets[start : end + 1])
            old_labels, new_labels = _merge_similar_labels(
                members[start:end], tile_sets, similarity
            )
            edges["label"].append(old_labels[old_labels != new_labels])
            edges["linked_to"].append(new_labels[old_labels != new_labels])
        yield {name: np.concatenate(chunks) for name, chunks in edges.items()}


def _iter_candidate_pairs(tiles: np.ndarray, sides: np.ndarray) -> Iterator[np.ndarray]:
    """Yield row index pairs to compare, a few thousand at a time. Rows must be sorted by tile and side."""
    rows = np.arange(len(tiles))
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    right_prefix_sums = sizes_to_offsets(sides == RIGHT)
    right_counts = right_prefix_sums[tile_ends] - right_prefix_sums[rows]
    pair_counts = np.select(
        [sides == BOTH, sides == LEFT], [tile_ends - rows - 1, right_counts]
    )
    for block in balanced_blocks(pair_counts, _PAIRS_PER_BATCH):
        partners = _concat_ranges(
            tile_ends[block] - pair_counts[block], pair_counts[block]
        )
        yield np.stack([np.repeat(rows[block], pair_counts[block]), partners])


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    offsets = sizes_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def _first_shared_band(
    is_equal: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    step = similarity.band_size
    return np.logical_and.reduce(
        [is_equal[:, offset::step] for offset in range(step)]
    ).argmax(axis=1)


def _filter_likely_pairs(
    pairs: np.ndarray,
    registers: np.ndarray,
    sizes: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Keep pairs whose estimated similarity meets the threshold or is close by a likelihood-ratio test."""
    keep_mask = np.zeros(pairs.shape[1], bool)
    for start in range(0, len(keep_mask), _PAIRS_PER_BATCH):
        batch = pairs[:, start : start + _PAIRS_PER_BATCH]
        likelihood = JointLikelihood(*registers[batch], *sizes[batch])
        capped_estimate = np.minimum(likelihood.estimate(), similarity.threshold)
        log_ratio = likelihood.log_at(similarity.threshold) - likelihood.log_at(
            capped_estimate
        )
        keep_mask[start : start + _PAIRS_PER_BATCH] = log_ratio >= math.log(
            similarity.screen_risk
        )
    return pairs[:, keep_mask]


def _merge_similar_labels(
    tile: pa.RecordBatch, sets: ShingleSets, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the labels of similar rows and return the old and new labels. The tile must be sorted by id.

    Partners that already share a row's label are skipped.
    """
    ids = tile["id"].to_numpy()
    old_labels = tile["label"].to_numpy()
    labels = old_labels.copy()
    sizes = sets.sizes
    starts = sets.offsets[:-1] - sets.offsets[0]
    unique_hashes, codes = np.unique(
        sets.hashes[sets.offsets[0] : sets.offsets[-1]], return_inverse=True
    )
    is_in_row = np.zeros(len(unique_hashes), bool)
    for row in np.flatnonzero(tile["partners"].value_lengths().to_numpy()).tolist():
        partner_ids = tile["partners"][row].values.to_numpy()
        first_rows = np.searchsorted(ids, partner_ids)
        pending = _concat_ranges(
            first_rows, np.searchsorted(ids, partner_ids, side="right") - first_rows
        )
        row_codes = codes[starts[row] : starts[row] + sizes[row]]
        is_in_row[row_codes], batch_size = True, 8
        while len(pending := pending[labels[pending] != labels[row]]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            is_shared = is_in_row[codes[_concat_ranges(starts[batch], sizes[batch])]]
            overlap = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[batch])[:-1], dtype=np.int64
            )
            if len(
                matches := batch[
                    similarity.reached_by(overlap, sizes[row] + sizes[batch] - overlap)
                ]
            ):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        is_in_row[row_codes] = False
    return old_labels, labels
