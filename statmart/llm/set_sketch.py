"""SetSketch (Ertl, VLDB 2021): a MinHash whose minima are quantised to exponentially spaced levels.

Each element generates an ascending sequence of points assigned to random registers, so that the first point
in each register is exponentially distributed. A register stores its minimum point, truncated to a power of
`BASE`. The probability that two sets have equal values in a register approximates their Jaccard similarity,
and the sketch of a union is the element-wise maximum of the registers.
"""

import math

import numpy as np

from statmart.llm.shingles import ShingleSets, mix64

BASE = 1.001
# With this rate and base, 16 bits cover cardinalities from 1 to more than 10^18.
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

_STREAM_STEP = np.uint64(0x9E3779B97F4A7C15)
_SETS_PER_BATCH = 128
_BISECTION_STEPS = 14


def sketch(sets: ShingleSets, n_registers: int) -> np.ndarray:
    """Compute a row of ``n_registers`` registers for each set. An empty set yields all zeros."""
    registers = np.zeros((len(sets), n_registers), REGISTER_DTYPE)
    for start in range(0, len(sets), _SETS_PER_BATCH):
        offsets = sets.offsets[start : start + _SETS_PER_BATCH + 1]
        minima = _register_minima(
            sets.hashes[offsets[0] : offsets[-1]], np.diff(offsets), n_registers
        )
        levels = np.floor(1 - np.log(minima / (RATE * n_registers)) / math.log(BASE))
        registers[start : start + _SETS_PER_BATCH] = levels.clip(
            0, np.iinfo(REGISTER_DTYPE).max
        )
    return registers


def merge(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Merge the sketches of two sets into the sketch of their union."""
    return np.maximum(first, second)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of non-empty sets, given their sketches and sizes.

    Counts the registers where the first sketch is greater than, less than and equal to the second. This is
    more informative than the fraction of equal registers alone when the sets differ in size.
    """

    def __init__(
        self,
        first: np.ndarray,
        second: np.ndarray,
        first_sizes: np.ndarray,
        second_sizes: np.ndarray,
    ):
        self._ahead = count_true(first > second)
        self._behind = count_true(first < second)
        self._level = first.shape[1] - self._ahead - self._behind
        self._share = first_sizes / (first_sizes + second_sizes)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return each pair's log-likelihood at the given similarity."""
        p_greater, p_less, p_equal = self._chances(similarity)
        return (
            self._ahead * np.log(p_greater)
            + self._behind * np.log(p_less)
            + self._level * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Find each pair's maximum-likelihood similarity by bisection, as the log-likelihood is concave."""
        min_fraction = np.minimum(self._share, 1 - self._share)
        low = np.zeros_like(min_fraction)
        high = min_fraction / (1 - min_fraction)
        for _ in range(_BISECTION_STEPS):
            middle = (low + high) / 2
            is_increasing = self._slope_at(middle) > 0
            low = np.where(is_increasing, middle, low)
            high = np.where(is_increasing, high, middle)
        return (low + high) / 2

    def _own_parts(
        self, similarity: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the fraction of the union exclusive to each set, scaled by ``1 - 1 / BASE``."""
        first = self._share
        second = 1 - self._share
        spacing = 1 - 1 / BASE
        return (first - second * similarity) * spacing, (
            second - first * similarity
        ) * spacing

    def _chances(self, similarity: np.ndarray | float) -> list[np.ndarray]:
        p_greater, p_less = (
            -np.log1p(-fraction) / math.log(BASE)
            for fraction in self._own_parts(similarity)
        )
        return [
            np.maximum(p, 1e-12) for p in (p_greater, p_less, 1 - p_greater - p_less)
        ]

    def _slope_at(self, similarity: np.ndarray) -> np.ndarray:
        """Return the derivative of `log_at`, up to a positive factor."""
        p_greater, p_less, p_equal = self._chances(similarity)
        first_only, second_only = self._own_parts(similarity)
        greater_term = (
            (self._level / p_equal - self._ahead / p_greater)
            * (1 - self._share)
            / (1 - first_only)
        )
        less_term = (
            (self._level / p_equal - self._behind / p_less)
            * self._share
            / (1 - second_only)
        )
        return greater_term + less_term


def count_true(flags: np.ndarray) -> np.ndarray:
    """Count the true values in each row."""
    return np.bitwise_count(np.packbits(flags, axis=1)).sum(axis=1, dtype=np.int32)


def _register_minima(
    elements: np.ndarray, set_sizes: np.ndarray, n_registers: int
) -> np.ndarray:
    """Compute the minimum point per set and register, with each element seeding a unit-rate Poisson process.

    Points are generated only up to a per-set cutoff. The cutoff is raised until every register has a point
    within it, after which later points cannot change the result.
    """
    minima = np.full((len(set_sizes), n_registers), np.inf)
    set_indices = np.repeat(np.arange(len(set_sizes)), set_sizes)
    seeds = elements.copy()
    times = np.zeros(len(elements))
    cutoffs = n_registers * (math.log(n_registers) + 1) / np.maximum(set_sizes, 1)
    while len(active := np.flatnonzero(times < cutoffs[set_indices])):
        steps = 1
        while len(active):
            counters = (
                seeds[active]
                + _STREAM_STEP * np.arange(1, steps + 1, dtype=np.uint64)[:, None]
            )
            draws = mix64(counters)
            points = times[active] - np.log(((draws >> 24) + 0.5) * 2.0**-40).cumsum(
                axis=0
            )
            registers = ((draws & 0xFFFFFF) * n_registers >> 24).view(np.int64)
            np.minimum.at(
                minima.reshape(-1),
                (set_indices[active] * n_registers + registers).ravel(),
                points.ravel(),
            )
            seeds[active], times[active] = counters[-1], points[-1]
            active = active[points[-1] < cutoffs[set_indices[active]]]
            steps = steps + 1 + steps // 2
        cutoffs = np.minimum(1.5 * cutoffs, minima.max(axis=1))
    return minima
