"""MinHash signatures, LSH band sizing and a sequential Bayesian test for pruning candidates."""

import math
from itertools import accumulate

import numpy as np

from footfall.llm.words import mix64


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, length: int
) -> np.ndarray:
    """Compute a MinHash signature for each set ``shingles[bounds[i]:bounds[i + 1]]``.

    Each signature has ``length`` 32-bit values, which are all zero for an empty set.
    """
    seeds = mix64(np.arange(1, length + 1, dtype=np.uint64))
    multipliers = (seeds >> np.uint64(32)).astype(np.uint32) | 1
    offsets = seeds.astype(np.uint32)
    hashes = (shingles >> np.uint64(32)).astype(np.uint32)
    non_empty = np.flatnonzero(np.diff(bounds))
    starts = bounds[non_empty]
    permuted = np.empty_like(hashes)
    signatures = np.zeros((length, len(bounds) - 1), np.uint32)
    for row, multiplier, offset in zip(signatures, multipliers, offsets, strict=True):
        np.multiply(hashes, multiplier, out=permuted)
        permuted += offset
        row[non_empty] = np.minimum.reduceat(permuted, starts)
    return np.ascontiguousarray(signatures.T)


def bands_needed(similarity: float, rows_per_band: int, miss_probability: float) -> int:
    """Return the fewest bands that miss a pair at ``similarity`` with at most the given rate."""
    if similarity >= 1:
        return 1
    return math.ceil(
        math.log(miss_probability) / math.log1p(-(similarity**rows_per_band))
    )


def min_required_matches(
    n_compared: int, similarity: float, miss_probability: float
) -> int:
    """Return how many of ``n_compared`` MinHash values must match to keep a candidate pair.

    A pair is kept if its posterior probability of reaching ``similarity`` is at least
    ``miss_probability``. Under a uniform prior, m matches out of n give the posterior
    Beta(m + 1, n - m + 1), whose mass above s equals the probability of at most m successes in
    n + 1 trials with success probability s.
    """
    if similarity >= 1:
        return n_compared
    trials = n_compared + 1
    log_hit = math.log(similarity)
    log_miss = math.log1p(-similarity)
    binomial_pmf = (
        math.exp(math.log(math.comb(trials, m)) + m * log_hit + (trials - m) * log_miss)
        for m in range(n_compared)
    )
    return sum(posterior < miss_probability for posterior in accumulate(binomial_pmf))


class SequentialTest:
    """Compares signatures in batches, pruning a pair once it is unlikely to reach the threshold.

    This is BayesLSH-Lite (Satuluri and Parthasarathy, 2012). ``miss_probability`` is split
    evenly across the batches.
    """

    def __init__(
        self, length: int, batch_size: int, similarity: float, miss_probability: float
    ):
        starts = range(0, length, batch_size)
        self.batches = [
            slice(start, min(start + batch_size, length)) for start in starts
        ]
        self.needed = [
            min_required_matches(batch.stop, similarity, miss_probability / len(starts))
            for batch in self.batches
        ]

    def survivors(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row indices of the signature pairs that pass every batch."""
        remaining = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch, min_matches in zip(self.batches, self.needed, strict=True):
            matches[remaining] += (
                left[remaining, batch] == right[remaining, batch]
            ).sum(axis=1)
            remaining = remaining[matches[remaining] >= min_matches]
        return remaining
