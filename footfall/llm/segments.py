"""Pigeonhole filter for set similarity joins (Deng, Li, Wen and Feng, 2015).

The shingle universe is partitioned into segments by hash, splitting each set into one subset per
segment. Two similar sets differ in at most H shingles. If each segment gets 0, 1 or 2 probes, H + 1
in total, then some segment differs in fewer shingles than it has probes. The first probe finds an
identical subset, and the second finds a subset with one shingle added or removed, using one-deletion
neighbourhoods. Any such allocation finds every similar pair, so each set uses the cheapest.

Sets are only comparable under the same partitioning, and H grows with set size. Band b is the
partitioning for pairs whose larger set has more than 2^(b-1) and at most 2^b shingles.
"""

from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from footfall.llm.shingle_sets import max_symmetric_difference
from footfall.llm.words import counts_to_offsets, owners, ranges, mix64

# Extra segments beyond the required H + 1, so that a set can skip its empty and frequent subsets.
SPARE_PERCENT = 30


class Subsets(NamedTuple):
    """Parallel arrays of each subset's set index, segment index and even 64-bit key."""

    owner: np.ndarray
    segment: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class SegmentedSets:
    """Sets partitioned into segments, each according to one band."""

    subsets: Subsets
    sizes: np.ndarray
    """The number of shingles in each subset."""
    terms: np.ndarray
    """Each shingle's additive contribution to its subset's key, ordered by subset."""

    def deletions(self) -> Subsets:
        """Return the one-deletion neighbourhoods: every subset with each shingle removed in turn."""
        set_idx, segment_idx, keys = (
            np.repeat(values, self.sizes) for values in self.subsets
        )
        return Subsets(set_idx, segment_idx, keys - self.terms)


@dataclass(frozen=True)
class PartitionScheme:
    """Band and segment layout for a given Jaccard ``threshold``."""

    threshold: Fraction

    def bands(self, size: int) -> range:
        """Return the bands a set can match in, from its own to that of its largest possible match."""
        if not size:
            return range(0)
        return range(
            (size - 1).bit_length(), (self._largest_partner(size) - 1).bit_length() + 1
        )

    def probes_needed(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference with a matching set in ``band``, plus one."""
        max_match_size = min(self._largest_partner(size), 1 << band)
        return max_symmetric_difference(self.threshold, size, max_match_size) + 1

    def segments(self, band):
        """Return the segment count for a band, or for each band in an array."""
        max_size = 1 << band
        return (
            max_symmetric_difference(self.threshold, max_size, max_size)
            * (100 + SPARE_PERCENT)
            // 100
            + 1
        )

    def cut(self, sets: list[np.ndarray], bands: list[int]) -> SegmentedSets:
        """Partition each set of ascending hashes into the segments of its corresponding band."""
        shingles = np.concatenate([np.empty(0, np.uint64), *sets])
        bands = np.array(bands, np.int64)
        shingle_set_idx = owners(np.fromiter(map(len, sets), np.int64))
        n_segments = self.segments(bands)
        # Segments are hash ranges, so each subset's shingles are contiguous.
        shingle_segments = (shingles >> np.uint64(33)).view(np.int64) * n_segments[
            shingle_set_idx
        ] >> 31
        sizes = np.bincount(
            counts_to_offsets(n_segments)[shingle_set_idx] + shingle_segments,
            minlength=n_segments.sum(),
        )
        terms = mix64(shingles).view(np.int64) << 1
        set_idx = owners(n_segments)
        segment_idx = ranges(0, n_segments)
        segment_hashes = (
            mix64((bands[set_idx] << 40 | segment_idx).view(np.uint64)).view(np.int64)
            << 1
        )
        keys = segment_hashes + np.diff(
            counts_to_offsets(terms)[counts_to_offsets(sizes)]
        )
        return SegmentedSets(Subsets(set_idx, segment_idx, keys), sizes, terms)

    def _largest_partner(self, size: int) -> int:
        return size * self.threshold.denominator // self.threshold.numerator


def select_cheapest_probes(costs: np.ndarray, n_probes: int) -> np.ndarray:
    """Return a mask of the ``n_probes`` cheapest probes, given a row of two costs per segment.

    A segment's second probe requires its first. When the second is cheaper, both are assigned
    their mean cost, so greedy selection is optimal to within half a segment.
    """
    adjusted_costs = np.where(
        costs[:, 1:] < costs[:, :1], costs.mean(axis=1, keepdims=True), costs
    )
    selected = np.zeros(costs.size, bool)
    selected[np.argsort(adjusted_costs, axis=None, stable=True)[:n_probes]] = True
    return selected.reshape(costs.shape)
