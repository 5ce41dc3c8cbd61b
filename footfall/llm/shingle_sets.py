"""Word shingle sets for batches of texts: hashed for candidate generation, exact for verification.

A text's shingle set is its distinct word n-grams after ASCII lowercasing. A text with fewer than
n words has a single shingle containing all of them, and a text with no words has none.
"""

from fractions import Fraction
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.words import (
    WHITE_SPACE,
    Words,
    counts_to_offsets,
    changes,
    owners,
    ranges,
)


def hash_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes in ascending order."""
    shingles, bounds = Words.of(pc.ascii_lower(texts)).shingles(width)
    sorted_hashes = (np.sort(shingles[start:end]) for start, end in pairwise(bounds))
    return [hashes[changes(hashes)] for hashes in sorted_hashes]


def build_set_columns(docs: pa.RecordBatch, sets: list[np.ndarray]) -> dict:
    """Build ``doc_id``, ``doc_key``, ``n_shingles`` and ``set_key``, a 128-bit set fingerprint."""
    # Documents with no words get unique keys, so they match nothing and do not cause join skew.
    set_keys = [
        (
            blake2b(shingles, digest_size=16).digest()
            if len(shingles)
            else doc_key.tobytes()
        )
        for shingles, doc_key in zip(sets, docs["doc_key"].to_numpy(), strict=True)
    ]
    sizes = np.array([len(shingles) for shingles in sets])
    return {name: docs[name] for name in ("doc_id", "doc_key")} | {
        "n_shingles": sizes,
        "set_key": set_keys,
    }


def max_symmetric_difference(threshold: Fraction, size, other_size):
    """Return the largest symmetric difference at which two sets meet the Jaccard ``threshold``."""
    numerator, denominator = threshold.as_integer_ratio()
    return (size + other_size) * (denominator - numerator) // (denominator + numerator)


class ExactSets:
    """Collision-free, dictionary-encoded shingle sets. Each text must have at least one word."""

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, width: int, threshold: Fraction
    ):
        shingle_ids, counts = _encode_shingles(Words.of(pc.ascii_lower(texts)), width)
        entries = np.sort(owners(counts) << 32 | shingle_ids)
        text_idx, self.shingles = np.divmod(entries[changes(entries)], 1 << 32)
        self.sizes = np.bincount(text_idx)
        self.threshold = threshold
        self.bounds = counts_to_offsets(self.sizes)
        self._marks = np.zeros(shingle_ids.max() + 1, bool)
        # Each shingle flips one bit, so Hamming distance is a lower bound on symmetric difference.
        self._parities = np.zeros(
            (len(counts), 1 + int(self.sizes.mean()) // 32), np.uint64
        )
        block_idx, bit_idx = np.divmod(
            self.shingles % (64 * self._parities.shape[1]), 64
        )
        flat_idx = text_idx * self._parities.shape[1] + block_idx
        np.bitwise_xor.at(
            self._parities.ravel(), flat_idx, np.uint64(1) << bit_idx.view(np.uint64)
        )

    def links(
        self, text_idx: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates meeting the threshold with ``text_idx``, and intersection sizes."""
        max_diff = max_symmetric_difference(
            self.threshold, self.sizes[text_idx], self.sizes[candidates]
        )
        differing_bits = np.bitwise_count(
            self._parities.take(candidates, axis=0) ^ self._parities[text_idx]
        )
        passes_filter = differing_bits.sum(axis=1, dtype=np.int64) <= max_diff
        candidates = candidates[passes_filter]
        max_diff = max_diff[passes_filter]

        query_set = self.shingles[self.bounds[text_idx] : self.bounds[text_idx + 1]]
        sizes = self.sizes[candidates]
        self._marks[query_set] = True
        in_query = self._marks[self.shingles[ranges(self.bounds[candidates], sizes)]]
        self._marks[query_set] = False
        n_shared = np.diff(counts_to_offsets(in_query)[counts_to_offsets(sizes)])
        is_match = len(query_set) + sizes - 2 * n_shared <= max_diff
        return candidates[is_match], n_shared[is_match]


def _encode_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle ids, concatenated in text order, and the shingle count per text."""
    buffers = counts_to_offsets(words.ends - words.starts), words.data.translate(
        None, WHITE_SPACE
    )
    counts = words.counts
    text_starts = words.bounds[:-1] + (width - 1) * np.arange(len(counts))
    padded_ids = np.full(len(words.starts) + (width - 1) * len(counts), -1, np.int32)
    padded_ids[ranges(text_starts, counts)] = _dictionary_encode(
        pa.large_binary(), len(words.starts), *buffers
    )
    n_shingles = np.maximum(counts - width + 1, 1)
    shingles = np.lib.stride_tricks.sliding_window_view(padded_ids, width)[
        ranges(text_starts, n_shingles)
    ]
    return (
        _dictionary_encode(pa.binary(shingles[0].nbytes), len(shingles), shingles),
        n_shingles,
    )


def _dictionary_encode(data_type: pa.DataType, length: int, *buffers) -> np.ndarray:
    values = pa.Array.from_buffers(
        data_type, length, [None, *map(pa.py_buffer, buffers)]
    )
    return values.dictionary_encode().indices.to_numpy()
