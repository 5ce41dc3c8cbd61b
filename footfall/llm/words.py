"""Vectorized word tokenization and shingling, using flat NumPy arrays over UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\x0b\x0c\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective 64-bit mix with good avalanche behaviour."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def extend_hashes(prefix_hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend each polynomial hash in ``prefix_hashes`` by one word."""
    return prefix_hashes * _HASH_MULTIPLIER + word_hashes


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full-length n-gram ``word_hashes[i:i + width]``."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for offset in range(1, width):
        hashes = extend_hashes(hashes, word_hashes[offset : offset + count])
    return mix64(hashes)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for every ``i``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique 64-bit hashes and the inverse indices that reconstruct ``hashes``.

    Sorting values is several times faster than an argsort, so each index is packed into the low
    bits of its hash. Hashes that differ only in those bits are reordered by a second sort.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    keys = hashes & ~index_mask
    keys |= np.arange(len(hashes), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        order = order[np.argsort(sorted_hashes, stable=True)]
        sorted_hashes = hashes[order]
    is_run_start = changes(sorted_hashes)
    inverse = np.empty(len(hashes), np.int64)
    inverse[order] = np.cumsum(is_run_start) - 1
    return sorted_hashes[is_run_start], inverse


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, stored as offsets into one byte buffer.

    Word w is ``data[starts[w]:ends[w]]``; text t contains the words ``bounds[t]:bounds[t + 1]``.
    """

    data: bytes
    """The concatenated texts, each terminated by a newline."""
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Tokenize non-null texts on ``separators``, which must include the newline character."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"\n".join([*encoded, b""])
        text_bounds = counts_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
        in_word = data.translate(bytes(byte not in separators for byte in range(256)))
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(in_word, bool), prepend=False)
        )
        starts = boundaries[0::2].copy()
        ends = boundaries[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each word, in 8-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            return mix64(
                uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]
            )

        lengths = self.ends - self.starts
        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_chunks)
        chunk_idx = ranges(1, n_tail_chunks)
        tail_hashes = hash_chunks(
            self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx]
        ) + chunk_idx.view(np.uint64)
        hashes[long_words] += np.add.reduceat(
            mix64(tail_hashes), counts_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(extend_hashes(hashes, lengths.view(np.uint64)))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and each text's offsets.

        A shorter text yields one shingle of all its words; a text with no words yields none.
        """
        counts = self.counts
        padded_starts = self.bounds[:-1] + (width - 1) * np.arange(len(counts))
        padded = np.zeros(len(self.starts) + (width - 1) * len(counts), np.uint64)
        padded[ranges(padded_starts, counts)] = self.hashes()
        n_shingles = np.maximum(counts - width + 1, np.minimum(counts, 1))
        return hash_ngrams(padded, width)[
            ranges(padded_starts, n_shingles)
        ], counts_to_offsets(n_shingles)
