"""Apply byte-pair encoding (BPE) merges to a batch of words at once.

All words are stored in one array-backed doubly linked list. An inverted index maps each merge to
the positions where its token pair occurs. Merges are applied in rank order, vectorised across all
words, and only the pairs adjacent to a merged position are looked up and reindexed.
"""

import heapq
from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np

from footfall.llm.words import counts_to_offsets, changes

NO_MERGE = np.iinfo(np.int32).max


class MergeTable:
    """A lookup from token pair to merged token rank, covering every two-way split of each token."""

    def __init__(self, ranks: Mapping[bytes, int]):
        # An out-of-vocabulary sentinel id separates words and is never merged.
        self.gap = max(ranks.values()) + 1
        self.byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split]] * (self.gap + 1) + ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        pair_keys, merged_ranks = zip(
            *merges, ((self.gap + 1) ** 2, NO_MERGE), strict=True
        )
        self.pairs = np.array(pair_keys, np.int64)
        self.merged = np.array(merged_ranks, np.int32)

    def rank(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        pair_keys = np.int64(self.gap + 1) * left + right
        idx = self.pairs.searchsorted(pair_keys)
        return np.where(self.pairs[idx] == pair_keys, self.merged[idx], NO_MERGE)


class PairIndex:
    """A priority queue of pair start positions, keyed by merge rank at the time of insertion."""

    def __init__(self):
        self._positions: dict[int, bytearray] = defaultdict(bytearray)
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, positions: np.ndarray, ranks: np.ndarray) -> None:
        mergeable = ranks != NO_MERGE
        entries = np.sort(
            ranks[mergeable].astype(np.int64) << 32 | positions[mergeable]
        )
        ranks = entries >> 32
        packed = entries.astype(np.int32).tobytes()
        run_starts = np.flatnonzero(changes(ranks))
        offsets = [*(4 * run_starts).tolist(), len(packed)]
        for rank, start, end in zip(ranks[run_starts].tolist(), offsets, offsets[1:]):
            if rank not in self._positions:
                heapq.heappush(self._ranks, rank)
            self._positions[rank] += packed[start:end]

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions in ascending order."""
        rank = heapq.heappop(self._ranks)
        return rank, np.sort(np.frombuffer(self._positions.pop(rank), np.int32))


def replay_merges(
    words: Sequence[bytes], table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Encode ``words`` and return a flat token array with each word's offsets into it.

    The result is equivalent to repeatedly merging the lowest-ranked pair in each word, taking
    the leftmost on ties.
    """
    return _Replay(words, table).run()


class _Replay:
    def __init__(self, words: Sequence[bytes], table: MergeTable):
        self.table = table
        data = np.frombuffer(b"\0".join([b"", *words, b""]), np.uint8)
        self.gaps = counts_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        self.tokens = table.byte_tokens[data]
        self.tokens[self.gaps] = table.gap
        positions = np.arange(len(data), dtype=np.int32)
        self.previous = positions - 1
        self.next = positions + 1
        byte_pair_ranks = table.rank(table.byte_tokens[:, None], table.byte_tokens)
        self.pair_ranks = byte_pair_ranks[data, np.roll(data, -1)]
        self.pair_ranks[self.gaps] = self.pair_ranks[self.gaps - 1] = NO_MERGE
        self.index = PairIndex()
        self.index.add(positions, self.pair_ranks)

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        while self.index:
            rank, positions = self.index.pop()
            positions = positions[self.pair_ranks[positions] == rank]
            if len(positions):
                self._merge(rank, self._due(rank, positions))
                deferred = positions[self.pair_ranks[positions] == rank]
                if len(deferred):
                    self.index.add(deferred, self.pair_ranks[deferred])
        tokens = self.tokens[self.tokens >= 0]
        separator_idx = np.flatnonzero(tokens == self.table.gap)
        return np.delete(tokens, separator_idx), separator_idx - np.arange(
            len(separator_idx)
        )

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Return the positions that can be merged in one batch without changing the result."""
        word_idx = self.gaps.searchsorted(positions)
        is_first_in_word = changes(word_idx)
        if is_first_in_word.all():
            return positions
        # In a run of overlapping pairs, as in "aaaa", merge every other pair.
        idx = np.arange(len(positions))
        overlaps = self.previous[positions] == np.roll(positions, 1)
        mergeable = (idx - np.maximum.accumulate(np.where(overlaps, 0, idx))) % 2 == 0
        positions = positions[mergeable]
        is_first_in_word = is_first_in_word[mergeable]
        # If a merge creates a lower-ranked pair, defer the remaining merges in that word.
        successors = self.next[self.next[positions]]
        left = np.where(
            positions == np.roll(successors, 1),
            rank,
            self.tokens[self.previous[positions]],
        )
        new_ranks = np.minimum(
            self.table.rank(left, rank), self.table.rank(rank, self.tokens[successors])
        )
        n_blockers = np.cumsum(new_ranks < rank) - (new_ranks < rank)
        n_blockers_at_word_start = np.maximum.accumulate(
            np.where(is_first_in_word, n_blockers, 0)
        )
        return positions[n_blockers == n_blockers_at_word_start]

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.next[positions]
        successors = self.next[right_positions]
        self.tokens[positions], self.tokens[right_positions] = rank, -1
        self.pair_ranks[right_positions] = NO_MERGE
        self.next[positions], self.previous[successors] = successors, positions
        affected = np.column_stack([self.previous[positions], positions]).ravel()
        affected = affected[changes(affected)]
        ranks = self.table.rank(self.tokens[affected], self.tokens[self.next[affected]])
        self.pair_ranks[affected] = ranks
        self.index.add(affected, ranks)
