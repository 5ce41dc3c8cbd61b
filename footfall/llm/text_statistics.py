"""Language-independent text statistics used as features by the quality classifier."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from footfall.llm.words import Words, changes, owners

_CHARACTER_CLASSES = {
    "capital_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".,;:",
    "exclamation_share": "!?",
    "separator_share": "|<>=_~\\/",
    "symbol_share": "#$%&*+@^`[]{}",
}
_CLASS_OF_BYTE = bytes(
    sum(
        class_id
        for class_id, chars in enumerate(_CHARACTER_CLASSES.values(), 1)
        if chr(byte) in chars
    )
    for byte in range(256)
)
_SHORT_WORD_BYTES = 3
_HASH_BITS = np.uint64(40)

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_word_share",
    "commonest_word_share",
    "repeated_word_share",
    "repeated_triple_share",
    "repeated_line_share",
    "letter_evenness",
    *_CHARACTER_CLASSES,
)


def compute_text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. An empty text yields all zeros."""
    words = Words.of(texts)
    lines = Words.of(texts, separators=b"\n")
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    word_text_idx = owners(words.counts)
    lengths = words.ends - words.starts
    repeated_words, max_word_repeats = _count_repeats(words.hashes(), words.counts)
    trigrams, trigram_bounds = words.shingles(3)

    n_bytes = np.diff(words.text_bounds)
    n_classes = len(_CHARACTER_CLASSES) + 1
    classes = np.frombuffer(words.data.translate(_CLASS_OF_BYTE), np.uint8)
    classified_offsets = np.flatnonzero(classes)
    byte_text_idx = owners(
        np.diff(np.searchsorted(classified_offsets, words.text_bounds))
    )
    flat_idx = byte_text_idx * n_classes + classes[classified_offsets]
    class_counts = np.bincount(flat_idx, minlength=len(texts) * n_classes)

    return np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(np.bincount(word_text_idx, lengths, len(texts)) / n_words),
            np.log1p(words.counts / n_lines),
            np.bincount(word_text_idx, lengths <= _SHORT_WORD_BYTES, len(texts))
            / n_words,
            max_word_repeats / n_words,
            repeated_words / n_words,
            _count_repeats(trigrams, np.diff(trigram_bounds))[0] / n_words,
            _count_repeats(lines.hashes(), lines.counts)[0] / n_lines,
            _letter_evenness(words),
            class_counts.reshape(-1, n_classes)[:, 1:] / n_bytes[:, None],
        ]
    )


def _letter_evenness(words: Words) -> np.ndarray:
    """Return Simpson evenness (0 to 1) over a-z. Natural language scores far below random text."""
    data = np.frombuffer(words.data.lower(), np.uint8)
    letters = slice(ord("a"), ord("z") + 1)
    counts = np.zeros((len(words.counts), len(string.ascii_lowercase)))
    for row, (start, end) in zip(counts, pairwise(words.text_bounds), strict=True):
        row[:] = np.bincount(data[start:end], minlength=letters.stop)[letters]
    return (
        counts.sum(axis=1)
        * counts.mean(axis=1)
        / np.maximum(np.square(counts).sum(axis=1), 1)
    )


def _count_repeats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count duplicates per text, both in total and for the most frequent item."""
    text_idx = owners(counts)
    keys = np.sort(
        text_idx.view(np.uint64) << _HASH_BITS | hashes >> (np.uint64(64) - _HASH_BITS)
    )
    run_starts = np.flatnonzero(changes(keys))
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(
        max_repeats, text_idx[run_starts], np.diff(run_starts, append=len(keys)) - 1
    )
    return (
        counts - np.bincount(text_idx[run_starts], minlength=len(counts)),
        max_repeats,
    )
