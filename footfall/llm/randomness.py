"""Distinguish random strings from ordinary identifiers using two character-level Markov models."""

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.words import counts_to_offsets, ranges

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Pads the start of each string and replaces any character outside the alphabet.
_BOUNDARY = "^"
_SYMBOLS = len(ALPHABET) + 1
_CODES = bytes(ALPHABET.find(chr(byte)) + 1 for byte in range(256))

# Pseudo-count given to the next lower-order model when smoothing a context's counts.
_PRIOR_STRENGTH = 100
# Uniform weight mixed into every distribution, so that no single character decides the result.
_UNIFORM_SHARE = 0.01


@dataclass(frozen=True)
class RandomnessModel:
    """Table of log2 P(character | context, random) - log2 P(character | context, ordinary)."""

    log_ratios: np.ndarray

    def evidence(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's log-likelihood ratio in bits. Positive values favour random."""
        order = self.log_ratios.ndim - 1
        lengths = np.fromiter(map(len, strings), np.int64)
        codes = _encode_text("".join(_BOUNDARY * order + text for text in strings))
        starts = ranges(counts_to_offsets(lengths + order)[:-1], lengths)
        char_scores = self.log_ratios[
            tuple(codes[starts + i] for i in range(order + 1))
        ]
        return np.bincount(
            np.repeat(np.arange(len(strings)), lengths), char_scores, len(strings)
        )


def train_randomness_model(samples: DataFrame, order: int = 2) -> RandomnessModel:
    """Fit both models to ``samples``, with a string column ``sample`` and a label ``is_random``.

    ``order`` is the context length in characters. Rows containing nulls are ignored, and a class
    with no samples gets a uniform model. N-grams are counted in Spark; the alphabet size bounds
    the number of rows collected to the driver.
    """
    if not 0 <= order <= 3:
        raise ValueError("order must be from 0 to 3")
    cleaned = F.regexp_replace("sample", f"[^{re.escape(ALPHABET)}]", _BOUNDARY)
    padded = F.concat(F.lit(_BOUNDARY * order), cleaned)
    ngrams = F.regexp_extract_all(padded, F.lit(f"(?=(.{{{order + 1}}}))"), 1)
    ngram_counts = (
        samples.select(F.col("is_random").cast("int"), F.explode(ngrams))
        .toDF("label", "gram")
        .where(F.col("label").isin(0, 1))
        .groupBy("label", "gram")
        .count()
        .toArrow()
    )
    counts = np.zeros((2, *[_SYMBOLS] * (order + 1)))
    codes = _encode_text("".join(ngram_counts["gram"].to_pylist())).reshape(
        -1, order + 1
    )
    counts[(ngram_counts["label"].to_numpy(), *codes.T)] = ngram_counts[
        "count"
    ].to_numpy()
    ordinary_probs, random_probs = (
        (1 - _UNIFORM_SHARE) * _smooth_counts(class_counts) + _UNIFORM_SHARE / _SYMBOLS
        for class_counts in counts
    )
    return RandomnessModel(np.log2(random_probs / ordinary_probs).astype(np.float32))


def _encode_text(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("ascii", "replace").translate(_CODES), np.uint8)


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    lower_order_probs = (
        _smooth_counts(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    context_totals = counts.sum(axis=-1, keepdims=True)
    return (counts + _PRIOR_STRENGTH * lower_order_probs) / (
        context_totals + _PRIOR_STRENGTH
    )
