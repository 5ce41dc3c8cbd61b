"""Deduplicate passages across documents using seed-and-extend matching.

1. Winnowing (Schleimer et al., 2003): each window of ``min_words`` words selects the word n-gram
   with the smallest hash as its anchor, so identical windows select identical anchors.
2. An anchor that occurs in multiple documents is a seed. Each seed carries its context: the words
   of the windows that selected it.
3. Each seed is joined only to the anchor's first occurrence, so a passage in a million documents
   costs a million comparisons. The match is extended word by word in both directions.
4. Windows not covered by a match may still be duplicated among later documents. These are matched
   on their full text, which makes the result exact.
5. Overlapping matches are merged into maximal repeats and removed.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import to_list_array, map_slices
from footfall.llm.columns import select_keyed_docs
from footfall.llm.steps import Materialiser, materialise_result, working_tables
from footfall.llm.words import Words, changes, ranges, hash_ngrams
from footfall.operators.joins import salted_join

_SEED_SCHEMA = "doc_id long, doc_key long, anchor long, start int, lead int, length int, context string"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "repeats array<struct<start: long, end: long>>"
)


def remove_repeats(
    docs: DataFrame, min_words: int = 50, anchor_words: int | None = None
) -> DataFrame:
    """Remove every sequence of ``min_words`` words also found in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` (before removal),
    ``n_removed`` and ``repeats``, the removed word ranges (zero-based, end-exclusive).
    Matching uses the original input and compares words byte for byte. Null text becomes an empty
    string. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. ``anchor_words`` (default: half of ``min_words``) only affects
    performance. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """
    anchor_words = anchor_words or max(min_words // 2, 1)
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be between 1 and min_words")
    winnowing = Winnowing(min_words, anchor_words)
    keyed_docs = select_keyed_docs(docs)
    with working_tables(docs.sparkSession) as materialise:
        with working_tables(docs.sparkSession) as materialise_for_seeding:
            docs_with_id = keyed_docs.where(F.col("doc_id").isNotNull())
            seeds = materialise(
                _find_seeds(docs_with_id, winnowing, materialise_for_seeding)
            )
        extended = materialise(_extend_seeds(seeds, materialise))
        matches = extended.where(
            (F.col("first_id") < F.col("doc_id"))
            & (F.col("to") - F.col("from") >= min_words)
        )
        matches = matches.unionByName(
            _match_later_occurrences(extended, min_words, materialise),
            allowMissingColumns=True,
        )
        start = F.col("start").cast("long")
        packed_span = F.shiftleft(start + F.col("from"), 32) + start + F.col("to")
        doc_matches = materialise_result(
            matches.groupBy("doc_id", "doc_key").agg(
                F.collect_set(packed_span).alias("matches")
            )
        )
    return map_slices(
        keyed_docs.join(doc_matches, ["doc_id", "doc_key"], "left"),
        _remove_repeat_spans,
        _RESULT_SCHEMA,
    )


@dataclass(frozen=True)
class Anchors:
    """Ordered anchors for a batch of texts. Positions are word offsets into the whole batch."""

    hashes: np.ndarray
    positions: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray


@dataclass(frozen=True)
class Winnowing:
    window_words: int
    anchor_words: int

    def anchors(self, words: Words) -> Anchors:
        hashes = hash_ngrams(words.hashes(), self.anchor_words)
        n_candidates = self.window_words - self.anchor_words + 1
        n_windows = max(len(hashes) - n_candidates + 1, 0)
        # Pack the offset into the low bits so the minimum is the leftmost smallest n-gram hash.
        offset_mask = np.uint64((1 << n_candidates.bit_length()) - 1)
        ranks = hashes & ~offset_mask
        minima = ranks[:n_windows].copy()
        for offset in range(1, n_candidates):
            np.minimum(
                minima,
                ranks[offset : offset + n_windows] | np.uint64(offset),
                out=minima,
            )
        windows = ranges(
            words.bounds[:-1], np.maximum(words.counts - self.window_words + 1, 0)
        )
        positions = windows + (minima[windows] & offset_mask).view(np.int64)
        is_first = changes(positions)
        ends = windows[np.roll(is_first, -1)] + self.window_words
        return Anchors(
            hashes[positions[is_first]].view(np.int64),
            positions[is_first],
            windows[is_first],
            ends,
        )


def _find_seeds(
    docs: DataFrame, winnowing: Winnowing, materialise: Materialiser
) -> DataFrame:
    """Find occurrences of shared anchors. Contexts are extracted only for these anchors."""
    doc_anchors = map_slices(
        docs, partial(_list_anchors, winnowing), "doc_key long, anchors array<long>"
    )
    anchors = materialise(doc_anchors).select(
        "doc_key", F.explode("anchors").alias("anchor")
    )
    shared_anchors = materialise(
        anchors.groupBy("anchor").agg(F.count("*").alias("n_rows")).where("n_rows > 1")
    )
    seed_anchors = materialise(
        salted_join(anchors, shared_anchors, "anchor", how="left_semi")
        .groupBy("doc_key")
        .agg(F.collect_set("anchor").alias("anchors"))
    )
    return map_slices(
        docs.join(seed_anchors, "doc_key"),
        partial(_extract_contexts, winnowing),
        _SEED_SCHEMA,
    )


def _extend_seeds(seeds: DataFrame, materialise: Materialiser) -> DataFrame:
    """Find each seed's context range [``from``, ``to``) matching its anchor's first occurrence."""
    # Most anchors have the same context in every occurrence; omit it to avoid shuffling it again.
    context_hash = F.xxhash64("context")
    first = F.min(F.struct("doc_id", "lead", "context"))
    context_if_varied = F.when(
        F.min(context_hash) < F.max(context_hash), first["context"]
    )
    first_occurrences = materialise(
        seeds.groupBy("anchor").agg(
            first.withField("context", context_if_varied).alias("first"),
            F.count("*").alias("n_rows"),
        )
    )
    split_contexts = _split_context("context", "lead"), _split_context(
        "first.context", "first.lead"
    )
    left_length, right_length = map(_common_prefix_length, *split_contexts)
    differs = F.col("context") != F.col("first.context")
    return salted_join(seeds, first_occurrences, "anchor").select(
        "doc_id",
        "doc_key",
        "start",
        F.col("first.doc_id").alias("first_id"),
        F.when(differs, F.col("lead") - left_length).otherwise(0).alias("from"),
        F.when(differs, F.col("lead") + right_length)
        .otherwise(F.col("length"))
        .alias("to"),
        F.when(differs, F.col("context")).alias("context"),
    )


def _split_context(context_col: str, lead_col: str) -> tuple[Column, Column]:
    """Split a context into the words before the anchor (reversed) and the remaining words."""
    words = F.split(context_col, " ")
    return F.reverse(F.slice(words, 1, F.col(lead_col))), F.slice(
        words, F.col(lead_col) + 1, F.size(words)
    )


def _common_prefix_length(a: Column, b: Column) -> Column:
    equal = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(equal, False), False) - 1


def _match_later_occurrences(
    extended: DataFrame, min_words: int, materialise: Materialiser
) -> DataFrame:
    """Find duplicate windows that are not covered by their anchor's first occurrence."""
    offset, words = F.col("offset"), F.col("words")
    windows = (
        extended.where(F.col("context").isNotNull())
        .withColumn("words", F.split("context", " "))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.size(words) - min_words))
        )
        .where((offset < F.col("from")) | (offset + min_words > F.col("to")))
        .select(
            "doc_id",
            "doc_key",
            "start",
            offset.alias("from"),
            (offset + min_words).alias("to"),
            F.array_join(F.slice(words, offset + 1, min_words), " ").alias("window"),
        )
    )
    occurrences = windows.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n_rows")
    )
    duplicates = materialise(occurrences.where("n_rows > 1"))
    return salted_join(windows, duplicates, "window").where(
        F.col("first_id") < F.col("doc_id")
    )


def _list_anchors(winnowing: Winnowing, docs: pa.RecordBatch) -> dict:
    words = Words.of(docs["text"])
    anchors = winnowing.anchors(words)
    doc_idx = np.searchsorted(words.bounds, anchors.positions, "right") - 1
    hashes = anchors.hashes[np.lexsort((anchors.hashes, doc_idx))]
    is_first = changes(hashes) | changes(doc_idx)
    bounds = np.searchsorted(doc_idx[is_first], np.arange(len(docs) + 1))
    return {
        "doc_key": docs["doc_key"],
        "anchors": to_list_array(hashes[is_first], bounds),
    }


def _extract_contexts(winnowing: Winnowing, docs: pa.RecordBatch) -> dict:
    words = Words.of(docs["text"])
    anchors = winnowing.anchors(words)
    is_seed = np.isin(anchors.hashes, docs["anchors"].flatten().to_numpy())
    starts = anchors.context_starts[is_seed]
    ends = anchors.context_ends[is_seed]
    doc_idx = np.searchsorted(words.bounds, starts, "right") - 1
    spans = zip(
        words.starts[starts].tolist(), words.ends[ends - 1].tolist(), strict=True
    )
    return {
        "doc_id": docs["doc_id"].take(doc_idx),
        "doc_key": docs["doc_key"].take(doc_idx),
        "anchor": anchors.hashes[is_seed],
        "start": starts - words.bounds[doc_idx],
        "lead": anchors.positions[is_seed] - starts,
        "length": ends - starts,
        "context": [b" ".join(words.data[start:end].split()) for start, end in spans],
    }


def _merge_matches(matches: np.ndarray) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent bit-packed matches into (start, end) intervals."""
    sorted_matches = np.sort(matches)
    starts = sorted_matches >> 32
    max_ends = np.maximum.accumulate(sorted_matches & 0xFFFFFFFF)
    is_first = np.concatenate([[True], starts[1:] > max_ends[:-1]])
    return list(
        zip(
            starts[is_first].tolist(),
            max_ends[np.roll(is_first, -1)].tolist(),
            strict=True,
        )
    )


def _remove_repeat_spans(docs: pa.RecordBatch) -> dict:
    """Remove each repeated span along with its trailing whitespace."""
    words = Words.of(docs["text"])
    texts, repeats = [], []
    for matches, (word_start, word_end), (text_start, text_end) in zip(
        docs["matches"],
        pairwise(words.bounds),
        pairwise(words.text_bounds),
        strict=True,
    ):
        spans = _merge_matches(matches.values.to_numpy()) if matches.is_valid else []
        offsets = np.append(words.starts[word_start:word_end], text_end - 1)
        bounds = [
            text_start,
            *(offsets[word_idx] for span in spans for word_idx in span),
            text_end - 1,
        ]
        texts.append(
            b"".join(
                words.data[a:b] for a, b in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
        repeats.append(spans)
    return {
        "doc_id": docs["doc_id"],
        "text": texts,
        "n_words": words.counts,
        "n_removed": [sum(end - start for start, end in spans) for spans in repeats],
        "repeats": repeats,
    }
