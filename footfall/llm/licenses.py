"""Detect licence notices with MinHash LSH over text windows and exact shingle containment.

Templates are bucketed into length classes of up to 1, 2, 4, ... shingles. For a class of length L,
each text is split into sliding windows of 3L shingles with stride L, so any passage of up to 2L
shingles fits entirely in one window. A window that contains enough of a template has a known lower
bound on its Jaccard similarity to it, and each class uses enough bands for the two to collide with
the configured probability. Each candidate is then verified by counting the template's shingles in
the passages that start in that window.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.batches import make_text_udf
from footfall.llm.columns import sanitized_text
from footfall.llm.license_templates import TEMPLATES
from footfall.llm.minhash import bands_needed, compute_signatures
from footfall.llm.words import Words, counts_to_offsets, extend_hashes, ranges
from footfall.operators.joins import fits_broadcast

ROWS_PER_BAND = 2
WINDOW_STRIDES = 3
MIN_NOTICE_WORDS = 12

_WINDOWS_PER_BATCH = 1024
_SEPARATORS = bytes(
    set(range(128)) - set((string.ascii_letters + string.digits).encode())
)
_REQUIRED_PHRASE_PATTERN = re.compile(r"\[\[(.*?)\]\]", re.DOTALL)
_MATCHES_SCHEMA = (
    "array<struct<license: string, start: long, end: long, containment: double>>"
)


class Match(NamedTuple):
    license: str
    start: int
    end: int
    containment: float


class _Hit(NamedTuple):
    """A verified passage, in word offsets with ``end`` exclusive. The best hit sorts last."""

    surplus: int
    """Match score: the number of matched template words minus the number of missing shingles."""
    containment: float
    license: str
    start: int
    end: int


@dataclass(frozen=True)
class _Template:
    """The match criteria for one licence template, in shingles of ``width`` words."""

    license: str
    width: int
    length: int
    shingles: np.ndarray
    essential: np.ndarray
    needed: int
    reach: int
    """Maximum length of a matching passage, in shingles."""

    @classmethod
    def of(
        cls, license: str, text: str, containment: float, shingle_words: int
    ) -> "_Template":
        words = _normalise_words(
            pa.array([text, *_REQUIRED_PHRASE_PATTERN.findall(text)])
        )
        width = min(shingle_words, int(words.counts[0]))
        if not width or (words.counts < width).any():
            raise ValueError(
                f"a template of {license} has no words, or marks less than a shingle"
            )
        hashes, bounds = words.shingles(width)
        length = int(bounds[1])
        shingles = np.unique(hashes[:length])
        required = hashes[length:]
        if words.counts[0] < MIN_NOTICE_WORDS:
            return cls(
                license, width, length, shingles, required, len(shingles), length
            )
        min_matches = math.ceil(round(containment * len(shingles), 9))
        return cls(license, width, length, shingles, required, min_matches, 2 * length)

    def hits(
        self, text_shingles: np.ndarray, offset: int, stride: int
    ) -> Iterator[_Hit]:
        """Yield the matches that start within ``text_shingles[offset:offset + stride]``."""
        window = text_shingles[offset : offset + stride + self.reach]
        nearest = self.shingles.take(self.shingles.searchsorted(window), mode="clip")
        positions = np.flatnonzero(nearest == window)
        for i in range(len(positions) - self.needed + 1):
            if positions[i] >= stride:
                break
            in_span = positions[i : positions.searchsorted(positions[i] + self.reach)]
            matched, first_idx = np.unique(window[in_span], return_index=True)
            if len(matched) >= self.needed and set(self.essential).issubset(matched):
                score = 2 * len(matched) - len(self.shingles) + self.width - 1
                start = offset + int(in_span[0])
                end = offset + int(in_span[first_idx.max()]) + self.width
                yield _Hit(
                    score, len(matched) / len(self.shingles), self.license, start, end
                )


class LicenseIndex:
    """An LSH index over ``templates``, a mapping from each licence to its notice texts.

    Shingles are n-grams of ``shingle_words`` words, ignoring case and punctuation. A shorter
    template is a single shingle. A notice matches a passage of up to twice its length that contains
    at least the ``containment`` fraction of its distinct shingles, including all those marked as
    required ``[[like this one]]``. A name or tag of fewer than ``MIN_NOTICE_WORDS`` words must
    match in full. The false negative rate of the banding is at most ``miss_probability``. The index
    is sent to every task.
    """

    def __init__(
        self,
        templates: Mapping[str, Sequence[str]] = TEMPLATES,
        containment: float = 0.8,
        shingle_words: int = 3,
        miss_probability: float = 1e-6,
    ):
        if not (0 < containment <= 1 and 0 < miss_probability < 1):
            raise ValueError(
                "containment must be in (0, 1] and miss_probability in (0, 1)"
            )
        length_classes = defaultdict(list)
        for name, texts in templates.items():
            for template in (
                _Template.of(name, t, containment, shingle_words) for t in texts
            ):
                length_classes[
                    template.width, 1 << (template.length - 1).bit_length()
                ].append(template)
        self.tables = defaultdict(list)
        for (width, stride), class_templates in length_classes.items():
            self.tables[width].append(
                _BandTable(class_templates, stride, miss_probability)
            )
        # A bitmap over the low hash bits of template shingles filters out most text positions.
        shingle_sets = [
            table.shingles for tables in self.tables.values() for table in tables
        ]
        self.marks = np.zeros(
            1 << min((sum(map(len, shingle_sets)) * 256).bit_length(), 24), bool
        )
        for shingles in shingle_sets:
            self.marks[self._mark(shingles)] = True

    @classmethod
    def from_table(cls, templates: DataFrame, **options) -> "LicenseIndex":
        """Build an index from a small ``license``/``text`` table, skipping rows with nulls."""
        valid_rows = templates.select("license", "text").dropna()
        by_license = defaultdict(list)
        if not fits_broadcast(valid_rows):
            raise ValueError("the templates are too large to be sent to every task")
        for name, text in sorted(valid_rows.distinct().collect()):
            by_license[name].append(text)
        return cls(by_license, **options)

    def matches(self, texts: pa.Array) -> list[list[Match]]:
        words = _normalise_words(texts)
        hits = defaultdict(set)
        for width, tables in self.tables.items():
            shingles, bounds = words.shingles(width)
            positions = np.flatnonzero(self.marks[self._mark(shingles)])
            for table in tables:
                for text_idx, start, template in table.collisions(
                    shingles, bounds, positions
                ):
                    text_shingles = shingles[bounds[text_idx] : bounds[text_idx + 1]]
                    hits[text_idx].update(
                        template.hits(text_shingles, start, table.stride)
                    )
        return [
            _resolve_hits(words, text_idx, hits[text_idx]) if hits.get(text_idx) else []
            for text_idx in range(len(texts))
        ]

    def _mark(self, shingles: np.ndarray) -> np.ndarray:
        return shingles.view(np.int64) & (len(self.marks) - 1)


def find_licenses(docs: DataFrame, index: LicenseIndex | None = None) -> DataFrame:
    """Add ``license_matches``, an array of (``license``, ``start``, ``end``, ``containment``).

    Matches are in text order. Offsets are in code points, with ``end`` exclusive. When matches
    overlap, such as those for two versions of a licence, the one with the most matched and fewest
    missing shingles is kept. Null or empty text yields an empty array. Rows are scanned
    independently, without a shuffle.
    Long texts are not truncated, empty input gives empty output, and added columns overwrite
    existing columns of the same name.
    """
    match_udf = make_text_udf((index or LicenseIndex()).matches, _MATCHES_SCHEMA)
    return docs.withColumn("license_matches", match_udf(sanitized_text()))


def _resolve_hits(words: Words, text_idx: int, hits: set[_Hit]) -> list[Match]:
    """Select the best non-overlapping hits and convert their offsets to code points."""
    byte_offset = words.text_bounds[text_idx]
    first_word = words.bounds[text_idx]
    data = np.frombuffer(words.data, np.uint8)[
        byte_offset : words.text_bounds[text_idx + 1]
    ]
    char_offsets = counts_to_offsets(data >> 6 != 0b10)
    covered = np.zeros(words.counts[text_idx], bool)
    matches = []
    for hit in sorted(
        hits, key=lambda h: (*h[:3], h.start - h.end, -h.start), reverse=True
    ):
        if not covered[hit.start : hit.end].any():
            covered[hit.start : hit.end] = True
            start = words.starts[first_word + hit.start]
            end = words.ends[first_word + hit.end - 1]
            span = char_offsets[[start - byte_offset, end - byte_offset]].tolist()
            matches.append(Match(hit.license, *span, hit.containment))
    return sorted(matches, key=lambda match: match.start)


class _BandTable:
    """The LSH band keys of all templates with the same shingle width and length class."""

    def __init__(
        self, templates: Sequence[_Template], stride: int, miss_probability: float
    ):
        self.templates = templates
        self.stride = stride
        self.width = WINDOW_STRIDES * stride
        min_jaccard = min(
            t.needed / (self.width + len(t.shingles) - t.needed) for t in templates
        )
        self.bands = bands_needed(min_jaccard, ROWS_PER_BAND, miss_probability)
        shingle_sets = [template.shingles for template in templates]
        self.shingles = np.unique(np.concatenate(shingle_sets))
        keys = self._keys(
            np.concatenate(shingle_sets), np.array([len(s) for s in shingle_sets])
        ).ravel()
        order = np.argsort(keys)
        self.keys, self.owners = keys[order], order // self.bands

    def collisions(
        self, shingles: np.ndarray, bounds: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int, _Template]]:
        """Yield (text index, window offset, template) for band collisions around ``positions``.

        A window with no template shingle cannot share a MinHash value with a template, so its
        signature is not computed.
        """
        nearest = self.shingles.take(
            self.shingles.searchsorted(shingles[positions]), mode="clip"
        )
        positions = positions[nearest == shingles[positions]]
        text_idx = np.searchsorted(bounds, positions, "right") - 1
        steps = (positions - bounds[text_idx])[:, None] // self.stride - np.arange(
            WINDOW_STRIDES
        )
        all_starts = np.unique(
            bounds[text_idx][:, None] + np.maximum(steps, 0) * self.stride
        )
        for batch_start in range(0, len(all_starts), _WINDOWS_PER_BATCH):
            starts = all_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            text_idx = np.searchsorted(bounds, starts, "right") - 1
            ends = np.minimum(starts + self.width, bounds[text_idx + 1])
            keys = self._keys(
                shingles[ranges(starts, ends - starts)], ends - starts
            ).ravel()
            key_starts = self.keys.searchsorted(keys)
            matched = np.flatnonzero(self.keys.take(key_starts, mode="clip") == keys)
            counts = (
                self.keys.searchsorted(keys[matched], "right") - key_starts[matched]
            )
            window_idx = np.repeat(matched // self.bands, counts)
            template_idx = self.owners[ranges(key_starts[matched], counts)]
            window_idx, template_idx = np.divmod(
                np.unique(window_idx << 32 | template_idx), 1 << 32
            )
            offsets = starts - bounds[text_idx]
            templates = (self.templates[t] for t in template_idx)
            yield from zip(
                text_idx[window_idx].tolist(),
                offsets[window_idx].tolist(),
                templates,
                strict=True,
            )

    def _keys(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        signatures = compute_signatures(
            shingles, counts_to_offsets(sizes), self.bands * ROWS_PER_BAND
        )
        keys = np.arange(self.bands, dtype=np.uint64)
        for row in range(ROWS_PER_BAND):
            keys = extend_hashes(keys, signatures[:, row::ROWS_PER_BAND])
        return keys


def _normalise_words(texts: pa.Array) -> Words:
    """Tokenise texts into lowercase alphanumeric words, preserving character offsets."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pN\x00-\x7f]", " ")
    return Words.of(pc.utf8_lower(cleaned), _SEPARATORS)
