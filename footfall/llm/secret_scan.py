"""Detect and redact credentials in text.

Three regex patterns match known secret formats. Any other long token is reported if the
character-level models in ``randomness`` classify it as a random string rather than an identifier.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import make_text_udf
from footfall.llm.columns import pack_row, unpack_row, sanitized_text
from footfall.llm.randomness import ALPHABET, RandomnessModel

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
PLACEHOLDER = "<redacted>"

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX_PATTERN = re.compile(r"[0-9a-f]{32,}")
_MIN_PATTERN_TOKEN_LENGTH = 16

_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, evidence: double>>"

# Common source code words. Identifiers built from them are negative samples for any corpus.
CODE_WORDS = """
    abstract access account action adapter address application array async attribute auth base
    batch buffer builder button by cache callback category check child class click client code
    column command component config connection content context controller count create current
    data database default delete description directory document download element enabled error
    event exception execute factory field file filter find format from function get global group
    handler header helper http id image index initialize input instance interface is item json key
    layout length library line link list listener load local lock manager map max message method
    min model module name network new next node number object of offset on option order output
    package page parameter parse path position process product project property provider query
    queue read remove render request resource response result row schema search server service
    session set settings size source start state status stream string style system table target
    task template test text thread time timeout to total type update url user util validate value
    version view widget window with worker write zone
""".split()

Span = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class Scanner:
    """Flags tokens of ``min_length`` or more characters as random if they score at least
    ``min_bits`` in total and ``min_bits_per_character`` on average. These thresholds do not
    affect the regex patterns."""

    model: RandomnessModel
    min_bits: float = 24.0
    min_bits_per_character: float = 1.0
    min_length: int = 16

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by kind."""
        spans_by_row = [[] for _ in range(len(texts))]
        min_token_length = max(min(self.min_length, _MIN_PATTERN_TOKEN_LENGTH), 1)
        token_regex = re.compile(f"[A-Za-z0-9+/_-]{{{min_token_length},}}")
        # A vectorised prefilter lets most texts skip the slower search for match positions.
        is_candidate = pc.match_substring_regex(
            texts, f"{token_regex.pattern}|(?i:{_ASSIGNMENT_PATTERN.pattern})"
        )
        tokens = []
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            text = texts[row].as_py()
            row_tokens = list(token_regex.finditer(text))
            spans_by_row[row].extend(_find_pattern_spans(text, row_tokens))
            tokens.extend(
                (row, token) for token in row_tokens if len(token[0]) >= self.min_length
            )
        scores = self.model.evidence([token[0] for _, token in tokens]).tolist()
        for (row, token), bits in zip(tokens, scores, strict=True):
            if bits >= max(self.min_bits, self.min_bits_per_character * len(token[0])):
                spans_by_row[row].append(("random", *token.span(), bits))
        return [
            sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))
            for spans in spans_by_row
        ]


def find_secrets(docs: DataFrame, scanner: Scanner) -> DataFrame:
    """Add a ``secrets`` array column with fields ``kind``, ``start``, ``end`` and ``evidence``.

    The kinds are ``assign`` (a value of 8 or more characters assigned to a name like "password"),
    ``access`` (a cloud access key id), ``hex`` (32 or more hex digits) and ``random``, the only
    kind that sets ``evidence``. Offsets are in code points and end-exclusive. Spans of different
    kinds may overlap. Null or empty text yields an empty array, and rows are scanned independently.
    Long texts are not truncated, empty input returns no rows, and an existing ``secrets`` column
    is overwritten.
    """
    return docs.withColumn(
        "secrets", make_text_udf(scanner.spans, _SPANS_SCHEMA)(sanitized_text())
    )


def redact_secrets(
    docs: DataFrame, scanner: Scanner, placeholder: str = PLACEHOLDER
) -> DataFrame:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping spans.

    Texts without secrets (including null and empty ones) are unchanged. Duplicate rows and all
    other columns are preserved, regardless of column name. Long texts are not truncated, and empty
    input returns no rows.
    """
    redact_udf = make_text_udf(partial(_redact_texts, scanner, placeholder), "string")
    packed_df = pack_row(
        docs, text=F.coalesce(redact_udf(sanitized_text()), F.col("text"))
    )
    return unpack_row(packed_df, "text").to(docs.schema.toNullable())


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 200, n_code_identifiers: int = 10_000
) -> DataFrame:
    """Generate training data (``sample``, ``is_random``) for a corpus with no labelled secrets.

    Negative samples are numbers, repeated characters and identifiers in common naming styles,
    built from ``CODE_WORDS`` and the words of up to ``max_documents`` distinct texts sampled by
    hash. Positive samples are digests of the same phrases, in encodings commonly used for keys.
    """
    hashed = docs.select(sanitized_text().alias("text")).withColumn(
        "hash", F.xxhash64("text")
    )
    sampled_hashes = (
        hashed.select("hash").distinct().orderBy("hash").limit(max_documents)
    )
    texts = hashed.join(F.broadcast(sampled_hashes), "hash").dropDuplicates(["hash"])
    words = F.regexp_extract_all(
        "text", F.lit(r"(?<![\w+/=-])[A-Za-z]++(?![\w+/=-])"), 0
    )
    corpus_phrases = (
        texts.select(words.alias("words"))
        .select(
            "words",
            F.explode(F.sequence(F.lit(1), F.size("words") + 1, F.lit(3))).alias("at"),
        )
        .select(
            F.lower(F.array_join(F.slice("words", F.col("at"), 3), " ")).alias("phrase")
        )
    )
    word_indices = (
        F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(CODE_WORDS))).cast("int")
        for i in range(3)
    )
    code_words = F.split(F.lit(" ".join(CODE_WORDS)), " ")
    code_phrases = docs.sparkSession.range(n_code_identifiers).select(
        F.concat_ws(" ", *(F.get(code_words, idx) for idx in word_indices))
    )
    phrase = F.col("phrase")
    samples = F.stack(
        F.lit(2),
        _format_identifier(phrase),
        F.lit(False),
        _random_string(phrase),
        F.lit(True),
    )
    return corpus_phrases.union(code_phrases).select(
        samples.alias("sample", "is_random")
    )


def _choose_style(phrase: Column, *styles: Column) -> Column:
    return F.elt(
        (F.pmod(F.xxhash64(phrase), F.lit(len(styles))) + 1).cast("int"), *styles
    )


def _format_identifier(phrase: Column) -> Column:
    def join_words(words: Column, separator: str) -> Column:
        return F.replace(words, F.lit(" "), F.lit(separator))

    number = F.crc32(phrase).cast("string")
    return _choose_style(
        phrase,
        *(join_words(phrase, separator) for separator in ("", "_", "-", "/")),
        *(join_words(F.upper(phrase), separator) for separator in ("", "_")),
        *(join_words(F.initcap(phrase), separator) for separator in ("", "_")),
        F.concat(
            F.left(phrase, F.lit(1)),
            F.substr(join_words(F.initcap(phrase), ""), F.lit(2)),
        ),
        F.concat(join_words(phrase, ""), F.right(number, F.lit(3))),
        F.concat_ws(
            "/",
            join_words(phrase, "-"),
            F.right(number, F.lit(4)),
            join_words(phrase, "_"),
        ),
        F.regexp_replace(number, r"(\d{3})\B", "$1-"),
        F.concat(F.reverse(number), number),
        F.repeat(
            F.substr(F.lit(ALPHABET), F.crc32(phrase) % len(ALPHABET) + 1, F.lit(1)), 16
        ),
    )


def _random_string(phrase: Column) -> Column:
    digest = F.sha2(phrase, 256)
    base64 = F.substring(F.base64(F.unhex(digest)), 1, 42)
    alphanumeric = F.translate(base64, "+/", "")
    return _choose_style(
        phrase,
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.lower(alphanumeric),
        F.upper(alphanumeric),
    )


def _find_pattern_spans(text: str, tokens: list[re.Match]) -> Iterator[Span]:
    for match in _ASSIGNMENT_PATTERN.finditer(text):
        if len(match[2]) >= _MIN_ASSIGNED_VALUE_LENGTH:
            yield "assign", *match.span(), None
    for token in tokens:
        for kind, pattern in (("access", _ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
            for match in pattern.finditer(text, *token.span()):
                yield kind, *match.span(), None


def _redact_texts(
    scanner: Scanner, placeholder: str, texts: pa.Array
) -> list[str | None]:
    """Return the redacted texts, with None for those that contain no secrets."""

    def redact(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end, _ in spans:
            if start >= cursor:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return placeholder.join([*parts, text[cursor:]])

    texts_with_spans = zip(texts, scanner.spans(texts), strict=True)
    return [
        redact(text.as_py(), spans) if spans else None
        for text, spans in texts_with_spans
    ]
