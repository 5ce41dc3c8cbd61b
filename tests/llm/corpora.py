"""Small synthetic corpora and plain Python reference implementations of text processing."""

import hashlib
import random
import re
from itertools import combinations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal and output columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row group size score copies kept rate target node bucket n_rows doc_key identity label fold "
    "secrets matches anchors training n_words limits_2 Size _lane a.b"
).split()

# Synthetic edge cases: whitespace variants, other scripts, control characters and combining marks.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One  two\r\n",
    "no break space \x1cgroup \x85next\x00nul",
    "ÄÖÜ İstanbul ẞ ǅ 日本語のテキスト 🙂🙂 é it's we'LL 1234567 ½",
    "x" * 30_000,
    "la " * 30_000,
]

_SYLLABLES = "an ble de er ing is ka lo men na on ra st th tion ve".split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))

    return "".join(
        generate_word() + rng.choice([" "] * 12 + [". ", ", ", ".\n"])
        for _ in range(n_words)
    )


def make_near_duplicate_corpus() -> list[tuple]:
    """Build (id, text) rows for near-duplicate detection tests.

    Includes edited copies near the similarity threshold, a transitive chain, a shared passage,
    short texts, edge-case texts, and duplicate or null ids.
    """
    rng = random.Random(0)
    original, passage, long_doc = (
        generate_prose(rng, n).split() for n in (100, 60, 140)
    )

    def make_variant(n_edits: int) -> str:
        positions = rng.sample(range(len(original)), n_edits)
        return " ".join(
            f"x{rng.random()}" if i in positions else w for i, w in enumerate(original)
        )

    texts = [
        *(make_variant(rng.choice([1, 2, 2, 3, 3])) for _ in range(150)),
        *(
            " ".join(passage) + " " + generate_prose(rng, rng.randint(4, 30))
            for _ in range(150)
        ),
        *(" ".join(long_doc[start : start + 60]) for start in range(0, 80, 5)),
        *["a b c d e f g", "A B C D E F G h", "a b", "A\tb", "a b c", "É", "é"],
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))
    null_id_rows = [(None, "a b"), (None, "alone"), (None, None)]
    return [*rows, rows[0], (rows[1][0], "another text"), *null_id_rows]


def make_templated_pages(count: int, choices: int = 8) -> list[str]:
    """Generate pages from a 200-word template whose twelve slots each have ``choices`` values."""
    rng = random.Random(4)
    return [
        " ".join(
            f"s{n}-{rng.randrange(choices)}" if n % 16 == 8 else f"t{n}"
            for n in range(200)
        )
        for _ in range(count)
    ]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = tokenize_lowercase(text)
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def is_near_duplicate(a: set, b: set) -> bool:
    intersection_size = len(a & b)
    return bool(a) and 100 * intersection_size >= 80 * (
        len(a) + len(b) - intersection_size
    )


def brute_force_components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Compare all pairs and return each row's id, shingle count and minimum id in its component."""
    shingle_sets, components = [
        shingle_set(text, shingle_size) for _, text in rows
    ], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if components[a] != components[b] and is_near_duplicate(
            shingle_sets[a], shingle_sets[b]
        ):
            components = [
                components[a] if c == components[b] else c for c in components
            ]
    id_components = [
        (i, c) for (i, _), c in zip(rows, components, strict=True) if i is not None
    ]
    return sort_rows(
        (
            doc_id,
            len(shingles),
            min((i for i, c in id_components if c == component), default=None),
        )
        for (doc_id, _), shingles, component in zip(
            rows, shingle_sets, components, strict=True
        )
    )


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def table(rows) -> pa.Table:
    """Build an Arrow documents table from rows of id, text and optionally language and source."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    records = [
        dict(zip(DOCUMENT_SCHEMA.names, (*row, row[1] and len(row[1]) or 0)))
        for row in padded_rows
    ]
    return pa.Table.from_pylist(records, DOCUMENT_SCHEMA)


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    names = {name.lower(): name for name in CONFLICTING_COLUMNS}.values()
    return df.select("*", *(F.lit("theirs").alias(name) for name in names))


def read(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)
