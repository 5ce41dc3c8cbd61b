import random

import pytest

from footfall.llm.repeats import remove_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    sort_rows,
    with_conflicting_columns,
    words,
)
from tests.support import exhaustive, collect_rows


def brute_force_repeats(rows: list[tuple], width: int) -> list[tuple]:
    def ngrams(tokens: list[str]) -> list[tuple]:
        return [tuple(tokens[i : i + width]) for i in range(len(tokens) - width + 1)]

    min_doc_id = {}
    for doc_id, text in rows:
        for ngram in ngrams(words(text)) if doc_id is not None else []:
            min_doc_id[ngram] = min(min_doc_id.get(ngram, doc_id), doc_id)
    results = []
    for doc_id, text in rows:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(ngrams(tokens))
            if doc_id is not None and min_doc_id[ngram] < doc_id
        ]
        removed_indices = {start + k for start in starts for k in range(width)}
        remaining_words = [
            word for i, word in enumerate(tokens) if i not in removed_indices
        ]
        results.append((doc_id, len(tokens), len(removed_indices), remaining_words))
    return sort_rows(results)


@pytest.mark.parametrize(
    "widths", [(13, None), (6, 1), exhaustive((9, 9)), exhaustive((1, None))]
)
def test_remove_repeats_matches_brute_force(spark, widths):
    # A two-word vocabulary causes frequent anchor collisions, so most seeds only extend to partial matches.
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "b"], k=rng.randint(0, 70))) for _ in range(120)
    ]
    texts += [
        f"{i % 7} {texts[0]} {' '.join('cdefghijklm')} {i % 5} end" for i in range(40)
    ]
    rows = list(
        zip(
            rng.sample(range(-50, 500), 178),
            [*texts, *EDGE_CASE_TEXTS * 2],
            strict=True,
        )
    )
    rows += [rows[3], (rows[4][0], rows[5][1]), (None, rows[6][1])]
    actual = collect_rows(
        remove_repeats(with_conflicting_columns(documents(spark, rows)), *widths)
    )
    summary = sort_rows(
        (r["doc_id"], r["n_words"], r["n_removed"], words(r["text"])) for r in actual
    )
    assert summary == brute_force_repeats(rows, widths[0])


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    texts = [
        "a b c d e f g h",
        "X\n\na b\tc d e f\nY  b c d Z\ne f g h",
        "A B C D",
        None,
    ]
    rows = enumerate(texts, 1)
    assert collect_sorted_tuples(
        remove_repeats(documents(spark, rows), min_words=4)
    ) == [
        (1, "a b c d e f g h", 8, 0, []),
        (
            2,
            "X\n\nY  b c d Z\n",
            16,
            10,
            [{"start": 1, "end": 7}, {"start": 12, "end": 16}],
        ),
        (3, "A B C D", 4, 0, []),
        (4, "", 0, 0, []),
    ]
