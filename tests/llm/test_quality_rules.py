import random
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import queries
from footfall.llm.quality_rules import (
    apply_quality_rules,
    filter_by_quality_rules,
    compute_text_counts,
    build_sketches,
    compute_thresholds,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    documents,
    sort_rows,
    generate_prose,
    read,
    with_conflicting_columns,
    words,
)
from tests.support import index_by_key

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def compute_base_counts(doc_id: int | None, text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def make_forum_and_news_corpus() -> list[tuple]:
    """Build a synthetic corpus where symbol-heavy text is normal in a forum but an outlier in news."""
    rng = random.Random(0)
    news = [(i, generate_prose(rng, 80), "en", "news") for i in range(130)]
    forum = [
        (200 + i, generate_prose(rng, 80).replace(" ", "# "), "en", None)
        for i in range(20)
    ]
    outlier_groups = [("en", "news"), ("en", "tiny"), (None, None)]
    return [
        *news,
        *forum,
        *((300 + i, forum[i][1], *group) for i, group in enumerate(outlier_groups)),
    ]


def test_counts_match_python_reference_on_edge_cases_and_boundaries(spark):
    rng = random.Random(1)
    numeric_texts = [" ".join(map(str, range(n))) for n in (49, 50, 25)]
    boundary_texts = [
        f"{numeric_texts[2]} {numeric_texts[2]} " + " ".join(f"w{i}" for i in range(n))
        for n in (49, 50)
    ]
    random_texts = [
        "".join(rng.choices("ab| \n\n\r", k=rng.randint(0, 200))) for _ in range(60)
    ]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *numeric_texts, *boundary_texts, *random_texts])
    ]
    rows += [(None, "a a a a", None, None)] * 2
    results_df = apply_quality_rules(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_tuples(results_df.select(*BASE_COLUMNS)) == sort_rows(
        compute_base_counts(*row[:2]) for row in rows
    )
    assert results_df.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_thresholds_are_per_group_and_small_groups_shrink_towards_parent(spark):
    docs_df = with_conflicting_columns(documents(spark, make_forum_and_news_corpus()))
    results = index_by_key(
        apply_quality_rules(docs_df, ["doc_id"], prior_documents=3), "doc_id"
    )
    failed_rules = {
        doc_id: row["failed_rules"]
        for doc_id, row in results.items()
        if not row["kept"]
    }
    assert failed_rules == {300: ["symbols"], 301: ["symbols"], 302: ["symbols"]}
    filtered_df = filter_by_quality_rules(docs_df, prior_documents=3)
    assert collect_sorted_tuples(filtered_df) == collect_sorted_tuples(
        docs_df.where("doc_id < 300")
    )


def test_rule_results_match_exact_quartile_reference(spark):
    rng = random.Random(2)
    groups = [("en", "a")] * 8 + [
        ("en", "b"),
        ("en", None),
        ("de", "a"),
        ("de", "a"),
        (None, "a"),
    ]
    rows = []
    for doc_id, (lang, source) in enumerate(rng.choices(groups, k=400)):
        # Inject symbols, at a higher rate for sources other than "a".
        symbol_rate = rng.expovariate(40 if source == "a" else 8)
        text = " ".join(
            word + "#" * (rng.random() < symbol_rate)
            for word in generate_prose(rng, 60).split()
        )
        rows.append((doc_id, text, lang, source))
    symbol_rates = np.array([text.count("#") / 60 for _, text, _, _ in rows])

    def compute_upper_limit(group: tuple) -> float:
        quartiles = np.quantile(symbol_rates, [0.25, 0.75], method="inverted_cdf")
        for depth in (1, 2):
            group_rates = symbol_rates[
                [row[2 : 2 + depth] == group[:depth] for row in rows]
            ]
            group_quartiles = np.quantile(
                group_rates, [0.25, 0.75], method="inverted_cdf"
            )
            quartiles += (
                len(group_rates) ** 2
                / (len(group_rates) ** 2 + 30**2)
                * (group_quartiles - quartiles)
            )
        return quartiles[1] + 3 * max(quartiles[1] - quartiles[0], 0.03)

    results_df = apply_quality_rules(documents(spark, rows, partitions=20), ["doc_id"])
    expected = [
        (row[0], bool(symbol_rates[row[0]] <= compute_upper_limit(row[2:])))
        for row in rows
    ]
    assert collect_sorted_tuples(results_df.select("doc_id", "kept")) == sort_rows(
        expected
    )
    assert sum(not passed for _, passed in expected) > 3


def test_threshold_is_stable_when_group_grows_by_one_document(spark):
    clean_text, symbol_text = (make_forum_and_news_corpus()[n][1] for n in (0, -1))
    rows = [(0, clean_text, "en", "news")] * 1000
    rows += [
        (0, symbol_text, "en", f"{size}") for size in (99, 100) for _ in range(size)
    ]
    thresholds = index_by_key(
        compute_thresholds(build_sketches(compute_text_counts(documents(spark, rows)))),
        "group",
    )
    small_group_limit, large_group_limit = (
        thresholds[f'["en","{n}"]']["limits"]["symbols"]["high"] for n in (99, 100)
    )
    assert 0.8 < small_group_limit == pytest.approx(large_group_limit, rel=0.005)


def test_merged_batch_sketches_match_full_dataset_thresholds(spark):
    rows = make_forum_and_news_corpus()
    full_df, even_df, odd_df = (
        build_sketches(compute_text_counts(documents(spark, batch)))
        for batch in (rows, rows[::2], rows[1::2])
    )
    assert collect_sorted_tuples(
        compute_thresholds(even_df.union(odd_df))
    ) == collect_sorted_tuples(compute_thresholds(full_df))


def test_report_has_correct_counts_and_agrees_with_quality_labels(spark, shop):
    report = index_by_key(queries.quality_verdicts(spark, shop), "doc_id")
    counts = sort_rows(
        tuple(row[name] for name in BASE_COLUMNS) for row in report.values()
    )
    assert counts == sort_rows(
        compute_base_counts(doc["doc_id"], doc["text"]) for doc in read(shop)
    )
    confusion_matrix = Counter(
        (label["quality"], report[label["doc_id"]]["kept"])
        for label in read(shop, "labels")
        if not report[label["doc_id"]]["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
