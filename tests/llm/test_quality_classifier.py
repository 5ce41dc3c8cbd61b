import random
import string
import zlib

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.quality_classifier import (
    DEFAULT_QUALITY_THRESHOLD,
    isotonic_fit,
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from footfall.llm.text_statistics import STATISTICS, compute_text_statistics
from footfall.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read,
    with_conflicting_columns,
)
from tests.support import index_by_key, collect_rows

LABEL_SCHEMA = "doc_id long, quality int"


def make_synthetic_examples(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs of prose, with every third text corrupted and labelled 0."""
    rng = random.Random(seed)
    corruptions = [
        lambda t: t.replace(" ", "$$$ "),
        str.upper,
        lambda t: t[:8].strip() + " spam" * 99,
    ]
    texts = [generate_prose(rng, rng.randint(40, 300)) for _ in range(count)]
    return [
        (t, 1) if i % 3 else (rng.choice(corruptions)(t), 0)
        for i, t in enumerate(texts)
    ]


EXAMPLES = make_synthetic_examples(seed=0, count=240)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *enumerate(text for text, _ in EXAMPLES),
        (None, "no id"),
        (900, "no label"),
    ]
    labels = [*enumerate(label for _, label in EXAMPLES)] * 2 + [
        (None, 0),
        (900, None),
        (901, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    return train_quality_model(
        docs_df,
        with_conflicting_columns(create_small_dataframe(spark, labels, LABEL_SCHEMA)),
    )


def test_text_statistics_for_empty_and_short_texts():
    empty_stats, short_stats = compute_text_statistics(
        pa.array(["", "Buy now 1!\nBuy now 1!\n$$ ||"])
    )
    assert not empty_stats.any()
    assert dict(zip(STATISTICS, short_stats, strict=True)) == pytest.approx(
        {
            "log_words": np.log(9),
            "log_word_length": np.log1p(20 / 8),
            "log_words_per_line": np.log1p(8 / 3),
            "short_word_share": 1,
            "commonest_word_share": 1 / 8,
            "repeated_word_share": 3 / 8,
            "repeated_triple_share": 1 / 8,
            "repeated_line_share": 1 / 3,
            "letter_evenness": 6 / 26,
            "stop_share": 0,
        }
        | dict.fromkeys(("capital_share", "digit_share", "exclamation_share"), 2 / 28)
        | dict.fromkeys(("separator_share", "symbol_share"), 2 / 28)
    )


def test_aggregated_normal_equations_match_closed_form_ridge_solution(model):
    texts, labels = zip(*EXAMPLES, strict=True)
    features = model.features(compute_text_statistics(pa.array(texts)))
    expected = np.linalg.solve(
        features.T @ features + 0.01 * np.eye(257), features.T @ np.array(labels)
    )
    assert model.weights == pytest.approx(expected, abs=1e-7)


def test_fourier_features_approximate_gaussian_kernel(model):
    statistics = compute_text_statistics(pa.array([text for text, _ in EXAMPLES]))
    scaled = statistics / (4 * np.maximum(statistics.std(axis=0), 0.02))
    kernel = np.exp(-np.square(scaled[:, None] - scaled).sum(axis=2) / 2)
    fourier_features = model.features(statistics)[:, :-1]
    assert kernel.min() < 0.3
    assert np.abs(fourier_features @ fourier_features.T - kernel).mean() < 1 / np.sqrt(
        256
    )


def test_scores_match_reference_with_out_of_fold_calibration(spark, model):
    texts, labels = map(np.array, zip(*EXAMPLES, strict=True))
    folds_df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id", "pmod(xxhash64(text), 3)"
    )
    folds = np.array([fold for _, fold in sorted(folds_df.collect())])
    features = model.features(compute_text_statistics(pa.array(texts)))

    def fit_predict_ridge(train_mask: np.ndarray) -> np.ndarray:
        gram = features[train_mask] @ features[train_mask].T + 0.01 * np.eye(
            train_mask.sum()
        )
        return (
            features
            @ features[train_mask].T
            @ np.linalg.solve(gram, labels[train_mask])
        )

    out_of_fold_scores = np.choose(
        folds, [fit_predict_ridge(folds != fold) for fold in range(3)]
    )
    bins = np.unique(
        np.digitize(out_of_fold_scores, np.linspace(-0.5, 1.5, 399)),
        return_inverse=True,
    )[1]
    bin_ids = range(bins.max() + 1)
    # Isotonic regression by its max-min formula over the means of intervals containing each bin.
    means = {
        (a, b): labels[(bins >= a) & (bins <= b)].mean()
        for a in bin_ids
        for b in bin_ids[a:]
    }
    fitted = [
        max(min(means[a, b] for b in bin_ids[n:]) for a in bin_ids[: n + 1])
        for n in bin_ids
    ]
    smoothed = [0.98 * fitted[n] + 0.02 * (n + 0.5) / len(bin_ids) for n in bin_ids]
    knots = [out_of_fold_scores[bins == n].mean() for n in bin_ids]
    calibrated = np.interp(fit_predict_ridge(folds >= 0), knots, smoothed)
    evidence = np.square(
        [len(text.split()) + bool({".", ","} & set(text)) for text in texts]
    )
    scores = model.scores(pa.array(texts))
    assert scores == pytest.approx(calibrated * evidence / (evidence + 3), abs=1e-6)
    assert 0 < scores.min() and scores.max() < 1 and len(set(scores)) > 200


def test_trivial_and_out_of_distribution_texts_score_below_threshold(model):
    rng = random.Random(2)
    # Synthetic low-quality texts of kinds not present in the training examples.
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(200)
    )
    low_quality_texts = ["", " \n", "hello", "x" * 30_000, "x " * 500, gibberish]
    assert model.scores(pa.array(low_quality_texts)).max() < DEFAULT_QUALITY_THRESHOLD


def test_isotonic_fit_pools_adjacent_violators_by_weight():
    counts, score_sums, label_sums = np.array(
        [[2, 0, 1, 3, 4], [0.2, 0, 0.3, 1.5, 3.6], [0, 0, 1, 1, 4]]
    )
    knots, fitted = isotonic_fit(counts, score_sums, label_sums)
    assert knots == pytest.approx([0.1, 0.3, 0.5, 0.9])
    assert fitted == pytest.approx([0, 0.5, 0.5, 1])


def test_filter_keeps_only_clean_texts_from_held_out_examples(spark, model):
    held_out_examples = make_synthetic_examples(seed=1, count=90)
    docs_df = with_conflicting_columns(
        documents(spark, enumerate(text for text, _ in held_out_examples))
    )
    filtered_df = filter_by_quality_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert sorted(index_by_key(filtered_df, "doc_id")) == [
        i for i, (_, label) in enumerate(held_out_examples) if label
    ]


def test_edge_case_scores_are_probabilities_and_null_is_treated_as_empty(spark, model):
    docs_df = with_conflicting_columns(documents(spark, enumerate(EDGE_CASE_TEXTS)))
    scores = {
        row["text"]: row["score"] for row in collect_rows(score_quality(docs_df, model))
    }
    assert all(0 <= scores[text] <= 1 for text in EDGE_CASE_TEXTS)
    assert scores[None] == scores[""] == 0


def test_scores_default_to_one_half_without_labels(spark):
    model = train_quality_model(
        documents(spark, [(1, "text")]), create_small_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.scores(pa.array(["", "text"])).tolist() == [0.5, 0.5]


def test_quality_scores_report_is_accurate_on_held_out_labels(spark, shop):
    report = index_by_key(queries.quality_scores(spark, shop), "doc_id")
    for doc_id, row in report.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out_labels = [
        label for label in read(shop, "labels") if report[label["doc_id"]]["held_out"]
    ]
    is_correct = [
        report[label["doc_id"]]["predicted"] == label["quality"]
        for label in held_out_labels
    ]
    assert len(report) == len(read(shop))
    assert np.mean(is_correct) >= 0.95
