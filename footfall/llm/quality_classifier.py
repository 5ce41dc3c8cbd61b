"""Quality scoring by kernel ridge regression on document statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size
linear model. Each partition computes partial sums of the normal equations per fold, so one pass
over the labelled documents yields both the final model and the cross-validation models.
Calibration is fitted on the out-of-fold scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    make_text_udf,
)
from footfall.llm.columns import sanitized_text
from footfall.llm.steps import working_tables
from footfall.llm.text_statistics import STATISTICS, compute_text_statistics
from footfall.operators.joins import SaltedJoin

DEFAULT_QUALITY_THRESHOLD = 0.3
FOLDS = 3
CALIBRATION_BINS = 400
# Ridge scores target labels of 0 and 1. Scores outside this range fall into the outermost bins.
_SCORE_RANGE = (-0.5, 1.5)
# Minimum standard deviation, so that scaling does not amplify near-constant statistics.
_MIN_SPREAD = 0.02
# Weight of the rank in the calibrated score, which preserves ordering within an isotonic pool.
RANK_SHARE = 0.02
# Width, in standard deviations, of the Gaussian score decay outside the training range.
SUPPORT_WIDTH = 2.0
# Scores are scaled by n^2 / (n^2 + EVIDENCE_PRIOR) for n words; punctuation counts as one more.
EVIDENCE_PRIOR = 3


@dataclass(frozen=True)
class FourierFeatures:
    """Maps statistics to features whose inner products approximate a Gaussian kernel."""

    lowest: np.ndarray
    highest: np.ndarray
    spread: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        """Return the features of each row, followed by a constant 1 for the intercept."""
        angles = (
            statistics.clip(self.lowest, self.highest) @ self.frequencies + self.phases
        )
        features = np.sqrt(2 / len(self.phases)) * np.cos(angles)
        return np.column_stack([features, np.ones(len(features))])

    def support(self, statistics: np.ndarray) -> np.ndarray:
        """Return a weight that is 1 within the training range and decays to 0 outside it.

        Fourier features are periodic while the exact kernel decays, so their inputs are clipped.
        """
        excess = (statistics - statistics.clip(self.lowest, self.highest)) / self.spread
        return np.exp(-np.square(excess / SUPPORT_WIDTH).sum(axis=1) / 2)


@dataclass(frozen=True)
class QualityModel:
    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    """Ridge scores in ascending order, used as interpolation points for calibration."""
    probabilities: np.ndarray
    n_examples: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return calibrated scores, shrunk for very short or out-of-distribution texts."""
        statistics = compute_text_statistics(texts)
        raw_scores = self.features(statistics) @ self.weights
        calibrated = np.interp(raw_scores, self.knots, self.probabilities)
        if not self.n_examples:
            return calibrated
        stats_by_name = dict(zip(STATISTICS, statistics.T, strict=True))
        evidence = np.square(
            np.expm1(stats_by_name["log_words"]) + (stats_by_name["stop_share"] > 0)
        )
        confidence = (
            self.features.support(statistics) * evidence / (evidence + EVIDENCE_PRIOR)
        )
        return calibrated * confidence


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    l2_penalty: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Train a model of ``labels.quality`` (1 good, 0 bad) on the ``docs`` matched by ``doc_id``.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of the statistics. Null ids and
    labels are ignored, multiple labels for one id are averaged, and documents are not deduplicated.
    With no training examples, the model scores every text 0.5.
    """
    mean_labels = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("label")
    )
    statistics_udf = make_text_udf(
        lambda texts: matrix_to_list_array(compute_text_statistics(texts)),
        "array<double>",
    )
    # Assign duplicate texts to the same fold to prevent leakage into the calibration scores.
    fold = F.pmod(F.xxhash64(sanitized_text()), F.lit(FOLDS)).alias("fold")
    valid_docs = docs.where(F.col("doc_id").isNotNull())
    doc_statistics = valid_docs.select(
        "doc_id", fold, statistics_udf(sanitized_text()).alias("statistics")
    )
    salted_join = SaltedJoin.sized_by(valid_docs, "doc_id")
    with working_tables(docs.sparkSession) as materialise:
        examples = materialise(
            salted_join(doc_statistics, mean_labels.dropna()).drop("doc_id")
        )
        features = _sample_fourier_features(examples, n_features, bandwidth, seed)
        shape = (FOLDS, n_features + 1, n_features + 2)
        fold_equations = _sum_over_batches(
            examples, partial(_normal_equations, features), shape
        )
        total = fold_equations.sum(axis=0)
        cv_weights = np.array(
            [_solve(total - held_out, l2_penalty) for held_out in fold_equations]
        )
        aggregate_bins = partial(_aggregate_score_bins, features, cv_weights)
        bins = _sum_over_batches(examples, aggregate_bins, (3, CALIBRATION_BINS))
    knots, fitted = isotonic_fit(*bins)
    ranks = (np.arange(len(knots)) + 0.5) / len(knots)
    probabilities = (1 - RANK_SHARE) * fitted + RANK_SHARE * ranks
    return QualityModel(
        features, _solve(total, l2_penalty), knots, probabilities, int(bins[0].sum())
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to ``docs``: the probability, from 0 to 1, that a text would be labelled good.

    The score depends only on the text. If the model had training examples, null or wordless texts
    score 0, a bare word at most 0.25, and texts far outside the training range close to 0. Texts
    are not truncated, empty input gives empty output, and an existing ``score`` is overwritten.
    """
    return docs.withColumn(
        "score", make_text_udf(model.scores, "double")(sanitized_text())
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold`` in ``score_quality``.

    Null and wordless texts are therefore dropped. Duplicate rows are kept or dropped together.
    Texts are not truncated, all columns pass through unchanged, and empty input gives empty output.
    """
    return docs.where(
        make_text_udf(model.scores, "double")(sanitized_text()) >= threshold
    )


def isotonic_fit(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool adjacent violators on ascending score bins; return mean scores and fitted labels."""
    non_empty = counts > 0
    if not non_empty.any():
        return np.zeros(1), np.full(1, 0.5)
    pools: list[tuple[float, float, int]] = []
    for n, label_sum in zip(counts[non_empty], label_sums[non_empty], strict=True):
        pools.append((n, label_sum, 1))
        while (
            len(pools) > 1
            and pools[-2][1] / pools[-2][0] >= pools[-1][1] / pools[-1][0]
        ):
            pools[-2:] = [tuple(a + b for a, b in zip(*pools[-2:], strict=True))]
    fitted = [label_sum / n for n, label_sum, n_bins in pools for _ in range(n_bins)]
    return score_sums[non_empty] / counts[non_empty], np.clip(fitted, 0, 1)


def _sample_fourier_features(
    examples: DataFrame, n_features: int, bandwidth: float, seed: int
) -> FourierFeatures:
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    summaries = (
        F.array(*(F.zeroifnull(agg_func(column)) for column in columns))
        for agg_func in (F.min, F.max, F.stddev_pop)
    )
    min_values, max_values, stddev = np.array(examples.agg(*summaries).first())
    rng = np.random.default_rng(seed)
    stddev = np.maximum(stddev, _MIN_SPREAD)
    frequencies = rng.standard_normal((len(columns), n_features)) / (
        bandwidth * stddev[:, None]
    )
    phases = rng.uniform(0, 2 * np.pi, n_features)
    return FourierFeatures(min_values, max_values, stddev, frequencies, phases)


def _sum_over_batches(
    df: DataFrame,
    batch_func: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``batch_func`` over all batches: within partitions, then by matrix row across them."""
    ddl = "line long, values array<double>"
    flat_shape = (int(np.prod(shape[:-1])), shape[-1])

    def to_batch(total: np.ndarray) -> pa.RecordBatch:
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        return pa.record_batch(
            {"line": nonzero_rows, "values": matrix_to_list_array(total[nonzero_rows])}
        )

    def sum_matrix_rows(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(flat_shape)
        for batch in filter(len, batches):
            np.add.at(
                total, batch["line"].to_numpy(), list_array_to_matrix(batch["values"])
            )
        return total

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield to_batch(
            sum(map(batch_func, batches), np.zeros(shape)).reshape(flat_shape)
        )

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield to_batch(sum_matrix_rows(batches))

    summed_rows = (
        df.mapInArrow(sum_partition, ddl)
        .repartition("line")
        .mapInArrow(merge_partial_sums, ddl)
    )
    return sum_matrix_rows(summed_rows.toArrow().to_batches()).reshape(shape)


def _normal_equations(
    features: FourierFeatures, examples: pa.RecordBatch
) -> np.ndarray:
    """Return the augmented matrix [Z'Z | Z'y] for each fold."""
    design = features(list_array_to_matrix(examples["statistics"]))
    augmented = np.column_stack([design, examples["label"].to_numpy()])
    fold_masks = (examples["fold"].to_numpy() == fold for fold in range(FOLDS))
    return np.array([design[mask].T @ augmented[mask] for mask in fold_masks])


def _solve(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _aggregate_score_bins(
    features: FourierFeatures, without_fold: np.ndarray, examples: pa.RecordBatch
) -> np.ndarray:
    design = features(list_array_to_matrix(examples["statistics"]))
    scores = np.choose(examples["fold"].to_numpy(), without_fold @ design.T)
    bins = np.digitize(scores, np.linspace(*_SCORE_RANGE, CALIBRATION_BINS - 1))
    summands = (None, scores, examples["label"].to_numpy())
    return np.array(
        [np.bincount(bins, values, CALIBRATION_BINS) for values in summands]
    )
