"""Logistic regression log-likelihood, score and information matrix as Spark aggregations.

Terms are indexed in order: the intercept, the numeric predictors, then the factor level indicators.
Indicators are constant within a cell (a combination of levels), so rows are first aggregated per
cell using only the numeric predictors, and only those aggregates are expanded into per-term entries.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns

# Collinearity threshold on the smallest eigenvalue of the correlation-scaled information matrix.
COLLINEAR = 1e-11

# Index of the score column in the augmented information matrix. Its diagonal is the log-likelihood.
SCORE_INDEX = -1


class NewtonStep(NamedTuple):
    """A Newton step, with a bound on its change in log-odds and its dot product with the score."""

    move: float
    gain: float
    dense: np.ndarray
    table: DataFrame | None = None


@dataclass(frozen=True)
class DesignMatrix:
    """Persisted covariate patterns with their counts, plus metadata about the model terms.

    ``rows`` has ``trials``, ``successes``, the numeric predictors in ``x``, and a column for each
    of ``factors`` holding the term index of the row's level, or null for the reference level.
    """

    rows: DataFrame
    factors: Sequence[str]
    extents: np.ndarray
    """Maximum absolute value of each element of ``x``. The first element is the intercept's 1."""
    n_terms: int

    @property
    def width(self) -> int:
        return len(self.extents)

    def entries(self, rows: DataFrame, slopes: np.ndarray, offset: Column) -> DataFrame:
        """Return the information matrix in coordinate format (``term``, ``other``, ``value``).

        The score is included at ``SCORE_INDEX``. The log-odds of ``rows`` are ``offset``, the
        contribution of their factor levels, plus the dot product of ``x`` and ``slopes``.
        """
        x = [F.col("x")[i] for i in range(self.width)]
        log_odds = sum(
            (value * constant_array(slopes)[i] for i, value in enumerate(x)), offset
        )
        cells = (
            rows.withColumn("eta", log_odds).groupBy(*self.factors).agg(*_cell_sums(x))
        )
        # An indicator is always 1 within its cell, so it can reuse the intercept's sums.
        terms = [
            *((i, i) for i in range(self.width)),
            *((name, 0) for name in self.factors),
        ]
        records = [
            (SCORE_INDEX, SCORE_INDEX, "likelihood"),
            *((term, SCORE_INDEX, f"score[{i}]") for term, i in terms),
            *(
                (term, other, f"information[{i}][{j}]")
                for term, i in terms
                for other, j in terms
            ),
        ]
        stack_args = ", ".join(
            f"bigint({term}), bigint({other}), {expr}" for term, other, expr in records
        )
        return (
            cells.selectExpr(
                f"stack({len(records)}, {stack_args}) AS (term, other, value)"
            )
            .dropna(subset=["term", "other"])
            .groupBy("term", "other")
            .agg(F.sum("value").alias("value"))
        )

    def longest_move(self, slope_steps: np.ndarray, max_level_step: float) -> float:
        return np.abs(slope_steps) @ self.extents + len(self.factors) * max_level_step


class DensePoint:
    """The likelihood at given coefficients, for models whose matrix fits on the driver."""

    def __init__(self, design: DesignMatrix, coefficients: np.ndarray):
        self.design = design
        self.coefficients = coefficients
        level_coefficients = (
            F.get(constant_array(coefficients), F.col(f).cast("int"))
            for f in design.factors
        )
        offset = sum(map(F.zeroifnull, level_coefficients), F.lit(0.0))
        term, other, value = (
            design.entries(design.rows, coefficients, offset).toArrow().columns
        )
        matrix = np.zeros((design.n_terms + 1,) * 2)
        matrix[term.to_numpy(), other.to_numpy()] = value.to_numpy()
        self.information = matrix[:SCORE_INDEX, :SCORE_INDEX]
        self.score = matrix[:SCORE_INDEX, SCORE_INDEX]
        self.value = matrix[SCORE_INDEX, SCORE_INDEX]

    def newton_step(self) -> NewtonStep | None:
        """Compute the Newton step, or return None if the terms are collinear."""
        covariance = self._covariance()
        if covariance is None:
            return None
        step = covariance @ self.score
        slope_steps, level_steps = np.split(step, [self.design.width])
        max_log_odds_change = self.design.longest_move(
            slope_steps, np.abs(level_steps).max(initial=0)
        )
        return NewtonStep(max_log_odds_change, step @ self.score, step)

    def moved(self, step: NewtonStep, share: float) -> "DensePoint":
        return DensePoint(self.design, self.coefficients + share * step.dense)

    def estimates(self, last_step: NewtonStep) -> DataFrame:
        """Return each ``term`` with its ``coefficient`` after ``last_step`` and its ``variance``."""
        columns = {
            "term": np.arange(self.design.n_terms),
            "coefficient": self.coefficients + last_step.dense,
            "variance": np.diag(self._covariance()),
        }
        return self.design.rows.sparkSession.createDataFrame(pa.table(columns))

    def _covariance(self) -> np.ndarray | None:
        scale = np.sqrt(np.outer(*[np.diag(self.information)] * 2))
        if (
            not scale.all()
            or np.linalg.eigvalsh(self.information / scale)[0] < COLLINEAR
        ):
            return None
        return np.linalg.inv(self.information / scale) / scale


def constant_array(values: np.ndarray) -> Column:
    """Build a constant array that codegen does not inline, so new values avoid recompilation."""
    return F.from_json(F.lit(json.dumps(values.tolist())), "array<double>")


def _cell_sums(x: Sequence[Column]) -> list[Column]:
    eta, successes = F.col("eta"), F.col("successes")
    failures = F.col("trials") - successes
    p, q = 1 / (1 + F.exp(-eta)), 1 / (1 + F.exp(eta))
    residual = successes * q - failures * p
    weight = F.col("trials") * p * q
    return alias_columns(
        likelihood=-F.sum(successes * _softplus(-eta) + failures * _softplus(eta)),
        score=F.array(*(F.sum(residual * a) for a in x)),
        information=F.array(
            *(F.array(*(F.sum(weight * (a * b)) for b in x)) for a in x)
        ),
    )


def _softplus(value: Column) -> Column:
    """Compute log(1 + exp(value)) without overflow."""
    return F.greatest(value, F.lit(0)) + F.log1p(F.exp(-F.abs(value)))
