"""Unpenalised logistic regression with standard errors, by Newton's method on Spark aggregates.

MLlib's solvers return coefficients even when the likelihood has no finite maximum, which gives
misleading odds ratios. This implementation detects that case and returns null estimates instead.

Each iteration sums the likelihood over persisted covariate pattern counts (``likelihood``). Models
with up to ``DENSE_TERMS`` terms collect the information matrix to the driver. Larger models compute
the same Newton steps with their factor levels kept in DataFrames (``elimination``).
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.functions.distributions import two_sided_p_value
from footfall.functions.proportions import DEFAULT_ALPHA, critical_value
from footfall.operators.joins import lookup_join
from footfall.operators.statistics.elimination import PersistFn, WideModel, WidePoint
from footfall.operators.statistics.likelihood import DensePoint, DesignMatrix
from footfall.operators.windows import row_number, split_window
from footfall.session import create_small_dataframe
from footfall.sources.scratch import materialize, temporary_tables

logger = logging.getLogger(__name__)

INTERCEPT = "Intercept"

# The fit has converged when a step changes no row's log-odds by more than this.
TOLERANCE = 1e-5

# Maximum number of terms for which the full information matrix is collected to the driver.
DENSE_TERMS = 200

# Separation is reported after this many consecutive steps in which the likelihood gain is
# negligible but the change in log-odds is large and not shrinking.
DIVERGENCE_STEPS = 3
MIN_LIKELIHOOD_GAIN = 1e-8
LARGE_STEP_THRESHOLD = 0.1


class FitStatus(Enum):
    """Termination status of a fit. Only a converged fit has estimates."""

    CONVERGED = "converged"
    NO_ROWS = "has no rows to use"
    COLLINEAR = "has no unique maximum, as its terms are collinear"
    SEPARATED = "has no finite maximum, as the outcomes can be separated"
    OUT_OF_ITERATIONS = "ran out of iterations; more of them may find a maximum"


@dataclass(frozen=True)
class LogitFit:
    """Fit result. ``terms`` has each term's odds ratio, Wald interval, p-value and sample size."""

    terms: DataFrame
    ending: FitStatus
    iterations: int

    @property
    def converged(self) -> bool:
        return self.ending is FitStatus.CONVERGED


def fit_logit(
    rows: DataFrame,
    outcome: str,
    numeric: Sequence[str],
    factors: Mapping[str, str],
    alpha: float = DEFAULT_ALPHA,
    max_iterations: int = 200,
) -> LogitFit:
    """Regress ``outcome`` on ``numeric`` and ``factors``, a mapping of column to reference level.

    Rows with a null predictor are dropped. So are the rows of any level with a constant outcome,
    since its odds ratio would be zero or infinite; that level gets null estimates.
    """
    spark = rows.sparkSession
    n_numeric_terms = 1 + len(numeric)
    with temporary_tables(spark) as persist:
        patterns = persist(
            _aggregate_covariate_patterns(rows, outcome, numeric, list(factors))
        )
        levels, level_counts = _index_factor_levels(
            patterns, factors, n_numeric_terms, persist
        )
        design, n_obs = _build_design_matrix(
            patterns, levels, len(factors), n_numeric_terms, sum(level_counts), persist
        )
        if not n_obs:
            status, iterations, estimates = FitStatus.NO_ROWS, 0, None
        elif design.n_terms <= max(DENSE_TERMS, n_numeric_terms):
            start = DensePoint(design, np.zeros(design.n_terms))
            status, iterations, estimates = _maximize_likelihood(start, max_iterations)
        else:
            start = WideModel(
                design, design.n_terms - max(level_counts), persist
            ).start()
            status, iterations, estimates = _maximize_likelihood(start, max_iterations)
        if estimates is None:
            estimates = create_small_dataframe(
                spark, [], "term long, coefficient double, variance double"
            )
        names = create_small_dataframe(
            spark, list(enumerate([INTERCEPT, *numeric])), "term long, name string"
        )
        names = names.union(levels.where("NOT is_base").select("term", "name"))
        terms = materialize(names.join(estimates, "term", "left"))
    log_level = logging.INFO if status is FitStatus.CONVERGED else logging.WARNING
    logger.log(
        log_level, "the fit of %s %s (%d iterations)", outcome, status.value, iterations
    )
    columns = alias_columns(
        term="name", **_wald_statistics(alpha), sessions=F.lit(n_obs).cast("long")
    )
    return LogitFit(terms.select(columns), status, iterations)


def _wald_statistics(alpha: float) -> dict[str, Column]:
    coefficient = F.col("coefficient")
    std_error = F.sqrt("variance")
    # Round the critical value to match statistical tables: 1.959964 for a 95% interval.
    margin = round(critical_value(alpha), 6) * std_error
    return {
        "odds_ratio": F.exp(coefficient),
        "ci_low": F.exp(coefficient - margin),
        "ci_high": F.exp(coefficient + margin),
        "p_value": two_sided_p_value(coefficient / std_error),
    }


def _aggregate_covariate_patterns(
    rows: DataFrame, outcome: str, numeric: Sequence[str], factors: Sequence[str]
) -> DataFrame:
    """Count ``trials`` and ``successes`` for each combination of ``levels`` and numeric values."""
    counts = alias_columns(
        trials=F.count("*"), successes=F.sum(F.col(outcome).cast("long"))
    )
    levels = F.array(*(F.col(name).cast("string") for name in factors)).cast(
        "array<string>"
    )
    x = F.array(F.lit(1.0), *(F.col(name).cast("double") for name in numeric))
    complete_cases = rows.dropna(subset=[outcome, *factors, *numeric])
    return complete_cases.groupBy(*alias_columns(levels=levels, x=x)).agg(*counts)


def _index_factor_levels(
    patterns: DataFrame, factors: Mapping[str, str], first_term: int, persist: PersistFn
) -> tuple[DataFrame, list[int]]:
    """Return all levels, with a ``term`` index if fitted, and the fitted level count per factor.

    The factor with the most fitted levels gets the last term indices.
    """

    def lookup_by_factor(values: Sequence[str]) -> Column:
        return F.get(F.lit(list(values)).cast("array<string>"), "factor")

    aggregations = alias_columns(
        n_rows=F.count("*"),
        is_mixed=F.sum("successes").between(1, F.sum("trials") - 1),
        is_base=F.col("level") == lookup_by_factor(factors.values()),
        name=F.concat_ws(": ", lookup_by_factor(factors), "level"),
    )
    exploded = patterns.select("*", F.posexplode("levels").alias("factor", "level"))
    levels = persist(exploded.groupBy("factor", "level").agg(*aggregations))
    is_fitted = F.col("is_mixed") & ~F.col("is_base")
    level_counts = dict(levels.where(is_fitted).groupBy("factor").count().collect())
    order = [
        ~is_fitted,
        F.col("factor") == max(level_counts, key=level_counts.get, default=0),
        "factor",
        "level",
    ]
    term = F.when(is_fitted, F.col("place") + first_term - 1)
    indexed_levels = split_window(levels, [], order, place=row_number()).withColumn(
        "term", term
    )
    return persist(indexed_levels), list(level_counts.values())


def _build_design_matrix(
    patterns: DataFrame,
    levels: DataFrame,
    n_factors: int,
    n_numeric_terms: int,
    n_levels: int,
    persist: PersistFn,
) -> tuple[DesignMatrix, int]:
    """Return the design matrix and trial count for patterns whose levels all have both outcomes."""
    columns = [f"factor_{index}" for index in range(n_factors)]
    for index, column in enumerate(columns):
        factor_levels = levels.where(F.col("is_mixed") & (F.col("factor") == index))
        terms = factor_levels.select("level", "n_rows", F.col("term").alias(column))
        with_level = patterns.withColumn("level", F.col("levels")[index])
        patterns = lookup_join(with_level, terms, "level").drop("level", "n_rows")
    rows = persist(patterns.drop("levels"))
    max_abs_values = (F.max(F.abs(F.col("x")[i])) for i in range(n_numeric_terms))
    n_obs, *max_abs_values = rows.agg(
        F.zeroifnull(F.sum("trials")), *max_abs_values
    ).first()
    return (
        DesignMatrix(
            rows, columns, np.array(max_abs_values), n_numeric_terms + n_levels
        ),
        n_obs,
    )


def _maximize_likelihood(
    current: DensePoint | WidePoint, max_iterations: int
) -> tuple[FitStatus, int, DataFrame | None]:
    """Run Newton's method and return the status, iteration count and estimates, if any."""
    prev_step_size, diverging_steps = math.inf, 0
    for iteration in range(1, max_iterations + 1):
        step = current.newton_step()
        if step is None:
            # Initially independent terms become collinear only as row weights approach zero.
            return (
                FitStatus.COLLINEAR if iteration == 1 else FitStatus.SEPARATED,
                iteration,
                None,
            )
        if prev_step_size < TOLERANCE:
            estimates = current.estimates(step)
            return (
                FitStatus.SEPARATED if estimates is None else FitStatus.CONVERGED,
                iteration,
                estimates,
            )
        is_diverging = step.gain < MIN_LIKELIHOOD_GAIN and step.move > max(
            LARGE_STEP_THRESHOLD, prev_step_size / 2
        )
        diverging_steps = diverging_steps + 1 if is_diverging else 0
        if diverging_steps == DIVERGENCE_STEPS:
            return FitStatus.SEPARATED, iteration, None
        step_scale = 1.0
        candidate = current.moved(step, 1.0)
        while candidate.value < current.value and not math.isclose(
            candidate.value, current.value
        ):
            step_scale /= 2
            candidate = current.moved(step, step_scale)
        current, prev_step_size = candidate, step.move
    return FitStatus.OUT_OF_ITERATIONS, max_iterations, None
