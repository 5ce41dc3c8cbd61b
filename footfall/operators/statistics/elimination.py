"""Newton steps for logistic regression with high-cardinality factors.

The level coefficients and the sparse information matrix stay distributed. Levels of one factor are
mutually exclusive, so the block of the highest-cardinality factor is diagonal, and tasks eliminate
it level by level. The Schur complement over the remaining terms is never materialized. That system
is solved by conjugate gradients, with one pass over the persisted matrix per iteration.

The data collected to the driver therefore does not grow with the eliminated factor's cardinality
or the number of cells, and nothing is quadratic in the number of levels of the other factors.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.operators.joins import skew_aware_join
from footfall.operators.statistics.likelihood import (
    COLLINEAR,
    SCORE_INDEX,
    DesignMatrix,
    NewtonStep,
)

PersistFn = Callable[[DataFrame], DataFrame]
Product = Callable[[np.ndarray], np.ndarray]

# Target number of elements in the block of vectors multiplied in one pass.
BLOCK_NUMBERS = 1 << 20
# Random right-hand sides solved with the first Newton step to detect collinearity. Unlike the
# score, they have a component in any collinear direction.
NUM_PROBES = 3
# Relative tolerances: tight for probes and variances, loose for later steps, which self-correct.
FINE_RESIDUAL, ROUGH_RESIDUAL = 1e-6, 1e-3
MAX_PASSES = 10_000


def conjugate_gradients(
    product: Product, rhs: np.ndarray, rtol: float
) -> np.ndarray | None:
    """Solve Ax = b for each column of ``rhs``, or return None if A is nearly singular.

    Uses block conjugate gradients with shared, orthonormal search directions (Dubrulle, 2001).
    """
    solution, residuals = np.zeros_like(rhs), rhs
    tolerances = rtol * np.linalg.norm(rhs, axis=0)
    directions = rhs
    for _ in range(MAX_PASSES):
        directions = np.linalg.qr(directions).Q
        a_directions = product(directions)
        curvature = directions.T @ a_directions
        if np.linalg.eigvalsh(curvature)[0] < COLLINEAR:
            return None
        step_sizes = np.linalg.solve(curvature, directions.T @ residuals)
        solution = solution + directions @ step_sizes
        residuals = residuals - a_directions @ step_sizes
        if (np.linalg.norm(residuals, axis=0) <= tolerances).all():
            return solution
        directions = residuals - directions @ np.linalg.solve(
            curvature, a_directions.T @ residuals
        )
    raise ArithmeticError(
        f"conjugate gradients did not converge in {MAX_PASSES} passes"
    )


class WideModel(NamedTuple):
    """A model whose terms from ``n_remaining`` onward are its highest-cardinality factor's levels."""

    design: DesignMatrix
    n_remaining: int
    keep: PersistFn

    def start(self) -> "WidePoint":
        terms = self.design.rows.sparkSession.range(
            self.design.width, self.design.n_terms
        )
        zeros = terms.select(*alias_columns(term="id", coefficient=F.lit(0.0)))
        return WidePoint(self, np.zeros(self.design.width), zeros, is_start=True)


class WidePoint:
    """The likelihood evaluated at the numeric ``slopes`` and the coefficients in ``levels``."""

    def __init__(
        self,
        model: WideModel,
        slopes: np.ndarray,
        levels: DataFrame,
        is_start: bool = False,
    ):
        self.model = model
        self.slopes = slopes
        self.levels = levels
        self.is_start = is_start
        design, n_remaining, persist = model
        rows = design.rows
        for factor in design.factors:
            rows = skew_aware_join(
                rows, levels.toDF(factor, f"of_{factor}"), factor, how="left"
            )
        entries = design.entries(
            rows, slopes, sum(F.zeroifnull(f"of_{f}") for f in design.factors)
        )

        term = F.col("term")
        other = F.col("other")
        value = F.col("value")
        sparse_entry = F.when(
            other.between(0, n_remaining - 1), F.struct("other", "value")
        )
        aggregations = alias_columns(
            diagonal=F.sum(F.when(other == term, value)),
            score=F.sum(F.when(other == SCORE_INDEX, value)),
            links=F.collect_list(sparse_entry),
        )
        matrix = persist(entries.groupBy("term").agg(*aggregations))
        self.matrix = matrix.where(term != SCORE_INDEX)
        # Any eliminated level with zero weight makes the matrix singular, so collect at most one.
        zero_weight_level = matrix.where(
            (term >= n_remaining) & (F.col("diagonal") == 0)
        ).limit(1)
        collected = (
            matrix.where(term < n_remaining)
            .union(zero_weight_level)
            .drop("links")
            .toArrow()
            .sort_by("term")
        )
        self.value = collected["score"][0].as_py()
        self.diagonal = collected["diagonal"].to_numpy()[1:]
        self.score = collected["score"].to_numpy()[1:]

    def newton_step(self) -> NewtonStep | None:
        """Compute the Newton step, or return None if the terms are collinear."""
        design, n_remaining, persist = self.model
        if not self.diagonal.all():
            return None
        probes = np.random.default_rng(0).standard_normal(
            (n_remaining, NUM_PROBES if self.is_start else 0)
        )
        rhs = np.column_stack([self._reduced_score(), probes])
        solution = self._solve(rhs, FINE_RESIDUAL if self.is_start else ROUGH_RESIDUAL)
        if solution is None:
            return None
        step = solution[:, 0]

        def back_substitute(indices: np.ndarray, values: np.ndarray) -> float:
            return -values @ step[indices]

        eliminated = self._per_level(
            self._eliminated().withColumn("sum", F.col("score")), back_substitute
        )
        remaining = self._table(step=step, score=self.score).where(
            F.col("term") >= design.width
        )
        level_steps = persist(
            remaining.union(eliminated.selectExpr("term", "sum / diagonal", "score"))
        )
        max_level_step, gain = level_steps.selectExpr(
            "max(abs(step))", "sum(step * score)"
        ).first()
        slope_steps = step[: design.width]
        gain += slope_steps @ self.score[: design.width]
        return NewtonStep(
            design.longest_move(slope_steps, max_level_step),
            gain,
            slope_steps,
            level_steps,
        )

    def moved(self, step: NewtonStep, share: float) -> "WidePoint":
        levels = self.model.keep(self._levels_after(step, share))
        return WidePoint(self.model, self.slopes + share * step.dense, levels)

    def estimates(self, last_step: NewtonStep) -> DataFrame | None:
        """Return each ``term`` with its ``coefficient`` after ``last_step`` and its ``variance``.

        The variances need the full inverse of the Schur complement, computed in column blocks.
        Returns None if the Schur complement is singular.
        """
        _, n_remaining, persist = self.model
        variances = np.empty(n_remaining)
        eliminated = self._eliminated().withColumn("sum", F.lit(0.0))
        for block in np.array_split(
            np.arange(n_remaining),
            min(1 + n_remaining**2 // BLOCK_NUMBERS, n_remaining),
        ):
            inverse = self._solve(
                np.equal.outer(np.arange(n_remaining), block) * 1.0, FINE_RESIDUAL
            )
            if inverse is None:
                return None
            variances[block] = np.diag(inverse[block])
            eliminated = persist(
                self._per_level(eliminated, _variance_share(inverse, block[0]))
            )
        level_variances = eliminated.selectExpr(
            "term", "(1 + sum / diagonal) / diagonal"
        )
        coefficients = self._table(coefficient=self.slopes + last_step.dense)
        coefficients = coefficients.union(self._levels_after(last_step, 1))
        return coefficients.join(
            self._table(variance=variances).union(level_variances), "term"
        )

    def _levels_after(self, step: NewtonStep, share: float) -> DataFrame:
        coefficient = F.col("coefficient") + share * F.col("step")
        return self.levels.join(step.table, "term").select(
            "term", coefficient.alias("coefficient")
        )

    def _eliminated(self) -> DataFrame:
        return self.matrix.where(F.col("term") >= self.model.n_remaining)

    def _table(self, **columns: np.ndarray) -> DataFrame:
        terms = np.arange(max(map(len, columns.values())))
        return self.matrix.sparkSession.createDataFrame(
            pa.table({"term": terms, **columns})
        )

    def _reduced_score(self) -> np.ndarray:
        eliminated_entries = self._eliminated().selectExpr(
            "inline(links)", "score / diagonal AS step"
        )
        terms, sums = (
            eliminated_entries.groupBy("other")
            .agg(F.expr("sum(value * step)"))
            .toArrow()
            .columns
        )
        return self.score - np.bincount(
            terms.to_numpy(), sums.to_numpy(), len(self.score)
        )

    def _solve(self, rhs: np.ndarray, rtol: float) -> np.ndarray | None:
        """Solve the Schur complement system, preconditioned by the diagonal of the full matrix."""
        scale = np.sqrt(self.diagonal)[:, None]

        def scaled_product(vectors: np.ndarray) -> np.ndarray:
            return _schur_product(self.matrix, vectors / scale) / scale

        solution = conjugate_gradients(scaled_product, rhs / scale, rtol)
        return None if solution is None else solution / scale

    @staticmethod
    def _per_level(
        rows: DataFrame, term: Callable[[np.ndarray, np.ndarray], float]
    ) -> DataFrame:
        """Apply ``term`` to the indices and values in each row's ``links`` and add it to ``sum``."""
        read_sparse_rows = _make_link_reader()

        def update_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sums = batch["sum"].to_numpy() + [
                    term(*sparse_row) for sparse_row in read_sparse_rows(batch)
                ]
                yield batch.set_column(
                    batch.schema.names.index("sum"), "sum", pa.array(sums)
                )

        return rows.mapInArrow(update_sums, rows.schema.toNullable())


def _variance_share(
    inverse: np.ndarray, first: int
) -> Callable[[np.ndarray, np.ndarray], float]:
    def compute_contribution(indices: np.ndarray, values: np.ndarray) -> float:
        in_block = (indices >= first) & (indices < first + inverse.shape[1])
        return (
            values
            @ inverse[np.ix_(indices, indices[in_block] - first)]
            @ values[in_block]
        )

    return compute_contribution


def _schur_product(matrix: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """Multiply the Schur complement by ``vectors``, summing per partition and then by term."""
    read_sparse_rows = _make_link_reader()
    shape = vectors.shape
    schema = "term long, sums array<double>"

    def to_record_batch(total: np.ndarray) -> pa.RecordBatch:
        terms = np.flatnonzero(total.any(axis=1))
        offsets = pa.array(np.arange(len(terms) + 1) * shape[1], pa.int32())
        sums = pa.ListArray.from_arrays(offsets, total[terms].ravel())
        return pa.record_batch({"term": terms, "sums": sums})

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            rows = zip(
                batch["term"].to_pylist(),
                batch["diagonal"].to_pylist(),
                read_sparse_rows(batch),
            )
            for term, diagonal, (indices, values) in rows:
                row_product = values @ vectors[indices]
                if term < len(total):
                    total[term] += row_product
                else:
                    total[indices] -= np.outer(values / diagonal, row_product)
        yield to_record_batch(total)

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(shape)
        for batch in batches:
            sums = pc.list_flatten(batch["sums"]).to_numpy().reshape(-1, shape[1])
            np.add.at(total, batch["term"].to_numpy(), sums)
        return total

    partial_sums = matrix.mapInArrow(multiply_partition, schema).repartition("term")
    totals = partial_sums.mapInArrow(
        lambda batches: iter([to_record_batch(sum_batches(batches))]), schema
    )
    return sum_batches(totals.toArrow().to_batches())


def _make_link_reader() -> (
    Callable[[pa.RecordBatch], Iterator[tuple[np.ndarray, np.ndarray]]]
):
    """Return a ``links`` reader that is pickled by value, so executors do not need this package."""

    def read_sparse_rows(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        end_offsets = np.cumsum(pc.list_value_length(batch["links"]).to_numpy())
        fields = pc.list_flatten(batch["links"]).flatten()
        return zip(
            *(np.split(field.to_numpy(), end_offsets)[:-1] for field in fields),
            strict=True,
        )

    return read_sparse_rows
