"""PCA whitening of embeddings without materializing the covariance matrix.

The ``jacobi_davidson`` solver only needs the product of the covariance with a few vectors. Each
product takes one pass over the materialized points, in which every task centres its partition and
computes a partial sum. Memory on the executors and the driver is therefore O(dimensions *
components), never O(dimensions^2), and losing an executor only reruns its part of one pass.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.columns import alias_columns
from footfall.llm.batches import (
    map_slices,
    matrix_to_list_array,
    iter_slices,
    make_text_udf,
)
from footfall.llm.jacobi_davidson import leading_eigenpairs, residual_tolerance
from footfall.llm.steps import working_tables
from footfall.llm.vectors import is_finite, get_max_dimension, to_padded_matrix
from footfall.session import create_small_dataframe

_MAX_DEVIATION = 9.2e18
_FIT_SCHEMA = (
    "n long, origin array<double>, offsets array<double>, directions array<array<double>>, "
    "variances array<double>, total_variance double, identity_error double"
)


@dataclass(frozen=True)
class ShiftedMean:
    """The mean of ``count`` points, stored as one of the points and the sum of offsets from it.

    Shifting avoids precision loss for points far from zero and keeps integer sums exact.
    """

    count: int
    origin: np.ndarray
    offsets: np.ndarray

    def subtracted_from(self, points: np.ndarray) -> np.ndarray:
        return points - self.origin - self.offsets / max(self.count, 1)

    def deviations(self, points: np.ndarray) -> pa.Array:
        """Return each point's squared distance from the mean, scaled by ``count`` squared.

        The result is exact for integer-valued points, or null if it is too large for int64.
        """
        scaled = self.count * (points - self.origin) - self.offsets
        overflows = np.square(scaled).sum(axis=1) > _MAX_DEVIATION
        scaled_ints = np.where(overflows[:, None], 0, scaled).astype(np.int64)
        return pa.array(np.square(scaled_ints).sum(axis=1), mask=overflows)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: unit ``directions`` as columns, and the variance along each.

    ``identity_error`` is the maximum absolute element-wise difference between the identity matrix
    and the measured covariance of the whitened training vectors.
    """

    centre: ShiftedMean
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float = 0.0

    @classmethod
    def from_table(cls, table: DataFrame) -> "Whitening":
        """Losslessly restore a model serialized by ``to_table``."""
        rows = table.take(2)
        if len(rows) != 1:
            raise ValueError("a stored fit has exactly one row")
        [row] = rows
        centre = ShiftedMean(row.n, np.array(row.origin), np.array(row.offsets))
        directions = np.array(row.directions)
        variances = np.array(row.variances)
        return cls(
            centre, directions, variances, row.total_variance, row.identity_error
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to one row, so later jobs can project vectors into the same space."""
        arrays = (
            self.centre.origin,
            self.centre.offsets,
            self.directions,
            self.variances,
        )
        metrics = self.total_variance, self.identity_error
        row = self.centre.count, *(array.tolist() for array in arrays), *metrics
        return create_small_dataframe(spark, [row], _FIT_SCHEMA)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def __call__(self, points: np.ndarray) -> np.ndarray:
        return (
            self.centre.subtracted_from(points)
            @ self.directions
            / np.sqrt(self.variances)
        )


def fit_whitening(df: DataFrame, components: int = 16) -> Whitening:
    """Fit a whitening model on the ``embedding`` column, deduplicated to avoid biasing the fit.

    Covariance is normalized by the number of distinct vectors. Components are sorted by descending
    variance, each with its largest-magnitude entry positive; those with equal variance form an
    arbitrary basis of their subspace. Zero-variance components cannot be whitened and are dropped,
    so fewer than two distinct vectors yield none. Null vectors and vectors with a null or
    non-finite element are skipped, and shorter vectors are zero-padded. Other columns are ignored.
    """
    if components < 1:
        raise ValueError("components must be positive")
    vectors = df.where(is_finite(F.col("embedding"))).select("embedding")
    dim = max(get_max_dimension(vectors, "embedding"), 1)

    def serialize_points(batch: pa.RecordBatch) -> dict:
        # Adding zero normalizes -0.0 to 0.0, so equal vectors serialize to the same bytes.
        return {
            "point": [
                row.tobytes()
                for row in to_padded_matrix(batch[0], dim, np.float64) + 0.0
            ]
        }

    with working_tables(df.sparkSession) as materialize:
        points = materialize(
            map_slices(
                vectors, serialize_points, "point binary", by="embedding"
            ).distinct()
        )
        count, min_point = points.agg(F.count("*"), F.min("point")).first()
        origin = np.frombuffer(min_point) if count else np.zeros(dim)
        centre = ShiftedMean(
            count,
            origin,
            _sum_over_blocks(points, dim, lambda x: (x - origin).sum(axis=0)),
        )

        def compute_mean(block_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
            return _sum_over_blocks(points, dim, block_fn) / max(count, 1)

        def apply_covariance(basis: np.ndarray) -> np.ndarray:
            def compute_partial_product(x: np.ndarray) -> np.ndarray:
                centred = centre.subtracted_from(x)
                return centred.T @ (centred @ basis)

            return compute_mean(compute_partial_product)

        trace = compute_mean(
            lambda x: np.square(centre.subtracted_from(x)).sum(axis=0)
        ).sum()
        variances, directions, _ = leading_eigenpairs(apply_covariance, dim, components)
        has_variance = variances > residual_tolerance(dim) * trace
        model = Whitening(
            centre,
            _normalize_signs(directions[:, has_variance]),
            variances[has_variance],
            trace,
        )
        covariance = compute_mean(lambda x: model(x).T @ model(x))
    error = np.abs(covariance - np.eye(len(covariance))).max(initial=0)
    return replace(model, identity_error=float(error))


def whiten(df: DataFrame, model: Whitening) -> DataFrame:
    """Add a ``whitened`` array column by applying ``model`` to each ``embedding``.

    The result is null if the vector is null or has a null or non-finite element. Other vectors are
    truncated or zero-padded to the model's dimension. All rows are preserved, including duplicates,
    with no shuffle. Empty input gives empty output, and an existing ``whitened`` column is replaced.
    """

    def transform(vectors: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            model(to_padded_matrix(vectors, len(model.directions), np.float64))
        )

    is_valid = is_finite(F.col("embedding"))
    whitened = make_text_udf(transform, "array<double>")(
        F.when(is_valid, F.col("embedding"))
    )
    return df.withColumn("whitened", F.when(is_valid, whitened))


def whitening_report(df: DataFrame, components: int = 16) -> DataFrame:
    """Fit a model on integer-valued vectors and return diagnostics for validating it.

    There is one row per valid vector and 1-based ``component``, with ``vec_id``, ``whitened`` and
    the model's ``n``, ``explained`` and ``identity_error``. ``deviation`` is the squared distance
    from the mean times n squared: an exact integer, or null if it is too large for int64. See
    ``fit_whitening`` for edge cases.
    """
    valid_df = df.where(is_finite(F.col("embedding"))).select("vec_id", "embedding")
    model = fit_whitening(valid_df, components)

    def compute_diagnostics(batch: pa.RecordBatch) -> dict:
        points = to_padded_matrix(batch["embedding"], len(model.directions), np.float64)
        columns = {
            "deviation": model.centre.deviations(points),
            "whitened": matrix_to_list_array(model(points)),
        }
        return {"vec_id": batch["vec_id"]} | columns

    schema = "vec_id long, deviation long, whitened array<double>"
    whitened = map_slices(valid_df, compute_diagnostics, schema, by="embedding")
    return whitened.select(
        "*", F.posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        *alias_columns(
            component=F.col("place") + 1,
            n=F.lit(model.centre.count).cast("long"),
            deviation="deviation",
            whitened="value",
            explained=F.get(
                F.lit(model.explained.tolist()).cast("array<double>"), "place"
            ),
            identity_error=F.lit(model.identity_error),
        ),
    )


def _sum_over_blocks(
    points: DataFrame, dim: int, block_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum ``block_fn`` over blocks of points per partition, then merge the sums element-wise."""
    shape = block_fn(np.empty((0, dim))).shape

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            for row_slice in iter_slices(batch["point"]):
                block = np.frombuffer(b"".join(batch["point"][row_slice].to_pylist()))
                total += block_fn(block.reshape(-1, dim))
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial_sums = points.mapInArrow(sum_partition, "cell long, value double")
    indices, values = partial_sums.groupBy("cell").sum("value").toArrow().columns
    total = np.zeros(shape)
    total.put(indices.to_numpy(), values.to_numpy())
    return total


def _normalize_signs(directions: np.ndarray) -> np.ndarray:
    max_abs_indices = np.abs(directions).argmax(axis=0, keepdims=True)
    return directions * np.sign(np.take_along_axis(directions, max_abs_indices, axis=0))
