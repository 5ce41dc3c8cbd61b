"""Shared embedding utilities: validation, sampling, matrix conversion and spherical k-means."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KMEANS_ITERATIONS = 8

_POINTS_PER_BATCH = 4096


def is_finite(vector: Column) -> Column:
    """Check that a vector is non-null and all its elements are finite. Never returns null."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), F.lit(False)
    )


def get_max_dimension(df: DataFrame, vector_col: str) -> int:
    """Return the maximum vector length, or 0 for an empty DataFrame."""
    return df.agg(F.max(F.size(vector_col))).first()[0] or 0


def sample_by_hash(df: DataFrame, key: str, size: int) -> DataFrame:
    """Deterministically sample up to ``size`` rows of a materialized table by hash of ``key``."""
    # Pre-filter so the final sort sees only a few times ``size`` rows, regardless of task count.
    bucket = F.pmod(F.xxhash64(key), F.lit(max(df.count(), 1)))
    return df.where(bucket < 4 * size + 64).orderBy(bucket, key).limit(size)


def to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert a list array to a matrix, truncating or zero-padding each row to ``width``."""
    truncated = pc.list_slice(vectors, 0, width)
    lengths = pc.list_value_length(truncated).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(truncated))
    return matrix


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def fit_spherical_kmeans(sample: np.ndarray, n_clusters: int) -> np.ndarray:
    """Fit spherical k-means on ``sample`` and return up to ``n_clusters`` unit-length centroids."""
    points = normalize_rows(sample[sample.any(axis=1)])
    rng = np.random.default_rng(0)
    seed_indices = []
    distances = np.ones(len(points))
    while len(seed_indices) < n_clusters and distances.any():
        seed_indices.append(rng.choice(len(points), p=distances / distances.sum()))
        distances = np.minimum(
            distances, np.square(points - points[seed_indices[-1]]).sum(axis=1)
        )
    centroids = points[seed_indices]
    for _ in range(KMEANS_ITERATIONS if seed_indices else 0):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(points, 1 + len(points) // _POINTS_PER_BATCH):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids
