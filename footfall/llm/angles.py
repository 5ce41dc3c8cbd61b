"""Bounds on integer inner products from the angles to a few reference directions.

Angular distance satisfies the triangle inequality. If two vectors lie at angles a and b from a
reference, the angle between them is at least |a - b| and at most min(a + b, 2 * pi - (a + b)).
The tightest bounds across references give an interval for their cosine similarity, and scaling it
by their norms bounds their inner product.
"""

from dataclasses import dataclass

import numpy as np

from footfall.llm.vectors import normalize_rows

# Widen every interval by much more than the possible rounding error: arccos loses half its
# significant digits near 0 and pi, and angles are stored and compared in single precision.
ANGLE_TOLERANCE = np.float32(1e-4)
COSINE_TOLERANCE = 1e-6

_PI = np.float32(np.pi)


def angles_to(references: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Return the angles to ``references``, one row per vector. Zero vectors count as orthogonal."""
    return np.arccos(np.clip(normalize_rows(vectors) @ references.T, -1, 1)).astype(
        np.float32
    )


@dataclass(frozen=True)
class Located:
    """Integer vectors with precomputed norms and angles. ``angles`` has one row per reference."""

    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    def score_bounds(
        self, anchors: "Located", anchor_idx: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return integer-valued (lower, upper) bounds on each inner product with one anchor."""
        anchor_angles = anchors.angles[:, anchor_idx, None]
        min_angle = np.abs(self.angles - anchor_angles).max(axis=0, initial=0)
        min_antipodal_angle = np.abs(self.angles - (_PI - anchor_angles)).max(
            axis=0, initial=0
        )
        norm_products = self.norms * anchors.norms[anchor_idx]

        def compute_upper_bound(angle: np.ndarray) -> np.ndarray:
            return np.ceil(
                norm_products
                * (np.cos(np.maximum(angle - ANGLE_TOLERANCE, 0)) + COSINE_TOLERANCE)
            )

        return -compute_upper_bound(min_antipodal_angle), compute_upper_bound(min_angle)

    def scores(
        self, row_indices: np.ndarray, anchors: "Located", anchor_idx: int
    ) -> np.ndarray:
        """Compute the exact inner products of the vectors at ``row_indices`` with one anchor."""
        products = np.einsum(
            "ij,j->i",
            self.vectors.take(row_indices, axis=0),
            anchors.vectors[anchor_idx],
        )
        return products.astype(np.int64)
