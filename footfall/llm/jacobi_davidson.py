"""Matrix-free solver for the leading eigenpairs of a symmetric matrix.

Implements the block Jacobi-Davidson method (Sleijpen and van der Vorst, 1996). A matrix product
costs one pass over the data regardless of the number of vectors, so all unconverged pairs are
updated together, both in the search subspace and in the MINRES steps (Paige and Saunders, 1975)
that solve their correction equations.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MatrixProduct = Callable[[np.ndarray], np.ndarray]

EPSILON = float(np.finfo(np.float64).eps)

# Track extra pairs so that a small eigengap does not slow convergence of the last requested pair.
GUARD_PAIRS = 6
# Once the subspace reaches this many blocks, restart from the leading half of its Ritz vectors.
SUBSPACE_BLOCKS = 8


class Eigenpairs(NamedTuple):
    """Descending ``values``, unit ``vectors`` as columns, and the norms of their ``residuals``."""

    values: np.ndarray
    vectors: np.ndarray
    residuals: np.ndarray


def residual_tolerance(dim: int) -> float:
    """Return the residual norm expected from rounding error, relative to the largest eigenvalue."""
    return 8 * EPSILON * dim**0.5


def leading_eigenpairs(
    matmul: MatrixProduct,
    dim: int,
    n_pairs: int,
    inner_steps: int = 4,
    max_iterations: int = 300,
) -> Eigenpairs:
    """Compute the ``n_pairs`` largest eigenpairs of the ``dim`` by ``dim`` operator ``matmul``.

    Once a pair's residual is within ``residual_tolerance``, the pair is locked and the search stays
    orthogonal to it. Raises ``ArithmeticError`` if not converged within ``max_iterations``.
    """
    n_pairs = min(n_pairs, dim)
    rng = np.random.default_rng(0)
    block_size = min(n_pairs + GUARD_PAIRS, dim)
    locked = basis = images = np.empty((dim, 0))
    values = locked_norms = np.empty(0)
    directions = rng.standard_normal((dim, block_size))
    for _ in range(max_iterations):
        new_vectors = _extend_basis(np.hstack([locked, basis]), directions, rng)
        basis = np.hstack([basis, new_vectors])
        images = np.hstack([images, matmul(new_vectors)])
        ritz_values, basis, images = _rayleigh_ritz(basis, images)
        residuals = _project_out(locked, images - basis * ritz_values)
        norms = np.linalg.norm(residuals, axis=0)

        tolerance = residual_tolerance(dim) * np.abs([*values, *ritz_values]).max()
        spans_full_space = len(values) + len(ritz_values) == dim
        n_converged = (
            len(norms)
            if spans_full_space
            else int(np.cumprod(norms <= tolerance).sum())
        )
        locked = np.hstack([locked, basis[:, :n_converged]])
        values = np.append(values, ritz_values[:n_converged])
        locked_norms = np.append(locked_norms, norms[:n_converged])
        if len(values) >= n_pairs:
            top_idx = np.argsort(-values, stable=True)[:n_pairs]
            return Eigenpairs(
                values[top_idx], locked[:, top_idx], locked_norms[top_idx]
            )

        active = slice(n_converged, n_converged + block_size - len(values))
        deflation_basis = np.hstack([locked, basis[:, active]])
        directions = _solve_correction_equations(
            matmul,
            deflation_basis,
            ritz_values[active],
            residuals[:, active],
            inner_steps,
        )
        needs_restart = len(ritz_values) >= SUBSPACE_BLOCKS * block_size
        retained = slice(
            n_converged,
            n_converged + SUBSPACE_BLOCKS * block_size // 2 if needs_restart else None,
        )
        basis = basis[:, retained]
        images = images[:, retained]
    raise ArithmeticError(
        f"{len(values)} of {n_pairs} eigenpairs after {max_iterations} iterations"
    )


def minres(operator: MatrixProduct, rhs: np.ndarray, steps: int) -> np.ndarray:
    """Minimise the residual of Ax = b for each column b of ``rhs`` in up to ``steps`` Lanczos steps.

    ``operator`` may apply a different symmetric, possibly indefinite, A to each column.
    """
    residual = np.linalg.norm(rhs, axis=0)
    tolerance = EPSILON * residual
    vector = _safe_divide(rhs, residual)
    solution = prev_vector = direction = prev_direction = np.zeros_like(rhs)
    beta = sine = prev_sine = np.zeros_like(residual)
    cosine = prev_cosine = np.ones_like(residual)
    for _ in range(steps):
        if (np.abs(residual) <= tolerance).all():
            break
        image = operator(vector) - beta * prev_vector
        alpha = np.vecdot(vector, image, axis=0)
        image -= alpha * vector
        next_beta = np.linalg.norm(image, axis=0)

        # Apply the previous two Givens rotations to the new column of the tridiagonal matrix, then
        # compute a third to eliminate its subdiagonal entry.
        second_superdiag = prev_sine * beta
        superdiag = cosine * prev_cosine * beta + sine * alpha
        rotated_diag = cosine * alpha - sine * prev_cosine * beta
        pivot = np.hypot(rotated_diag, next_beta)
        prev_cosine, prev_sine = cosine, sine
        cosine = _safe_divide(rotated_diag, pivot)
        sine = _safe_divide(next_beta, pivot)

        next_direction = _safe_divide(
            vector - superdiag * direction - second_superdiag * prev_direction, pivot
        )
        prev_direction = direction
        direction = next_direction
        solution = solution + cosine * residual * direction
        residual = -sine * residual
        prev_vector = vector
        vector = _safe_divide(image, next_beta)
        beta = next_beta
    return solution


def _solve_correction_equations(
    matmul: MatrixProduct,
    basis: np.ndarray,
    shifts: np.ndarray,
    residuals: np.ndarray,
    steps: int,
) -> np.ndarray:
    """Approximately solve P(A - shift)Pt = -residual for t, where P projects out ``basis``."""

    def apply_projected_operator(vectors: np.ndarray) -> np.ndarray:
        projected = _project_out(basis, vectors)
        return _project_out(basis, matmul(projected) - projected * shifts)

    return minres(apply_projected_operator, -_project_out(basis, residuals), steps)


def _rayleigh_ritz(basis: np.ndarray, images: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the Ritz values in descending order, with their Ritz vectors and those vectors' images."""
    # Re-orthonormalise the basis, since every rotation adds rounding error.
    orthonormaliser = np.linalg.inv(np.linalg.cholesky(basis.T @ basis)).T
    projected = orthonormaliser.T @ (basis.T @ images) @ orthonormaliser
    values, vectors = np.linalg.eigh((projected + projected.T) / 2)
    rotation = orthonormaliser @ vectors[:, ::-1]
    return values[::-1], basis @ rotation, images @ rotation


def _extend_basis(
    basis: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Orthonormalise ``directions`` against ``basis``, replacing dependent ones with random vectors."""
    dim, n_existing = basis.shape
    for direction in directions.T[: dim - n_existing]:
        vector = _project_out(basis, direction)
        if np.linalg.norm(vector) <= EPSILON**0.5 * np.linalg.norm(direction):
            vector = _project_out(basis, rng.standard_normal(dim))
        vector = _project_out(basis, vector)
        basis = np.column_stack([basis, vector / np.linalg.norm(vector)])
    return basis[:, n_existing:]


def _project_out(basis: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return vectors - basis @ (basis.T @ vectors)


def _safe_divide(values: np.ndarray, divisors: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 for a zero divisor (a column whose iteration has ended)."""
    return np.divide(values, divisors, out=np.zeros_like(values), where=divisors != 0)
