"""Truncated SVD of a tall matrix X by Golub-Kahan-Lanczos bidiagonalisation.

The recurrence alternates between left and right Lanczos vectors and builds X V = U B, with B upper bidiagonal:

    alpha[j] u[j]     = X v[j]   - beta[j-1] u[j-1]
    beta[j]  v[j + 1] = X^T u[j] - alpha[j] v[j]

A left vector u has one entry per row of X, so it is never materialised. It is represented by coefficients w, with
u = X w, from which each task computes its own slice. Rounding causes loss of orthogonality, so both bases are fully
reorthogonalised at every step. The left basis needs no extra pass, since dot(u[i], X w) equals dot(X^T u[i], w).
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# Given w, returns the norm of u = X w and the product X^T u.
MatVecProducts = Callable[[np.ndarray], tuple[float, np.ndarray]]

# Norms below this fraction of the Frobenius norm of X are treated as rounding error.
_EPSILON = 1e-11


def leading_singular_vectors(
    matvec: MatVecProducts,
    n_cols: int,
    frobenius_norm: float,
    k: int,
    tolerance: float | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `k` nonzero singular values in descending order, and their right singular vectors as rows.

    `n_cols` and `frobenius_norm` describe X. Without a `tolerance`, iteration continues until the row space is
    exhausted, which takes at most `n_cols` steps. With one, it stops as soon as the residual of every requested
    vector, relative to its singular value, is within the tolerance.
    """
    rng = np.random.default_rng(0)
    zero_threshold = _EPSILON * frobenius_norm
    right_basis, left_coeffs, xtu_rows, bidiagonal = np.zeros((4, n_cols, n_cols))
    steps, beta, residual = 0, 0.0, np.zeros(n_cols)
    while steps < n_cols:
        # On breakdown, which occurs with repeated singular values, restart from a random orthogonal direction.
        right_basis[steps] = (
            residual / beta
            if beta
            else _normalize(_orthogonalize(rng.standard_normal(n_cols), right_basis))
        )
        coeffs = right_basis[steps] - beta * left_coeffs[steps - 1]
        coeffs -= (xtu_rows @ coeffs) @ left_coeffs
        alpha, xtu = matvec(coeffs)
        if alpha > zero_threshold * np.linalg.norm(coeffs):
            bidiagonal[steps, steps], left_coeffs[steps], xtu_rows[steps] = (
                alpha,
                coeffs / alpha,
                xtu / alpha,
            )
        elif not beta:
            break
        bidiagonal[steps - 1, steps] += beta
        residual = _orthogonalize(
            xtu_rows[steps] - bidiagonal[steps, steps] * right_basis[steps], right_basis
        )
        beta = (
            residual_norm
            if (residual_norm := np.linalg.norm(residual)) > zero_threshold
            else 0.0
        )
        steps += 1
        if (
            tolerance
            and beta
            and steps >= k
            and _has_converged(bidiagonal[:steps, :steps], beta, k, tolerance)
        ):
            break
    _, singular_values, vt = np.linalg.svd(bidiagonal[:steps, :steps])
    k = min(k, np.count_nonzero(singular_values > zero_threshold))
    return singular_values[:k], vt[:k] @ right_basis[:steps]


def _has_converged(
    bidiagonal: np.ndarray, beta: float, k: int, tolerance: float
) -> bool:
    left_vectors, singular_values, _ = np.linalg.svd(bidiagonal)
    return bool(
        (beta * np.abs(left_vectors[-1, :k]) <= tolerance * singular_values[:k]).all()
    )


def _orthogonalize(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise a vector against orthonormal rows. A second Gram-Schmidt pass corrects rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _normalize(vector: np.ndarray) -> np.ndarray:
    return vector / np.linalg.norm(vector)
