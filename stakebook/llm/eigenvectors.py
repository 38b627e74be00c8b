"""Eigenvectors of a symmetric matrix, computed in single precision and refined to double precision.

The refinement follows Ogita and Aishima ("Iterative refinement for symmetric eigenvalue decomposition", parts I and
II, 2018 and 2019). Each step takes four matrix products and converges quadratically. It divides by eigenvalue gaps, so
it cannot separate the eigenvectors of clustered eigenvalues; those come from a small, shifted subproblem per cluster.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues are clustered unless their gap exceeds both this multiple of the error bound and this fraction of the
# spectral radius. With a smaller gap, rounding alone would produce corrections whose second-order terms matter.
_CLUSTER_MARGIN = 100
_MIN_EIGENVALUE_GAP = 1e-6

_MAX_STEPS = 12
_MACHINE_EPSILON = np.finfo(np.float64).eps


def approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Return eigenvectors as columns, accurate to about seven digits, or fewer for closely spaced eigenvalues."""
    return np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return refined eigenvectors and the combined orthonormality and diagonalization error of the input vectors."""
    ortho_error = np.eye(len(matrix)) - vectors.T @ vectors
    projected = vectors.T @ (matrix @ vectors)
    projected = (projected + projected.T) / 2
    values = np.diag(projected) / (1 - np.diag(ortho_error))
    spectral_radius = np.abs(values).max()
    error_bound = 2 * (
        np.linalg.norm(projected - np.diag(values))
        + spectral_radius * np.linalg.norm(ortho_error)
    )

    order = np.argsort(values)
    min_gap = max(_CLUSTER_MARGIN * error_bound, _MIN_EIGENVALUE_GAP * spectral_radius)
    cluster_ids = np.empty(len(values), np.int64)
    cluster_ids[order] = np.cumsum(
        np.diff(values[order], prepend=values.min()) > min_gap
    )
    is_separated = cluster_ids[:, None] != cluster_ids
    correction = np.divide(
        projected + values * ortho_error,
        values - values[:, None],
        out=ortho_error / 2,
        where=is_separated,
    )
    vectors = vectors + vectors @ correction

    for cluster_id in np.flatnonzero(np.bincount(cluster_ids) > 1):
        in_cluster = cluster_ids == cluster_id
        vectors[:, in_cluster] = _solve_cluster_eigenvectors(
            matrix, vectors[:, in_cluster]
        )
    return vectors, error_bound


def _solve_cluster_eigenvectors(matrix: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Compute the eigenvectors in a cluster's subspace, centering its eigenvalues on zero to widen their relative gaps."""
    block = basis.T @ (matrix @ basis)
    block -= np.diag(block).mean() * (basis.T @ basis)
    # A zero-trace block cannot form a single cluster again, so each recursive subproblem is strictly smaller.
    block -= np.diag(block).mean() * np.eye(len(block))
    if np.abs(block).max() <= _MACHINE_EPSILON * np.abs(matrix).max():
        return basis
    return basis @ compute_eigenpairs((block + block.T) / 2)[1]


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return descending eigenvalues and unit eigenvectors as columns, each with its largest-magnitude entry positive."""
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = matrix / np.abs(matrix).max()
    vectors = approximate_eigenvectors(scaled)
    tolerance = 32 * len(matrix) * _MACHINE_EPSILON * np.linalg.norm(scaled)
    for _ in range(_MAX_STEPS):
        vectors, error_bound = refine_eigenvectors(scaled, vectors)
        if error_bound <= tolerance:
            break
    else:
        raise np.linalg.LinAlgError(
            f"the eigenvectors are still uncertain by {error_bound:.1e}"
        )
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(matrix))])
    descending_order = np.argsort(-values, kind="stable")
    return values[descending_order], vectors[:, descending_order]
