"""Symmetric eigendecomposition by spectral divide and conquer (Nakatsukasa and Higham).

The polar factor of A - sI has A's eigenvectors, with eigenvalue 1 above the shift s and -1 below.
This gives the projector onto the upper invariant subspace, which splits A into two smaller blocks.
"""

import numpy as np

_EPS = np.finfo(float).eps

# Initial estimate of the smallest singular value. Converges to double precision in six iterations.
_SMALLEST_RESOLVED = 1e-16

_MAX_SHIFTS = 32


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a symmetric matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration. Each step maps the singular
    values in [lower_bound, 1] as close to 1 as a rational function of degree (3, 2) can, without
    matrix inversion.
    """
    size = len(matrix)
    x = matrix / np.linalg.norm(matrix)
    lower_bound = _SMALLEST_RESOLVED
    while 1 - lower_bound > 5 * _EPS:
        d = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + d)
        a = root + np.sqrt(2 - d + 2 * (2 - lower_bound**2) / (lower_bound**2 * root))
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * x, np.eye(size)])).Q
        x = _symmetrize(b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T)
        lower_bound = lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return x


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues in descending order and unit eigenvectors as columns.

    Signs are normalized so that each vector's largest-magnitude entry is positive.
    """
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    rng = np.random.default_rng(0)
    converged_bases = []
    pending = [(_symmetrize(matrix) / np.abs(matrix).max(), np.eye(len(matrix)))]
    while pending:
        block, basis = pending.pop()
        tolerance = 10 * _EPS * np.sqrt(len(block)) * np.linalg.norm(block)
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            converged_bases.append(basis)
            continue
        for subspace in _split_spectrum(block, tolerance, rng):
            pending.append(
                (_symmetrize(subspace.T @ block @ subspace), basis @ subspace)
            )
    vectors = np.hstack(converged_bases)
    # One Newton-Schulz step corrects the rounding error accumulated by multiplying the bases.
    vectors = 1.5 * vectors - 0.5 * vectors @ (vectors.T @ vectors)
    vectors *= np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(vectors))])
    values = (vectors * (matrix @ vectors)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of two complementary invariant subspaces.

    The median of the diagonal usually bisects the spectrum. A shift equal to an eigenvalue gives no
    projector, so retries use random shifts near the mean, which lies within the spectrum.
    """
    size, identity = len(block), np.eye(len(block))
    centred = block - block.diagonal().mean() * identity
    fallback_shifts = (
        np.linalg.norm(centred) / size * rng.uniform(-0.5, 0.5, _MAX_SHIFTS)
    )
    for shift in [np.median(centred.diagonal()), *fallback_shifts]:
        projector = (polar_factor(centred - shift * identity) + identity) / 2
        rank = round(projector.trace())
        if not 0 < rank < size:
            continue
        sketch = np.linalg.qr(projector @ rng.normal(size=(size, rank))).Q
        upper, lower = np.hsplit(np.linalg.qr(projector @ sketch, "complete").Q, [rank])
        if np.linalg.norm(lower.T @ block @ upper) <= tolerance:
            return [upper, lower]
    raise np.linalg.LinAlgError("no shift splits the spectrum")


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
