"""Leading eigenvalues and eigenvectors of a symmetric matrix: Householder, Sturm bisection, inverse iteration."""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this part of the matrix norm form a cluster, whose vectors are kept orthogonal.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal and off-diagonal of the similar tridiagonal matrix, and the reflectors that lead there."""
    a = np.array(matrix, float)
    reflectors = []
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.sqrt(v @ v)
        if length:
            v[0] += np.copysign(length, v[0])
            v /= np.sqrt(v @ v)
            a[k + 1, k] = -np.copysign(length, a[k + 1, k])
        rest = a[k + 1:, k + 1:]
        p = rest @ v
        p -= (v @ p) * v
        rest -= 2 * (np.outer(v, p) + np.outer(p, v))
        reflectors.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, squares: np.ndarray, x: np.ndarray, tiny: float) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative pivots of the Sturm sequence."""
    pivot = diagonal[0] - x
    below = (pivot < 0).astype(int)
    for d, square in zip(diagonal[1:], squares):
        pivot = d - x - square / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        below += pivot < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues of a tridiagonal matrix, largest first, each bisected to full precision."""
    n = len(diagonal)
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    size = max(np.abs(low[0]), np.abs(high[0]), np.finfo(float).tiny)
    high += 2 * EPS * size
    while True:
        middle = (low + high) / 2
        if np.all((high - low <= 2 * EPS * np.abs(middle)) | (high - low <= EPS * EPS * size) | (middle == low) | (middle == high)):
            return middle
        above = count_below(diagonal, off * off, middle, EPS * EPS * size) > n - 1 - np.arange(k)
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; zero pivots count as ``tiny``."""
    n = len(diagonal)
    a, b, c, x = diagonal.tolist(), [*off.tolist(), 0.0], [0.0] * n, right.tolist()
    for i, low in enumerate(off.tolist()):
        if abs(low) > abs(a[i]):
            ratio = a[i] / low
            a[i], b[i], c[i], a[i + 1], b[i + 1] = low, a[i + 1], b[i + 1], b[i] - ratio * a[i + 1], -ratio * b[i + 1]
            x[i], x[i + 1] = x[i + 1], x[i] - ratio * x[i + 1]
        else:
            ratio = low / (a[i] or tiny)
            a[i + 1] -= ratio * b[i]
            x[i + 1] -= ratio * x[i]
    for i in range(n - 1, -1, -1):
        rest = x[i] - (b[i] * x[i + 1] if i + 1 < n else 0) - (c[i] * x[i + 2] if i + 2 < n else 0)
        x[i] = rest / (a[i] if abs(a[i]) > tiny else tiny)
    return np.array(x)


def leading_eigenvectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, largest first, and their unit eigenvectors as columns."""
    diagonal, off, reflectors = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, k)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0)) or 1.0
    rng, vectors, first = np.random.default_rng(0), np.zeros((len(diagonal), k)), 0
    for j, value in enumerate(values):
        if j and values[j - 1] - value > CLUSTER * size:
            first = j
        near = vectors[:, first:j]
        x = rng.standard_normal(len(diagonal))
        for _ in range(5):
            x = _solve(diagonal - value, off, x / np.sqrt(x @ x), EPS * size)
            x /= np.abs(x).max()
            for _ in range(2):  # the second time takes off what rounding left
                x -= near @ (near.T @ x)
        vectors[:, j] = x / np.sqrt(x @ x)
    for k, v in reversed(list(enumerate(reflectors))):
        vectors[k + 1:] -= 2 * np.outer(v, v @ vectors[k + 1:])
    return values, vectors
