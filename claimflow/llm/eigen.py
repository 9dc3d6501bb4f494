"""Leading eigenpairs of a symmetric matrix.

Householder reflections turn the matrix into a tridiagonal one. Sturm counts
(how many eigenvalues lie below a number) bracket each wanted eigenvalue by
bisection, and inverse iteration finds its vector. Vectors of eigenvalues that lie
close together are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and basis Q of T with ``matrix`` = Q T Q'."""
    a = np.array(matrix, dtype=float)
    size = len(a)
    basis = np.eye(size)
    for k in range(size - 2):
        v = a[k + 1:, k].copy()
        norm = np.linalg.norm(v)
        if norm == 0:
            continue
        v[0] += np.copysign(norm, v[0])
        v /= np.linalg.norm(v)
        rest = a[k + 1:]
        rest -= 2 * np.outer(v, v @ rest)
        rest = a[:, k + 1:]
        rest -= 2 * np.outer(rest @ v, v)
        rest = basis[:, k + 1:]
        rest -= 2 * np.outer(rest @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), basis


def eigenvalues_below(diagonal: np.ndarray, off: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each number in ``at``, how many eigenvalues are smaller."""
    least = _EPS * max(1e-300, np.abs(diagonal).max(initial=0) + np.abs(off).max(initial=0))
    count = np.zeros(len(at), dtype=np.int64)
    pivot = np.ones(len(at))
    for k, value in enumerate(diagonal):
        pivot = value - at - (off[k - 1] ** 2 / pivot if k else 0)
        pivot[np.abs(pivot) < least] = -least
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, most: int) -> np.ndarray:
    """The ``most`` largest eigenvalues in falling order, by bisection."""
    reach = np.abs(np.append(off, 0)) + np.abs(np.append(0, off))
    low = np.full(most, (diagonal - reach).min())
    high = np.full(most, (diagonal + reach).max())
    pad = _EPS * max(abs(low[0]), abs(high[0]))
    low, high = low - pad, high + pad
    wanted = len(diagonal) - np.arange(most)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high) | (high - low <= pad)):
            return middle
        above = eigenvalues_below(diagonal, off, middle) >= wanted
        high, low = np.where(above, middle, high), np.where(above, low, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve a nearly singular tridiagonal system by elimination with row swaps."""
    size = len(diagonal)
    least = _EPS * max(1e-300, np.abs(diagonal).max() + np.abs(off).max(initial=0))
    main, upper, second, x = diagonal.copy(), np.append(off, 0.0), np.zeros(size), right.copy()
    for k in range(size - 1):
        below, next_main, next_upper = off[k], main[k + 1], upper[k + 1]
        if abs(below) > abs(main[k]):
            factor = main[k] / below
            main[k], main[k + 1] = below, upper[k] - factor * next_main
            upper[k], upper[k + 1], second[k] = next_main, -factor * next_upper, next_upper
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            factor = below / (main[k] if abs(main[k]) > least else least)
            main[k + 1] = next_main - factor * upper[k]
            x[k + 1] -= factor * x[k]
    main[np.abs(main) < least] = least
    for k in range(size - 1, -1, -1):
        known = upper[k] * x[k + 1] if k + 1 < size else 0.0
        known += second[k] * x[k + 2] if k + 2 < size else 0.0
        x[k] = (x[k] - known) / main[k]
    return x


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues in falling order, and their unit vectors as
    rows. A repeated eigenvalue gets orthogonal vectors of its space."""
    size = len(matrix)
    most = min(most, size)
    scale = np.abs(matrix).max(initial=0)
    if scale == 0:
        return np.zeros(most), np.eye(size)[:most]
    diagonal, off, basis = tridiagonal(matrix / scale)
    values = largest_eigenvalues(diagonal, off, most)
    near = 1e-3 * (np.abs(diagonal).max() + 2 * np.abs(off).max(initial=0))
    rng = np.random.default_rng(0)
    vectors = np.zeros((most, size))
    first, shift = 0, np.inf
    for k, value in enumerate(values):
        if k and values[k - 1] - value > near:
            first = k
        # Equal eigenvalues are told apart a little, so that each solve differs.
        shift = min(value, shift - 10 * _EPS * near) if k > first else value
        x = rng.standard_normal(size)
        for _ in range(6):
            x = _solve(diagonal - shift, off, x / np.abs(x).max())
            for _ in range(2):
                x -= vectors[first:k].T @ (vectors[first:k] @ x)
            x /= np.linalg.norm(x)
        vectors[k] = x
    return values * scale, vectors @ basis.T
