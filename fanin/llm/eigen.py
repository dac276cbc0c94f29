"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix becomes tridiagonal by Householder reflections. Counting sign changes in Sturm sequences tells how
many eigenvalues lie below a number, which bisection turns into the eigenvalues wanted, however close they lie.
Inverse iteration gives their vectors; those of a cluster are kept orthogonal to each other.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the largest form a cluster.
CLUSTER = 1e-3
STEPS = 6


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit vectors of the reflections, the k-th of which starts at row k + 1."""
    a, mirrors = np.array(matrix, float), []
    for k in range(len(a) - 2):
        mirror = a[k + 1 :, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        mirror /= np.linalg.norm(mirror) or 1.0
        mirrors.append(mirror)
        a[k + 1 :, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1 :, k:])
        a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ mirror, mirror)
    return np.diag(a).copy(), np.diag(a, -1).copy(), mirrors


def count_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues are below each limit."""
    squares = np.append(0.0, off**2)
    least = np.finfo(float).tiny / EPS * max(1.0, squares.max())
    pivot, below = np.ones(len(limits)), np.zeros(len(limits), int)
    for d, square in zip(diagonal, squares, strict=True):
        pivot = d - limits - square / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        below += pivot < 0
    return below


def largest(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues in falling order, to the last digit of the largest."""
    around = np.abs(np.append(off, 0.0)) + np.abs(np.append(0.0, off))
    low, high = np.full(k, (diagonal - around).min()), np.full(k, (diagonal + around).max())
    wanted = len(diagonal) - np.arange(k)  # so many eigenvalues are below a limit just above the one sought
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= EPS * np.abs(middle))).all():
            return middle
        above = count_below(diagonal, off, middle) >= wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solved(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """x of T x = right by elimination with row exchanges; a pivot of zero counts as `least`."""
    n = len(diagonal)
    rows, value = [], right.tolist()
    d, e = diagonal.tolist(), [*off.tolist(), 0.0]
    first, second = d[0], e[0]
    for i in range(n - 1):
        lower, under, after = e[i], d[i + 1], e[i + 1]
        if abs(first) >= abs(lower):
            first = first or least
            factor = lower / first
            rows.append((first, second, 0.0))
            first, second = under - factor * second, after
        else:
            factor = first / lower
            rows.append((lower, under, after))
            value[i], value[i + 1] = value[i + 1], value[i]
            first, second = second - factor * under, -factor * after
        value[i + 1] -= factor * value[i]
    rows.append((first if abs(first) > least else least, 0.0, 0.0))
    x = [0.0] * (n + 2)
    for i in reversed(range(n)):
        x[i] = (value[i] - rows[i][1] * x[i + 1] - rows[i][2] * x[i + 2]) / rows[i][0]
    return np.array(x[:n])


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to k largest eigenvalues, falling, and their unit vectors as columns.

    Eigenvalues that rounding could have made of zero are left out.
    """
    n = len(matrix)
    diagonal, off, mirrors = tridiagonal(matrix)
    values = largest(diagonal, off, min(k, n))
    noise = n * EPS * max(np.abs(values).max(), np.abs(diagonal).max())
    values = values[values > noise]
    vectors, start = np.zeros((n, len(values))), np.random.default_rng(3)
    for j, value in enumerate(values):
        near = np.flatnonzero(values[:j] - value <= CLUSTER * values[0])
        x = start.standard_normal(n)
        for _ in range(STEPS):
            for _ in range(2):
                x -= vectors[:, near] @ (vectors[:, near].T @ x)
            x = _solved(diagonal - value, off, x / np.linalg.norm(x), EPS * values[0])
            x /= np.linalg.norm(x)
        for _ in range(2):
            x -= vectors[:, near] @ (vectors[:, near].T @ x)
        vectors[:, j] = x / np.linalg.norm(x)
    for i, mirror in reversed(list(enumerate(mirrors))):
        vectors[i + 1 :] -= 2 * np.outer(mirror, mirror @ vectors[i + 1 :])
    return values, vectors
