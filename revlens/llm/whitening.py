"""Whitening of embeddings: projections on principal components, each with variance 1.

Spark sums the vectors and then their products, centred at the mean, in every task;
only sums, one row per dimension and task, are shuffled. The covariance matrix has as
many rows as a vector has components, however many vectors there are, so its leading
eigenvectors are found on the driver: Householder reflections make the matrix
tridiagonal, Sturm counts bisect for the eigenvalues, and inverse iteration gives the
vectors, made orthogonal within clusters of close eigenvalues. The components then go
to every task, which projects its vectors.

Vectors are integers (fixed-point numbers), so sums and means are exact in any order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.textblocks import mix64

# Eigenvalues closer than this share of the largest are a cluster.
CLUSTER = 1e-3
# Components with less than this share of the largest eigenvalue are rounding errors.
LEAST = 1e-12
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(diagonal, beside, reflections)`` of a symmetric matrix.

    With the reflections ``I - 2 v v'`` applied in order from both sides, ``matrix``
    has only its diagonal and the entries beside it; ``reflections`` holds a ``v`` per row.
    """
    own = np.array(matrix, float)
    n = len(own)
    reflections = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = own[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        reflections[k, k + 1 :] = v
        rest = own[k + 1 :, k + 1 :]
        w = rest @ v
        w -= (v @ w) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
        own[k + 1 :, k] -= 2 * v * (v @ own[k + 1 :, k])
    return np.diag(own).copy(), np.diag(own, -1).copy(), reflections


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a symmetric tridiagonal matrix, falling.

    A Sturm count tells how many eigenvalues lie below a number. All eigenvalues are
    bisected side by side until no double lies between their bounds.
    """
    n = len(diagonal)
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    scale = np.abs(diagonal).max() + reach.max()
    if scale == 0:
        return np.zeros(count)
    low = np.full(count, (diagonal - reach).min() - _EPS * scale)
    high = np.full(count, (diagonal + reach).max() + _EPS * scale)
    wanted = n - np.arange(count)  # the largest has all n eigenvalues at or below it
    squares = np.concatenate([[0], beside**2])
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high) & (high - low > _EPS * scale / 8)).any():
            return middle
        below, pivot = np.zeros(count, int), np.ones(count)
        for d, b in zip(diagonal, squares, strict=True):
            pivot = d - middle - b / pivot
            pivot[np.abs(pivot) < _EPS * _EPS * scale] = -_EPS * _EPS * scale
            below += pivot < 0
        high = np.where(below >= wanted, middle, high)
        low = np.where(below >= wanted, low, middle)


def _solver(diagonal: np.ndarray, beside: np.ndarray, shifts: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Solves ``(T - shift) x = b`` for all shifts at once, one column each, by elimination with row exchanges."""
    n, count = len(diagonal), len(shifts)
    least = _EPS * (np.abs(diagonal).max() + np.abs(beside).max(initial=0) or 1.0)
    upper = np.zeros((3, n, count))  # entries at and right of the diagonal
    factor, swapped = np.zeros((n, count)), np.zeros((n, count), bool)
    side = np.append(beside, [0, 0])
    row = np.stack([diagonal[0] - shifts, np.full(count, side[0]), np.zeros(count)])
    for k in range(n - 1):
        below = np.stack([np.full(count, side[k]), diagonal[k + 1] - shifts, np.full(count, side[k + 1])])
        swapped[k] = np.abs(below[0]) > np.abs(row[0])
        first, second = np.where(swapped[k], below, row), np.where(swapped[k], row, below)
        first[0] = np.where(np.abs(first[0]) < least, least, first[0])
        factor[k] = second[0] / first[0]
        upper[:, k] = first
        second -= factor[k] * first
        row = np.stack([second[1], second[2], np.zeros(count)])
    row[0] = np.where(np.abs(row[0]) < least, least, row[0])
    upper[:, n - 1] = row

    def solve(given: np.ndarray) -> np.ndarray:
        x = np.zeros((n + 2, count))
        x[:n] = given
        for k in range(n - 1):
            first, second = np.where(swapped[k], x[k + 1], x[k]), np.where(swapped[k], x[k], x[k + 1])
            x[k], x[k + 1] = first, second - factor[k] * first
        for k in range(n - 1, -1, -1):
            x[k] = (x[k] - upper[1, k] * x[k + 1] - upper[2, k] * x[k + 2]) / upper[0, k]
        return x[:n]

    return solve


def leading_eigenvectors(matrix: np.ndarray, count: int, rounds: int = 6) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, beside, count)
    n = len(diagonal)
    scale = np.abs(values).max(initial=0) or 1.0
    # Equal eigenvalues are moved apart by rounding errors, so that their vectors differ.
    solve = _solver(diagonal, beside, values - 4 * _EPS * scale * np.arange(count))
    start = mix64(np.arange(1, n * count + 1, dtype=np.uint64)) >> np.uint64(11)
    vectors = start.reshape(n, count) / 2.0**52 - 1
    cluster = np.concatenate([[0], np.cumsum(-np.diff(values) > CLUSTER * scale)])
    for _ in range(rounds):
        vectors = solve(vectors / np.abs(vectors).max(0))
        vectors /= np.abs(vectors).max(0)
        for k in range(count):
            near = vectors[:, np.searchsorted(cluster, cluster[k]) : k]
            for _ in range(2):  # the second time removes what rounding has left
                vectors[:, k] -= near @ (near.T @ vectors[:, k])
                vectors[:, k] /= np.linalg.norm(vectors[:, k])
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values, vectors


@dataclass
class Whitening:
    """What whitens a vector: its mean, and per component a direction, its variance and its share of all."""

    n: int
    sums: list[int]  # per dimension
    base: np.ndarray  # whole part of the mean
    part: np.ndarray  # the rest of it
    vectors: np.ndarray  # a component per column
    variances: np.ndarray
    shares: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        """Whitened vectors; ``rows`` are integers less ``base``."""
        return (rows - self.part) @ (self.vectors / np.sqrt(self.variances))


def _rows(vectors: pa.Array, base: np.ndarray) -> np.ndarray:
    """Vectors less ``base``, one per row; components that a shorter vector lacks count as 0."""
    out = np.zeros((len(vectors), len(base)), np.int64)
    sizes = np.diff(vectors.offsets.to_numpy())
    out[np.arange(len(base)) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out - base


def _second_moments(vectors: DataFrame, width: int, rows_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of each product of two entries of ``rows_of`` them."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = rows_of(batch.column(0))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(width, dtype=np.int32)), pa.array(list(total), pa.list_(pa.float64()))], names=["i", "row"]
        )

    def add(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in rows:
            parts = batch.column(1).flatten().to_numpy().reshape(-1, width)
            for i, part in zip(batch.column(0).to_pylist(), parts, strict=True):
                total[i] = total.get(i, 0) + part
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(total), pa.int32()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["i", "row"]
        )

    schema = "i int, row array<double>"
    parts = vectors.select("vector").mapInArrow(multiply, schema)
    out = np.zeros((width, width))
    # Each row of the matrix is added up by one task, which holds only the running sums.
    added = parts.repartition("i").mapInArrow(add, schema).toArrow()
    out[added["i"].to_numpy()] = added["row"].combine_chunks().flatten().to_numpy().reshape(-1, width)
    return out


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """The number of vectors and the sum of each of their components."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(0, np.int64)
        for batch in batches:
            given = batch.column(0)
            width = max(len(total), np.diff(given.offsets.to_numpy()).max(initial=0))
            total = np.pad(total, (0, width - len(total))) + _rows(given, np.zeros(width, np.int64)).sum(0)
            n += len(given)
        # The number of vectors stands before the sums.
        places = np.arange(-1, len(total), dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(np.append(n, total))], names=["i", "s"])

    parts = vectors.select("vector").mapInArrow(add, "i int, s bigint")
    found = [row["s"] for row in parts.groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()]
    return (found[0], found[1:]) if found else (0, [])


def fit(vectors: DataFrame, components: int = 32) -> Whitening:
    """Learn from all rows of ``vectors``, whose ``vector`` is a list of integers.

    There are fewer components if the vectors vary in fewer directions, and none
    without vectors. Repeated rows count each time.
    """
    n, sums = _sums(vectors)
    base = np.array([s // n for s in sums], np.int64)
    part = np.array([s % n / n for s in sums], float)
    if not sums:
        return Whitening(n, sums, base, part, np.zeros((0, 0)), np.zeros(0), np.zeros(0))
    covariance = _second_moments(vectors, len(sums), lambda given: _rows(given, base) - part) / n
    values, directions = leading_eigenvectors(covariance, min(components, len(sums)))
    kept = values > max(LEAST * values[0], 0)
    values, directions = values[kept], directions[:, kept]
    return Whitening(n, sums, base, part, directions, values, values / (np.trace(covariance) or 1.0))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most in any entry."""
    width = len(model.variances)
    if not width:
        return 0.0
    # The mean of whitened vectors is 0 but for rounding errors, as they are centred before they are projected.
    found = _second_moments(vectors, width, lambda given: model.project(_rows(given, model.base))) / model.n
    return float(np.abs(found - np.eye(width)).max(initial=0))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``(vec_id, deviation, whitened)`` for every row of ``vectors``.

    ``whitened`` has one entry per component of ``model``. ``deviation`` is the squared
    distance from the mean, times the square of the number of vectors that the model has
    learnt from; this makes it a whole number. It is null where it does not fit 64 bits.
    Components that a vector lacks count as 0, those beyond the model's do not count.
    """
    n = model.n
    rest = np.array([s % n for s in model.sums], np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows(batch.column(1), model.base)
            # n * x - s for each dimension; beyond 64 bits in Python's own integers.
            far = (np.abs(rows).astype(float) + 1).max(initial=0) * n
            exact = rows if far * far * max(rows.shape[1], 1) < 2.0**62 else rows.astype(object)
            away = ((exact * n - rest) ** 2).sum(1).tolist()
            away = [d if d < 1 << 63 else None for d in away]
            whitened = pa.array(list(model.project(rows)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(away, pa.int64()), whitened], names=["vec_id", "deviation", "whitened"]
            )

    schema = "vec_id bigint, deviation bigint, whitened array<double>"
    return vectors.select(F.col("vec_id").cast("bigint"), "vector").mapInArrow(project, schema)
