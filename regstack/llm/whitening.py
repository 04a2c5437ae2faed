"""Whitening of embeddings: principal components scaled to variance 1.

Entries are rounded down to whole 256ths first, so sums are exact. Tasks add
up the centred covariance of the distinct vectors. Only that matrix, whose
size depends on the length of a vector alone, reaches the driver. There it is
made tridiagonal, and its leading eigenvalues and eigenvectors are found one by
one. The components then go to all tasks, which project every vector.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack.operators.joins import stored

#: Components that the vectors are projected on.
COMPONENTS = 4
#: Steps in which entries are counted, within 1, and the size from which an entry is no number of an embedding.
STEPS, TOO_LARGE = 256, 2.0**31
#: Rows that a task turns into doubles at once.
ROWS = 4_096
EPSILON = np.finfo(np.float64).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and transformation Q of a symmetric matrix Q T Q', by Householder reflections."""
    t = np.array(matrix, np.float64)
    n = len(t)
    q = np.eye(n)
    for k in range(n - 2):
        v = t[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        below = t[k + 1 :, k:]
        below -= 2 * np.outer(v, v @ below)
        beside = t[k:, k + 1 :]
        beside -= 2 * np.outer(beside @ v, v)
        right = q[:, k + 1 :]
        right -= 2 * np.outer(right @ v, v)
    return np.diag(t).copy(), np.diag(t, 1).copy(), q


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """How many eigenvalues are smaller than each x: the sign changes of the Sturm sequence there."""
    tiny = EPSILON**2 * max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0), EPSILON)
    below = np.zeros(len(x), int)
    ratio = np.ones(len(x))
    for d, e in zip(diagonal, np.append(0, off), strict=True):
        ratio = d - x - e * e / ratio
        ratio = np.where(np.abs(ratio) < tiny, -tiny, ratio)
        below += ratio < 0
    return below


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling, by bisection."""
    n = len(diagonal)
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = n - 1 - np.arange(k)  # how many eigenvalues are smaller
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        above = count_below(diagonal, off, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solution of a tridiagonal system by elimination with row exchanges; pivots of zero count as `tiny`."""
    n = len(diagonal)
    rows = np.zeros((n, 3))  # of the upper triangle: the diagonal and two places beside it
    x = right.copy()
    here = np.array([diagonal[0], off[0] if n > 1 else 0, 0])
    for i in range(n - 1):
        following = np.array([off[i], diagonal[i + 1], off[i + 1] if i < n - 2 else 0])
        if abs(following[0]) > abs(here[0]):
            here, following = following, here
            x[i], x[i + 1] = x[i + 1], x[i]
        here[0] = here[0] or tiny
        factor = following[0] / here[0]
        rows[i] = here
        here = np.append((following - factor * here)[1:], 0)
        x[i + 1] -= factor * x[i]
    here[0] = here[0] or tiny
    rows[-1] = here
    for i in range(n - 1, -1, -1):
        x[i] = (x[i] - rows[i, 1 : n - i] @ x[i + 1 : i + 3]) / rows[i, 0]
        if abs(x[i]) > 1e100:  # keep the numbers in range; only the direction counts
            x /= abs(x[i])
    return x


def eigenvectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors for falling eigenvalues, as columns, by inverse iteration.

    Eigenvalues close together form a cluster, whose vectors are made
    orthogonal in every step.
    """
    size = max(np.abs(diagonal).max(initial=0), np.abs(off).max(initial=0)) or 1.0
    found = np.zeros((len(diagonal), len(values)))
    random = np.random.default_rng(0)
    first, shift = 0, np.inf
    for j, value in enumerate(values):
        if j and values[j - 1] - value > 1e-3 * size:
            first = j
        # Equal values get slightly different shifts, or they would all lead to the same vector.
        shift = min(value, shift - 10 * EPSILON * size) if j > first else value
        x = random.normal(size=len(diagonal))
        for _ in range(6):
            x = _solve(diagonal - shift, off, x / np.linalg.norm(x), EPSILON * size)
            for _ in range(2):
                x = x / np.linalg.norm(x)
                x = x - found[:, first:j] @ (found[:, first:j].T @ x)
        found[:, j] = x / np.linalg.norm(x)
    return found


def principal_components(covariance: np.ndarray, k: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """Up to k leading eigenvalues above zero, falling, and their unit eigenvectors as columns."""
    n = len(covariance)
    size = np.abs(covariance).max(initial=0)
    if not size:
        return np.zeros(0), np.zeros((n, 0))
    diagonal, off, q = tridiagonal(covariance / size)
    values = leading_eigenvalues(diagonal, off, min(k, n))
    values = values[values > 8 * n * EPSILON * max(values[0], 0)]
    return values * size, q @ eigenvectors(diagonal, off, values)


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _total(vectors: DataFrame, summand: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of `summand(rows)` over all vectors; each task adds up its own part first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = summand(_matrix(batch["x"].slice(begin, ROWS)))
                total = part if total is None else total + part
        number = pa.float64() if kind == "double" else pa.int64()
        sums = [] if total is None else [total.ravel()]
        yield pa.RecordBatch.from_arrays([pa.array(sums, pa.list_(number))], ["sums"])

    parts = vectors.select("x").mapInArrow(run, f"sums array<{kind}>").select(F.posexplode("sums"))
    return np.array([row.x for row in parts.groupBy("pos").agg(F.sum("col").alias("x")).orderBy("pos").collect()])


def _counted(vectors: DataFrame) -> DataFrame:
    """Vectors of finite numbers with their entries `x` as whole steps, all of the commonest length."""
    number = F.col("embedding")
    finite = F.forall(number, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False)))
    usable = vectors.select("vec_id", "embedding").where(finite & (F.size(number) > 0))
    lengths = usable.groupBy(F.size(number).alias("length")).count()
    length = lengths.agg(F.max(F.struct("count", "length"))).first()[0]
    steps = F.transform(number, lambda c: F.floor(c.cast("double") * STEPS))
    return usable.where(F.size(number) == (length.length if length else 0)).select("vec_id", steps.alias("x"))


def whiten(vectors: DataFrame) -> DataFrame:
    """Project every vector on the leading principal components and scale each to variance 1.

    `vectors` has the columns vec_id and embedding. Returned is one row for
    each vector and component, with n (distinct vectors that the components
    are fitted to), deviation (squared distance from their mean, times n
    squared; null where a long can't hold it), whitened, explained (the
    component's share of the variance) and identity_error (how far the
    covariance of the whitened vectors is from the identity at most).

    Vectors that are null or empty, hold null, non-finite or numbers beyond
    TOO_LARGE, or differ from the commonest length give no rows. Neither do
    components without variance, so equal vectors, or a single one, give none.
    Repeated rows give repeated rows, but count once in the fit.
    """
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    counted = _counted(vectors)
    distinct = stored(counted.select("x").distinct())
    n = distinct.count()
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    sums = _total(distinct, lambda rows: rows.sum(axis=0), "bigint")
    mean = sums / n

    def squares(rows: np.ndarray) -> np.ndarray:
        return (rows - mean).T @ (rows - mean)

    covariance = _total(distinct, squares).reshape(len(mean), len(mean)) / n
    values, components = principal_components(covariance)
    explained = values / np.trace(covariance) if len(values) else values
    scaled = components / np.sqrt(values)

    def whitened_squares(rows: np.ndarray) -> np.ndarray:
        return ((rows - mean) @ scaled).T @ ((rows - mean) @ scaled)

    k = len(values)
    error = float(np.abs(_total(distinct, whitened_squares).reshape(k, k) / n - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, ROWS):
                part = batch.slice(begin, ROWS)
                rows = _matrix(part["x"])
                fits = ((n * (rows - mean)) ** 2).sum(axis=1) < 2.0**62
                exact = n * rows[fits] - sums
                deviation = np.zeros(len(rows), np.int64)
                deviation[fits] = (exact * exact).sum(axis=1)
                columns = [
                    part["vec_id"].take(pa.array(np.repeat(np.arange(len(rows)), k))),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(rows) * k, n)),
                    pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)),
                    pa.array(((rows - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(rows) * k, error)),
                ]
                names = ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
                yield pa.RecordBatch.from_arrays(columns, names)

    return counted.mapInArrow(project, schema)
