"""Whitening of embeddings: uncorrelated components of variance one, largest first.

The leading eigenvalues of the covariance are found by slicing its spectrum. By
Sylvester's law of inertia, the factor D of LDLᵀ = V - sI has as many positive
entries as V has eigenvalues above s. Bisection with these counts isolates each
eigenvalue, Rayleigh quotient iteration converges on it cubically, and the
counts just above and below certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Share of the largest eigenvalue below which a component counts as constant.
NO_VARIANCE = 1e-12


class Whitening(NamedTuple):
    """What turns vectors into uncorrelated components."""

    n: int
    sums: list[int | float]
    trace: float
    eigenvalues: np.ndarray
    #: One unit eigenvector a row.
    components: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        """The components of each vector."""
        return (vectors - self.mean) @ (self.components / np.sqrt(self.eigenvalues)[:, None]).T


# ------------------------------------------------------------ eigenvalues


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of a symmetric one."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            rest = a[k + 1 :, k + 1 :]
            w = rest @ v
            w -= v * (v @ w)
            rest -= 2 * (np.outer(v, w) + np.outer(w, v))
            a[k + 1, k] -= 2 * v[0] * (v @ a[k + 1 :, k])
    return a.diagonal().copy(), a.diagonal(-1).copy()


def count_above(shift: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """How many eigenvalues of a tridiagonal matrix lie above ``shift``: the positive entries of D in LDLᵀ."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + 1e-300)
    d, positive = 1.0, 0
    for a, b in zip((diagonal - shift).tolist(), [0.0, *(beside**2).tolist()]):
        d = a - b / d
        if abs(d) < tiny:
            d = -tiny
        positive += d > 0
    return positive


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and unit eigenvectors as rows.

    Equal eigenvalues get orthogonal vectors. Stops early at eigenvalues that
    are zero but for rounding.
    """
    diagonal, beside = tridiagonal(matrix)
    size = len(matrix)
    reach = np.abs(diagonal) + np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    top = float(reach.max())
    close = 8 * np.finfo(float).eps * size * top
    values, vectors = np.zeros(0), np.zeros((0, size))
    start = np.random.default_rng(0).standard_normal((k, size))
    while top and len(values) < min(k, size):
        number = len(values) + 1
        low, high = -top - close, top + close
        while True:
            middle = (low + high) / 2
            if count_above(middle, diagonal, beside) >= number:
                low = middle
            else:
                high = middle
            alone = count_above(low, diagonal, beside) == number and count_above(high, diagonal, beside) == number - 1
            if high - low > (1e-3 * max(abs(high), close) if alone else close):
                continue
            value, vector = rayleigh(matrix, (low + high) / 2, start[number - 1], vectors)
            # two counts certify that this is the eigenvalue of that number
            if count_above(value - close, diagonal, beside) >= number > count_above(value + close, diagonal, beside):
                break
            if high - low <= close:
                raise ArithmeticError(f"eigenvalue {number} was not found")
            # it converged on a neighbour: narrow the interval and start nearer
            for _ in range(8):
                middle = (low + high) / 2
                low, high = (middle, high) if count_above(middle, diagonal, beside) >= number else (low, middle)
        if value <= NO_VARIANCE * top:
            break
        values, vectors = np.append(values, value), np.vstack([vectors, vector])
    return values, vectors


def rayleigh(matrix: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray) -> tuple[float, np.ndarray]:
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, orthogonal to those ``found``."""
    same = np.eye(len(matrix))
    scale = np.abs(matrix).max()
    for turn in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * same, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 1e-14 * scale) * same, vector)
        vector = vector / np.linalg.norm(vector)
        vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        if turn and np.linalg.norm(matrix @ vector - quotient * vector) <= 1e-14 * scale * len(matrix) ** 0.5:
            break
        # the first shifts stay, so that the iteration settles on the isolated eigenvalue
        shift = quotient if turn else shift
    return float(quotient), vector


# ------------------------------------------------------------ over a table


def _matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1)


def _summed(vectors: DataFrame, name: str, sums: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Each entry of what ``sums`` makes of the vectors' blocks, summed over all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                part = sums(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(total))), "total": pa.array(total)})

    parts = vectors.select(name).mapInArrow(run, f"at long, total {kind}")
    return [r[0] for r in parts.groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").select("total").collect()]


def is_whole(vector: str) -> Column:
    """Whether a vector is there, has entries and holds only finite numbers."""
    strange = lambda x: x.isNull() | F.isnan(x.cast("double")) | (F.abs(x.cast("double")) == float("inf"))
    return F.coalesce((F.size(vector) > 0) & ~F.exists(vector, strange), F.lit(False))


def fit_whitening(vectors: DataFrame, components: int = 32, vector_col: str = "embedding") -> Whitening | None:
    """Learn the whitening of all vectors; null if there are none.

    Vectors must be whole (:func:`is_whole`) and of one length. The sums of
    whole numbers are exact. Only sums and covariances reach the driver; their size depends on the vectors'
    length alone.
    """
    kind = vectors.schema[vector_col].dataType.elementType.simpleString()
    exact = kind in ("tinyint", "smallint", "int", "bigint")
    n = vectors.count()
    if not n:
        return None
    dtype = np.int64 if exact else np.float64
    sums = _summed(vectors, vector_col, lambda x: x.astype(dtype).sum(axis=0), "long" if exact else "double")
    mean = np.array([s / n for s in sums])

    def products(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = np.array(_summed(vectors, vector_col, products, "double")).reshape(len(mean), -1) / n
    values, units = leading_eigenpairs((covariance + covariance.T) / 2, components)
    return Whitening(n, sums, float(np.trace(covariance)), values, units)


def whiten(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding", output_col: str = "whitened") -> DataFrame:
    """``vectors`` with the components of each, largest variance first, as an array of doubles.

    There are fewer components than asked for if the vectors vary in fewer
    directions. A column called ``output_col`` is replaced.
    """

    def run(batch: pa.Array) -> pa.Array:
        found = fitted.apply(_matrix(batch))
        ends = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel()))

    return vectors.withColumn(output_col, F.arrow_udf(run, "array<double>")(vector_col))


def identity_error(vectors: DataFrame, fitted: Whitening, vector_col: str = "embedding") -> float:
    """The largest difference between the covariance of the whitened ``vectors`` and the identity."""

    def moments(x: np.ndarray) -> np.ndarray:
        white = fitted.apply(x)
        return np.vstack([white.sum(axis=0), white.T @ white])

    k = len(fitted.eigenvalues)
    if not k:
        return 0.0
    mean, *products = np.array(_summed(vectors, vector_col, moments, "double")).reshape(k + 1, k) / fitted.n
    return float(np.abs(np.array(products) - np.outer(mean, mean) - np.eye(k)).max())
