"""Whitening embeddings by the leading eigenvectors of their covariance.

Sums and centred products are added up by Spark; only a matrix as wide as a
vector reaches the driver. There, spectrum slicing finds the leading
eigenvalues: the signs of D in L D L' of the covariance less a shift count the
eigenvalues above that shift, so bisection encloses each one alone. Rayleigh
quotient iteration then converges from within the enclosure, and the counts at
its ends prove that no eigenvalue was skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerogap.llm.expressions import finite
from aerogap.llm.storage import stored

# Larger components could overflow the sums of whole numbers; their vectors take no part.
LARGEST = float(1 << 20)
RESULT = "struct<deviation:bigint,whitened:array<double>>"


@dataclass(frozen=True)
class Whitening:
    """``directions`` has a column per component, divided by the root of its eigenvalue."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray
    identity_error: float


NOTHING = Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of D in L D L'.

    A pivot is the largest diagonal entry, or a pair of rows if an entry off
    the diagonal is much larger; such a pair has one eigenvalue of each sign.
    """
    rest, count = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        i, j = np.unravel_index(np.abs(rest).argmax(), rest.shape)
        k = int(np.abs(rest.diagonal()).argmax())
        if rest[i, j] == 0:
            break
        single = abs(rest[k, k]) >= 0.64 * abs(rest[i, j])
        pivot = [k] if single else [i, j]
        count += int(rest[k, k] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(pivot, others)]
        rest = rest[np.ix_(others, others)] - side.T @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side)
        rest = (rest + rest.T) / 2
    return count


def rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray, rounding: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, at right angles to the ``known`` ones."""
    x = np.random.default_rng(known.shape[1]).standard_normal(len(matrix))
    value = shift
    for step in range(12):
        x = x - known @ (known.T @ x)
        x /= np.linalg.norm(x)
        if step > 2:  # until then, steps with a fixed shift turn x towards the nearest eigenvector
            value = float(x @ matrix @ x)
            if np.linalg.norm(matrix @ x - value * x) <= rounding:
                break
        try:
            x = np.linalg.solve(matrix - value * np.eye(len(matrix)), x)
        except np.linalg.LinAlgError:
            x = np.linalg.solve(matrix - (value + rounding) * np.eye(len(matrix)), x)
    x = x - known @ (known.T @ x)
    x /= np.linalg.norm(x)
    return float(x @ matrix @ x), x * np.sign(x[np.abs(x).argmax()])


def leading(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues above rounding error, falling, and their unit vectors as columns.

    The largest entry of each vector is positive.
    """
    reach = float(np.abs(matrix).sum(1).max(initial=0.0))
    rounding = 4 * len(matrix) * np.finfo(float).eps * reach
    values, vectors = [], np.zeros((len(matrix), 0))
    for i in range(min(k, eigenvalues_above(matrix, rounding)) if reach else 0):
        low, high = rounding, reach + rounding
        below, above = eigenvalues_above(matrix, low), 0
        while True:
            if below - above == 1 or high - low <= 4 * rounding:  # alone, or equal to its neighbours
                value, x = rayleigh(matrix, (low + high) / 2, vectors, rounding)
                if low - rounding <= value <= high + rounding or high - low <= 4 * rounding:
                    break
            middle = (low + high) / 2
            count = eigenvalues_above(matrix, middle)
            if count > i:
                low, below = middle, count
            else:
                high, above = middle, count
        values.append(value)
        vectors = np.column_stack([vectors, x])
    return np.array(values), vectors


def whole(vector: Column | str, scale: int = 1024, shift: int = 100_000) -> Column:
    """floor(scale * c) + shift for each component c; null for vectors that take no part.

    These are null or empty ones and those with null, non-finite or very large components.
    """
    fine = (F.size(vector) > 0) & finite(vector, LARGEST)
    return F.when(fine, F.transform(vector, lambda c: (F.floor(scale * c.cast("double")) + shift).cast("long")))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _products(rows: DataFrame, width: int, project: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum of p'p over all rows' projections p of ``size`` entries."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            p = project(_matrix(batch["x"], width))
            total += p.T @ p
        at = np.triu_indices(size)
        yield pa.record_batch({"i": pa.array(at[0].astype(np.int32)), "j": pa.array(at[1].astype(np.int32)),
                               "value": pa.array(total[at])})

    parts = rows.mapInArrow(add, "i int, j int, value double")
    total = np.zeros((size, size))
    for r in parts.groupBy("i", "j").agg(F.sum("value").alias("value")).collect():
        total[r.i, r.j] = total[r.j, r.i] = r.value
    return total


def fit(df: DataFrame, vector: str = "x", components: int = 8) -> Whitening | None:
    """Mean and leading components of a column of whole-number vectors; None without any vector.

    Null vectors take no part, nor do those of another length than most.
    Repeated rows count each time. Directions in which the vectors do not
    vary, beyond rounding error, are no components. ``df`` is read four times.
    """
    rows = df.select(F.col(vector).alias("x")).filter("x IS NOT NULL")
    sums = stored(rows.select(F.size("x").alias("width"), F.posexplode("x").alias("place", "c"))
                  .groupBy("width", "place").agg(F.count("*").alias("n"), F.sum("c").alias("total")), "vector-sums")
    most = sums.orderBy(F.desc("n"), "width").head()
    if most is None:
        return None
    n, width = most["n"], most["width"]
    total = np.array([r["total"] for r in sums.filter(F.col("width") == width).orderBy("place").collect()], np.int64)
    rows = rows.filter(F.size("x") == width)
    near = np.round(total / n).astype(np.int64)  # products of whole numbers near the mean add up without rounding
    rest = (total - n * near) / n
    covariance = _products(rows, width, lambda x: (x - near).astype(float), width) / n - np.outer(rest, rest)
    values, vectors = leading(covariance, components)
    directions = vectors / np.sqrt(values)
    k = len(values)
    error = _products(rows, width, lambda x: (x - near - rest) @ directions, k) / n - np.eye(k) if k else np.zeros(1)
    return Whitening(n, total, directions, values / max(np.trace(covariance), np.finfo(float).tiny),
                     float(np.abs(error).max()))


def whiten(vector: Column | str, model: Whitening) -> Column:
    """A struct of ``deviation`` and ``whitened``, an entry per component; null if the model does not fit the vector.

    ``deviation`` is the sum over dimensions of (n * x - sum)^2, exact, or null if no long can hold it.
    """
    n, sums, width = model.n, model.sums, len(model.sums)
    near = np.round(sums / n).astype(np.int64)
    rest = (sums - n * near) / n

    @F.arrow_udf(RESULT)
    def scored(vectors: pa.Array) -> pa.Array:
        fits = pc.fill_null(pc.equal(pc.list_value_length(vectors), width), False)
        x = _matrix(vectors.filter(fits), width)
        far = n * x - sums
        deviation = (far * far).sum(1)  # exact up to multiples of 2^64
        too_large = (far.astype(float) ** 2).sum(1) >= 2.0**63 * (1 - 1e-12)
        out = (x - near - rest) @ model.directions
        at = np.arange(len(x) + 1, dtype=np.int32) * out.shape[1]
        rows = pa.StructArray.from_arrays(
            [pa.array(deviation, mask=too_large), pa.ListArray.from_arrays(pa.array(at), pa.array(out.ravel()))],
            fields=[pa.field("deviation", pa.int64()), pa.field("whitened", pa.list_(pa.float64()))])
        fits = fits.to_numpy(zero_copy_only=False)
        return rows.take(pa.array(np.cumsum(fits) - 1, mask=~fits))

    return scored(vector)
