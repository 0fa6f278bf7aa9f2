"""Densities and small linear algebra as native column expressions.

Everything here builds ``Column`` trees, so it runs inside whole-stage code
generation with no Python in the tasks. Matrices are dicts keyed by 1-based
``(i, j)`` holding columns; they are small (one row or column per modelled
series).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_2PI = math.log(2.0 * math.pi)

Matrix = dict[tuple[int, int], Column]


def log_gamma(x: Column) -> Column:
    """ln Gamma(x) for x > 0 (null otherwise), accurate to about 1e-10.

    Shifts the argument by six with the recurrence Gamma(x + 1) = x Gamma(x)
    and applies Stirling's series to the shifted value.
    """
    z = x + 6.0
    shift = F.log(x * (x + 1.0) * (x + 2.0) * (x + 3.0) * (x + 4.0) * (x + 5.0))
    stirling = ((z - 0.5) * F.log(z) - z + 0.5 * LOG_2PI + 1.0 / (12.0 * z)
                - 1.0 / (360.0 * F.pow(z, 3)) + 1.0 / (1260.0 * F.pow(z, 5))
                - 1.0 / (1680.0 * F.pow(z, 7)))
    return F.when(x > 0, stirling - shift)


def log_minus_digamma(x: Column) -> Column:
    """log x - digamma(x) for x > 0, with full relative precision for large x too.

    The argument is shifted by six, as in ``log_gamma``; the logarithms of both
    arguments are subtracted before they are rounded.
    """
    z = x + 6.0
    steps = sum((1.0 / (x + float(k)) for k in range(1, 6)), 1.0 / x)
    tail = (1.0 / (2.0 * z) + 1.0 / (12.0 * F.pow(z, 2)) - 1.0 / (120.0 * F.pow(z, 4))
            + 1.0 / (252.0 * F.pow(z, 6)) - 1.0 / (240.0 * F.pow(z, 8)) + 1.0 / (132.0 * F.pow(z, 10)))
    return steps - F.log1p(6.0 / x) + tail


def trigamma(x: Column) -> Column:
    """The derivative of digamma for x > 0."""
    z = x + 6.0
    steps = sum((1.0 / F.pow(x + float(k), 2) for k in range(1, 6)), 1.0 / F.pow(x, 2))
    return (steps + 1.0 / z + 1.0 / (2.0 * F.pow(z, 2)) + 1.0 / (6.0 * F.pow(z, 3))
            - 1.0 / (30.0 * F.pow(z, 5)) + 1.0 / (42.0 * F.pow(z, 7)))


def gamma_shape(spread: Column, steps: int = 8) -> Column:
    """The shape a > 0 with log a - digamma(a) = ``spread``; null unless ``spread`` > 0.

    Newton steps on 1/a, from a start that is within 2% everywhere.
    """
    spread = F.when(spread > 0, spread)
    start = (3.0 - spread + F.sqrt(F.pow(spread - 3.0, 2) + 24.0 * spread)) / (12.0 * spread)

    def step(a: Column, _: Column) -> Column:
        slope = F.pow(a, 2) * (1.0 / a - trigamma(a))
        return 1.0 / (1.0 / a + (log_minus_digamma(a) - spread) / slope)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)


def gamma_logpdf(y: Column, shape: Column, mean: Column) -> Column:
    """Gamma log density with the given shape and mean (rate = shape / mean), constants kept."""
    return (shape * F.log(shape / mean) - log_gamma(shape) + (shape - 1.0) * F.log(y)
            - shape * y / mean)


def normal_logpdf(x: Column, sd: float) -> Column:
    return -0.5 * LOG_2PI - math.log(sd) - x * x / (2.0 * sd * sd)


def exponential_logpdf(x: Column, rate: float) -> Column:
    return F.when(x >= 0, math.log(rate) - rate * x).otherwise(F.lit(float("-inf")))


def with_matrix_product(df: DataFrame, a: Matrix, b_t: Matrix, size: int, prefix: str) -> DataFrame:
    """Add columns ``{prefix}_{i}_{j}`` = (A B')[i, j] for ``size`` x ``size`` matrices."""
    cols = {}
    for i in range(1, size + 1):
        for j in range(1, size + 1):
            cols[f"{prefix}_{i}_{j}"] = sum((a[(i, k)] * b_t[(j, k)] for k in range(1, size + 1)),
                                            F.lit(0.0))
    return df.withColumns(cols)


def with_mvn_logpdf(df: DataFrame, cov: Matrix, x: list[Column], out: str,
                    prefix: str = "_chol") -> DataFrame:
    """Add ``out`` = log N(x; 0, cov) with all constants.

    A Cholesky factor and a forward substitution are added as intermediate
    columns one entry at a time, so each expression stays small; the log
    determinant is twice the sum of log |diagonal|.
    """
    size = len(x)
    chol: Matrix = {}
    for j in range(1, size + 1):
        diag = cov[(j, j)] - sum((chol[(j, k)] * chol[(j, k)] for k in range(1, j)), F.lit(0.0))
        name = f"{prefix}_{j}_{j}"
        df = df.withColumn(name, F.sqrt(diag))
        chol[(j, j)] = F.col(name)
        for i in range(j + 1, size + 1):
            off = cov[(i, j)] - sum((chol[(i, k)] * chol[(j, k)] for k in range(1, j)), F.lit(0.0))
            name = f"{prefix}_{i}_{j}"
            df = df.withColumn(name, F.try_divide(off, chol[(j, j)]))
            chol[(i, j)] = F.col(name)
    z: list[Column] = []
    for i in range(1, size + 1):
        value = F.try_divide(x[i - 1] - sum((chol[(i, k)] * z[k - 1] for k in range(1, i)), F.lit(0.0)),
                             chol[(i, i)])
        name = f"{prefix}_z{i}"
        df = df.withColumn(name, value)
        z.append(F.col(name))
    log_det = 2.0 * sum((F.log(F.abs(chol[(i, i)])) for i in range(1, size + 1)), F.lit(0.0))
    quad = sum((zi * zi for zi in z), F.lit(0.0))
    df = df.withColumn(out, -0.5 * (size * LOG_2PI + log_det + quad))
    return df.drop(*[c for c in df.columns if c.startswith(prefix)])
