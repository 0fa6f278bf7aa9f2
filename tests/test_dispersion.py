"""The Gamma shape from daily totals equals a fit on the hourly readings themselves."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerogap.functions.stats import gamma_shape
from aerogap.operators.dispersion import hourly_dispersion

COLUMNS = "network string, station string, series string, day date, value double"


def _hourly_likelihood(days, shape):
    """Log likelihood of the readings with each day's own mean."""
    return sum(shape * math.log(shape / np.mean(day)) - math.lgamma(shape) + (shape - 1) * math.log(y)
               - shape * y / np.mean(day) for day in days for y in day)


def _likeliest(days, low=1e-3, high=1e5):
    """Golden-section search for the highest likelihood, on the log scale."""
    a, b = math.log(low), math.log(high)
    ratio = (math.sqrt(5) - 1) / 2
    for _ in range(80):
        c, d = b - ratio * (b - a), a + ratio * (b - a)
        if _hourly_likelihood(days, math.exp(c)) > _hourly_likelihood(days, math.exp(d)):
            b = d
        else:
            a = c
    return math.exp((a + b) / 2)


@pytest.fixture(scope="module")
def stations():
    rng = np.random.default_rng(7)
    level = [5.0, 80.0, 20.0]
    found = {name: [rng.gamma(shape, mean / shape, 24 - i) for i, mean in enumerate(level)]
             for name, shape in [("NOISY", 0.4), ("USUAL", 6.0), ("STEADY", 900.0)]}
    return found | {"SCALED": [day * 37.0 for day in found["USUAL"]]}


def test_shape_equals_the_fit_on_hourly_readings(spark, stations):
    start = dt.date(2020, 1, 1)
    rows = [("n", name, "o3", start + dt.timedelta(i), float(y))
            for name, days in stations.items() for i, day in enumerate(days) for y in day]
    # Zeros, negative values and gaps carry no weight; a stuck instrument repeats one value all day.
    rows += [("n", "USUAL", "o3", start, v) for v in (0.0, -3.0, None)]
    rows += [("n", "STUCK", "o3", start + dt.timedelta(i), 0.1 + i) for i in range(3) for _ in range(24)]
    got = {r.station: r for r in hourly_dispersion(spark.createDataFrame(rows, COLUMNS)).collect()}
    for name, days in stations.items():
        assert (got[name].n, got[name].n_days) == (24 + 23 + 22, 3)
        assert math.isclose(got[name].shape, _likeliest(days), rel_tol=1e-4)
        assert math.isclose(got[name].cv, got[name].shape ** -0.5, rel_tol=1e-12)
    assert math.isclose(got["SCALED"].shape, got["USUAL"].shape, rel_tol=1e-9)
    assert (got["STUCK"].shape, got["STUCK"].cv) == (None, 0.0)


def test_shape_solves_its_equation_at_known_points(spark):
    euler = 0.5772156649015329
    known = [(1.0, euler), (2.0, math.log(2) + euler - 1), (0.5, math.log(0.5) + euler + 2 * math.log(2)),
             (1e7, 1 / 2e7 + 1 / 12e14)]
    rows = spark.createDataFrame([(a, s) for a, s in known] + [(None, 0.0), (None, -1.0)], "a double, s double")
    for r in rows.select("a", gamma_shape(F.col("s")).alias("found")).collect():
        assert r.found is None if r.a is None else math.isclose(r.found, r.a, rel_tol=1e-10)
