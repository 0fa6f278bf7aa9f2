"""Work over many networks: nothing that grows with their number is broadcast, and their fits are computed side by side."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from aerogap.operators import daily_model, smoother
from aerogap.plans import fitting


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_calendars_of_fits_are_not_broadcast(spark, data_dir):
    start = dt.date(2020, 1, 1)
    daily = spark.range(400).select(
        F.lit("nw").alias("network"), F.lit("none").alias("scenario"), F.lit("pm25").alias("series"),
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"), (10 + F.col("id") % 7).cast("double").alias("value"))
    run = fitting.ModelRun(spark, f"{data_dir}/sf0.001", fitting._frame(spark, f"{data_dir}/sf0.001", daily, fitting.MODEL_KEYS))
    assert "Broadcast" not in _plan(run.structure)
    assert "Broadcast" not in _plan(run.levels())


def test_fits_side_by_side_are_the_same_as_one_by_one():
    rng = np.random.default_rng(3)
    r = rng.normal(size=(200, 3))
    r[rng.random(r.shape) < 0.2] = np.nan
    together = np.array(daily_model.states_and_noises(r))
    alone = [daily_model.state_and_noise(np.flatnonzero(seen), column[seen]) for column, seen in zip(r.T, np.isfinite(r).T)]
    np.testing.assert_allclose(together, np.array(alone).T, rtol=1e-9)

    obs, noise = np.stack([r, 2 * r], axis=1), np.full((200, 2, 3), 0.5)
    phi, sigma = np.array([[0.5, 0.7, 0.9], [0.1, 0.2, 0.3]]), np.broadcast_to(np.eye(3) + 0.3, (200, 2, 3, 3))
    means, variances, _ = smoother.smooth_side_by_side(obs, noise, phi, sigma, sigma[0])
    for b in range(2):
        mean, variance, _ = smoother.kalman_smooth(obs[:, b], noise[:, b], phi[b], sigma[:, b], sigma[0, b])
        np.testing.assert_allclose(means[:, b], mean, rtol=1e-9, atol=1e-12)
        np.testing.assert_allclose(variances[:, b], variance, rtol=1e-9)
