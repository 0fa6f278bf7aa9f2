"""Latent density and fit scores against a direct numpy computation from the median parameters."""

import math

import numpy as np
import pandas as pd
import pytest

from aerogap.plans import model
from aerogap.sources import tables

SCALE = "sf0.1"   # the scale whose draws carry every parameter group
DAYS = pd.date_range("2017-01-01", "2022-12-31", freq="D")


def _median_params(fits, fit_id):
    med = fits.medians.where(f"fit_id = {fit_id}").toPandas()
    return {(r.param, tuple(int(i) for i in r.idx.split(","))): r.value for r in med.itertuples()}


def _get(params, name, *idx):
    return params.get((name, idx), 0.0)


def _direct_latent_loglik(params, latent):
    p = latent.shape[1]
    phi = np.array([params[("arcoef_phi", (i,))] for i in range(1, p + 1)])
    tau = np.array([params[("tau", (i,))] for i in range(1, p + 1)])
    a = 2 * np.pi * (DAYS - pd.Timestamp("1970-01-01")).days.to_numpy() / 365.25
    harmonics = np.stack([np.cos(a), np.cos(2 * a), np.sin(a), np.sin(2 * a)], axis=1)

    def sigma(t):
        lower = np.zeros((p, p))
        for i in range(1, p):
            for j in range(1, p):
                lower[i - 1, j - 1] = _get(params, "L_save", i, j)
        for j in range(1, p + 1):
            lower[p - 1, j - 1] = _get(params, "miu_cov", j) + sum(
                harmonics[t, k] * _get(params, "betas_cov", j, k + 1) for k in range(4))
        return np.diag(tau) @ lower @ lower.T @ np.diag(tau)

    def log_normal(x, cov):
        sign, log_det = np.linalg.slogdet(cov)
        return -0.5 * (p * math.log(2 * math.pi) + log_det + x @ np.linalg.solve(cov, x))

    ratio = np.outer(phi, phi)
    first = sigma(0) * sum(ratio ** k for k in range(6))
    total = log_normal(latent[0], first)
    for t in range(1, len(DAYS)):
        total += log_normal(latent[t] - phi * latent[t - 1], sigma(t))
    return total


def _latent_path(fits, fit_id):
    rows = (fits.frame.join(fits.wide.select("fit_id", "network"), "network")
            .where(f"fit_id = {fit_id}").select("code", "day", "latent").toPandas())
    path = np.zeros((len(DAYS), fits.p))
    index = {d.date(): n for n, d in enumerate(DAYS)}
    for r in rows.itertuples():
        path[index[r.day], r.code - 1] = r.latent
    return path


@pytest.fixture(scope="module")
def fits(spark, data_dir):
    return model.FitInputs(spark, f"{data_dir}/{SCALE}", saved=True)


def test_latent_loglik_matches_direct_computation(spark, data_dir, fits):
    result = model.latent_loglik(spark, f"{data_dir}/{SCALE}").toPandas()
    every = [t(spark, f"{data_dir}/{SCALE}").select("fit_id") for t in (tables.posterior_draws, tables.saved_draws)]
    assert set(result.fit_id) == {r.fit_id for r in every[0].union(every[1]).distinct().collect()}
    for row in result.itertuples():
        expected = _direct_latent_loglik(_median_params(fits, row.fit_id), _latent_path(fits, row.fit_id))
        assert row.n_days == len(DAYS)
        assert math.isclose(row.loglik, expected, rel_tol=1e-9, abs_tol=1e-6)


def test_score_is_the_sum_of_its_parts_and_the_prior_is_direct(spark, data_dir, fits):
    scores = model.score_fits(spark, f"{data_dir}/{SCALE}").toPandas()
    obs = model.observation_loglik(spark, f"{data_dir}/{SCALE}").toPandas()
    for row in scores.itertuples():
        params = _median_params(fits, row.fit_id)
        prior = 0.0
        for (name, _), value in params.items():
            if name in ("miu", "betas", "factor_trend", "factor_w"):
                prior += -0.5 * math.log(2 * math.pi * 100.0) - value ** 2 / 200.0
            elif name == "miu_cov":
                prior += -0.5 * math.log(2 * math.pi) - value ** 2 / 2.0
            elif name == "betas_cov":
                prior += -0.5 * math.log(2 * math.pi * 0.0025) - value ** 2 / 0.005
            elif name == "tau":
                prior += math.log(0.5) - 0.5 * value
            elif name == "alpha":
                prior += math.log(0.5) - 0.5 / math.sqrt(value)
            elif name == "arcoef_phi" and not 0 < value < 1:
                prior = -math.inf
        assert math.isclose(row.prior, prior, rel_tol=1e-9, abs_tol=1e-9)
        fit_obs = obs.loc[obs["fit_id"] == row.fit_id, "loglik"].sum()
        assert math.isclose(row.obs_loglik, fit_obs, rel_tol=1e-12)
        assert math.isclose(row.score, row.obs_loglik + row.latent_loglik + row.prior, rel_tol=1e-12)
