"""Latent daily state of the daily model: Kalman smoothing and joint draws.

On the log scale a Gamma reading with shape ``a`` and mean ``lambda`` is
``log lambda + eps`` with ``E[eps] = digamma(a) - log a`` and
``Var[eps] = trigamma(a)``. Treating ``eps`` as Gaussian turns the model into
a linear state-space model with state ``D[t]`` (one entry per series)::

    D[t] = diag(phi) D[t-1] + w[t],  w[t] ~ N(0, Sigma[t]),  D[1] ~ N(0, V)
    obs[t,p] = log y[t,p] - m[t,p] - E[eps_p] = D[t,p] + noise,  Var = trigamma(a_p)

Missing days simply drop out of the update, so the smoother fills gaps from
earlier days, later days and the other series of the same day.

Spark runs one ``applyInPandas`` group per network, or per imported fit. A
network's scenarios are smoothed side by side: the input is one row per scenario
and calendar day, a size fixed by the study period and the scenario grid, and the
work per day is a few products of stacked small matrices.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogap.operators import model as md


def digamma(x: np.ndarray) -> np.ndarray:
    """psi(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while np.any(x < 6):
        small = x < 6
        out[small] -= 1.0 / x[small]
        x[small] += 1.0
    inv2 = 1.0 / (x * x)
    return out + np.log(x) - 0.5 / x - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 / 240)))


def trigamma(x: np.ndarray) -> np.ndarray:
    """psi'(x) for x > 0: recurrence up to x >= 6, then the asymptotic series."""
    x = np.asarray(x, dtype=float).copy()
    out = np.zeros_like(x)
    while np.any(x < 6):
        small = x < 6
        out[small] += 1.0 / (x[small] * x[small])
        x[small] += 1.0
    inv = 1.0 / x
    inv2 = inv * inv
    return out + inv + 0.5 * inv2 + inv * inv2 * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 / 30)))


def log_noise_moments(shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of log(eps) for eps ~ Gamma(shape, mean 1)."""
    shape = np.asarray(shape, dtype=float)
    return digamma(shape) - np.log(shape), trigamma(shape)


def smooth_side_by_side(obs: np.ndarray, noise: np.ndarray, phi: np.ndarray, sigma: np.ndarray, v0: np.ndarray,
                        normals: np.ndarray | None = None):
    """Filter and smooth the diagonal VAR(1) states of several fits, observed with noise and gaps.

    ``obs`` and ``noise`` are (T, B, P) with NaN for missing observations, ``phi``
    is (B, P), ``sigma`` (T, B, P, P) the innovation covariance of each day and
    ``v0`` (B, P, P) the first day's covariance. Returns smoothed means and
    variances (T, B, P) and, with standard ``normals`` (T, B, D, P), last day
    first, D joint draws (T, B, D, P) by forward filtering, backward sampling.
    """
    t_len, b, p = obs.shape
    seen, at = ~np.isnan(obs), np.arange(p)
    some = seen.any((1, 2))
    y, spread = np.where(seen, obs, 0.0), np.where(seen, noise, 1.0)
    xp, xf = np.zeros((2, t_len, b, p))
    pp, pf = np.zeros((2, t_len, b, p, p))
    x, cov, decay = np.zeros((b, p)), v0, phi[:, :, None] * phi[:, None, :]
    for t in range(t_len):
        if t:
            x, cov = phi * x, decay * cov + sigma[t]
        xp[t], pp[t] = x, cov
        if some[t]:
            known = cov * seen[t][:, :, None]
            total = known * seen[t][:, None, :]
            total[:, at, at] += spread[t]
            gain = np.linalg.solve(total, known)  # transposed
            x = x + (((y[t] - x) * seen[t])[:, None, :] @ gain)[:, 0]
            cov = cov - gain.transpose(0, 2, 1) @ known
            cov = 0.5 * (cov + cov.transpose(0, 2, 1))
        xf[t], pf[t] = x, cov
    back = (pf[:-1] * phi[:, None, :]) @ np.linalg.pinv(pp[1:])
    forth = back.transpose(0, 1, 3, 2)
    xs, ps = xf.copy(), pf.copy()
    for t in range(t_len - 2, -1, -1):
        xs[t] += (back[t] @ (xs[t + 1] - xp[t + 1])[..., None])[..., 0]
        ps[t] += back[t] @ (ps[t + 1] - pp[t + 1]) @ forth[t]
    variances = np.clip(np.einsum("tbii->tbi", ps), 0.0, None)
    if normals is None:
        return xs, variances, None
    # The backward conditional covariance of a day is the same for every draw.
    roots = _psd_root(np.concatenate([pf[:-1] - back @ pp[1:] @ forth, pf[-1:]])).transpose(0, 1, 3, 2)
    samples = normals[::-1] @ roots
    samples[-1] += xf[-1][:, None]
    for t in range(t_len - 2, -1, -1):
        samples[t] += xf[t][:, None] + (samples[t + 1] - xp[t + 1][:, None]) @ forth[t]
    return xs, variances, samples


def kalman_smooth(obs: np.ndarray, noise: np.ndarray, phi: np.ndarray, sigma: np.ndarray,
                  v0: np.ndarray, draws: int = 0, rng: np.random.Generator | None = None):
    """``smooth_side_by_side`` for a single fit, without the axis of fits; joint draws are (draws, T, P)."""
    normals = (rng or np.random.default_rng()).standard_normal((len(obs), 1, draws, len(phi))) if draws > 0 else None
    means, variances, samples = smooth_side_by_side(obs[:, None], noise[:, None], phi[None], sigma[:, None], v0[None], normals)
    return means[:, 0], variances[:, 0], None if samples is None else samples[:, 0].transpose(1, 0, 2)


def smooth_present(obs: np.ndarray, noise: np.ndarray, phi: np.ndarray, sigma: np.ndarray, v0: np.ndarray):
    """``present_side_by_side`` for a single fit, without the axis of fits."""
    means, variances, _ = present_side_by_side(obs[:, None], noise[:, None], phi[None], sigma[:, None], v0[None])
    return means[:, 0], variances[:, 0], None


def present_side_by_side(obs: np.ndarray, noise: np.ndarray, phi: np.ndarray, sigma: np.ndarray, v0: np.ndarray,
                         draws: int = 0, rngs: list[np.random.Generator] | None = None):
    """``smooth_side_by_side`` over the series that have parameters; the others' results are NaN.

    A series without training days has none, and must not touch the rest: it
    gets a state of its own that nothing observes. ``rngs`` has a generator per fit.
    """
    present = (np.isfinite(phi) & np.isfinite(np.einsum("tbii->tbi", sigma)).all(0)
               & np.isfinite(np.einsum("bii->bi", v0)) & np.isfinite(noise).all(0))
    both = present[:, :, None] & present[:, None, :]
    alone = np.eye(phi.shape[1])
    normals = None
    if draws:
        normals = np.zeros((*obs.shape[:2], draws, obs.shape[2]))
        for b, rng in enumerate(rngs):
            normals[:, b][..., present[b]] = rng.standard_normal((len(obs), draws, present[b].sum()))
    means, variances, samples = smooth_side_by_side(
        np.where(present, obs, np.nan), np.where(present, noise, 1.0), np.where(present, phi, 0.0),
        np.where(both, sigma, alone), np.where(both, v0, alone), normals)
    means[:, ~present], variances[:, ~present] = np.nan, np.nan
    if draws:
        samples.transpose(0, 1, 3, 2)[:, ~present] = np.nan
    return means, variances, samples


def _psd_root(cov: np.ndarray) -> np.ndarray:
    """R with R R' equal to ``cov`` after negative eigenvalues (rounding) are set to zero."""
    cov = 0.5 * (cov + np.swapaxes(cov, -1, -2))
    values, vectors = np.linalg.eigh(cov)
    return vectors * np.sqrt(np.clip(values, 0.0, None))[..., None, :]


def smoother_input(days: DataFrame, wide: DataFrame, keys: list[str], p: int,
                   start: str, end: str) -> DataFrame:
    """One row per fit and calendar day: observed log offsets, shapes, phi, Sigma[t] and V.

    ``days`` has ``keys, code, day, offset`` where ``offset`` is log y minus the
    fitted mean structure (null on gaps); ``wide`` has one parameter row per fit.
    """
    spine = md.calendar_of_fits(wide, start, end)
    spine = md.with_initial_covariance(md.with_covariance(spine, p), p)
    observed = days.groupBy(*keys, "day").agg(
        *[F.max(F.when(F.col("code") == i, F.col("offset"))).alias(f"obs_{i}") for i in range(1, p + 1)])
    cols = [*keys, "day", *[f"obs_{i}" for i in range(1, p + 1)],
            *[md.param_column(g, i) for g in ("alpha", "arcoef_phi") for i in range(1, p + 1)],
            *[f"sigma_{i}_{j}" for i in range(1, p + 1) for j in range(1, p + 1)],
            *[f"v_{i}_{j}" for i in range(1, p + 1) for j in range(1, p + 1)]]
    return spine.join(observed, [*keys, "day"], "left").select(*cols)


def _arrays(pdf: pd.DataFrame, keys: list[str], p: int):
    """Arrays of several fits side by side, (T, B, ...), from their rows of the same calendar; and a row of each fit."""
    pdf = pdf.sort_values([*keys, "day"])
    t_len = pdf["day"].nunique()
    fits = pdf.iloc[::t_len]

    def by_day(names: list[str], *shape: int) -> np.ndarray:
        return pdf[names].to_numpy(float).reshape(len(fits), t_len, *shape).swapaxes(0, 1)

    square = [(i, j) for i in range(1, p + 1) for j in range(1, p + 1)]
    shape = fits[[md.param_column("alpha", i) for i in range(1, p + 1)]].to_numpy(float)
    phi = fits[[md.param_column("arcoef_phi", i) for i in range(1, p + 1)]].to_numpy(float)
    mean_eps, var_eps = log_noise_moments(shape)
    obs = by_day([f"obs_{i}" for i in range(1, p + 1)], p) - mean_eps
    noise = np.broadcast_to(var_eps, obs.shape)
    sigma = by_day([f"sigma_{i}_{j}" for i, j in square], p, p)
    v0 = fits[[f"v_{i}_{j}" for i, j in square]].to_numpy(float).reshape(-1, p, p)
    return pdf["day"].to_numpy()[:t_len], fits[keys], obs, noise, phi, sigma, v0, mean_eps, var_eps


def smooth(inputs: DataFrame, keys: list[str], codes: list[tuple[str, int]]) -> DataFrame:
    """Smoothed latent mean and variance for every fit, series and day (gaps included).

    Also returns the log-noise mean and variance of each series, which
    turn a latent state into a predictive distribution for the daily mean.
    Fits that share the first of ``keys`` (a network's scenarios) are smoothed side by side.
    """
    p = len(codes)
    names = [s for s, _ in codes]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days, fits, obs, noise, phi, sigma, v0, mean_eps, var_eps = _arrays(pdf, keys, p)
        means, variances, _ = present_side_by_side(obs, noise, phi, sigma, v0)
        t_len, b = obs.shape[:2]
        out = {k: np.tile(np.repeat(fits[k].to_numpy(), p), t_len) for k in keys}
        return pd.DataFrame(out | {
            "day": np.repeat(days, b * p), "series": np.tile(np.array(names, object), t_len * b),
            "latent_mean": means.ravel(), "latent_var": variances.ravel(), "noise_mean": np.tile(mean_eps.ravel(), t_len),
            "noise_var": np.tile(var_eps.ravel(), t_len), "observed": ~np.isnan(obs).ravel()})

    schema = ", ".join([*[f"{k} {t}" for k, t in _key_types(inputs, keys)], "day date",
                        "series string", "latent_mean double", "latent_var double",
                        "noise_mean double", "noise_var double", "observed boolean"])
    return inputs.groupBy(keys[0]).applyInPandas(run, schema)


def joint_draws(inputs: DataFrame, keys: list[str], codes: list[tuple[str, int]], m: int,
                seed: int) -> DataFrame:
    """``m`` joint draws of the latent state on every gap day, seeded per fit.

    Draws come from forward filtering, backward sampling, so values on
    neighbouring gap days and across series are drawn together.
    """
    p = len(codes)
    names = [s for s, _ in codes]

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        days, fits, obs, noise, phi, sigma, v0, mean_eps, var_eps = _arrays(pdf, keys, p)
        rngs = [np.random.default_rng([seed, *"|".join(map(str, key)).encode()]) for key in fits.itertuples(index=False)]
        _, _, samples = present_side_by_side(obs, noise, phi, sigma, v0, m, rngs)
        frames = [pd.DataFrame(columns=[*keys, "day", "series", "draw", "latent", "log_noise"])]
        for b, rng in enumerate(rngs):
            for k in range(p):
                gap = np.isnan(obs[:, b, k])
                n = gap.sum()
                if n:
                    frames.append(pd.DataFrame({key: fits[key].iloc[b] for key in keys} | {
                        "day": np.tile(days[gap], m), "series": names[k], "draw": np.repeat(np.arange(1, m + 1), n),
                        "latent": samples[gap, b, :, k].T.ravel(),
                        "log_noise": rng.normal(mean_eps[b, k], math.sqrt(var_eps[b, k]), m * n)}))
        return pd.concat(frames[1:] or frames, ignore_index=True)

    schema = ", ".join([*[f"{k} {t}" for k, t in _key_types(inputs, keys)], "day date",
                        "series string", "draw int", "latent double", "log_noise double"])
    return inputs.groupBy(keys[0]).applyInPandas(run, schema)


def _key_types(df: DataFrame, keys: list[str]) -> list[tuple[str, str]]:
    types = dict(df.dtypes)
    return [(k, types[k]) for k in keys]
