"""Fitting the daily model for many networks and scenarios in one job, and imputing with it.

Estimation, per fit key (for example network and scenario):

1. the Gamma log-link mean (harmonics, weekday, trend), with a light ridge on
   all but the intercepts; series of one trend group share their trend;
2. residuals ``r = log y - X beta``, centred per series;
3. persistence, innovation scale and noise of each series by maximum
   likelihood of an AR(1) state observed with noise, gaps included; the noise
   fixes the Gamma shape;
4. the correlation of innovations between series, constant among all but the
   last; the last one's loadings on the others change through the year;
5. from there, all of them together by expectation-maximisation, until the
   likelihood rises no further (``daily_likelihood``).

The result is a parameter table in the same long form as imported draws
(param, idx, value), so the smoother and every model job apply to our fits
and to imported ones alike. Intervals are conditional on the estimates: they
leave out parameter uncertainty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogap.functions.calendar import HARMONICS, WEEKDAY_CONTRASTS, with_calendar
from aerogap.operators import daily_likelihood as ml
from aerogap.operators import fit
from aerogap.operators.smoother import digamma, trigamma
from aerogap.session import cut_lineage

# Penalty on the seasonal part of the innovations' loadings, in days of information.
LOADING_RIDGE = 10.0
# Penalty on the seasonal, weekday and trend terms, in units of one day's information.
MEAN_RIDGE = 1.0


def daily_frame(rows: DataFrame, keys: list[str], codes: DataFrame, start: str, end: str) -> DataFrame:
    """Positive pooled daily means per key, series and day of the period, with features."""
    in_range = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    daily = (rows.where(in_range).groupBy(*keys, "series", "day")
             .agg(F.avg("value").alias("y")).where(F.col("y") > 0))
    # A series without a trend group has a trend of its own.
    coded = daily.join(F.broadcast(codes.select(
        "series", F.col("code").cast("int").alias("code"),
        F.coalesce(F.col("trend_group"), -F.col("code")).cast("int").alias("trend_group"))), "series")
    return with_calendar(coded, "day", start, end)


def fit_means(frame: DataFrame, keys: list[str], ridge: float = MEAN_RIDGE) -> DataFrame:
    """Gamma log-link estimates of every term per key and series, with one trend per trend group.

    The series of a group are fitted together: each has its own columns but for the trend.
    """
    own = [t for t in fit.TERMS if t not in ("intercept", "trend")]
    designed = fit.with_design(frame).select(*keys, "trend_group", "series", "y", *fit.TERMS)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(pdf["series"].unique())
        of = (pdf["series"].to_numpy()[:, None] == np.array(names)[None, :]).astype(float)
        x = np.hstack([of, *[of[:, [k]] * pdf[own].to_numpy(float) for k in range(len(names))],
                       pdf[["trend"]].to_numpy(float)])
        beta, _ = fit.gamma_loglink(x, pdf["y"].to_numpy(float), ridge=ridge, free=len(names))
        blocks = beta[len(names):-1].reshape(len(names), len(own))
        rows = [(name, term, value) for k, name in enumerate(names)
                for term, value in [("intercept", beta[k]), *zip(own, blocks[k]), ("trend", beta[-1])]]
        out = pd.DataFrame(rows, columns=["series", "term", "estimate"])
        return out.assign(**{key: pdf[key].iloc[0] for key in keys})[[*keys, "series", "term", "estimate"]]

    schema = ", ".join([*[f"{k} string" for k in keys], "series string, term string, estimate double"])
    return designed.groupBy(*keys, "trend_group").applyInPandas(solve, schema)


def mean_structure(frame: DataFrame, estimates: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``m`` = X beta from per-series term estimates."""
    wide = estimates.groupBy(*keys, "series").agg(
        *[F.max(F.when(F.col("term") == t, F.col("estimate"))).alias(f"_b_{t}") for t in fit.TERMS])
    designed = fit.with_design(frame).join(wide, [*keys, "series"])
    m = sum((F.col(t) * F.col(f"_b_{t}") for t in fit.TERMS), F.lit(0.0))
    return designed.withColumn("m", m).drop(*[f"_b_{t}" for t in fit.TERMS])


def states_and_noises(r: np.ndarray, zooms: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """phi, state variance and noise variance of AR(1) states observed with noise, one for each column of ``r``.

    ``r`` holds centred residuals by calendar day, NaN where missing. The
    likelihood, with the total variance profiled out, is evaluated on a grid of
    phi and the noise's share of the variance, then on finer grids around the
    best point. The variance counts the terms of the fitted mean as used up, for
    up to half the days.
    """
    seen = np.isfinite(r)
    n, y, every = seen.sum(0), np.where(seen, r, 0.0), seen.all(1)
    low, high = np.zeros((r.shape[1], 2)), np.tile([0.999, 0.95], (r.shape[1], 1))
    column = np.arange(r.shape[1])
    for _ in range(zooms):
        axes = np.linspace(low, high, 15, axis=-1)
        phi, noise = np.repeat(axes[:, 0, :], 15, axis=1), np.tile(axes[:, 1, :], 15)
        squared, fresh, floor = phi**2, (1.0 - phi**2) * (1.0 - noise), noise + 1e-9
        x, var = np.zeros(phi.shape), 1.0 - noise
        logs, squares, product = np.zeros(phi.shape), np.zeros(phi.shape), np.ones(phi.shape)
        for t in range(len(r)):
            x *= phi
            var *= squared
            var += fresh
            spread = var + floor
            error = y[t][:, None] - x
            gain = var / spread
            step = error * gain
            error *= error
            error /= spread
            if every[t]:
                x += step
                squares += error
                product *= spread
                np.multiply(gain, floor, out=var)
            else:
                at = seen[t][:, None]
                np.add(x, step, out=x, where=at)
                np.add(squares, error, out=squares, where=at)
                np.multiply(product, spread, out=product, where=at)
                np.multiply(gain, floor, out=var, where=at)
            if t % 16 == 15:  # a logarithm of the product is cheaper than one of each factor
                logs += np.log(product)
                product[:] = 1.0
        logs += np.log(product)
        at = np.argmin(logs + n[:, None] * np.log(squares + 1e-12), axis=1)
        best, width = np.column_stack([phi[column, at], noise[column, at]]), (high - low) / 7
        total = squares[column, at] / np.maximum(np.maximum(n - len(fit.TERMS), n / 2), 1e-12)
        low, high = np.maximum(best - width, 0.0), np.minimum(best + width, [0.999, 0.95])
    total = np.maximum(total, 1e-6)
    return best[:, 0], total * (1.0 - best[:, 1]), np.maximum(total * best[:, 1], 1e-6)


def state_and_noise(day: np.ndarray, r: np.ndarray) -> tuple[float, float, float]:
    """``states_and_noises`` of a single series with residuals ``r`` on the ordered day numbers ``day``."""
    column = np.full((day[-1] - day[0] + 1, 1), np.nan)
    column[day - day[0], 0] = r
    phi, state, noise = states_and_noises(column)
    return float(phi[0]), float(state[0]), float(noise[0])


def fit_states(resid: DataFrame, keys: list[str]) -> DataFrame:
    """``phi, state_var, noise_var`` and the mean residual per key and series.

    All series of the first of ``keys`` (a network's, in every scenario) are fitted side by side.
    """
    k = [*keys, "series"]

    def estimate(pdf: pd.DataFrame) -> pd.DataFrame:
        groups = pdf.groupby(k, sort=False)
        t = (pdf["n_day"] - pdf["n_day"].min()).to_numpy()
        r = np.full((t.max() + 1, groups.ngroups), np.nan)
        r[t, groups.ngroup().to_numpy()] = pdf["rc"]
        phi, state, noise = states_and_noises(r)
        return groups["r"].mean().reset_index(name="mean_r").assign(phi=phi, state_var=state, noise_var=noise)[
            [*k, "phi", "state_var", "noise_var", "mean_r"]]

    schema = ", ".join([*[f"{c} string" for c in k], "phi double, state_var double, noise_var double, mean_r double"])
    return resid.select(*k, F.unix_date("day").alias("n_day"), "r", "rc").groupBy(keys[0]).applyInPandas(estimate, schema)


def fit_daily_model(frame: DataFrame, keys: list[str], codes: list[tuple[str, int]], together: bool = True) -> DataFrame:
    """Parameter table (keys, param, idx, value) of the daily model for every key.

    Without ``together`` the stepwise estimates are returned as they are.
    """
    k = [*keys, "series"]
    # The regression estimates and the residuals feed several joins each
    # (states, innovations, the parameter table); they are materialised
    # once so that no reuse repeats the regressions or the plan behind ``frame``.
    estimates = cut_lineage(fit_means(frame, keys))
    resid = mean_structure(frame, estimates, keys).withColumn("r", F.log("y") - F.col("m"))
    centre = resid.groupBy(*k).agg(F.avg("r").alias("mean_r"))
    resid = cut_lineage(resid.join(centre, k).withColumn("rc", F.col("r") - F.col("mean_r"))
                        .select(*k, "day", "r", "rc"))
    split = cut_lineage(fit_states(resid, keys))
    shifted = resid.select(*k, F.date_add("day", 1).alias("day"), F.col("rc").alias("_prev"))
    innov = cut_lineage(resid.join(shifted, [*k, "day"]).join(split.select(*k, "phi"), k)
                        .select(*k, "day", (F.col("rc") - F.col("phi") * F.col("_prev")).alias("innovation")))
    names = [s for s, _ in codes]
    corr = fit.innovation_correlation(innov, keys, names)
    loadings = fit.seasonal_loadings(innov, keys, names, LOADING_RIDGE).where(F.col("param").isNotNull())
    items = (estimates.select(*keys, F.lit("term").alias("item"), "series",
                              F.col("term").alias("other"), F.col("estimate").alias("value"))
             .unionByName(split.select(*keys, "series", F.inline(F.array(
                 *[F.struct(F.lit(n).alias("item"), F.lit("").alias("other"), F.col(n).alias("value"))
                   for n in ("phi", "state_var", "noise_var", "mean_r")]))))
             .unionByName(corr.select(*keys, F.lit("corr").alias("item"),
                                      F.col("series_i").alias("series"),
                                      F.col("series_j").alias("other"),
                                      F.col("corr").alias("value")))
             .unionByName(loadings.select(*keys, F.lit("loading").alias("item"), F.col("param").alias("series"),
                                          F.col("idx").alias("other"), F.col("estimate").alias("value"))))
    start = cut_lineage(assemble_parameters(items, keys, codes))
    return estimate_together(frame, start, keys, codes) if together else start


def starting_state(tables: list[dict[tuple[str, str], float]], p: int) -> ml.State:
    """The state of several fits from their parameters; a series without any gets a plain start."""
    k = len(HARMONICS) + 1
    state = ml.State(np.full((len(tables), p), 0.5), np.full((len(tables), p), 0.02), np.zeros((len(tables), p - 1, p - 1)),
                     np.zeros((len(tables), p - 1, k)), np.zeros((len(tables), k)))
    for b, values in enumerate(tables):
        def get(param: str, *idx: int, default: float = 0.0, values: dict = values) -> float:
            value = values.get((param, ",".join(map(str, idx))), default)
            return value if np.isfinite(value) else default

        tau = np.array([get("tau", i, default=0.3) for i in range(1, p + 1)])
        state.phi[b] = [min(get("arcoef_phi", i, default=0.5), 0.99) for i in range(1, p + 1)]
        state.noise[b] = trigamma(np.array([get("alpha", i, default=50.0) for i in range(1, p + 1)]))
        root = tau[:-1, None] * np.array([[get("L_save", i, j) for j in range(1, p)] for i in range(1, p)])
        table = tau[-1] * np.array([[get("miu_cov", j), *(get("betas_cov", j, h) for h in range(1, k))] for j in range(1, p + 1)])
        state.first[b] = root @ root.T
        state.load[b] = np.linalg.solve(root.T, table[:-1])
        own = table[-1] if table[-1, 0] > 0 else -table[-1]
        room = 0.8 * own[0] / max(np.abs(own[1:]).sum(), 1e-12)  # the standard deviation must stay positive all year
        state.own[b] = np.append(max(own[0], 1e-2), min(1.0, room) * own[1:])
    return state


def estimate_together(frame: DataFrame, start: DataFrame, keys: list[str], codes: list[tuple[str, int]]) -> DataFrame:
    """Maximum likelihood parameters of every key, from those of ``start``.

    ``keys`` begin with the network, whose fits share a group. Adds the
    parameters ``loglik`` (penalties included) and ``converged`` (1 or 0).
    """
    p, rest = len(codes), keys[1:]
    own = [t for t in fit.TERMS if t not in ("intercept", "trend")]
    designed = fit.with_design(frame).select(*keys, "code", "trend_group", "day", "y", *fit.TERMS)

    def run(rows: pd.DataFrame, params: pd.DataFrame) -> pd.DataFrame:
        columns = [*keys, "param", "idx", "value"]
        if rows.empty or params.empty:
            return params[columns]
        named = params.set_index([params[rest].astype(str).agg("|".join, axis=1) if rest else pd.Series("", params.index)])
        fits = sorted(named.index.unique())
        fit_of = pd.Index(fits).get_indexer(rows[rest].astype(str).agg("|".join, axis=1) if rest else np.full(len(rows), ""))
        n_day = (pd.to_datetime(rows["day"]) - pd.Timestamp(0)).dt.days.to_numpy()
        t, series = n_day - n_day.min(), rows["code"].to_numpy() - 1
        days = t.max() + 1
        y = np.full((days, len(fits), p), np.nan)
        y[t, fit_of, series] = np.log(rows["y"].to_numpy(float))
        groups = sorted(rows["trend_group"].unique())
        terms = np.zeros((days, p, p * (1 + len(own)) + len(groups)))
        for c in range(p):
            of, at = series == c, c * (1 + len(own))
            terms[t[of], c, at] = 1.0
            terms[t[of], c, at + 1:at + 1 + len(own)] = rows.loc[of, own].to_numpy(float)
            if of.any():
                terms[t[of], c, p * (1 + len(own)) + groups.index(rows.loc[of, "trend_group"].iloc[0])] = rows.loc[of, "trend"]
        angle = 2 * np.pi * (np.arange(days) + n_day.min()) / 365.25
        season = np.column_stack([np.ones(days), np.cos(angle), np.cos(2 * angle), np.sin(angle), np.sin(2 * angle)])
        tables = [dict(zip(zip(part["param"], part["idx"]), part["value"])) for part in (named.loc[[f]] for f in fits)]
        state = starting_state(tables, p)
        penalty = np.full(terms.shape[-1], ml.MEAN_RIDGE / np.median(np.einsum("tbii->bi", state.covariance(season)) / days))
        penalty[:p * (1 + len(own)):1 + len(own)] = 1e-6
        state, beta, history, done = ml.estimate(y, terms, penalty, season, state)
        out = []
        for b, name in enumerate(fits):
            known = np.isfinite(y[:, b]).any(0)
            values = tables[b] | fitted_parameters(state, b, beta[b], season, known, own, {
                int(c): groups.index(g) for c, g in zip(series, rows["trend_group"])})
            values |= {("loglik", "1"): history[-1][b], ("converged", "1"): float(done[b])}
            part = pd.DataFrame([(*k, v) for k, v in values.items()], columns=["param", "idx", "value"])
            out.append(part.assign(**{k: named.loc[[name], k].iloc[0] for k in keys})[columns])
        return pd.concat(out, ignore_index=True)

    schema = ", ".join([*[f"{k} string" for k in keys], "param string", "idx string", "value double"])
    return designed.groupBy(keys[0]).cogroup(start.groupBy(keys[0])).applyInPandas(run, schema)


def fitted_parameters(state: ml.State, b: int, beta: np.ndarray, season: np.ndarray, known: np.ndarray, own: list[str],
                      trend_of: dict[int, int]) -> dict[tuple[str, str], float]:
    """One fit's parameters in the form of the model's parameter table; series without data are left out."""
    p, width = len(known), 1 + len(own)
    values: dict[tuple[str, str], float] = {}
    total = np.einsum("tii->i", state.covariance(season)[:, b]) / len(season)
    tau = np.sqrt(total)
    for c in np.flatnonzero(known).tolist():
        terms = dict(zip(own, beta[c * width + 1:(c + 1) * width].tolist()))
        shape = noise_shape(float(state.noise[b, c]))
        values["miu", f"{c + 1}"] = beta[c * width] - float(digamma(np.array([shape]))[0] - np.log(shape))
        values["alpha", f"{c + 1}"], values["arcoef_phi", f"{c + 1}"] = shape, float(state.phi[b, c])
        values["tau", f"{c + 1}"], values["factor_trend", f"{c + 1}"] = float(tau[c]), beta[p * width + trend_of[c]]
        values |= {("betas", f"{c + 1},{h}"): terms[name] for h, name in enumerate(HARMONICS, 1)}
        values |= {("factor_w", f"{c + 1},{d}"): terms[f"dow_{d}"] for d in WEEKDAY_CONTRASTS}
    root = np.linalg.cholesky(state.first[b] + 1e-12 * np.eye(p - 1))
    table = np.vstack([root.T @ state.load[b], state.own[b]]) / tau[-1]
    for j in range(p):
        values["miu_cov", f"{j + 1}"] = table[j, 0]
        values |= {("betas_cov", f"{j + 1},{h}"): table[j, h] for h in range(1, table.shape[1])}
        if j < p - 1:
            values |= {("L_save", f"{j + 1},{i + 1}"): root[j, i] / tau[j] for i in range(p - 1)}
    return {k: float(v) for k, v in values.items()}


def noise_shape(noise_var: float) -> float:
    """Gamma shape whose log has variance ``noise_var`` (trigamma inverted by Newton steps)."""
    a = 1.0 / noise_var + 0.5
    for _ in range(50):
        f = trigamma(np.array([a]))[0] - noise_var
        h = 1e-6 * a
        slope = (trigamma(np.array([a + h]))[0] - trigamma(np.array([a - h]))[0]) / (2 * h)
        a_new = max(a - f / slope, a / 10)
        if abs(a_new - a) < 1e-10 * a:
            return a_new
        a = a_new
    return a


def assemble_parameters(items: DataFrame, keys: list[str], codes: list[tuple[str, int]]) -> DataFrame:
    """Per key, turn estimates into model parameters.

    The correlation's Cholesky factor gives the loadings of the first P-1
    series (``L_save``). The last series has seasonal loadings (``miu_cov``,
    ``betas_cov``), or that factor's last row if no day has all series.
    """
    p = len(codes)
    index = {s: c for s, c in codes}

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        rows = []

        def put(param, idx, value):
            rows.append((param, ",".join(str(i) for i in idx), float(value)))

        corr = np.eye(p)
        tau = np.zeros(p)
        for series, code in codes:
            part = pdf[pdf["series"] == series]
            if part.empty:
                continue
            get = {(r.item, r.other): r.value for r in part.itertuples()}
            phi = get.get(("phi", ""), np.nan)
            state, noise = get.get(("state_var", ""), np.nan), get.get(("noise_var", ""), np.nan)
            shape = noise_shape(noise) if noise == noise else np.nan
            mean_eps = float(digamma(np.array([shape]))[0] - np.log(shape)) if shape == shape else 0.0
            put("miu", (code,), get.get(("term", "intercept"), 0.0) + get.get(("mean_r", ""), 0.0) - mean_eps)
            for k, h in enumerate(HARMONICS, start=1):
                put("betas", (code, k), get.get(("term", h), 0.0))
            put("factor_trend", (code,), get.get(("term", "trend"), 0.0))
            for d in range(1, 8):
                put("factor_w", (code, d), get.get(("term", f"dow_{d}"), 0.0) if d in WEEKDAY_CONTRASTS else 0.0)
            put("arcoef_phi", (code,), phi)
            put("alpha", (code,), shape)
            tau[code - 1] = np.sqrt(max(state * (1 - phi * phi), 1e-8)) if state == state else np.nan
            put("tau", (code,), tau[code - 1])
        for r in pdf[pdf["item"] == "corr"].itertuples():
            if r.value == r.value and r.series in index and r.other in index:
                i, j = index[r.series] - 1, index[r.other] - 1
                corr[i, j] = corr[j, i] = r.value
        values, vectors = np.linalg.eigh(corr)
        corr = (vectors * np.clip(values, 1e-6, None)) @ vectors.T
        scale = np.sqrt(np.diag(corr))
        chol = np.linalg.cholesky(corr / np.outer(scale, scale))
        for i in range(1, p):
            for j in range(1, p):
                put("L_save", (i, j), chol[i - 1, j - 1])
        found = pdf[pdf["item"] == "loading"]
        loads = {(r.series, r.other): r.value for r in found.itertuples()}
        table = np.zeros((p, len(HARMONICS) + 1))
        table[:, 0] = chol[p - 1]
        if loads and tau[p - 1] > 0:
            for j in range(p):
                table[j] = [loads[("miu_cov", f"{j + 1}")],
                            *[loads[("betas_cov", f"{j + 1},{k}")] for k in range(1, len(HARMONICS) + 1)]]
            table /= tau[p - 1]
            # Innovations of residuals hold noise too; the series' own loading makes up the rest of its variance.
            yearly = table[:, 0] ** 2 + (table[:, 1:] ** 2).sum(axis=1) / 2
            table[-1] *= np.sqrt(max(1.0 - yearly[:-1].sum(), 0.05) / max(yearly[-1], 1e-12))
        for j in range(1, p + 1):
            put("miu_cov", (j,), table[j - 1, 0])
            for k in range(1, len(HARMONICS) + 1):
                put("betas_cov", (j, k), table[j - 1, k])
        out = pd.DataFrame(rows, columns=["param", "idx", "value"])
        for key in keys:
            out[key] = pdf[key].iloc[0]
        return out[[*keys, "param", "idx", "value"]]

    schema = ", ".join([*[f"{k} string" for k in keys], "param string", "idx string", "value double"])
    return items.groupBy(*keys).applyInPandas(build, schema)
