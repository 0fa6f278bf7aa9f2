"""Estimating the daily model from daily means.

The estimators replace posterior sampling with a sequence of Spark jobs:

1. a Gamma log-link regression per series for the seasonal, weekday and trend
   mean (maximum likelihood by Fisher scoring);
2. AR(1) persistence and innovation scale of the log residuals, from sums
   over adjacent days (one aggregate, no Python);
3. the constant innovation correlation of the first P-1 series, from a pivot
   of innovations by day;
4. the seasonal loadings of the last series on the others' whitened
   innovations, from aggregated normal equations.

Steps 1 and the small solves run in ``applyInPandas`` over groups of daily
rows per key (network, scenario, series): a group holds at most one row per
day of the study period, so its size is fixed by the calendar, never by the
volume of the feed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerogap.functions.calendar import HARMONICS, WEEKDAY_CONTRASTS

TERMS = ["intercept", *HARMONICS, *[f"dow_{d}" for d in WEEKDAY_CONTRASTS], "trend"]


def with_design(frame: DataFrame) -> DataFrame:
    """Regressor columns named after the terms: intercept, harmonics, weekday indicators, trend."""
    cols = {"intercept": F.lit(1.0)}
    cols.update({f"dow_{d}": (F.col("dow") == d).cast("double") for d in WEEKDAY_CONTRASTS})
    return frame.withColumns(cols)


def gamma_loglink(x: np.ndarray, y: np.ndarray, max_iter: int = 200,
                  tol: float = 1e-12, ridge: float = 0.0, free: int = 1) -> tuple[np.ndarray, bool]:
    """Maximum-likelihood coefficients of a Gamma regression with log link.

    With the log link the Fisher information is ``X'X`` times the shape, so
    each scoring step is a least-squares solve on the working response
    ``eta + (y - mu) / mu``; a step that lowers the likelihood is halved.
    ``ridge`` > 0 adds a Gaussian penalty on every coefficient but the first
    ``free`` (the intercepts), in units of one observation's information; it keeps
    short histories, which cannot separate annual terms from the trend, from
    extrapolating wildly. Returns the coefficients and whether it converged.
    """
    penalty = ridge * np.diag([0.0] * free + [1.0] * (x.shape[1] - free))

    def solve(target: np.ndarray) -> np.ndarray:
        if ridge > 0:
            return np.linalg.solve(x.T @ x + penalty, x.T @ target)
        return np.linalg.lstsq(x, target, rcond=None)[0]

    beta = solve(np.log(y))

    def loglik(b: np.ndarray) -> float:
        eta = x @ b
        return float(np.sum(-eta - y * np.exp(-eta)) - 0.5 * b @ penalty @ b)

    current = loglik(beta)
    for _ in range(max_iter):
        eta = x @ beta
        z = eta + y * np.exp(-eta) - 1.0
        step = solve(z) - beta
        scale = 1.0
        while scale > 1e-8:
            candidate = beta + scale * step
            value = loglik(candidate)
            if value >= current - 1e-12 * abs(current):
                break
            scale /= 2
        change = np.max(np.abs(candidate - beta))
        beta, current = candidate, value
        if change < tol * (1 + np.max(np.abs(beta))):
            return beta, True
    return beta, False


def fit_seasonal_gamma(frame: DataFrame, keys: list[str], ridge: float = 0.0) -> DataFrame:
    """Per key: Gamma log-link estimates of every term, with the number of days used.

    ``frame`` is a positive daily frame with calendar columns (``y``, ``dow``,
    harmonics, ``trend``).
    """
    designed = with_design(frame).select(*keys, "y", *TERMS)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[TERMS].to_numpy(float)
        y = pdf["y"].to_numpy(float)
        beta, converged = gamma_loglink(x, y, ridge=ridge)
        out = pd.DataFrame({"term": TERMS, "estimate": beta})
        for k in keys:
            out[k] = pdf[k].iloc[0]
        out["n"] = len(pdf)
        out["converged"] = converged
        return out[[*keys, "term", "estimate", "n", "converged"]]

    schema = ", ".join([f"{k} string" for k in keys] +
                       ["term string", "estimate double", "n long", "converged boolean"])
    return designed.groupBy(*keys).applyInPandas(solve, schema)


def log_residuals(frame: DataFrame, keys: list[str]) -> DataFrame:
    """r = log y less its mean per key, with the previous day's r when that day has y."""
    order = Window.partitionBy(*keys).orderBy("day")
    r = F.log("y") - F.avg(F.log("y")).over(Window.partitionBy(*keys))
    return (frame.withColumn("r", r)
            .withColumn("_prev_day", F.lag("day").over(order))
            .withColumn("r_prev", F.when(F.datediff("day", "_prev_day") == 1,
                                         F.lag("r").over(order)))
            .drop("_prev_day"))


def fit_autoregression(residuals: DataFrame, keys: list[str], max_phi: float = 0.999) -> DataFrame:
    """Persistence and innovation scale from sums over pairs of adjacent observed days.

    sigma^2 = mean (r - phi r_prev)^2 expands into the same three sums, so one
    aggregate gives both.
    """
    pairs = residuals.where(F.col("r_prev").isNotNull())
    stats = pairs.groupBy(*keys).agg(
        F.count("*").alias("n_pairs"), F.sum(F.col("r") * F.col("r_prev")).alias("sxy"),
        F.sum(F.col("r_prev") * F.col("r_prev")).alias("sxx"),
        F.sum(F.col("r") * F.col("r")).alias("syy"))
    phi = F.least(F.greatest(F.try_divide(F.col("sxy"), F.col("sxx")), F.lit(0.0)), F.lit(max_phi))
    msd = (F.col("syy") - 2 * F.col("phi") * F.col("sxy")
           + F.col("phi") * F.col("phi") * F.col("sxx")) / F.col("n_pairs")
    return (stats.where(F.col("n_pairs") >= 2).withColumn("phi", phi)
            .select(*keys, "n_pairs", "phi", F.sqrt(F.greatest(msd, F.lit(0.0))).alias("sigma")))


def innovations(residuals: DataFrame, ar: DataFrame, keys: list[str]) -> DataFrame:
    """e_t = r_t - phi r_{t-1} on adjacent observed days."""
    return (residuals.where(F.col("r_prev").isNotNull())
            .join(ar.select(*keys, "phi"), keys)
            .withColumn("innovation", F.col("r") - F.col("phi") * F.col("r_prev")))


def innovation_correlation(innov: DataFrame, group: list[str], names: list[str]) -> DataFrame:
    """Pearson correlation of innovations for each pair of ``names`` (in that order), per group.

    Innovations are pivoted to one row per group and day, so each pair is two
    columns of the same row: no join, no pairing of rows.
    """
    wide = innov.groupBy(*group, "day").agg(
        *[F.max(F.when(F.col("series") == s, F.col("innovation"))).alias(f"_e{k}")
          for k, s in enumerate(names)])
    aggs, pairs = [], []
    for a in range(len(names)):
        for b in range(a + 1, len(names)):
            both = F.col(f"_e{a}").isNotNull() & F.col(f"_e{b}").isNotNull()
            ea, eb = F.when(both, F.col(f"_e{a}")), F.when(both, F.col(f"_e{b}"))
            aggs += [F.count_if(both).alias(f"_n{a}{b}"), F.corr(ea, eb).alias(f"_c{a}{b}"),
                     F.var_samp(ea).alias(f"_va{a}{b}"), F.var_samp(eb).alias(f"_vb{a}{b}")]
            pairs.append((a, b))
    stats = wide.groupBy(*group).agg(*aggs)
    rows = [F.struct(F.lit(names[a]).alias("series_i"), F.lit(names[b]).alias("series_j"),
                     F.col(f"_n{a}{b}").cast("bigint").alias("n"),
                     F.when((F.col(f"_n{a}{b}") >= 2) & (F.col(f"_va{a}{b}") > 0)
                            & (F.col(f"_vb{a}{b}") > 0), F.col(f"_c{a}{b}")).alias("corr"))
            for a, b in pairs]
    return stats.select(*group, F.inline(F.array(*rows)))


def seasonal_loadings(innov: DataFrame, group: list[str], names: list[str], ridge: float = 0.0) -> DataFrame:
    """Loadings of the last series' innovation on the others' whitened innovations through the year.

    With ``z`` the first P-1 innovations whitened by the Cholesky factor of
    their covariance, the last innovation is regressed on ``z_j * (1, f)``
    (f the four harmonics), giving ``miu_cov[j]`` and ``betas_cov[j, .]``;
    the scale of what is left, ``sqrt(pi/2) |residual|`` regressed on
    ``(1, f)``, gives the last row's own loading (its scale ``tau`` is fixed
    at 1, since only the product is identified). Innovations are pivoted to
    one row per group and day, so each group has at most one row per day of
    the study period. ``ridge`` draws the seasonal terms towards zero by as many
    days' information.
    """
    from aerogap.functions.calendar import harmonics

    wide = innov.groupBy(*group, "day").agg(
        *[F.max(F.when(F.col("series") == s, F.col("innovation"))).alias(f"_e{k}")
          for k, s in enumerate(names)])
    wide = wide.withColumns(harmonics(F.col("day")))
    p = len(names)
    cols = [f"_e{k}" for k in range(p)]

    def estimate(pdf: pd.DataFrame) -> pd.DataFrame:
        first = {g: pdf[g].iloc[0] for g in group}
        pdf = pdf.dropna(subset=cols)
        rows = []
        # Below five days per coefficient the seasonal terms are drawn towards zero.
        short = len(pdf) <= 5 * p * (len(HARMONICS) + 1)
        status = "no joint days" if len(pdf) < 2 else "short" if short else "fitted"

        def solve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            seasonal = np.arange(x.shape[1]) % f.shape[1] > 0
            prior = np.diag(np.sqrt(float(short) + ridge * seasonal))
            return np.linalg.lstsq(np.vstack([x, prior]), np.append(y, np.zeros(len(prior))), rcond=None)[0]

        if len(pdf) >= 2:
            e = pdf[cols].to_numpy(float)
            f = np.column_stack([np.ones(len(pdf)), pdf[HARMONICS].to_numpy(float)])
            chol = np.linalg.cholesky(np.cov(e[:, :-1], rowvar=False) + (1e-3 if short else 1e-12) * np.eye(p - 1))
            z = np.linalg.solve(chol, e[:, :-1].T).T
            x = np.column_stack([z[:, j:j + 1] * f for j in range(p - 1)])
            coef = solve(x, e[:, -1])
            scale = np.sqrt(np.pi / 2) * np.abs(e[:, -1] - x @ coef)
            own = solve(f, scale)
            blocks = [coef[j * f.shape[1]:(j + 1) * f.shape[1]] for j in range(p - 1)] + [own]
            for j, block in enumerate(blocks, start=1):
                rows.append(("miu_cov", f"{j}", float(block[0])))
                for k in range(1, f.shape[1]):
                    rows.append(("betas_cov", f"{j},{k}", float(block[k])))
        out = pd.DataFrame(rows or [(None, None, None)], columns=["param", "idx", "estimate"]).assign(
            **first, n=len(pdf), status=status)
        return out[[*group, "param", "idx", "estimate", "n", "status"]]

    schema = ", ".join([*[f"{g} string" for g in group], "param string", "idx string",
                        "estimate double", "n long", "status string"])
    return wide.groupBy(*group).applyInPandas(estimate, schema)
