"""The seasonal multivariate Gamma daily model applied to parameter tables.

For series ``p`` (code 1..P) and day ``t``::

    y[t,p] ~ Gamma(shape alpha[p], mean lambda[t,p])
    log lambda[t,p] = miu[p] + f[t].betas[p,.] + factor_trend[p] * trend[t]
                      + factor_w[p, dow(t)] + D[t,p]
    D[t] ~ Normal(phi * D[t-1], Sigma[t]),  D[1] ~ Normal(0, V)
    Sigma[t] = diag(tau) L[t] L[t]' diag(tau)

Rows 1..P-1 of ``L[t]`` are the constant factor ``L_save`` (zero-padded) and
row P is ``miu_cov[j] + f[t].betas_cov[j,.]``, which lets the last series'
covariance with the others change through the year. ``V`` is ``Sigma`` on
the first day times a six-term geometric sum in ``phi_i phi_j``.

Parameters arrive as one median per (fit, param, idx) and are pivoted to one
wide row per fit; a fit's row is joined to its network's daily frame, or
expanded over the calendar with a generator, so no step pairs rows across
fits. A parameter group absent from a fit's draws switches its part of the
model off: mean terms (``miu``, ``betas``, ``factor_trend``, ``factor_w``) and
covariance loadings (``L_save``, ``miu_cov``, ``betas_cov``) read as zero,
while a missing shape, persistence or scale (``alpha``, ``arcoef_phi``,
``tau``) leaves the results that need it null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogap.functions import stats
from aerogap.functions.calendar import HARMONICS, STUDY_END, STUDY_START, harmonics, with_calendar

N_SERIES = 4
INITIAL_TERMS = 6
# Groups whose absence switches their part of the model off (read as zero).
ZERO_WHEN_ABSENT = ["miu", "betas", "factor_trend", "factor_w", "miu_cov", "betas_cov", "L_save"]


def param_shapes(p: int = N_SERIES) -> dict[str, tuple[int, ...]]:
    """Index ranges of each parameter group for ``p`` series."""
    return {"miu": (p,), "alpha": (p,), "arcoef_phi": (p,), "tau": (p,), "miu_cov": (p,),
            "factor_trend": (p,), "betas": (p, len(HARMONICS)), "betas_cov": (p, len(HARMONICS)),
            "factor_w": (p, 7), "L_save": (p - 1, p - 1)}


def param_column(param: str, *idx: int) -> str:
    return "_".join([param, *[str(i) for i in idx]])


def _indices(shape: tuple[int, ...]) -> list[tuple[int, ...]]:
    if len(shape) == 1:
        return [(i,) for i in range(1, shape[0] + 1)]
    return [(i, j) for i in range(1, shape[0] + 1) for j in range(1, shape[1] + 1)]


def fit_medians(kept: DataFrame) -> DataFrame:
    """Median of the kept draws per fit, parameter and index."""
    return (kept.groupBy("fit_id", "network", "scenario", "param", "idx")
            .agg(F.median("value").alias("value")))


def fit_wide(medians: DataFrame, p: int = N_SERIES,
             keys: tuple[str, ...] = ("fit_id", "network")) -> DataFrame:
    """One row per fit with a column per scalar parameter, e.g. ``betas_2_3``."""
    aggs = []
    for param, shape in param_shapes(p).items():
        for idx in _indices(shape):
            text = ",".join(str(i) for i in idx)
            hit = (F.col("param") == param) & (F.col("idx") == text)
            value = F.max(F.when(hit, F.col("value")))
            if param in ZERO_WHEN_ABSENT:
                value = F.coalesce(value, F.lit(0.0))
            aggs.append(value.alias(param_column(param, *idx)))
    return medians.groupBy(*keys).agg(*aggs)


def _pick(values: list[Column], index: Column) -> Column:
    return F.element_at(F.array(*values), index)


def positive_daily_frame(daily: DataFrame, codes: DataFrame,
                         start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Observed positive daily means in the study period with codes, features and latent D.

    ``daily`` has network, series, day, mean_value; ``codes`` has series, code.
    D is log y less the network-series mean of log y.
    """
    in_range = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    frame = (daily.where(in_range & (F.col("mean_value") > 0))
             .join(F.broadcast(codes.select("series", F.col("code").cast("int").alias("code"))),
                   "series")
             .select("network", "series", "code", "day", F.col("mean_value").alias("y")))
    by_series = Window.partitionBy("network", "series")
    frame = frame.withColumn("latent", F.log("y") - F.avg(F.log("y")).over(by_series))
    return with_calendar(frame, "day", start, end)


def attach_effects(frame: DataFrame, wide: DataFrame, p: int = N_SERIES,
                   on: list[str] | tuple[str, ...] = ("network",)) -> DataFrame:
    """Each observed series-day of each fit with its intercept, seasonal, trend, weekday and latent terms.

    ``on`` names the columns shared by the frame and the parameter rows (the
    network for imported fits, network and scenario for our own).
    """
    return with_effects(frame.join(wide, list(on)), p)


def with_effects(rows: DataFrame, p: int = N_SERIES) -> DataFrame:
    """``attach_effects`` for rows that carry their fit's parameters already."""
    keys = [c for c in ("fit_id", "network", "scenario") if c in rows.columns]
    code = F.col("code")
    mu = _pick([F.col(param_column("miu", i)) for i in range(1, p + 1)], code)
    seasonal = sum((F.col(h) * _pick([F.col(param_column("betas", i, k + 1))
                                      for i in range(1, p + 1)], code)
                    for k, h in enumerate(HARMONICS)), F.lit(0.0))
    slope = _pick([F.col(param_column("factor_trend", i)) for i in range(1, p + 1)], code)
    weekday = F.element_at(
        F.element_at(F.array(*[F.array(*[F.col(param_column("factor_w", i, d)) for d in range(1, 8)])
                               for i in range(1, p + 1)]), code), F.col("dow"))
    shape = _pick([F.col(param_column("alpha", i)) for i in range(1, p + 1)], code)
    return rows.select(*keys, "series", "code", "day", "y", mu.alias("mu"),
                       seasonal.alias("seasonal"), (slope * F.col("trend")).alias("trend_term"),
                       weekday.alias("weekday"), F.col("latent"), shape.alias("alpha"))


def expected_level(effects: DataFrame) -> DataFrame:
    log_lambda = (F.col("mu") + F.col("seasonal") + F.col("trend_term") + F.col("weekday")
                  + F.col("latent"))
    return effects.withColumn("log_lambda", log_lambda).withColumn("lambda", F.exp("log_lambda"))


def observation_loglik(levels: DataFrame) -> DataFrame:
    """Gamma log likelihood of the observed daily means per fit and series, with constants."""
    term = stats.gamma_logpdf(F.col("y"), F.col("alpha"), F.col("lambda"))
    return (levels.groupBy("fit_id", "series")
            .agg(F.count("*").alias("n"), F.sum(term).alias("loglik")))


def _seasonal_factor(p: int) -> dict[tuple[int, int], Column]:
    """Entries of diag(tau) L[t] for the harmonic columns of the current row."""
    a: dict[tuple[int, int], Column] = {}
    for i in range(1, p + 1):
        tau = F.col(param_column("tau", i))
        for j in range(1, p + 1):
            if i < p:
                entry = F.col(param_column("L_save", i, j)) if j < p else F.lit(0.0)
            else:
                entry = F.col(param_column("miu_cov", j)) + sum(
                    (F.col(h) * F.col(param_column("betas_cov", j, k + 1))
                     for k, h in enumerate(HARMONICS)), F.lit(0.0))
            a[(i, j)] = tau * entry
    return a


def with_covariance(df: DataFrame, p: int = N_SERIES, prefix: str = "sigma") -> DataFrame:
    """Add ``sigma_i_j`` = Sigma[t] for the day in ``day`` (harmonics added if absent)."""
    if "cos12" not in df.columns:
        df = df.withColumns(harmonics(F.col("day")))
    a = _seasonal_factor(p)
    names = {key: f"_a_{key[0]}_{key[1]}" for key in a}
    df = df.withColumns({names[k]: v for k, v in a.items()})
    cols = {k: F.col(n) for k, n in names.items()}
    df = stats.with_matrix_product(df, cols, cols, p, prefix)
    return df.drop(*names.values())


def calendar_of_fits(wide: DataFrame, start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """Each fit's parameter row repeated for every day of the period (a generator, not a join)."""
    days = F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return wide.select("*", days.alias("day"))


def covariance_long(df: DataFrame, p: int = N_SERIES, prefix: str = "sigma") -> DataFrame:
    entries = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                        F.col(f"{prefix}_{i}_{j}").alias("value"))
               for i in range(1, p + 1) for j in range(1, p + 1)]
    return df.select("fit_id", "day", F.inline(F.array(*entries)))


def seasonal_covariance(wide: DataFrame, p: int = N_SERIES) -> DataFrame:
    """Sigma[t][i, j] for every fit, day and pair of series."""
    return covariance_long(with_covariance(calendar_of_fits(wide), p), p)


def seasonal_correlation(covariance: DataFrame) -> DataFrame:
    """Correlation implied by each day's covariance; null where a variance is 0."""
    diag = covariance.where(F.col("i") == F.col("j")).select("fit_id", "day", "i", F.col("value").alias("v"))
    di = diag.withColumnRenamed("v", "vi")
    dj = diag.withColumnRenamed("i", "j").withColumnRenamed("v", "vj")
    off = covariance.where(F.col("i") < F.col("j"))
    denom = F.sqrt(F.col("vi") * F.col("vj"))
    return (off.join(di, ["fit_id", "day", "i"]).join(dj, ["fit_id", "day", "j"])
            .select("fit_id", "day", "i", "j",
                    F.when(denom != 0, F.col("value") / denom).alias("corr")))


def with_initial_covariance(df: DataFrame, p: int = N_SERIES, terms: int = INITIAL_TERMS,
                            prefix: str = "v", sigma: str = "sigma") -> DataFrame:
    """Add ``v_i_j`` = Sigma[i, j] * sum_{k < terms} (phi_i phi_j)^k."""
    cols = {}
    for i in range(1, p + 1):
        for j in range(1, p + 1):
            rho = F.col(param_column("arcoef_phi", i)) * F.col(param_column("arcoef_phi", j))
            geometric = sum((F.pow(rho, k) for k in range(terms)), F.lit(0.0))
            cols[f"{prefix}_{i}_{j}"] = F.col(f"{sigma}_{i}_{j}") * geometric
    return df.withColumns(cols)


def initial_covariance(wide: DataFrame, p: int = N_SERIES, start: str = STUDY_START) -> DataFrame:
    first = wide.withColumn("day", F.lit(start).cast("date"))
    v = with_initial_covariance(with_covariance(first, p), p)
    return covariance_long(v, p, "v").drop("day")


def latent_path(frame: DataFrame, wide: DataFrame, codes: list[tuple[str, int]],
                start: str = STUDY_START, end: str = STUDY_END) -> DataFrame:
    """D for every fit, series and day of the period: 0 where the series has no positive mean."""
    series = F.explode(F.array(*[F.struct(F.lit(s).alias("series"), F.lit(c).alias("code"))
                                 for s, c in codes]))
    spine = (calendar_of_fits(wide.select("fit_id", "network"), start, end)
             .select("fit_id", "network", "day", series.alias("s"))
             .select("fit_id", "network", "day", "s.series", "s.code"))
    observed = frame.select("network", "series", "day", "latent")
    return (spine.join(observed, ["network", "series", "day"], "left")
            .withColumn("latent", F.coalesce(F.col("latent"), F.lit(0.0))))


def ar_innovations(path: DataFrame, wide: DataFrame, p: int = N_SERIES,
                   start: str = STUDY_START) -> DataFrame:
    """D[t] - phi * D[t-1] per fit and series for every day after the first."""
    phi = wide.select("fit_id", *[F.col(param_column("arcoef_phi", i)) for i in range(1, p + 1)])
    order = Window.partitionBy("fit_id", "series").orderBy("day")
    coef = _pick([F.col(param_column("arcoef_phi", i)) for i in range(1, p + 1)], F.col("code"))
    return (path.join(phi, "fit_id")
            .withColumn("_prev", F.lag("latent").over(order))
            .where(F.col("day") > F.lit(start).cast("date"))
            .select("fit_id", "series", "day", (F.col("latent") - coef * F.col("_prev"))
                    .alias("innovation")))


def latent_loglik(path: DataFrame, wide: DataFrame, p: int = N_SERIES,
                  start: str = STUDY_START) -> DataFrame:
    """Multivariate normal log density of each fit's latent path, first day included."""
    by_day = path.groupBy("fit_id", "day").agg(
        *[F.max(F.when(F.col("code") == i, F.col("latent"))).alias(f"_d{i}") for i in range(1, p + 1)])
    order = Window.partitionBy("fit_id").orderBy("day")
    first = F.col("day") == F.lit(start).cast("date")
    rows = by_day.join(wide, "fit_id")
    for i in range(1, p + 1):
        rows = rows.withColumn(f"_p{i}", F.lag(f"_d{i}").over(order))
    rows = with_initial_covariance(with_covariance(rows, p), p)
    cov = {(i, j): F.when(first, F.col(f"v_{i}_{j}")).otherwise(F.col(f"sigma_{i}_{j}"))
           for i in range(1, p + 1) for j in range(1, p + 1)}
    x = [F.when(first, F.col(f"_d{i}")).otherwise(
        F.col(f"_d{i}") - F.col(param_column("arcoef_phi", i)) * F.col(f"_p{i}"))
        for i in range(1, p + 1)]
    dens = stats.with_mvn_logpdf(rows, cov, x, "_logpdf")
    return dens.groupBy("fit_id").agg(F.count("*").alias("n_days"), F.sum("_logpdf").alias("loglik"))


def log_prior(medians: DataFrame) -> DataFrame:
    """Log prior density of each fit's parameters, with constants."""
    param, v = F.col("param"), F.col("value")
    density = (F.when(param.isin("miu", "betas", "factor_trend", "factor_w"), stats.normal_logpdf(v, 10.0))
               .when(param == "miu_cov", stats.normal_logpdf(v, 1.0))
               .when(param == "betas_cov", stats.normal_logpdf(v, 0.05))
               .when(param == "tau", stats.exponential_logpdf(v, 0.5))
               .when(param == "alpha",
                     F.when(v > 0, stats.exponential_logpdf(1.0 / F.sqrt(v), 0.5))
                     .otherwise(F.lit(float("-inf"))))
               .when(param == "arcoef_phi",
                     F.when((v > 0) & (v < 1), F.lit(0.0)).otherwise(F.lit(float("-inf"))))
               .otherwise(F.lit(0.0)))
    return medians.groupBy("fit_id").agg(F.sum(density).alias("prior"))

