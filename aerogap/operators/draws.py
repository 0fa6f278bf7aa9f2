"""Posterior draws imported from an external sampler: checks, pooling and summaries.

Draws are long rows (fit, chain, iteration, parameter, index, value). Kept
draws follow one rule everywhere:

* exact re-imports of a (fit, chain, iteration, param, idx) count once;
* per fit, ``L`` is the last iteration of its shortest chain, and iterations
  in ``(floor(L/2), L]`` are kept (first half is warm-up, chains cut to equal
  length);
* ``NaN`` values (failed transitions) are dropped.

Every summary groups by (fit, param, idx): a group holds at most
chains x iterations values, which the sampler settings bound, not the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogap.functions.calendar import HARMONICS, STUDY_START, day_index, with_calendar
from aerogap.functions.stats import gamma_logpdf
from aerogap.session import cut_lineage

DRAW_KEYS = ["fit_id", "chain", "iteration", "param", "idx"]
MAX_LAG = 100


def dedupe_draws(draws: DataFrame) -> DataFrame:
    """Exact re-imports count once (rows equal on the draw key are copies)."""
    return draws.dropDuplicates(DRAW_KEYS)


def kept_lengths(draws: DataFrame) -> DataFrame:
    """The last iteration of each fit's shortest chain, one row per fit.

    Materialised, so that its true size decides how it is joined: while it is
    small, the draws stay where they are.
    """
    return cut_lineage(draws.groupBy("fit_id", "chain").agg(F.max("iteration").alias("_last"))
                       .groupBy("fit_id").agg(F.min("_last").alias("_L")))


def after_warm_up(draws: DataFrame, lengths: DataFrame) -> DataFrame:
    """Draws after warm-up, with chains cut to equal length and failed draws dropped; re-imports still repeat."""
    return (draws.join(lengths, "fit_id")
            .where((F.col("iteration") > F.floor(F.col("_L") / 2)) &
                   (F.col("iteration") <= F.col("_L")) & ~F.isnan("value") &
                   F.col("value").isNotNull())
            .select("fit_id", "network", "scenario", "chain", "iteration", "param", "idx",
                    "value"))


def kept_draws(draws: DataFrame, lengths: DataFrame | None = None) -> DataFrame:
    """Draws after warm-up, with chains cut to equal length and failed draws dropped.

    Only these are compared to find re-imports, not the whole table.
    """
    return dedupe_draws(after_warm_up(draws, lengths if lengths is not None else kept_lengths(draws)))


def drawn_fits(draws: DataFrame, lengths: DataFrame) -> DataFrame:
    """Every fit that has kept draws, with its network and scenario: a row per fit, materialised.

    Re-imports can't change this list, so they are not looked for.
    """
    return cut_lineage(after_warm_up(draws, lengths).select("fit_id", "network", "scenario").distinct())


def summarize(kept: DataFrame) -> DataFrame:
    """n, mean, median and the 2.5% and 97.5% quantiles (linear interpolation)."""
    q = F.percentile("value", [0.5, 0.025, 0.975])
    return (kept.groupBy("fit_id", "param", "idx")
            .agg(F.count("value").alias("n"), F.avg("value").alias("mean"), q.alias("_q"))
            .select("fit_id", "param", "idx", "n", "mean", F.col("_q")[0].alias("median"),
                    F.col("_q")[1].alias("q025"), F.col("_q")[2].alias("q975")))


def approx_quantiles(kept: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 2.5%, 50% and 97.5% quantiles from a bounded-memory sketch."""
    q = F.percentile_approx("value", [0.025, 0.5, 0.975], accuracy)
    return (kept.groupBy("fit_id", "param", "idx")
            .agg(F.count("value").alias("n"), q.alias("_q"))
            .select("fit_id", "param", "idx", "n", F.col("_q")[0].alias("q025"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q975")))


def import_check(draws: DataFrame) -> DataFrame:
    """Per fit and chain: rows, repeats, failed draws, last iteration, gaps, parameters."""
    per_chain = draws.groupBy("fit_id", "chain").agg(
        F.count("*").alias("rows"),
        F.count_distinct("iteration", "param", "idx").alias("_distinct"),
        F.count_if(F.isnan("value")).alias("nan_values"),
        F.max("iteration").alias("max_iteration"),
        F.count_distinct("iteration").alias("_iterations"),
        F.count_distinct("param", "idx").alias("params"))
    fit = Window.partitionBy("fit_id")
    return per_chain.select(
        "fit_id", "chain", "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated"),
        F.col("nan_values").cast("bigint").alias("nan_values"),
        F.col("max_iteration").cast("int").alias("max_iteration"),
        (F.col("max_iteration") - F.col("_iterations")).cast("bigint").alias("missing_iterations"),
        "params",
        (F.min("max_iteration").over(fit) != F.max("max_iteration").over(fit)).alias("unequal"))


def chain_diagnostics(kept: DataFrame, max_lag: int = MAX_LAG, threshold: float = 1.05) -> DataFrame:
    """Split R-hat and effective sample size per fit, parameter and index.

    Each chain's kept draws are split into a first and a last half of ``n``
    draws (the middle draw of an odd chain is dropped), giving ``m``
    sequences. Autocorrelations come from variograms: the mean squared lag-k
    difference of each sequence, for k up to ``max_lag``, as lag columns of
    one window (no self-join, no pairs of draws). Parameters with fewer than
    two draws per half keep their row, with null diagnostics.
    """
    param = ["fit_id", "param", "idx"]
    chain = Window.partitionBy(*param, "chain").orderBy("iteration")
    whole = Window.partitionBy(*param, "chain")
    per_param = Window.partitionBy(*param)
    positioned = (kept.withColumn("_pos", F.row_number().over(chain))
                  .withColumn("_k", F.count("*").over(whole)))
    half = F.floor(F.min("_k").over(per_param) / 2)
    seq = (positioned.withColumn("_n", half)
           .withColumn("_half", F.when(F.col("_pos") <= F.col("_n"), F.lit(1))
                       .when(F.col("_pos") > F.col("_k") - F.col("_n"), F.lit(2)))
           .where(F.col("_half").isNotNull() | (F.col("_n") == 0)))
    seq_keys = [*param, "chain", "_half"]
    in_seq = Window.partitionBy(*seq_keys).orderBy("_pos")
    lagged = seq.select(*seq_keys, "_n", "value",
                        *[F.lag("value", k).over(in_seq).alias(f"_l{k}") for k in range(1, max_lag + 1)])
    sq = [F.pow(F.col("value") - F.col(f"_l{k}"), 2) for k in range(1, max_lag + 1)]
    sequences = lagged.groupBy(*seq_keys).agg(
        F.first("_n").alias("n"), F.avg("value").alias("_mean"), F.var_samp("value").alias("_var"),
        *[F.avg(e).alias(f"_v{k}") for k, e in enumerate(sq, start=1)])
    stats = sequences.groupBy(*param).agg(
        F.first("n").alias("n"), F.count("*").alias("m"),
        F.avg("_var").alias("W"), F.var_samp("_mean").alias("_var_means"),
        *[F.avg(f"_v{k}").alias(f"_v{k}") for k in range(1, max_lag + 1)])
    n = F.col("n").cast("double")
    var_plus = F.when(F.col("n") >= 2, (n - 1) / n * F.col("W") + F.col("_var_means"))
    rho = F.array(*[F.lit(1.0) - F.col(f"_v{k}") / (2 * F.col("_var_plus"))
                    for k in range(1, max_lag + 1)])
    # Sum rho_k up to the last k before the first negative (or undefined) one.
    summed = F.aggregate(
        F.col("_rho"), F.struct(F.lit(0.0).alias("s"), F.lit(False).alias("stop")),
        lambda acc, r: F.when(acc["stop"] | r.isNull() | (r < 0),
                              F.struct(acc["s"].alias("s"), F.lit(True).alias("stop")))
        .otherwise(F.struct((acc["s"] + r).alias("s"), F.lit(False).alias("stop"))))
    return (stats.withColumn("_var_plus", var_plus).withColumn("_rho", rho)
            .select(*param, F.col("n").cast("bigint").alias("n"),
                    F.sqrt(F.try_divide(F.col("_var_plus"), F.col("W"))).alias("rhat"),
                    F.when(F.col("n") >= 2, F.col("m") * n / (1 + 2 * summed["s"])).alias("ess"))
            .withColumn("flagged", F.col("rhat") > threshold))


def boxplot_stats(values: DataFrame, by: list[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values within ``whisker`` IQR) and outlier counts."""
    quart = (values.groupBy(*by)
             .agg(F.percentile("value", [0.25, 0.5, 0.75]).alias("_q"))
             .select(*by, F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    lo = F.col("q1") - whisker * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + whisker * (F.col("q3") - F.col("q1"))
    inside = (F.col("value") >= lo) & (F.col("value") <= hi)
    return (values.join(quart, by)
            .groupBy(*by, "q1", "median", "q3")
            .agg(F.min(F.when(inside, F.col("value"))).alias("whisker_low"),
                 F.max(F.when(inside, F.col("value"))).alias("whisker_high"),
                 F.count_if(~inside).alias("n_outliers")))


def predict_days(kept: DataFrame, days: DataFrame, few: bool = False) -> DataFrame:
    """Every kept draw's daily mean on the given days, from the model's saved terms.

    ``days`` has ``fit_id, code, day`` and columns to carry along. Only the
    states of those days are joined, and a draw that lacks a term of a day
    makes no prediction for it. ``shape`` is the draw's Gamma shape, if it has one.
    With ``few`` days, materialised by the caller, the states of all other days
    are dropped as they are read, before re-imports are looked for.

    Predictions are made from numbers alone. What ``days`` carries along comes
    last, so sums by ``fit_id, code, day_index`` need no further shuffle.
    """
    draw = ["fit_id", "chain", "iteration", "code"]
    at = F.split("idx", ",")
    first, second = at[0].cast("int"), F.get(at, F.lit(1)).cast("int")

    def term(name: str, k: int | None = None) -> Column:
        match = F.col("param") == name
        return F.max(F.when(match if k is None else match & (second == k), F.col("value")))

    terms = (kept.where(F.col("param").isin("miu", "alpha", "factor_trend", "betas", "factor_w"))
             .groupBy("fit_id", "chain", "iteration", first.alias("code"))
             .agg(term("miu").alias("_miu"), term("alpha").alias("shape"), term("factor_trend").alias("_trend"),
                  *[term("betas", k).alias(f"_{h}") for k, h in enumerate(HARMONICS, start=1)],
                  F.array(*[term("factor_w", d) for d in range(1, 8)]).alias("_weekdays")))
    states = (kept.where(F.col("param") == "factor_d")
              .select(*draw[:3], second.alias("code"), first.alias("day_index"), F.col("value").alias("_state")))
    days_of_state = ["fit_id", "code", "day_index"]
    wanted = days.withColumn("day_index", day_index(F.col("day")))
    if few:
        states = states.join(wanted.select(*days_of_state), days_of_state, "left_semi")
    seasonal = sum((F.col(h) * F.col(f"_{h}") for h in HARMONICS), F.lit(0.0))
    log_mean = (F.col("_miu") + seasonal + F.col("_trend") * F.col("trend")
                + F.get("_weekdays", F.col("dow") - 1) + F.col("_state"))
    date = F.date_add(F.lit(STUDY_START).cast("date"), F.col("day_index") - 1)
    predicted = (with_calendar(states.join(terms, draw).withColumn("_date", date), "_date")
                 .select(*days_of_state, "chain", "iteration", F.exp(log_mean).alias("prediction"), "shape")
                 .where(F.col("prediction").isNotNull()))
    return wanted.join(predicted, days_of_state).select(*days.columns, "chain", "iteration", "prediction", "shape")


def score_predictions(predicted: DataFrame, by: list[str]) -> DataFrame:
    """Bias and RMSE of the days' mean predictions, and the RMSE of all their draws.

    ``predicted`` has one row per day: ``prediction, truth, n_draws`` and
    ``sum_sq``, the draws' summed squared errors.
    """
    error = F.col("prediction") - F.col("truth")
    return predicted.groupBy(*by).agg(
        F.count("*").alias("n"), F.avg(error).alias("bias"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.sqrt(F.sum("sum_sq") / F.sum("n_draws")).alias("rmse_draws"))


def day_densities(predicted: DataFrame, by: list[str]) -> DataFrame:
    """Log predictive density of each observed day over all draws, and how much it varies between them.

    ``predicted`` has a row per draw and day: ``prediction, shape`` and the
    observed mean ``y``. Draws without a positive shape are left out, and days
    with fewer than two draws. ``log_density`` is the log of the mean density,
    taken relative to the day's likeliest draw, so it stays finite where the
    densities themselves underflow. A day's draws are held as one array, whose
    length the sampler's settings bound.
    """
    mean = F.when(F.col("prediction") > 0, F.col("prediction"))
    shape = F.when(F.col("shape") > 0, F.col("shape"))
    highest = F.array_max("_all")
    relative = F.aggregate("_all", F.lit(0.0), lambda total, d: total + F.exp(d - highest))
    return (predicted.withColumn("_d", gamma_logpdf(F.col("y"), shape, mean)).where(F.col("_d").isNotNull())
            .groupBy(*by).agg(F.collect_list("_d").alias("_all"), F.var_samp("_d").alias("variance"))
            .where(F.size("_all") >= 2)
            .select(*by, (highest + F.log(relative / F.size("_all"))).alias("log_density"), "variance"))


def predictive_accuracy(days: DataFrame, by: list[str], unreliable: float = 0.4) -> DataFrame:
    """WAIC on training days and log predictive density on hidden days.

    ``days`` comes from ``day_densities``, with a flag ``hidden``. The variance
    of a day's log density over the draws is its effective number of
    parameters; above ``unreliable`` the criterion can't be trusted there.
    """
    def training(value: Column) -> Column:
        return F.when(~F.col("hidden"), value)

    return (days.groupBy(*by)
            .agg(F.count(training(F.lit(1))).alias("n"), F.sum(training(F.col("log_density"))).alias("lppd"),
                 F.sum(training(F.col("variance"))).alias("p_waic"),
                 F.count_if(~F.col("hidden") & (F.col("variance") > unreliable)).alias("n_unreliable"),
                 F.count_if("hidden").alias("n_hidden"),
                 F.sum(F.when(F.col("hidden"), F.col("log_density"))).alias("lpd_hidden"))
            .select(*by, "n", "lppd", "p_waic", (-2.0 * (F.col("lppd") - F.col("p_waic"))).alias("waic"),
                    "n_unreliable", "n_hidden", "lpd_hidden"))


def yearly_exposure(days: DataFrame, predicted: DataFrame, by: list[str]) -> DataFrame:
    """Yearly means with missing days filled by every draw, beside the remaining days' mean and the truth.

    ``days`` has every day of the period with ``mean_value`` and ``missing``;
    ``predicted`` every draw's ``prediction`` of the missing ones. A draw that
    can't predict one of a year's missing days has no mean for that year.
    """
    present = F.when(~F.col("missing"), F.col("mean_value"))
    years = days.groupBy(*by, F.year("day").alias("year")).agg(
        F.count("*").alias("n_days"), F.count_if("missing").alias("n_missing"), F.sum(present).alias("_present"),
        F.avg(present).alias("naive_mean"), F.avg("mean_value").alias("true_mean"))
    filled = (F.coalesce("_present", F.lit(0.0)) + F.col("_filled")) / F.col("n_days")
    drawn = (predicted.groupBy(*by, F.year("day").alias("year"), "chain", "iteration")
             .agg(F.count("*").alias("_n"), F.sum("prediction").alias("_filled"))
             .join(years, [*by, "year"]).where(F.col("_n") == F.col("n_missing"))
             .withColumn("_mean", filled).groupBy(*by, "year")
             .agg(F.avg("_mean").alias("_estimate"), F.percentile("_mean", [0.025, 0.975]).alias("_q")))
    whole = F.when(F.col("n_missing") == 0, F.col("true_mean"))
    return (years.join(drawn, [*by, "year"], "left")
            .select(*by, "year", "n_days", "n_missing", F.coalesce(whole, "_estimate").alias("estimate"),
                    F.coalesce(whole, F.col("_q")[0]).alias("lower"),
                    F.coalesce(whole, F.col("_q")[1]).alias("upper"), "naive_mean", "true_mean"))
