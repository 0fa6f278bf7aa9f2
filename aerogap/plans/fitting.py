"""Fitting jobs: estimate the daily model's parts from pooled daily means."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerogap.functions.calendar import STUDY_END, STUDY_START, with_calendar
from aerogap.operators import daily_model as dm
from aerogap.operators import fit
from aerogap.operators import holdout as holdout_ops
from aerogap.operators import model as md
from aerogap.operators import panel
from aerogap.operators import smoother as sm
from aerogap.operators import station_model
from aerogap.plans import baselines
from aerogap.plans import holdout as ho_plans
from aerogap.plans import model as md_plans
from aerogap.plans.model import _levels, series_codes
from aerogap.session import cut_lineage, job_dir
from aerogap.sources import store, tables
from aerogap.sources.readings import load_clean

NETWORK_SERIES = ["network", "series"]


def positive_frame(spark: SparkSession, root: str) -> DataFrame:
    """Positive pooled daily means of the study period with calendar features."""
    daily = panel.daily_mean(load_clean(spark, root))
    return md.positive_daily_frame(daily, _levels(spark, root))


def fit_seasonal_gamma(spark: SparkSession, root: str) -> DataFrame:
    """Gamma log-link regression of daily means on harmonics, weekday and trend, per network and series."""
    return (fit.fit_seasonal_gamma(positive_frame(spark, root), NETWORK_SERIES)
            .select("network", "series", "term", "estimate", "n"))


def fit_autoregression(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-day persistence and innovation scale of daily log levels."""
    residuals = fit.log_residuals(positive_frame(spark, root), NETWORK_SERIES)
    return fit.fit_autoregression(residuals, NETWORK_SERIES)


def fit_innovation_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Constant innovation correlation among all series but the last, per network."""
    residuals = fit.log_residuals(positive_frame(spark, root), NETWORK_SERIES)
    ar = fit.fit_autoregression(residuals, NETWORK_SERIES)
    names = [s for s, _ in series_codes(spark, root)][:-1]
    return fit.innovation_correlation(fit.innovations(residuals, ar, NETWORK_SERIES),
                                      ["network"], names)


# Fitting and imputing the whole daily model -----------------------------------------

MODEL_KEYS = ["network", "scenario"]
SCORE_LEVEL = 0.95


def scenario_daily(spark: SparkSession, root: str, scenarios: list[str] | None = None,
                   cov: "ho_plans.Coverage | None" = None, truth: DataFrame | None = None):
    """Training daily means of every grid scenario (or the named ones), and the hidden truth.

    Each scenario's pooled daily means come from station-day sums with that
    scenario's hidden keys removed, so no hourly copy per scenario is built.
    ``truth`` replaces the grid's hidden rows by others.
    """
    cov = cov or ho_plans.coverage(spark, root)
    if truth is None:
        designs = ho_plans.grid_designs(spark, root, scenarios)
        truth = ho_plans.cut(cov, designs)
    else:
        designs = truth.select("scenario").distinct()
    # Scenarios are fixed metadata: their number follows from the series table.
    scenarios = [r.scenario for r in designs.select("scenario").collect()]
    kept = holdout_ops.training_copies(cov.station_daily, truth, holdout_ops.scenario_array(scenarios), ["scenario"])
    daily = (kept.groupBy("network", "scenario", "series", "day")
             .agg(F.sum("sum_value").alias("_s"), F.sum("n_obs").alias("_n"))
             .select("network", "scenario", "series", "day",
                     F.try_divide(F.col("_s"), F.col("_n")).alias("value")))
    return daily, truth


def _frame(spark: SparkSession, root: str, daily: DataFrame, keys: list[str]) -> DataFrame:
    return dm.daily_frame(daily, keys, tables.series_levels(spark, root), STUDY_START, STUDY_END)


def fit_daily_model(spark: SparkSession, root: str) -> DataFrame:
    """Daily model parameters for every network and scenario, in one run."""
    daily, _ = scenario_daily(spark, root)
    frame = _frame(spark, root, daily, MODEL_KEYS)
    return dm.fit_daily_model(frame, MODEL_KEYS, series_codes(spark, root))


class ModelRun:
    """Fitted parameters, frames and smoothed states of one fitting run."""

    def __init__(self, spark: SparkSession, root: str, frame: DataFrame | None = None,
                 truth: DataFrame | None = None, cov: "ho_plans.Coverage | None" = None):
        self.codes = series_codes(spark, root)
        self.p = len(self.codes)
        self.observed = None
        if frame is None:
            daily, truth = scenario_daily(spark, root, cov=cov, truth=truth)
            # Days at or below zero can't be fitted, but they are observed.
            self.observed = cut_lineage(daily.where("value IS NOT NULL").withColumnRenamed("value", "y"))
            frame = _frame(spark, root, self.observed.withColumnRenamed("y", "value"), MODEL_KEYS)
        # The daily frame (one row per fit, series and day) is read by the fit,
        # the offsets and the imputations; it is materialised once.
        self.frame, self.truth = cut_lineage(frame), truth
        params = cut_lineage(dm.fit_daily_model(self.frame, MODEL_KEYS, self.codes))
        self.params = params
        self.wide = md.fit_wide(params, self.p, tuple(MODEL_KEYS))
        # Every fit's parameters are repeated by generators. Size estimates miss the rows that these add, so that Spark
        # would take a join of the result for a small one and send it whole to the driver and every executor.
        spine = md.calendar_of_fits(self.wide).select("*", F.inline(F.array(*[
            F.struct(F.lit(s).alias("series"), F.lit(c).alias("code")) for s, c in self.codes])))
        self.structure = mean_terms(with_calendar(spine, "day"), self.p, MODEL_KEYS).hint("merge")
        observed = self.frame.select(*MODEL_KEYS, "series", "day", "y")
        offsets = (self.structure.join(observed, [*MODEL_KEYS, "series", "day"])
                   .select(*MODEL_KEYS, "code", "day", (F.log("y") - F.col("m")).alias("offset")))
        self.inputs = cut_lineage(sm.smoother_input(offsets, self.wide, MODEL_KEYS, self.p,
                                                    STUDY_START, STUDY_END))

    @cached_property
    def smoothed(self) -> DataFrame:
        """Latent states of every day; stored, since levels and imputations both read them."""
        return cut_lineage(sm.smooth(self.inputs, MODEL_KEYS, self.codes))

    def levels(self) -> DataFrame:
        """Log level of every network, scenario, series and day, and its variance."""
        return (self.structure.join(self.smoothed, [*MODEL_KEYS, "series", "day"])
                .select(*MODEL_KEYS, "series", "day", (F.col("m") + F.col("latent_mean")).alias("log_level"),
                        F.col("latent_var").alias("log_var")))

    def imputed(self, level: float = SCORE_LEVEL) -> DataFrame:
        return impute(self.structure, self.smoothed, self.frame if self.observed is None else self.observed, MODEL_KEYS, level)


def mean_terms(spine: DataFrame, p: int, keys: list[str]) -> DataFrame:
    """``m`` = miu + f.betas + trend + weekday for every key, series and day of the spine, which carries the parameters."""
    effects = md.with_effects(spine.withColumn("y", F.lit(None).cast("double"))
                              .withColumn("latent", F.lit(0.0)), p)
    return effects.select(*keys, "series", "code", "day",
                          (F.col("mu") + F.col("seasonal") + F.col("trend_term") + F.col("weekday"))
                          .alias("m"))


def impute(structure: DataFrame, smoothed: DataFrame, observed: DataFrame, keys: list[str],
           level: float = SCORE_LEVEL, include_noise: bool = True) -> DataFrame:
    """Every series-day: observed values kept, gaps filled with estimate and interval.

    The estimate is the predictive mean exp(m + D + v/2); the interval comes
    from the log-scale predictive normal (latent variance plus, by default, the
    Gamma noise variance).
    """
    z = float(_normal_quantile(0.5 + level / 2))
    observed = observed.select(*keys, "series", "day", F.col("y").alias("observed_value"))
    var = F.col("latent_var") + (F.col("noise_var") if include_noise else F.lit(0.0))
    centre = F.col("m") + F.col("latent_mean") + F.col("noise_mean")
    rows = (structure.join(smoothed, [*keys, "series", "day"])
            .join(observed, [*keys, "series", "day"], "left"))
    estimate = F.exp(F.col("m") + F.col("latent_mean") + F.col("latent_var") / 2)
    return rows.select(
        *keys, "series", "day",
        F.coalesce(F.col("observed_value"), estimate).alias("value"),
        estimate.alias("estimate"),
        F.exp(centre - z * F.sqrt(var)).alias("lower"),
        F.exp(centre + z * F.sqrt(var)).alias("upper"),
        F.col("observed_value").isNull().alias("imputed"))


def _normal_quantile(q: float) -> float:
    """Inverse standard normal CDF by bisection on erf (no external dependencies)."""
    import math
    lo, hi = -10.0, 10.0
    for _ in range(200):
        mid = (lo + hi) / 2
        if 0.5 * (1 + math.erf(mid / math.sqrt(2))) < q:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2


def smooth_latent(spark: SparkSession, root: str) -> DataFrame:
    """Latent state mean and variance on every day for each imported fit (median parameters)."""
    fits = md_plans.FitInputs(spark, root)
    effects = fits.effects()
    offsets = effects.select("fit_id", "code", "day",
                             (F.log("y") - F.col("mu") - F.col("seasonal") - F.col("trend_term")
                              - F.col("weekday")).alias("offset"))
    inputs = sm.smoother_input(offsets, fits.wide, ["fit_id"], fits.p, STUDY_START, STUDY_END)
    return sm.smooth(inputs, ["fit_id"], fits.codes).select(
        "fit_id", "series", "day", "latent_mean", "latent_var", "observed")


def impute_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every series-day of every network and scenario, hidden and missing days filled."""
    return ModelRun(spark, root).imputed()


def interval_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of hidden days whose truth lies in the 95% interval, with bias and RMSE."""
    run = ModelRun(spark, root)
    return coverage_of(run.imputed(), run.truth)


def coverage_of(imputed: DataFrame, truth: DataFrame) -> DataFrame:
    hidden = truth.where(F.col("station").isNull()).select("network", "scenario", "series", "day", "truth")
    scored = hidden.join(imputed, ["network", "scenario", "series", "day"])
    inside = (F.col("truth") >= F.col("lower")) & (F.col("truth") <= F.col("upper"))
    err = F.col("estimate") - F.col("truth")
    return (scored.groupBy("network", "scenario", "series")
            .agg(F.count("*").alias("n"), F.count_if(inside).alias("covered"),
                 F.avg(inside.cast("double")).alias("coverage"),
                 F.avg(err).alias("bias"), F.sqrt(F.avg(err * err)).alias("rmse")))


def multiple_imputations(spark: SparkSession, root: str, m: int = 20, seed: int = 128) -> DataFrame:
    """``m`` joint draws of each gap's daily mean, seeded per network and scenario."""
    run = ModelRun(spark, root)
    draws = sm.joint_draws(run.inputs, MODEL_KEYS, run.codes, m, seed)
    return (draws.join(run.structure, [*MODEL_KEYS, "series", "day"])
            .select(*MODEL_KEYS, "series", "day", "draw",
                    F.exp(F.col("m") + F.col("latent") + F.col("log_noise")).alias("value")))


def fit_seasonal_covariance(spark: SparkSession, root: str) -> DataFrame:
    """Seasonal loadings of the last series' innovation on the others', per network."""
    residuals = fit.log_residuals(positive_frame(spark, root), NETWORK_SERIES)
    ar = fit.fit_autoregression(residuals, NETWORK_SERIES)
    innov = fit.innovations(residuals, ar, NETWORK_SERIES)
    return fit.seasonal_loadings(innov, ["network"], [s for s, _ in series_codes(spark, root)])


def daily_model_job(spark: SparkSession, root: str, scenarios: list[str] | None = None,
                    write_to: str | None = None) -> DataFrame:
    """Read stored training splits, aggregate to days, fit, and store parameters by scenario."""
    scenarios = scenarios if scenarios is not None else ["no2o3missing"]
    out = write_to or job_dir(spark, "daily_model_job")
    ho_plans.build_all(spark, root, f"{out}/splits", scenarios=scenarios)
    train = (ho_plans.stored_training(spark, f"{out}/splits", scenarios)
             .withColumn("day", F.to_date("ts")))
    frame = _frame(spark, root, train, MODEL_KEYS)
    params = dm.fit_daily_model(frame, MODEL_KEYS, series_codes(spark, root))
    store.write_partitioned(params, f"{out}/params", ["scenario"])
    return spark.read.parquet(f"{out}/params").select(*MODEL_KEYS, "param", "idx", "value")


def _station_days(run: ModelRun, cov: "ho_plans.Coverage", designs: DataFrame) -> DataFrame:
    """Imputed station-days of the hidden series of each station scenario."""
    # The designs are a few rows, fixed by the series table.
    members = designs.where(F.col("level") == "station").select("scenario", F.explode("members").alias("series"))
    return station_model.impute_station_days(
        run.levels(), cov.station_daily.join(F.broadcast(members), "series"), run.truth,
        float(_normal_quantile(0.5 + SCORE_LEVEL / 2)))


def station_impute_daily(spark: SparkSession, root: str) -> DataFrame:
    """Every station-day of every series, hidden and missing ones filled, for the station-level scenarios."""
    cov = ho_plans.coverage(spark, root)
    names = [holdout_ops.scenario_name("station", [s]) for s, _ in series_codes(spark, root)]
    daily, truth = scenario_daily(spark, root, names, cov)
    run = ModelRun(spark, root, _frame(spark, root, daily, MODEL_KEYS), truth)
    return _station_days(run, cov, ho_plans.grid_designs(spark, root, names))


def hidden_predictions(spark: SparkSession, root: str, run: ModelRun, cov: "ho_plans.Coverage") -> DataFrame:
    """The daily model's ``prediction`` of each hidden network-day and station-day of the grid's scenarios."""
    keys = ["network", "scenario", "series"]
    hidden = run.truth.select(*keys, "station", "day", "truth")
    network = hidden.where(F.col("station").isNull()).join(
        run.imputed().select(*keys, "day", F.col("estimate").alias("prediction")), [*keys, "day"], "left")
    station = hidden.where(F.col("station").isNotNull()).join(
        _station_days(run, cov, ho_plans.grid_designs(spark, root))
        .select(*keys, "station", "day", F.col("value").alias("prediction")), [*keys, "station", "day"], "left")
    return network.unionByName(station, allowMissingColumns=True)


def fit_scenario_comparison(spark: SparkSession, root: str) -> DataFrame:
    """The daily model's errors on every scenario beside both baselines, with ranks per network and series."""
    cov = ho_plans.coverage(spark, root)
    run = ModelRun(spark, root, cov=cov)
    keys = ["network", "scenario", "series"]
    error = F.col("prediction") - F.col("truth")
    model = hidden_predictions(spark, root, run, cov).groupBy(*keys).agg(
        F.count("*").alias("n"), F.avg(error).alias("model_bias"), F.sqrt(F.avg(error * error)).alias("model_rmse"))
    both = model.join(baselines.benchmark_columns(baselines.benchmark(cov, run.truth)), keys, "left")

    def rank(by: Column) -> Column:
        order = Window.partitionBy("network", "series").orderBy(by.asc_nulls_last())
        return F.when(by.isNotNull(), F.rank().over(order))

    beats = (F.col("model_rmse") < F.col("last_day_rmse")) & (F.col("model_rmse") < F.col("same_weekday_rmse"))
    known = F.col("model_rmse") + F.col("last_day_rmse") + F.col("same_weekday_rmse")
    return both.select(
        *keys, "n", "model_bias", "model_rmse", "last_day_bias", "last_day_rmse", "same_weekday_bias",
        "same_weekday_rmse", rank(F.abs("model_bias")).alias("bias_rank"), rank(F.col("model_rmse")).alias("rmse_rank"),
        F.when(known.isNotNull(), beats).alias("beats_baselines"))
