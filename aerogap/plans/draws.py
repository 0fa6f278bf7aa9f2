"""Jobs over imported posterior draws: checks, pooling, summaries and storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.functions.calendar import STUDY_END, STUDY_START, day_index
from aerogap.operators import draws as dr
from aerogap.operators import panel
from aerogap.plans import baselines
from aerogap.plans import holdout as ho
from aerogap.session import cut_lineage, job_dir
from aerogap.sources import store, tables
from aerogap.sources.readings import load_clean

# Parameter groups stored by default: everything but the predictive draws.
DEFAULT_GROUPS = ["miu", "alpha", "arcoef_phi", "tau", "miu_cov", "factor_trend", "betas",
                  "betas_cov", "factor_w", "L_save"]


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return dr.kept_draws(tables.posterior_draws(spark, root))


def pool_chains(spark: SparkSession, root: str) -> DataFrame:
    """Kept draws of every fit, chains pooled, chain and iteration kept for tracing."""
    return _kept(spark, root)


def summarize_draws(spark: SparkSession, root: str) -> DataFrame:
    return dr.summarize(_kept(spark, root))


def approx_draw_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return dr.approx_quantiles(_kept(spark, root))


def chain_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    return dr.chain_diagnostics(_kept(spark, root))


def draw_import_check(spark: SparkSession, root: str) -> DataFrame:
    return dr.import_check(tables.posterior_draws(spark, root))


def prediction_boxplot(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of predicted daily means against the observed pooled daily mean."""
    kept = _kept(spark, root).where(F.col("param") == "y_pred")
    parts = F.split("idx", ",")
    levels = tables.series_levels(spark, root).select("series", "code")
    values = (kept.select("fit_id", "network",
                          F.date_add(F.lit(STUDY_START).cast("date"),
                                     parts[0].cast("int") - 1).alias("day"),
                          parts[1].cast("int").alias("code"), "value")
              .join(F.broadcast(levels), "code"))
    by = ["fit_id", "network", "series", "day"]
    stats = dr.boxplot_stats(values, by)
    truth = panel.daily_mean(load_clean(spark, root)).withColumnRenamed("mean_value", "truth")
    return (stats.join(truth, ["network", "series", "day"], "left")
            .select("fit_id", "network", "series", "day", "q1", "median", "q3", "whisker_low",
                    "whisker_high", F.col("n_outliers").cast("bigint").alias("n_outliers"),
                    "truth"))


def write_fit(spark: SparkSession, root: str, params: list[str] | None = None,
              write_to: str | None = None) -> DataFrame:
    """Store the chosen parameter groups of each fit by scenario; returns what was stored."""
    groups = params if params is not None else DEFAULT_GROUPS
    out = write_to or job_dir(spark, "fits")
    kept = _kept(spark, root).where(F.col("param").isin(groups))
    store.write_fit(kept, out)
    return spark.read.parquet(out).select(
        "scenario", "fit_id", "network", "chain", "iteration", "param", "idx", "value")


def _designs_of(spark: SparkSession, root: str, fits: DataFrame) -> DataFrame:
    """Designs of the scenarios that have fits; each is cut by itself, so the others need not be."""
    return ho.grid_designs(spark, root).join(fits, "scenario", "left_semi")


def predict_from_saved_draws(spark: SparkSession, root: str, write_to: str | None = None) -> DataFrame:
    """Predict the hidden days of fits saved whole, and score them beside both baselines.

    Each hidden day's prediction, 95% interval and truth are stored by scenario.
    """
    out = write_to or job_dir(spark, "saved_fit_predictions")
    draws = tables.saved_draws(spark, root)
    lengths = dr.kept_lengths(draws)
    kept, fits = dr.kept_draws(draws, lengths), dr.drawn_fits(draws, lengths)
    cov = ho.coverage(spark, root)
    truth = ho.cut(cov, _designs_of(spark, root, fits)).join(fits, ["network", "scenario"], "left_semi")
    codes = tables.series_levels(spark, root).select("series", "code")
    hidden = cut_lineage(truth.where(F.col("station").isNull()).join(fits, ["network", "scenario"])
                         .join(F.broadcast(codes), "series")
                         .select("fit_id", "network", "scenario", "series", "code", "day", "truth"))
    error = F.col("prediction") - F.col("truth")
    days = (dr.predict_days(kept, hidden, few=True)
            .groupBy("fit_id", "network", "scenario", "series", "day", "truth")
            .agg(F.avg("prediction").alias("prediction"), F.percentile("prediction", [0.025, 0.975]).alias("_q"),
                 F.count("*").alias("n_draws"), F.sum(error * error).alias("sum_sq"))
            .withColumns({"lower": F.col("_q")[0], "upper": F.col("_q")[1]}).drop("_q"))
    store.write_partitioned(days, out, ["scenario"])
    keys = ["fit_id", "network", "scenario", "series"]
    scores = dr.score_predictions(spark.read.schema(days.schema).parquet(out), keys)
    return (scores.join(baselines.benchmark_columns(baselines.benchmark(cov, truth)), keys[1:], "left")
            .select(*keys, "n", "bias", "rmse", "rmse_draws", "last_day_bias", "last_day_rmse",
                    "same_weekday_bias", "same_weekday_rmse"))


class SavedFits:
    """Fits that the sampler saved whole, the daily means of their networks and the days hidden from them."""

    keys = ["fit_id", "network", "scenario", "series"]

    def __init__(self, spark: SparkSession, root: str):
        draws = tables.saved_draws(spark, root)
        lengths = dr.kept_lengths(draws)
        self.kept, self.fits = dr.kept_draws(draws, lengths), dr.drawn_fits(draws, lengths)
        self.codes = tables.series_levels(spark, root).select("series", "code")
        cov = ho.coverage(spark, root)
        self.daily = cov.daily.select("network", "series", "day", "mean_value")
        self.truth = ho.cut(cov, _designs_of(spark, root, self.fits)).where(F.col("station").isNull())

    def flag_hidden(self, days: DataFrame) -> DataFrame:
        """Add ``hidden``: whether the fit's scenario hides the series on that day."""
        hidden = self.truth.select("network", "scenario", "series", "day", F.lit(True).alias("hidden"))
        return (days.join(hidden, ["network", "scenario", "series", "day"], "left")
                .withColumn("hidden", F.coalesce("hidden", F.lit(False))))


def predictive_density(spark: SparkSession, root: str) -> DataFrame:
    """How well saved fits predict, over all their draws: WAIC on training days, log density on hidden ones."""
    saved = SavedFits(spark, root)
    observed = (saved.daily.where((F.col("mean_value") > 0) & F.col("day").between(STUDY_START, STUDY_END))
                .withColumnRenamed("mean_value", "y")
                .join(saved.fits, "network").join(F.broadcast(saved.codes), "series")
                .withColumn("day_index", day_index(F.col("day"))))
    days = dr.day_densities(dr.predict_days(saved.kept, observed), [*saved.keys, "day", "code", "day_index"])
    return dr.predictive_accuracy(saved.flag_hidden(days), saved.keys)


def annual_exposure(spark: SparkSession, root: str, write_to: str | None = None) -> DataFrame:
    """Yearly mean exposure with missing days filled from saved fits, with a 95% interval.

    Each fit's complete daily series is stored by scenario, filled days flagged.
    """
    out = write_to or job_dir(spark, "filled_daily_series")
    saved = SavedFits(spark, root)
    spans = saved.daily.groupBy("network").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    series = saved.daily.where(F.col("mean_value").isNotNull()).select("network", "series").distinct()
    calendar = (saved.fits.join(spans, "network").join(series, "network").join(F.broadcast(saved.codes), "series")
                .select(*saved.keys, "code", F.explode(F.sequence("_first", "_last")).alias("day"))
                .join(saved.daily, ["network", "series", "day"], "left"))
    # Read for the gaps, the stored series and the yearly means.
    days = cut_lineage(saved.flag_hidden(calendar)
                       .withColumn("missing", F.col("hidden") | F.col("mean_value").isNull()))
    gaps = cut_lineage(days.where("missing").select(*saved.keys, "code", "day"))
    # Read by the stored series and by the yearly means.
    predicted = cut_lineage(dr.predict_days(saved.kept, gaps, few=True))
    fill = predicted.groupBy(*saved.keys, "day").agg(F.avg("prediction").alias("_fill"))
    store.write_partitioned(
        days.join(fill, [*saved.keys, "day"], "left")
        .select(*saved.keys, "day", F.when(F.col("missing"), F.col("_fill")).otherwise(F.col("mean_value"))
                .alias("value"), F.col("missing").alias("filled")), out, ["scenario"])
    return dr.yearly_exposure(days, predicted, saved.keys)
