"""Daily model inputs and the model applied to each imported fit's median parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.functions.calendar import STUDY_END, STUDY_START, calendar_spine as spine_of
from aerogap.functions.calendar import n_days, with_calendar
from aerogap.operators import draws as dr
from aerogap.operators import model as md
from aerogap.operators import panel
from aerogap.sources import tables
from aerogap.sources.readings import load_clean, read_readings


def series_codes(spark: SparkSession, root: str) -> list[tuple[str, int]]:
    """The modelled series and their codes, in model order.

    The series table is fixed metadata (one row per modelled series), so it
    is read into the plan as literals.
    """
    rows = tables.series_levels(spark, root).orderBy("code").collect()
    return [(r.series, int(r.code)) for r in rows]


def _levels(spark: SparkSession, root: str) -> DataFrame:
    return tables.series_levels(spark, root).select("series", "code")


def _with_all_series(networks: DataFrame, codes: list[tuple[str, int]]) -> DataFrame:
    series = F.explode(F.array(*[F.lit(s) for s, _ in codes]))
    return networks.select("network", series.alias("series"))


def calendar_spine(spark: SparkSession, root: str, start: str = STUDY_START,
                   end: str = STUDY_END) -> DataFrame:
    """Every day of the period for every network of the feed and every modelled series."""
    networks = (read_readings(spark, f"{root}/readings.parquet")
                .select(F.trim("network").alias("network")).distinct())
    return spine_of(_with_all_series(networks, series_codes(spark, root)), start, end)


def align_to_calendar(spark: SparkSession, root: str, start: str = STUDY_START,
                      end: str = STUDY_END) -> DataFrame:
    """Pooled daily means on the full calendar: absent days null, days outside the period gone."""
    daily = panel.daily_mean(load_clean(spark, root))
    networks = daily.select("network").distinct()
    spine = spine_of(_with_all_series(networks, series_codes(spark, root)), start, end)
    return spine.join(daily, ["network", "series", "day"], "left").select(
        "network", "series", "day", "mean_value")


def drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Aligned days that have a value; gaps are dropped here but kept for prediction."""
    return align_to_calendar(spark, root).dropna(subset=["mean_value"])


def model_frame(spark: SparkSession, root: str, start: str = STUDY_START,
                end: str = STUDY_END) -> DataFrame:
    """Daily model input: observed daily means in the period with codes and calendar features."""
    daily = panel.daily_mean(load_clean(spark, root))
    in_range = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    frame = (daily.where(in_range & F.col("mean_value").isNotNull())
             .join(F.broadcast(_levels(spark, root)), "series", "left")
             .select("network", "series", F.col("code").cast("int").alias("series_code"), "day",
                     F.col("mean_value").alias("y")))
    return with_calendar(frame, "day", start, end).select(
        "network", "series", "series_code", "day", "y", "day_index", "dow", "cos12", "cos6",
        "sin12", "sin6", "trend")


def validate_model_frame(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the model frame that break its input bounds, per network."""
    frame = model_frame(spark, root)
    days = n_days()
    n_series = len(series_codes(spark, root))
    return frame.groupBy("network").agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col("day_index").between(1, days)).alias("bad_index"),
        F.count_if(F.col("series_code").isNull() | ~F.col("series_code").between(1, n_series))
        .alias("bad_code"),
        F.count_if(~F.col("dow").between(1, 7)).alias("bad_dow"),
        F.count_if(F.col("y") <= 0).alias("nonpositive_y"),
        (F.lit(n_series) - F.count_distinct("series_code")).cast("bigint").alias("missing_series"))


class FitInputs:
    """Median parameters of every imported fit and its network's positive daily frame.

    ``saved`` adds the fits that the sampler saved whole.
    """

    def __init__(self, spark: SparkSession, root: str, saved: bool = False):
        draws = tables.posterior_draws(spark, root)
        if saved:
            draws = draws.unionByName(tables.saved_draws(spark, root))
        self.codes = series_codes(spark, root)
        self.p = len(self.codes)
        # Predictions and daily effects are most of the draws, and no parameters of the model.
        self.medians = md.fit_medians(dr.kept_draws(draws).where(F.col("param").isin(list(md.param_shapes(self.p)))))
        self.wide = md.fit_wide(self.medians, self.p)
        daily = panel.daily_mean(load_clean(spark, root))
        self.frame = md.positive_daily_frame(daily, _levels(spark, root))

    def effects(self) -> DataFrame:
        return md.attach_effects(self.frame, self.wide, self.p)

    def levels(self) -> DataFrame:
        return md.expected_level(self.effects())

    def path(self) -> DataFrame:
        return md.latent_path(self.frame, self.wide, self.codes)


def attach_effects(spark: SparkSession, root: str) -> DataFrame:
    return FitInputs(spark, root).effects().select(
        "fit_id", "series", "day", "y", "mu", "seasonal", "trend_term", "weekday", "latent")


def expected_level(spark: SparkSession, root: str) -> DataFrame:
    return FitInputs(spark, root).levels().select("fit_id", "series", "day", "log_lambda", "lambda")


def seasonal_covariance(spark: SparkSession, root: str) -> DataFrame:
    fits = FitInputs(spark, root)
    return md.seasonal_covariance(fits.wide, fits.p)


def seasonal_correlation(spark: SparkSession, root: str) -> DataFrame:
    return md.seasonal_correlation(seasonal_covariance(spark, root))


def initial_covariance(spark: SparkSession, root: str) -> DataFrame:
    fits = FitInputs(spark, root)
    return md.initial_covariance(fits.wide, fits.p)


def observation_loglik(spark: SparkSession, root: str) -> DataFrame:
    return md.observation_loglik(FitInputs(spark, root).levels())


def ar_innovations(spark: SparkSession, root: str) -> DataFrame:
    fits = FitInputs(spark, root)
    return md.ar_innovations(fits.path(), fits.wide, fits.p)


def latent_loglik(spark: SparkSession, root: str) -> DataFrame:
    """Log density of each fit's latent path, fits that were saved whole included; null if a covariance is singular."""
    fits = FitInputs(spark, root, saved=True)
    return md.latent_loglik(fits.path(), fits.wide, fits.p)


def score_fits(spark: SparkSession, root: str) -> DataFrame:
    """Log joint density of each fit at its median parameters: data, latent path and priors."""
    fits = FitInputs(spark, root)
    obs = (md.observation_loglik(fits.levels()).groupBy("fit_id")
           .agg(F.sum("loglik").alias("obs_loglik")))
    latent = md.latent_loglik(fits.path(), fits.wide, fits.p).select(
        "fit_id", F.col("loglik").alias("latent_loglik"))
    prior = md.log_prior(fits.medians)
    return (prior.join(obs, "fit_id", "left").join(latent, "fit_id", "left")
            .select("fit_id", "obs_loglik", "latent_loglik", "prior",
                    (F.col("obs_loglik") + F.col("latent_loglik") + F.col("prior")).alias("score")))
