"""Jobs over the clean hourly panel: ingest, quality, coverage and summaries.

Each job takes a session and the folder holding the input tables
(``readings.parquet``, ``stations.parquet``, ``series_levels.parquet``, ...)
and returns a DataFrame; jobs that store results write under the session's
shared folder and return what they stored, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.operators import dispersion, panel, publication, quality
from aerogap.operators import stations as st
from aerogap.session import job_dir
from aerogap.sources import store, tables
from aerogap.sources.readings import load_clean, quarantine, read_readings


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_readings(spark, f"{root}/readings.parquet")


def ingest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Clean the raw feed, store it by day, quarantine the rejects.

    Rerunning on the same input rewrites the same partitions with the same rows.
    """
    out = out or job_dir(spark, "clean_panel")
    raw = _raw(spark, root)
    store.write_clean_panel(load_clean(spark, root), f"{out}/panel")
    store.write_partitioned(quarantine(raw), f"{out}/quarantine", ["reason"], cluster=False)
    panel_df = store.read_clean_panel(spark, f"{out}/panel")
    return panel_df.select("network", "station", "series", "ts", "day", "value",
                           "reading_id", "loaded_at")


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows whose hour text cannot be read."""
    return quality.unparseable_times(_raw(spark, root))


def readings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Defect counts per network."""
    return quality.readings_quality_report(_raw(spark, root), load_clean(spark, root))


def current_stations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current station metadata, upserted into a table keyed by station."""
    out = out or job_dir(spark, "current_stations")
    current = quality.current_stations(tables.stations(spark, root)).withColumn(
        "bucket", F.abs(F.hash("station")) % 16)
    store.upsert(current, f"{out}/stations", "station", "updated_at", "bucket")
    return spark.read.parquet(f"{out}/stations").drop("bucket")


def orphan_station_readings(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_station_readings(load_clean(spark, root), tables.stations(spark, root))


def panel_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return panel.panel_dimensions(load_clean(spark, root))


def select_series(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    return panel.select_series(load_clean(spark, root), names)


def encode_series(spark: SparkSession, root: str) -> DataFrame:
    return panel.encode_series(_raw(spark, root), tables.series_levels(spark, root))


def correction_log(spark: SparkSession, root: str) -> DataFrame:
    return quality.correction_log(_raw(spark, root))


def daily_mean(spark: SparkSession, root: str) -> DataFrame:
    return panel.daily_mean(load_clean(spark, root))


def daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return panel.daily_coverage(load_clean(spark, root))


def station_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return panel.station_daily_coverage(load_clean(spark, root))


def complete_days(spark: SparkSession, root: str, slots: int = 24) -> DataFrame:
    return panel.complete_days(load_clean(spark, root), slots)


def complete_station_days(spark: SparkSession, root: str, slots: int = 24) -> DataFrame:
    return panel.complete_station_days(load_clean(spark, root), slots)


def jointly_complete_days(spark: SparkSession, root: str,
                          names: list[str] | None = None) -> DataFrame:
    return panel.jointly_complete_days(load_clean(spark, root), names)


def station_summary(spark: SparkSession, root: str) -> DataFrame:
    return panel.station_summary(load_clean(spark, root))


def network_summary(spark: SparkSession, root: str) -> DataFrame:
    return panel.network_summary(panel.station_summary(load_clean(spark, root)))


def to_wide(spark: SparkSession, root: str) -> DataFrame:
    return panel.to_wide(panel.complete_days(load_clean(spark, root)))


def to_long(spark: SparkSession, root: str) -> DataFrame:
    return panel.to_long(to_wide(spark, root))


def missing_hour_profile(spark: SparkSession, root: str) -> DataFrame:
    return panel.missing_hour_profile(load_clean(spark, root))


def outage_runs(spark: SparkSession, root: str) -> DataFrame:
    return panel.outage_runs(load_clean(spark, root))


def approx_series_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return panel.approx_series_quantiles(load_clean(spark, root))


def approx_daily_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return panel.approx_daily_percentiles(load_clean(spark, root))


def approx_station_day_count(spark: SparkSession, root: str) -> DataFrame:
    return panel.approx_station_day_count(load_clean(spark, root))


def gamma_sufficient_stats(spark: SparkSession, root: str) -> DataFrame:
    return panel.gamma_sufficient_stats(load_clean(spark, root))


def hourly_dispersion(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each station's readings scatter within a day, to find stuck or noisy instruments."""
    return dispersion.hourly_dispersion(load_clean(spark, root))


def publication_delay(spark: SparkSession, root: str) -> DataFrame:
    """How much daily means still change after publication, by days waited."""
    return publication.publication_delay(_raw(spark, root))


def missing_hours_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each network daily mean is pulled by the stations and hours missing that day."""
    return st.missing_hours_bias(load_clean(spark, root))


def pairwise_station_correlation(spark: SparkSession, root: str) -> DataFrame:
    """How much two stations of a network move together, per series."""
    return st.pairwise_station_correlation(panel.station_daily_coverage(load_clean(spark, root)))
