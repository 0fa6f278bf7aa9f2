"""Holdout jobs: hide complete days, store the training and truth halves, serve requests.

Coverage (station-day and network-day counts) is computed once per job and
shared by every design, and all designs are cut in the same pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.operators import holdout as ho
from aerogap.operators import panel
from aerogap.session import cut_lineage, job_dir
from aerogap.sources import store, tables
from aerogap.sources.readings import load_clean


@dataclass
class Coverage:
    clean: DataFrame
    station_daily: DataFrame
    daily: DataFrame
    complete: DataFrame
    complete_station: DataFrame
    readings: DataFrame | None = None


def coverage(spark: SparkSession, root: str, readings: bool = False) -> Coverage:
    """Clean panel plus station-day and network-day coverage, computed once.

    Station-day coverage (about 1/24 of the hourly rows) is checkpointed, so
    every design, mask and baseline of the job reads it instead of repeating
    the deduplication of the raw feed. It has a row for every station-day with
    a clean row, so it also yields each network's station count.

    With ``readings`` the non-null readings of each station-day are kept too, in
    arrays, for jobs that would otherwise clean the feed again.
    """
    clean = load_clean(spark, root)
    if readings:
        packed = cut_lineage(panel.station_daily_coverage(clean, panel.day_readings()))
        station_daily = cut_lineage(packed.drop("readings"))
        readings_of = packed.where("n_obs > 0").select("network", "series", "station", "day", *panel.in_step("readings"))
    else:
        station_daily, readings_of = cut_lineage(panel.station_daily_coverage(clean)), None
    daily = panel.daily_coverage(clean, station_daily)
    return Coverage(clean, station_daily, daily,
                    panel.complete_days(clean, station_daily=station_daily),
                    panel.complete_station_days(clean, station_daily=station_daily), readings_of)


def grid_designs(spark: SparkSession, root: str, scenarios: list[str] | None = None,
                 n: int = ho.DEFAULT_N, seed: int = ho.DEFAULT_SEED) -> DataFrame:
    """Designs of the scenario grid, optionally only the named scenarios."""
    designs = ho.designs_from_grid(ho.scenario_grid(tables.series_levels(spark, root)), n, seed)
    if scenarios is not None:
        designs = designs.where(F.col("scenario").isin(list(scenarios)))
    return designs


def cut(cov: Coverage, designs: DataFrame) -> DataFrame:
    """Truth rows of grid designs (applying to every network)."""
    keys = ["scenario"]
    units = ho.hidden_units(designs, cov.complete, cov.complete_station, keys)
    # The truth table is small (n rows per network and design) and read by
    # every mask and baseline that follows, so it is materialised once.
    return cut_lineage(ho.truth_rows(units, designs, cov.complete, cov.complete_station, keys))


def training(cov: Coverage, truth: DataFrame, scenarios: list[str]) -> DataFrame:
    """Training rows of the named scenarios: clean readings minus their hidden keys."""
    return ho.training_columns(ho.training_copies(cov.clean, truth, ho.scenario_array(scenarios), ["scenario"]))


def stored_training(spark: SparkSession, path: str, scenarios: list[str]) -> DataFrame:
    """Training rows of the chosen scenarios of a stored holdout run.

    Only their partitions are read; a scenario that the store lacks has no rows.
    """
    return ho.training_columns(store.read_split(spark, path, scenarios, "training"))


def _truth_columns(df: DataFrame) -> DataFrame:
    return df.select(*ho.TRUTH_COLUMNS)


def scenario_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every scenario the series order implies."""
    return ho.scenario_grid(tables.series_levels(spark, root))


def sample_per_group(spark: SparkSession, root: str, n: int = ho.DEFAULT_N,
                     seed: int = ho.DEFAULT_SEED) -> DataFrame:
    """Exactly ``n`` reproducible complete days per network and series."""
    cov = coverage(spark, root)
    designs = grid_designs(spark, root, n=n, seed=seed).where(F.col("level") == "single")
    return cut(cov, designs).select("network", "series", "day", "n_obs", "truth")


def _holdout(spark: SparkSession, root: str, scenario: str, n: int, seed: int,
             write_to: str | None) -> DataFrame:
    cov = coverage(spark, root)
    truth = _truth_columns(cut(cov, grid_designs(spark, root, [scenario], n, seed)))
    out = write_to or job_dir(spark, "holdouts")
    store.write_splits(training(cov, truth, [scenario]), truth, out)
    return store.read_split(spark, out, [scenario], "truth").select(*ho.TRUTH_COLUMNS)


def holdout_single(spark: SparkSession, root: str, series: str = "pm25", n: int = ho.DEFAULT_N,
                   seed: int = ho.DEFAULT_SEED, write_to: str | None = None) -> DataFrame:
    """Hide ``n`` complete days of one series in each network; store both halves."""
    return _holdout(spark, root, ho.scenario_name("single", [series]), n, seed, write_to)


def holdout_pair(spark: SparkSession, root: str, names: tuple[str, str] = ("pm25", "pm10"),
                 n: int = ho.DEFAULT_N, seed: int = ho.DEFAULT_SEED,
                 write_to: str | None = None) -> DataFrame:
    """Hide the same ``n`` complete days of two series per network."""
    return _holdout(spark, root, ho.scenario_name("pair", list(names)), n, seed, write_to)


def holdout_station(spark: SparkSession, root: str, series: str = "pm25", n: int = ho.DEFAULT_N,
                    seed: int = ho.DEFAULT_SEED, write_to: str | None = None) -> DataFrame:
    """Hide ``n`` complete station-days of one series per network."""
    return _holdout(spark, root, ho.scenario_name("station", [series]), n, seed, write_to)


def build_all(spark: SparkSession, root: str, out: str, n: int = ho.DEFAULT_N,
              seed: int = ho.DEFAULT_SEED, scenarios: list[str] | None = None) -> None:
    """Cut every grid scenario (or the named ones) for every network and store the run:
    each scenario's training rows and hidden truth."""
    cov = coverage(spark, root)
    designs = grid_designs(spark, root, scenarios, n=n, seed=seed)
    truth = _truth_columns(cut(cov, designs))
    names = sorted(r["scenario"] for r in designs.select("scenario").distinct().collect())
    store.write_splits(training(cov, truth, names), truth, out)


def holdout_all(spark: SparkSession, root: str, write_to: str | None = None) -> DataFrame:
    """Every grid scenario for every network in one run; returns the stored truth."""
    out = write_to or job_dir(spark, "holdouts")
    build_all(spark, root, out)
    return spark.read.parquet(f"{out}/truth").select(*ho.TRUTH_COLUMNS)


def mask_days(spark: SparkSession, root: str, scenario: str = "pm25missing") -> DataFrame:
    """Training rows of a network-level scenario."""
    cov = coverage(spark, root)
    truth = cut(cov, grid_designs(spark, root, [scenario]))
    return training(cov, truth, [scenario])


def mask_station_days(spark: SparkSession, root: str,
                      scenario: str = "stationpm25missing") -> DataFrame:
    """Training rows of a station-level scenario: only the hidden station-days go."""
    return mask_days(spark, root, scenario)


def load_training_split(spark: SparkSession, root: str,
                        scenarios: list[str] | None = None,
                        store_path: str | None = None) -> DataFrame:
    """Stored training rows of the chosen scenarios, read from their partitions only.

    Without ``store_path`` the store is first built from ``root``.
    """
    scenarios = scenarios if scenarios is not None else ["no2o3missing"]
    if store_path is None:
        store_path = job_dir(spark, "holdouts")
        build_all(spark, root, store_path)
    return stored_training(spark, store_path, scenarios).select(
        "scenario", "network", "station", "series", "ts", "value")


def serve_requests(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Serve the latest valid request per network and scenario; returns truth rows.

    Writes ``out/training`` and ``out/truth`` partitioned by request, and ``out/report`` with one status row per latest request:
    ``rejected`` (with the reason), ``short`` (fewer days than asked) or
    ``served``.
    """
    cov = coverage(spark, root)
    latest = ho.latest_requests(tables.holdout_requests(spark, root))
    checked = ho.validate_requests(latest, tables.series_levels(spark, root))
    designs = (checked.where(F.col("reason").isNull())
               .select("request_id", "network", "scenario", "level", "members",
                       F.col("n_days").alias("n"), "seed"))
    keys = ["request_id", "scenario"]
    units = ho.hidden_units(designs, cov.complete, cov.complete_station, keys, per_network=True)
    truth = (ho.truth_rows(units, designs, cov.complete, cov.complete_station, keys,
                           per_network=True)
             .select("request_id", "network", "scenario", "series", "station", "day",
                     "n_obs", "truth"))
    truth = cut_lineage(truth)
    # A network has a request per scenario at most.
    asked = cov.clean.join(designs.groupBy("network").agg(F.collect_list(F.struct(*keys)).alias("_asked")), "network")
    store.write_splits(ho.training_copies(asked, truth, F.col("_asked"), keys).select(
        "request_id", "scenario", "network", "station", "series", "ts", "value"), truth, out, "request_id")
    given = units.groupBy("request_id").agg(F.count("*").alias("days_given"))
    report = (checked.join(given, "request_id", "left")
              .select("request_id", "network", "scenario", "level", "n_days", "seed",
                      F.coalesce("days_given", F.lit(0)).alias("days_given"),
                      F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                       .when(F.coalesce("days_given", F.lit(0)) < F.col("n_days"), F.lit("short"))
                       .otherwise(F.lit("served")).alias("status"), "reason"))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/truth").select(
        F.col("request_id").cast("bigint").alias("request_id"), "network", "scenario", "series",
        "station", "day", "n_obs", "truth")


def served_training(spark: SparkSession, out: str) -> DataFrame:
    """Training rows of every served request stored under ``out``: its network's rows minus its hidden keys."""
    return spark.read.parquet(f"{out}/training").select(
        F.col("request_id").cast("bigint").alias("request_id"), "scenario", "network", "station", "series",
        "ts", "value")


def holdout_from_requests(spark: SparkSession, root: str,
                          write_to: str | None = None) -> DataFrame:
    return serve_requests(spark, root, write_to or job_dir(spark, "requests"))
