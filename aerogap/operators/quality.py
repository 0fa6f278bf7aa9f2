"""Feed-quality reports over raw readings and station metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerogap.sources.readings import MODEL_SERIES, normalize, parse_hour, series_label, station_code


def unparseable_times(raw: DataFrame) -> DataFrame:
    """Raw rows (re-deliveries included) whose hour text is null or not a real time."""
    return (raw.where(parse_hour(F.col("date")).isNull())
            .select("reading_id", "network", "station", "pollutant", "date",
                    F.when(F.col("date").isNull(), F.lit("null"))
                     .otherwise(F.lit("unparseable")).alias("reason")))


def readings_quality_report(raw: DataFrame, clean: DataFrame) -> DataFrame:
    """Count each kind of defect per network.

    One aggregate per (network, reading_id) folds re-deliveries together, so
    the only wide shuffle is keyed by delivery id, which cannot be skewed.
    """
    label = series_label(F.col("pollutant"))
    known = label.isin(MODEL_SERIES)
    bad_time = parse_hour(F.col("date")).isNull()
    flags = raw.select(
        "network", "reading_id",
        bad_time.cast("int").alias("bad_time"),
        (~known | label.isNull()).cast("int").alias("other_pollutant"),
        (known & (F.col("pollutant") != label)).cast("int").alias("relabelled"),
        F.col("value").isNull().cast("int").alias("null_value"),
        F.isnan("value").cast("int").alias("nan_value"),
        (F.col("value") <= 0).cast("int").alias("nonpositive"),
        (~bad_time & known).cast("int").alias("valid"),
    )
    counters = ["bad_time", "other_pollutant", "relabelled", "null_value", "nan_value",
                "nonpositive"]
    per_id = flags.groupBy("network", "reading_id").agg(
        F.count("*").alias("n"), F.max("valid").alias("valid"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in counters])
    per_network = per_id.groupBy("network").agg(
        F.sum("n").alias("rows"),
        F.sum(F.col("n") - 1).alias("redelivered"),
        F.sum("valid").alias("valid_ids"),
        *[F.sum(c).alias(c) for c in counters])
    kept = clean.groupBy("network").agg(F.count("*").alias("kept"))
    return (per_network.join(kept, "network", "left")
            .select("network", *[F.col(c).cast("bigint").alias(c) for c in
                                 ["rows", "redelivered", "bad_time", "other_pollutant",
                                  "relabelled", "null_value", "nan_value", "nonpositive"]],
                    (F.col("valid_ids") - F.coalesce(F.col("kept"), F.lit(0)))
                    .cast("bigint").alias("superseded")))


STATION_COLUMNS = ["station", "network", "station_name", "latitude", "longitude", "elevation_m",
                   "site_type", "opened", "closed", "updated_at"]


def current_stations(stations: DataFrame) -> DataFrame:
    """One current row per station (latest ``updated_at``) with its number of versions."""
    others = [c for c in STATION_COLUMNS if c != "station"]
    return (stations.groupBy("station")
            .agg(F.max_by(F.struct(*others), F.col("updated_at")).alias("row"),
                 F.count("*").alias("versions"))
            .select("station", *[F.col(f"row.{c}").alias(c) for c in others], "versions"))


def orphan_station_readings(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Stations found on one side only: readings without metadata, or metadata without readings."""
    reporting = clean.groupBy("network", "station").agg(F.count("*").alias("n_rows"))
    meta = (stations.select(station_code(F.col("station")).alias("station"), "network", "updated_at")
            .groupBy("station").agg(F.max_by("network", "updated_at").alias("network")))
    no_meta = (reporting.join(meta.select("station"), "station", "left_anti")
               .select("station", F.lit("no_metadata").alias("side"), "network", "n_rows"))
    no_readings = (meta.join(reporting.select("station"), "station", "left_anti")
                   .select("station", F.lit("no_readings").alias("side"), "network",
                           F.lit(0).cast("bigint").alias("n_rows")))
    return no_meta.unionByName(no_readings)


def correction_log(raw: DataFrame) -> DataFrame:
    """Consecutive deliveries of one station-hour with their old and new values.

    Copies of one delivery id are folded first; the window is partitioned by
    station-day, so it stays small whatever the feed size.
    """
    rows = normalize(raw).where(F.col("reason").isNull())
    day_keys = ["network", "station", "series", "day"]
    window = Window.partitionBy(*day_keys).orderBy("ts", "loaded_at", "reading_id")
    distinct = (rows.withColumn("_prev_id", F.lag("reading_id").over(window))
                .withColumn("_prev_ts", F.lag("ts").over(window))
                .where(~(F.col("_prev_id") == F.col("reading_id"))
                       | ~(F.col("_prev_ts") == F.col("ts"))
                       | F.col("_prev_id").isNull()))
    window2 = Window.partitionBy(*day_keys).orderBy("ts", "loaded_at", "reading_id")
    prev = {c: F.lag(c).over(window2) for c in ["ts", "reading_id", "value", "loaded_at"]}
    paired = distinct.select(
        "network", "station", "series", "ts",
        prev["ts"].alias("_prev_ts"),
        prev["reading_id"].alias("old_reading_id"), F.col("reading_id").alias("new_reading_id"),
        prev["value"].alias("old_value"), F.col("value").alias("new_value"),
        prev["loaded_at"].alias("old_loaded_at"), F.col("loaded_at").alias("new_loaded_at"))
    return (paired.where(F.col("_prev_ts") == F.col("ts"))
            .withColumn("changed", ~F.col("old_value").eqNullSafe(F.col("new_value")))
            .drop("_prev_ts"))
