"""Hourly model input, and the plain decomposition of log readings into mean effects.

The fitted model, which spikes and false zeros cannot move, is in ``hourly_model``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerogap.functions.calendar import STUDY_END, STUDY_START, with_calendar
from aerogap.session import cut_lineage

STEP_DATE = "2020-01-01"


def hourly_model_frame(clean: DataFrame, codes: DataFrame, start: str = STUDY_START,
                       end: str = STUDY_END, step_date: str = STEP_DATE) -> DataFrame:
    """Each non-null clean reading of the period with calendar features, hour and period."""
    in_range = F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    rows = (clean.where(in_range & F.col("value").isNotNull())
            .join(F.broadcast(codes.select("series", F.col("code").cast("int").alias("series_code"))),
                  "series", "left")
            .select("network", "station", "series", "series_code", "ts", "day",
                    F.hour("ts").cast("int").alias("hour"),
                    F.when(F.col("ts") < F.lit(step_date).cast("timestamp_ntz"), 1).otherwise(2)
                    .cast("int").alias("period"),
                    F.col("value").alias("y")))
    return with_calendar(rows, "day", start, end).select(
        "network", "station", "series", "series_code", "ts", "day", "hour", "period", "y",
        "day_index", "dow", "cos12", "cos6", "sin12", "sin6", "trend")


def log_days(clean: DataFrame, keys: list[str]) -> DataFrame:
    """Positive readings of each station-day in an array ``logs``: hour of day and z = ln(value)."""
    return (clean.where(F.col("value") > 0).groupBy(*keys, "station", "day")
            .agg(F.collect_list(F.struct(F.hour("ts").alias("hour"), F.log("value").alias("z"))).alias("logs")))


def effect_tables(readings: DataFrame, keys: list[str]) -> dict[str, DataFrame]:
    """Successive mean effects of log readings per key: hour, station, day, station-day.

    ``readings`` are those of ``log_days``. They are stored, since two passes
    read them: one for the hour effects and one to reduce ``z - h[hour]`` to
    station-day sums, which needs no row per hour. The station, day and
    station-day effects are then exact functions of those sums.
    """
    readings = cut_lineage(readings)
    by_hour = cut_lineage(readings.select(*keys, F.inline("logs")).groupBy(*keys, "hour")
                          .agg(F.sum("z").alias("_sz"), F.count("*").alias("_nh")))
    total = by_hour.groupBy(*keys).agg((F.sum("_sz") / F.sum("_nh")).alias("g"),
                                        F.sum("_nh").alias("n"))
    hours = (by_hour.join(total, keys)
             .select(*keys, "hour", (F.col("_sz") / F.col("_nh") - F.col("g")).alias("h")))
    pattern = hours.groupBy(*keys).agg(F.array(*[F.max(F.when(F.col("hour") == k, F.col("h"))) for k in range(24)]).alias("_h"))
    rest = F.aggregate("logs", F.lit(0.0), lambda a, r: a + r["z"] - F.get("_h", r["hour"]))
    # Station-day sums are stored so that every later effect reads them, not the hours.
    cells = cut_lineage(readings.join(pattern, keys).select(*keys, "station", "day", rest.alias("a"), F.size("logs").alias("m"))
                        .join(total.select(*keys, "g"), keys))
    stations = (cells.groupBy(*keys, "station")
                .agg((F.sum("a") / F.sum("m") - F.first("g")).alias("q")))
    cells = cells.join(stations, [*keys, "station"])
    days = (cells.groupBy(*keys, "day")
            .agg((F.sum(F.col("a") - F.col("m") * (F.col("g") + F.col("q"))) / F.sum("m")).alias("e")))
    cells = cells.join(days, [*keys, "day"]).withColumn(
        "c", (F.col("a") - F.col("m") * (F.col("g") + F.col("q") + F.col("e"))) / F.col("m"))
    return {"total": total, "hours": hours, "stations": stations, "days": days, "cells": cells}


def hourly_effects(clean: DataFrame) -> DataFrame:
    """Size of each effect: overall level, hour range and spread of station, day, station-day."""
    ns = ["network", "series"]
    t = effect_tables(log_days(clean, ns), ns)

    def spread(df: DataFrame, col: str, name: str) -> DataFrame:
        return df.groupBy(*ns).agg(F.stddev_samp(col).alias(name))

    return (t["total"]
            .join(t["hours"].groupBy(*ns).agg((F.max("h") - F.min("h")).alias("hour_range")), ns)
            .join(spread(t["stations"], "q", "sd_station"), ns)
            .join(spread(t["days"], "e", "sd_day"), ns)
            .join(spread(t["cells"], "c", "sd_station_day"), ns)
            .select(*ns, "n", "g", "hour_range", "sd_station", "sd_day", "sd_station_day"))
