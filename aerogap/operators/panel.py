"""Aggregates over the clean hourly panel: coverage, completeness and summaries.

Everything network-wide is rolled up from station-day partial sums, so the
hourly rows are reduced up to 24 to 1 before the first shuffle on a coarser key,
and a network-day mean is the pooled mean of all station-hours (never a mean of
station means).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerogap.functions.calendar import STUDY_END, STUDY_START, n_days
from aerogap.session import cut_lineage
from aerogap.sources.readings import MODEL_SERIES, series_label

SLOTS_PER_DAY = 24


def day_readings() -> Column:
    """Aggregate of a station-day: its non-null ``readings``, each with the ``second`` of the day and the ``value``."""
    at = F.unix_seconds(F.col("ts").cast("timestamp")) - F.unix_seconds(F.to_timestamp("day"))
    return F.collect_list(F.when(F.col("value").isNotNull(), F.struct(at.cast("int").alias("second"), "value"))).alias("readings")


def in_step(readings: str) -> list[Column]:
    """``seconds`` and ``values`` of the named readings, as two arrays in step."""
    return [F.col(f"{readings}.second").alias("seconds"), F.col(f"{readings}.value").alias("values")]


def station_daily_coverage(clean: DataFrame, *more: Column) -> DataFrame:
    """Per network, station, series and day: non-null count, sum and mean, and any further aggregates."""
    return clean.groupBy("network", "station", "series", "day").agg(
        F.count("value").alias("n_obs"),
        F.sum("value").alias("sum_value"),
        F.avg("value").alias("mean_value"),
        *more,
    )


def daily_coverage(clean: DataFrame, station_daily: DataFrame | None = None) -> DataFrame:
    """Per network, series and day: non-null count and pooled mean over all station-hours."""
    station_daily = station_daily if station_daily is not None else station_daily_coverage(clean)
    return (station_daily.groupBy("network", "series", "day")
            .agg(F.sum("n_obs").alias("n_obs"), F.sum("sum_value").alias("sum_value"))
            .select("network", "series", "day", "n_obs",
                    F.try_divide(F.col("sum_value"), F.col("n_obs")).alias("mean_value")))


def daily_mean(clean: DataFrame) -> DataFrame:
    """Network-wide pooled daily mean per series (null when every value is null)."""
    return daily_coverage(clean).select("network", "series", "day", "mean_value")


def network_station_counts(clean: DataFrame) -> DataFrame:
    """Distinct stations per network over all clean rows, any series or day.

    Station-day coverage can stand in for the clean rows: it has a row for
    every station-day with a clean row.
    """
    return clean.groupBy("network").agg(F.count_distinct("station").alias("n_stations"))


def complete_days(clean: DataFrame, slots: int = SLOTS_PER_DAY,
                  station_daily: DataFrame | None = None) -> DataFrame:
    """Series-days whose non-null count equals ``slots`` times the network's station count.

    The station count is taken before any filter, so a station that starts
    reporting later disqualifies earlier days, and extra rows never make up
    for a missing station only if keys are unique (they are after cleaning).

    Counts and stations both come from station-day coverage; unless the caller
    has it already it is materialised, so that the feed is cleaned once.
    """
    if station_daily is None:
        station_daily = cut_lineage(station_daily_coverage(clean))
    return (daily_coverage(clean, station_daily).join(network_station_counts(station_daily), "network")
            .where(F.col("n_obs") == F.col("n_stations") * slots)
            .select("network", "series", "day", "n_obs", "mean_value"))


def complete_station_days(clean: DataFrame, slots: int = SLOTS_PER_DAY,
                          station_daily: DataFrame | None = None) -> DataFrame:
    """Station-days with all ``slots`` hourly values of a series present."""
    station_daily = station_daily if station_daily is not None else station_daily_coverage(clean)
    return (station_daily.where(F.col("n_obs") == slots)
            .select("network", "station", "series", "day", "n_obs", "mean_value"))


def jointly_complete_days(clean: DataFrame, names: list[str] | None = None,
                          slots: int = SLOTS_PER_DAY,
                          complete: DataFrame | None = None) -> DataFrame:
    """Network-days on which every series of ``names`` is complete."""
    names = names or ["pm25", "pm10"]
    complete = complete if complete is not None else complete_days(clean, slots)
    wanted = sorted(set(names))
    return (complete.where(F.col("series").isin(wanted))
            .groupBy("network", "day")
            .agg(F.count_distinct("series").alias("_n"))
            .where(F.col("_n") == len(wanted)).select("network", "day"))


def select_series(clean: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Clean readings of the listed series; labels are trimmed and lower-cased first."""
    names = names if names is not None else ["pm25"]
    wanted = [s.strip().lower() for s in names if s is not None]
    return (clean.where(F.col("series").isin(wanted))
            .select("network", "station", "series", "ts", "value"))


def station_summary(clean: DataFrame, start: str = STUDY_START, end: str = STUDY_END,
                    slots: int = SLOTS_PER_DAY) -> DataFrame:
    """Mean and percent of missing hours per station and series over a period.

    The denominator is every expected slot of the period, so absent rows and
    null readings both count as missing.
    """
    expected = slots * n_days(start, end)
    in_period = clean.where(F.col("day").between(F.lit(start).cast("date"),
                                                  F.lit(end).cast("date")))
    return (in_period.groupBy("network", "station", "series")
            .agg(F.count("value").alias("n_obs"), F.avg("value").alias("mean_value"))
            .select("network", "station", "series", "n_obs",
                    F.lit(expected).cast("bigint").alias("expected"), "mean_value",
                    (100.0 * (1.0 - F.col("n_obs") / F.lit(float(expected)))).alias("pct_missing")))


def network_summary(summary: DataFrame) -> DataFrame:
    """Across stations: unweighted mean of station means and the range of means and missing rates."""
    return summary.groupBy("network", "series").agg(
        F.count("*").alias("n_stations"),
        F.avg("mean_value").alias("mean_of_means"),
        F.min("mean_value").alias("min_mean"),
        F.max("mean_value").alias("max_mean"),
        F.min("pct_missing").alias("min_pct_missing"),
        F.max("pct_missing").alias("max_pct_missing"),
    )


def to_wide(complete: DataFrame, names: list[str] | None = None) -> DataFrame:
    """One row per network and day with any complete series; one column per series.

    The series list is fixed, so the pivot needs no extra pass to find its values.
    """
    names = names or MODEL_SERIES
    return (complete.groupBy("network", "day")
            .agg(F.max("n_obs").alias("n_obs"),
                 *[F.max(F.when(F.col("series") == s, F.col("mean_value"))).alias(s)
                   for s in names]))


def to_long(wide: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Series columns back to rows; null cells are dropped."""
    names = names or MODEL_SERIES
    return (wide.unpivot(["network", "day", "n_obs"], names, "series", "value")
            .where(F.col("value").isNotNull())
            .select("network", "series", "day", "n_obs", "value"))


def panel_dimensions(clean: DataFrame) -> DataFrame:
    """Stations, series, rows, values and day span per network.

    Hourly rows are reduced to one row per station and series before the
    distinct counts, which copy their input once per counted column.
    """
    return (clean.groupBy("network", "station", "series")
            .agg(F.count("*").alias("n_rows"), F.count("value").alias("n_values"),
                 F.min("day").alias("first_day"), F.max("day").alias("last_day"))
            .groupBy("network").agg(
                F.count_distinct("station").alias("n_stations"),
                F.count_distinct("series").alias("n_series"),
                F.sum("n_rows").alias("n_rows"),
                F.sum("n_values").alias("n_values"),
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"))
            .withColumn("n_days", (F.datediff("last_day", "first_day") + 1).cast("int")))


def missing_hour_profile(clean: DataFrame) -> DataFrame:
    """Share of missing slots by hour of day per network and series.

    A station's grid for a series runs from its first to its last clean day;
    absent and null hours both count as missing. One aggregate gives the span
    and the values present at each hour.
    """
    present = [F.count(F.when(F.hour("ts") == h, F.col("value"))).alias(f"h{h}") for h in range(SLOTS_PER_DAY)]
    per_station = clean.groupBy("network", "station", "series").agg(
        (F.datediff(F.max("day"), F.min("day")) + 1).alias("days"), *present)
    hours = per_station.select("network", "series", "days", F.posexplode(
        F.array(*[f"h{h}" for h in range(SLOTS_PER_DAY)])).alias("hour", "present"))
    return (hours.groupBy("network", "series", "hour")
            .agg(F.sum("days").alias("expected"), F.sum(F.col("days") - F.col("present")).alias("missing"))
            .select("network", "series", F.col("hour").cast("int").alias("hour"),
                    F.col("expected").cast("bigint").alias("expected"),
                    F.col("missing").cast("bigint").alias("missing"),
                    (100.0 * F.col("missing") / F.col("expected")).alias("pct_missing")))


def outage_runs(clean: DataFrame) -> DataFrame:
    """Maximal runs of consecutive missing hours per station and series.

    The grid runs from the first to the last clean hour. One ordered pass gives
    each row the last observed hour before it; a run ends just before an
    observed hour, or with the grid when its last hour has no value. A series
    with no value at all is one run.
    """
    keys = ["network", "station", "series"]
    order = Window.partitionBy(*keys).orderBy("ts")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    has_value = F.col("value").isNotNull()
    rows = clean.select(
        *keys, "ts", has_value.alias("seen"),
        F.last(F.when(has_value, F.col("ts")), ignorenulls=True).over(earlier).alias("before"),
        F.first("ts").over(order).alias("first_ts"),
        F.lead("ts").over(order).isNull().alias("ends_grid"))
    runs = (rows.where(F.col("seen") | F.col("ends_grid"))
            .select(*keys,
                    F.coalesce(F.timestamp_add("HOUR", F.lit(1), F.col("before")), "first_ts").alias("start_ts"),
                    F.when(F.col("seen"), F.timestamp_add("HOUR", F.lit(-1), F.col("ts")))
                    .otherwise(F.col("ts")).alias("end_ts")))
    return (runs.where(F.col("start_ts") <= F.col("end_ts"))
            .withColumn("hours", (F.timestamp_diff("HOUR", F.col("start_ts"), F.col("end_ts")) + 1).cast("bigint")))


def approx_series_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p05, p50, p95 and p99 per network and series (rank error below 1/accuracy)."""
    probs = [0.05, 0.5, 0.95, 0.99]
    q = F.percentile_approx("value", probs, accuracy)
    return (clean.where(F.col("value").isNotNull())
            .groupBy("network", "series").agg(F.count("value").alias("n"), q.alias("q"))
            .select("network", "series", "n",
                    *[F.col("q")[i].alias(name) for i, name in enumerate(["p05", "p50", "p95", "p99"])]))


def approx_daily_percentiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th percentile per network, series and day.

    Each is a value of that day. Below 100 values it is exact: the smallest
    value that at least half (95%) of the day's values do not exceed.
    """
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (clean.where(F.col("value").isNotNull())
            .groupBy("network", "series", "day").agg(F.count("value").alias("n"), q.alias("q"))
            .select("network", "series", "day", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def approx_station_day_count(clean: DataFrame) -> DataFrame:
    """Reporting station-days per network and series.

    Cleaning leaves the rows partitioned by station-day, so each station-day is
    reduced to one row where it lies, and only counts are shuffled. That costs
    no more than a sketch and has no error.
    """
    reporting = (clean.where(F.col("value").isNotNull())
                 .groupBy("network", "series", "station", "day").agg(F.count("*").alias("_n")))
    return reporting.groupBy("network", "series").agg(F.count("_n").alias("station_days"))


def encode_series(raw: DataFrame, levels: DataFrame) -> DataFrame:
    """Each raw row's model code from the fixed series order; null for other labels."""
    codes = levels.select(F.col("series").alias("_series"), F.col("code").cast("int").alias("code"))
    labelled = raw.select("reading_id", "pollutant", series_label(F.col("pollutant")).alias("series"))
    # series_levels is a fixed, tiny table (one row per modelled series).
    return (labelled.join(F.broadcast(codes), labelled["series"] == codes["_series"], "left")
            .select("reading_id", "pollutant", "series", "code"))


def positive_day_totals(clean: DataFrame) -> DataFrame:
    """Count, sum and sum of logs of a station-day's positive readings, and whether any two differ."""
    return (clean.where(F.col("value") > 0)
            .groupBy("network", "station", "series", "day")
            .agg(F.count("value").alias("n"), F.sum("value").alias("sum_y"),
                 F.sum(F.log("value")).alias("sum_log_y"),
                 (F.min("value") < F.max("value")).alias("varies")))


def gamma_sufficient_stats(clean: DataFrame) -> DataFrame:
    """Count, sum and sum of logs of positive readings per station, series and day."""
    return positive_day_totals(clean).drop("varies")
