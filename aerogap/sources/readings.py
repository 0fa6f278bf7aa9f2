"""Raw hourly readings: declared schema, normalisation and the clean panel.

The clean panel is the input of nearly every job. Its rules:

* pollutant labels are trimmed and lower-cased; only the modelled series
  (``pm25``, ``pm10``, ``no2``, ``o3``) are kept;
* station codes are trimmed and upper-cased;
* the hour text must read as ``yyyy-MM-dd HH:mm:ss`` and be a real calendar
  time, otherwise the row is dropped (and quarantined with a reason);
* ``NaN`` readings become null;
* per network, station, series and hour only the latest arrival counts
  (largest ``loaded_at``, then largest ``reading_id``).

Deduplication is a window partitioned by station-day: every station-day holds
at most 24 hours plus re-deliveries, so no partition can grow with the feed,
and the result stays hash-partitioned by station-day, which the station-day
aggregates downstream reuse without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The series the daily model carries, in model order.
MODEL_SERIES = ["pm25", "pm10", "no2", "o3"]

READINGS_SCHEMA = T.StructType([
    T.StructField("reading_id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("station", T.StringType()),
    T.StructField("pollutant", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
])

# The clean panel as stored, with the columns that name its folders last.
PANEL_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("network", T.StringType()),
    T.StructField("day", T.DateType()),
])

CLEAN_COLUMNS = ["network", "station", "series", "ts", "day", "value", "reading_id", "loaded_at"]

# Exact layout of an hour label: four-digit year, two-digit month, day, hour,
# minute and second, with hours 00-23 and minutes and seconds 00-59.
HOUR_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def read_readings(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the raw feed with the declared schema (no inference)."""
    reader = spark.read.schema(READINGS_SCHEMA)
    if fmt == "csv":
        return spread(reader.option("header", "true").csv(path))
    return spread(reader.format(fmt).load(path))


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    A feed delivered as one unsplittable file (a single Parquet row group)
    would otherwise be parsed and cleaned by a single task. A feed of many
    files or row groups already has at least one split per core and is left
    as it is, so no extra shuffle is added at scale.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def parse_hour(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to ``timestamp_ntz``; null when it is not a real time.

    The pattern check rejects other layouts and out-of-range clock fields; the
    cast rejects days such as February 30. The wall-clock value is kept as
    written, whatever the session time zone.
    """
    return F.when(text.rlike(HOUR_TEXT_PATTERN), text.try_cast("timestamp_ntz"))


def series_label(pollutant: Column) -> Column:
    return F.lower(F.trim(pollutant))


def station_code(station: Column) -> Column:
    return F.upper(F.trim(station))


def nan_to_null(value: Column) -> Column:
    return F.nanvl(value, F.lit(None).cast("double"))


def normalize(raw: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Add normalised ``series``, ``station``, ``ts``, ``day`` and a ``reason`` for rejects.

    ``reason`` is null for rows that enter the clean panel, else
    ``bad_time`` or ``unknown_series``. The raw ``pollutant``, ``date`` and
    station text (``raw_station``) and value (``raw_value``) are kept alongside.
    """
    series = series or MODEL_SERIES
    ts = parse_hour(F.col("date"))
    label = series_label(F.col("pollutant"))
    return raw.select(
        "reading_id", "network", "pollutant", "date",
        F.col("station").alias("raw_station"),
        F.col("value").alias("raw_value"),
        station_code(F.col("station")).alias("station"),
        label.alias("series"),
        ts.alias("ts"),
        F.to_date(ts).alias("day"),
        nan_to_null(F.col("value")).alias("value"),
        "loaded_at",
        F.when(ts.isNull(), F.lit("bad_time"))
         .when(~label.isin(series) | label.isNull(), F.lit("unknown_series"))
         .alias("reason"),
    )


def latest_arrival(rows: DataFrame, keys: list[str], order_key: str = "ts") -> DataFrame:
    """Keep, per ``keys + [order_key]``, the row with the latest ``loaded_at`` then ``reading_id``.

    The window is partitioned by ``keys`` only (a station-day for the clean
    panel), ordered by ``order_key`` and then by arrival, newest first; the
    first row of each ``order_key`` run wins.
    """
    window = Window.partitionBy(*keys).orderBy(
        F.col(order_key), F.col("loaded_at").desc(), F.col("reading_id").desc())
    previous = F.lag(order_key).over(window)
    return (rows.withColumn("_prev", previous)
            .where(F.col("_prev").isNull() | (F.col("_prev") != F.col(order_key)))
            .drop("_prev"))


def clean_readings(raw: DataFrame, series: list[str] | None = None) -> DataFrame:
    """The clean hourly panel: one row per network, station, series and hour.

    Columns: network, station, series, ts, day, value, reading_id, loaded_at.
    """
    good = normalize(raw, series).where(F.col("reason").isNull()).drop("reason")
    # The day comes first: rows are sorted by these keys, and most pairs already differ in a number then, not in long equal names.
    return latest_arrival(good, ["day", "station", "series", "network"]).select(*CLEAN_COLUMNS)


def quarantine(raw: DataFrame, series: list[str] | None = None) -> DataFrame:
    """Raw rows that cannot enter the clean panel, with the reason and the raw fields."""
    return (normalize(raw, series).where(F.col("reason").isNotNull())
            .select("reading_id", "network", F.col("raw_station").alias("station"),
                    "pollutant", "date", F.col("raw_value").alias("value"), "loaded_at",
                    "reason"))


def load_clean(spark: SparkSession, root: str) -> DataFrame:
    """Clean panel straight from ``{root}/readings.parquet``."""
    return clean_readings(read_readings(spark, f"{root}/readings.parquet"))
