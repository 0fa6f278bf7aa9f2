"""Readers for the metadata tables, each with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATIONS_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("network", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("elevation_m", T.DoubleType()),
    T.StructField("site_type", T.StringType()),
    T.StructField("opened", T.DateType()),
    T.StructField("closed", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

SERIES_LEVELS_SCHEMA = T.StructType([
    T.StructField("series", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("trend_group", T.IntegerType()),
    T.StructField("seasonal_loading", T.BooleanType()),
])

HOLDOUT_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("members", T.StringType()),
    T.StructField("n_days", T.IntegerType()),
    T.StructField("seed", T.IntegerType()),
    T.StructField("requested_at", T.TimestampType()),
])

DRAWS_SCHEMA = T.StructType([
    T.StructField("fit_id", T.LongType()),
    T.StructField("network", T.StringType()),
    T.StructField("scenario", T.StringType()),
    T.StructField("chain", T.IntegerType()),
    T.StructField("iteration", T.IntegerType()),
    T.StructField("param", T.StringType()),
    T.StructField("idx", T.StringType()),
    T.StructField("value", T.DoubleType()),
])


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/stations.parquet", STATIONS_SCHEMA)


def series_levels(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/series_levels.parquet", SERIES_LEVELS_SCHEMA)


def holdout_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/holdout_requests.parquet", HOLDOUT_REQUESTS_SCHEMA)


def posterior_draws(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/posterior_draws.parquet", DRAWS_SCHEMA)


def saved_draws(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, f"{root}/saved_draws.parquet", DRAWS_SCHEMA)
