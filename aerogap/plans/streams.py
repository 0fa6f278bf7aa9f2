"""Streaming jobs: keep the clean panel and its coverage current as readings arrive.

Each job consumes every readings file available in the table folder (files, or
folders of files, named ``readings*.parquet``) and stops; running it again on the same output
folder resumes from its checkpoint and only processes new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.session import job_dir
from aerogap.streaming import panel_stream as ps


def _run(spark: SparkSession, root: str, out: str | None) -> str:
    out = out or job_dir(spark, "stream")
    ps.run_panel_stream(spark, root, out)
    return out


def stream_ingest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The clean panel as maintained by the stream."""
    return ps.clean_panel(spark, _run(spark, root, out))


def stream_daily_coverage(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Network daily counts and means as maintained by the stream."""
    return ps.daily(spark, _run(spark, root, out))


def stream_station_day_completeness(spark: SparkSession, root: str,
                                    out: str | None = None) -> DataFrame:
    """Station-day counts of hourly values and whether each day is complete."""
    days = ps.station_days(spark, _run(spark, root, out))
    return days.select("network", "station", "series", "day", "n_obs",
                       (F.col("n_obs") == 24).alias("complete"))
