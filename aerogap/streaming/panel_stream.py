"""Streaming ingest of the readings feed into the clean panel and its coverage tables.

Late rows (even months late) and corrections must land, so no watermark can
drop state. Instead of in-memory streaming state, each micro-batch is merged
into partitioned tables with an upsert:

1. rows that cannot be cleaned go to ``quarantine/epoch=<id>``;
2. the day partitions the batch touches are read back (dynamic partition
   pruning keeps the scan to those partitions), unioned with the batch,
   reduced to the latest arrival per station-hour, staged, and written over
   exactly those partitions of ``panel``;
3. station-day and network-day coverage of the touched days are recomputed
   from the staged rows, merged into the months they fall in (rows of other
   days of those months are kept), and overwrite those month partitions of
   ``station_days`` and ``daily``; the revised rows are logged under
   ``revisions/epoch=<id>`` and ``station_revisions/epoch=<id>``.

The hourly panel is partitioned by day alone, each day written as one file:
the number of partitions is fixed by the calendar, while partitioning by
network and day would multiply it by the number of networks and leave a
small file per network-day. The coverage tables are 24 times smaller still,
so they are partitioned by month.

The rows that replace partitions are stored in full, with their batch's number,
before the first partition is replaced. A batch that was stopped while it
replaced partitions is replayed from those rows and never reads the half
replaced table. The query's checkpoint records which files were consumed, so a
restart resumes without loss or double counting. Checkpoint and tables belong
together: a new checkpoint needs a new output folder.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from aerogap.operators import panel as pn
from aerogap.sources import store
from aerogap.sources.readings import CLEAN_COLUMNS, PANEL_SCHEMA, READINGS_SCHEMA, latest_arrival, normalize

# The coverage tables, but for the month that they are partitioned by.
STATION_DAYS_SCHEMA = "network string, station string, series string, day date, n_obs bigint, sum_value double, mean_value double"
DAILY_SCHEMA = "network string, series string, day date, n_obs bigint, mean_value double"

EPOCH_SCHEMA = T.StructType([T.StructField("id", T.LongType())])


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """A stored table, or None before its first write."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException:
        return None


class PanelUpsert:
    """``foreachBatch`` handler maintaining ``panel``, ``station_days`` and ``daily`` under ``out``."""

    def __init__(self, out: str):
        self.out = out

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = normalize(batch)
        good = rows.where(F.col("reason").isNull()).select(*CLEAN_COLUMNS)
        (rows.where(F.col("reason").isNotNull())
         .select("reading_id", "network", F.col("raw_station").alias("station"), "pollutant", "date",
                 F.col("raw_value").alias("value"), "loaded_at", "reason")
         .write.mode("overwrite").parquet(f"{self.out}/quarantine/epoch={epoch_id}"))
        staged = self._staged(spark, "panel", epoch_id, lambda: self._merge_days(spark, good))
        store.write_partitioned(staged, f"{self.out}/panel", ["day"])
        station_days = pn.station_daily_coverage(staged)
        self._merge_months(spark, "station_days", station_days, epoch_id)
        daily = pn.daily_coverage(staged, station_days)
        self._merge_months(spark, "daily", daily, epoch_id)
        for name, revised in (("revisions", daily), ("station_revisions", station_days)):
            revised.write.mode("overwrite").parquet(f"{self.out}/{name}/epoch={epoch_id}")

    def _staged(self, spark: SparkSession, name: str, epoch_id: int, build: Callable[[], DataFrame]) -> DataFrame:
        """The rows of ``build``, stored; a replay of the same batch gets the stored rows."""
        folder = f"{self.out}/_staging_{name}"
        complete = read_table(spark, f"{folder}/epoch", EPOCH_SCHEMA)
        if complete is None or complete.where(F.col("id") == epoch_id).isEmpty():
            build().write.mode("overwrite").parquet(f"{folder}/rows")
            spark.range(epoch_id, epoch_id + 1, numPartitions=1).write.mode("overwrite").parquet(f"{folder}/epoch")
        return spark.read.parquet(f"{folder}/rows")

    def _merge_days(self, spark: SparkSession, good: DataFrame) -> DataFrame:
        """All current rows of the days that ``good`` touches."""
        existing = read_table(spark, f"{self.out}/panel", PANEL_SCHEMA)
        if existing is not None:
            touched = good.select("day").distinct()
            good = good.unionByName(existing.join(touched, ["day"], "left_semi").select(*CLEAN_COLUMNS))
        return latest_arrival(good, ["network", "station", "series", "day"])

    def _merge_months(self, spark: SparkSession, name: str, fresh: DataFrame, epoch_id: int) -> None:
        """Overwrite the month partitions of ``name`` that ``fresh`` touches.

        ``fresh`` holds the complete rows of some days. Existing rows of the
        same months on other days are carried over, existing rows of those
        days are replaced.
        """
        path = f"{self.out}/{name}"
        fresh = fresh.withColumn("month", month_of(F.col("day")))

        def merge() -> DataFrame:
            existing = read_table(spark, path)
            if existing is None:
                return fresh
            months = fresh.select("month").distinct()
            kept = (existing.withColumn("month", F.col("month").cast("string"))
                    .join(months, "month", "left_semi")
                    .join(fresh.select("day").distinct(), "day", "left_anti"))
            return fresh.unionByName(kept.select(*fresh.columns))

        store.write_partitioned(self._staged(spark, name, epoch_id, merge), path, ["month"])


def month_of(day: Column) -> Column:
    """Partition label of a day's month, ``yyyy-MM``."""
    return F.date_format(day, "yyyy-MM")


def readings_stream(spark: SparkSession, folder: str, pattern: str = "readings*.parquet",
                    files_per_batch: int | None = None) -> DataFrame:
    """Raw readings arriving in ``folder`` as a stream, with the declared schema.

    ``pattern`` names files, or folders of files as Spark's own writers leave them.
    """
    reader = spark.readStream.schema(READINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{pattern}")


def run_panel_stream(spark: SparkSession, folder: str, out: str, pattern: str = "readings*.parquet",
                     files_per_batch: int | None = None) -> None:
    """Process every file available now, then stop; rerunning resumes from the checkpoint."""
    query = (readings_stream(spark, folder, pattern, files_per_batch).writeStream
             .foreachBatch(PanelUpsert(out))
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def clean_panel(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{out}/panel").select(*CLEAN_COLUMNS)


def station_days(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(STATION_DAYS_SCHEMA).parquet(f"{out}/station_days").select(
        "network", "station", "series", "day", "n_obs", "sum_value", "mean_value")


def daily(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(DAILY_SCHEMA).parquet(f"{out}/daily").select("network", "series", "day", "n_obs",
                                                                         "mean_value")
