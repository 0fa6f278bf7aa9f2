"""Parquet stores for the clean panel, holdout runs and fitted parameters.

Every write uses dynamic partition overwrite: a rerun replaces exactly the
partitions it writes (a day, a scenario) and leaves the rest alone,
which makes each job idempotent.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerogap.session import cut_lineage
from aerogap.sources.readings import PANEL_SCHEMA

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def write_partitioned(df: DataFrame, path: str, partition_by: list[str],
                      cluster: bool = True) -> None:
    """Overwrite only the partitions present in ``df``.

    With ``cluster`` the rows are first rebalanced on the partition columns:
    each output partition is written by one task as one file instead of one
    small file per upstream task, while adaptive execution still splits a
    partition that is too large for one task (a day of a very large feed, a
    network holding a third of the rows) and merges small ones.
    """
    out = df.hint("rebalance", *partition_by) if cluster else df
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def upsert(rows: DataFrame, path: str, key: str, version: str, bucket: str) -> None:
    """Merge ``rows`` into a stored table with one row per ``key``.

    Of a delivered and a stored row the later ``version`` stays, the delivered
    one if they are equal. Stored rows in the buckets that are written again
    are kept; other buckets are neither read nor written.
    """
    try:
        old = rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException as missing:  # the first delivery
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        write_partitioned(rows, path, [bucket])
        return
    both = rows.withColumn("_new", F.lit(True)).unionByName(
        old.join(rows.select(bucket).distinct(), bucket, "left_semi").withColumn("_new", F.lit(False)))
    latest = both.groupBy(key).agg(F.max_by(F.struct(*rows.columns), F.struct(version, "_new")).alias("r"))
    write_partitioned(cut_lineage(latest.select("r.*")), path, [bucket])


def write_clean_panel(clean: DataFrame, path: str) -> None:
    """Store the clean hourly panel partitioned by network and day.

    A later feed rewrites only the days of the networks that it delivers.
    """
    write_partitioned(clean, path, ["network", "day"])


def read_clean_panel(spark: SparkSession, path: str) -> DataFrame:
    """The stored clean panel.

    Spark looks for the files of a network's days with a task per day unless told
    otherwise; here each core gets one task with its share of the days.
    """
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(spark.sparkContext.defaultParallelism))
    try:
        panel = spark.read.schema(PANEL_SCHEMA).parquet(path)
    finally:
        spark.conf.set(LISTING_TASKS, before)
    return panel.select(
        "network", "station", "series", "ts", "day", "value", "reading_id", "loaded_at")


def write_splits(training: DataFrame, truth: DataFrame, path: str, key: str = "scenario") -> None:
    """Store the training rows and the hidden truth of a holdout run, each partitioned by ``key``.

    A rerun replaces only the scenarios (or requests) that it writes, so the
    training data of all others stays as it was.
    """
    write_partitioned(training, f"{path}/training", [key])
    write_partitioned(truth, f"{path}/truth", [key], cluster=False)


def read_split(spark: SparkSession, path: str, scenarios: list[str],
               part: str = "truth") -> DataFrame:
    """Rows of the chosen scenarios only; the scenario filter prunes partitions at the scan."""
    df = spark.read.parquet(f"{path}/{part}")
    return df.where(F.col("scenario").isin(list(scenarios)))


def write_fit(params: DataFrame, path: str, groups: list[str] | None = None) -> None:
    """Store the chosen parameter groups of each fit, partitioned by scenario."""
    if groups is not None:
        params = params.where(F.col("param").isin(list(groups)))
    write_partitioned(params, path, ["scenario"])
