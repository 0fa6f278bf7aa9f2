"""Working tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerogap.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The rows are computed once, outlive lost executors, and have a known size,
    by which Spark then decides whether a join may broadcast them.
    """
    path = f"{job_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Let Spark send Python workers at most ``rows`` rows at a time, for this session.

    A batch is held by Spark and by the worker, and its answer again by both.
    At Spark's usual 10,000 rows, long texts take hundreds of megabytes that way.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, rows)
