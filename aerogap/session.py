"""Session settings and storage helpers shared by every job.

Jobs never pick a machine-local folder on a cluster: intermediate tables and
streaming state live under the shared folder named by ``spark.checkpoint.dir``.
Only a local-mode session without that setting gets a private temporary folder,
which is what tests and single-machine runs need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast decisions, partition coalescing, skew-join splitting).
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "aerogap",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master.startswith("local") and not master.startswith("local-cluster")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. When it is unset, a local-mode session
    gets a fresh private folder (and the setting is filled in with it); a
    cluster session must name one, since a folder on one machine is not
    visible to the executors of another.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="aerogap-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def job_dir(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared folder for one job's outputs.

    With ``fresh`` each call gets a new sub-folder, so reruns never read state
    left behind by an unrelated earlier run.
    """
    base = f"{shared_dir(spark)}/{name}"
    if fresh:
        base = f"{base}/{uuid.uuid4().hex[:12]}"
    if base.startswith("/") and _is_local(spark):
        os.makedirs(base, exist_ok=True)
    return base


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and start a new lineage.

    Reliable checkpoints survive the loss of any executor, unlike cached or
    locally checkpointed blocks. Writing a checkpoint runs the plan a second
    time after the eager count, so the rows are kept (memory, spilling to
    disk) just for the span of the write and released once the files exist.
    """
    shared_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()
