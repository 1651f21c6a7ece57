"""Session construction and shared storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here assumes: UTC wall-clock for any displayed time,
# adaptive execution for runtime re-planning (partition coalescing, skew
# splitting, broadcast conversion from measured sizes) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}
#: Whether Spark deletes the shuffle files of a query when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "revsense", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    It comes from ``spark.checkpoint.dir`` (or the context's checkpoint
    directory). Jobs never fall back to a machine-local folder, because on a
    cluster other executors and restarted drivers must see the same files.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared, durable storage "
            "(HDFS, object store) before running jobs that write checkpoints")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared directory for one job run."""
    return f"{shared_dir(spark)}/revsense/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a table to shared storage and read it back, cutting the lineage.

    Later steps that read it several times start from the stored rows instead
    of recomputing them, and a lost executor costs a re-read, not a rerun.
    Nothing needs the shuffle files behind the table any more, so Spark deletes
    them as soon as it is written. Those of other actions go when the driver
    collects garbage, which is asked for; otherwise they could fill the disks.
    """
    spark = df.sparkSession
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.mode("overwrite").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    spark.sparkContext._jvm.System.gc()
    return spark.read.parquet(path)
