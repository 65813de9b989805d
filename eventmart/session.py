"""Session settings and the shared work folder.

All event times are UTC. Jobs pin the session time zone (``prepare_session``) so dates, hours
and wall-clock timestamps do not depend on where the driver runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

# Settings for sessions created by ``build_session``; ``prepare_session`` applies the per-job
# settings (``JOB_CONF``) to any session, including one created elsewhere.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "eventmart",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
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


# Settings every job applies to its session before building a plan: UTC times; joins
# broadcast only on sizes measured at run time (planning-time estimates come from file sizes,
# which understate decompressed data, so the static threshold is off and adaptive execution
# converts a join to a broadcast only when a side's shuffle output is measured below the
# limit); and JSON objects with a repeated key read as their last value, as JSON readers
# commonly do, instead of failing to parse. Times are written as microseconds, whose ranges Parquet
# keeps, so that later scans can skip row groups by time. Tables are read more often than written: zstd makes
# them smaller than the default. A task that writes a few dates keeps a file open for each, instead of
# sorting all its rows by date first.
JOB_CONF = {
    "spark.sql.session.timeZone": UTC,
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply ``JOB_CONF`` (UTC time zone, measured broadcasts, repeated JSON keys, sortable times); every job
    calls this first."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write their tables and checkpoints under.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh temporary folder, which is then recorded as its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running eventmart jobs")
    folder = tempfile.mkdtemp(prefix="eventmart-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder."""
    return f"{shared_dir(spark)}/{job}/run-{uuid.uuid4().hex}"
