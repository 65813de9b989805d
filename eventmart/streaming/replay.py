"""Replays a stored table as a topic: files that arrive in the order in which the broker got the rows."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL = ["kafka_ts", "kafka_partition", "kafka_offset"]
REPLAY_FILES = 8


def replay(df: DataFrame, folder: str, files: int = REPLAY_FILES) -> str:
    """Write ``df`` as ``files`` Parquet files in arrival order; file i arrives before file i+1."""
    spark = df.sparkSession
    ordered = df.repartitionByRange(files, *[F.col(c).asc_nulls_first() for c in ARRIVAL]).sortWithinPartitions(*ARRIVAL)
    ordered.write.parquet(folder)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(s.getPath().toString() for s in fs.listStatus(path) if s.getPath().getName().endswith(".parquet"))
    base = int(time.time() * 1000) - 10_000_000
    for i, p in enumerate(parts):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(p), base + i * 1000, -1)
    return folder
