"""Packing of the many small files that a stream leaves in a date-partitioned table.

A stream writes at least one file per micro-batch and date. Packing copies the rows of small files
into files of about the target size and then lists the small ones as replaced, all at once. Files that
are large enough are not read. The stream's own files and its log stay as they are, so it
may go on meanwhile, and a run that stops halfway changes nothing for readers.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.sources.lake import PACKED_ROWS, REPLACED_FILES, current_files, file_path, path_exists, publish_table, stored

TARGET_BYTES = 128 * 1024 * 1024


def filled_by_stream(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_spark_metadata")


def files_to_pack(spark: SparkSession, path: str, target_bytes: int) -> DataFrame:
    """Files below the target that have company on their date: ``event_date``, ``file`` and ``bin``.

    The files of a bin have about the target size together. Only names and sizes are read.
    """
    listed = [files.select("event_date", file_path().alias("file"), F.col("_metadata.file_size").alias("bytes"))
              for files in current_files(spark, path, spark.read.format("binaryFile").load)]
    smaller = F.sum("bytes").over(Window.partitionBy("event_date").orderBy("bytes", "file")) - F.col("bytes")
    binned = reduce(DataFrame.union, listed).where(F.col("bytes") < target_bytes).withColumn("bin", F.floor(smaller / target_bytes))
    company = F.count("*").over(Window.partitionBy("event_date", "bin"))
    return binned.withColumn("company", company).where("company > 1").select("event_date", "file", "bin")


def pack_small_files(spark: SparkSession, path: str, schema: StructType, target_bytes: int = TARGET_BYTES) -> int:
    """Pack the files below ``target_bytes`` of a table that a stream fills; returns how many were replaced."""
    if not filled_by_stream(spark, path):
        raise ValueError(f"{path} is not filled by a stream")
    small = stored(files_to_pack(spark, path, target_bytes), "files-to-pack")
    names = [r.file for r in small.select("file").collect()]
    if not names:
        return 0
    columns = schema.fieldNames()
    rows = reduce(DataFrame.union, [part.where(file_path().isin(names)).select(*columns, file_path().alias("file"))
                                    for part in current_files(spark, path, spark.read.schema(schema).parquet)])
    pack = f"p{uuid.uuid4().hex}"
    (rows.join(small.select("file", "bin"), "file").repartition("event_date", "bin").select(*columns)
     .write.partitionBy("event_date").parquet(f"{PACKED_ROWS.format(path)}/pack={pack}"))
    publish_table(small.select(F.lit(pack).alias("pack"), "file"), REPLACED_FILES.format(path))
    return len(names)
