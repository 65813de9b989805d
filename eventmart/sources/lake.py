"""The lake: date-partitioned raw tables and versioned tables on plain Parquet.

Parquet has no transactions, so a table that is rewritten as a whole is kept as numbered
version folders ``{table}/version-000001``; Spark's file committer writes ``_SUCCESS`` only
after every file of a version is in place, and readers always open the newest version that
has it. Readers therefore see the old or the new version, never a mix, and a failed write
leaves the previous version current. Old versions stay until an operator expires them.

A keyed table that grows is kept as runs: every load adds its own rows in a folder of their own
and touches nothing else (``add_run``). Readers resolve rows with the same key (``read_runs``).
After ``MOST_RUNS`` loads the resolved table is published as a version, and new runs follow it.

Raw landing tables are date-partitioned (``event_date=YYYY-MM-DD``) and are written with
dynamic partition overwrite, so re-landing the same input replaces the dates it touches
instead of appending copies.

A table that a stream fills keeps the stream's files. Packing (``eventmart.sources.packing``) puts
larger files beside them and lists the small ones that they replace; readers go by that list.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.session import new_run_dir

VERSION_PREFIX = "version-"
_VERSION = re.compile(r"version-(\d+)$")
SUCCESS = "_SUCCESS"
# Packed files of a table and the lists of files that they replace, in a folder beside the table's.
PACKED_ROWS, REPLACED_FILES = "{}-packed/rows", "{}-packed/replaced"
# Column of a keyed table with the number of the load that wrote the row.
RUN = "_run"
MOST_RUNS = 32


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _versions(spark: SparkSession, table_root: str) -> list[tuple[int, str, bool]]:
    fs, hpath = _fs(spark, table_root)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        match = _VERSION.match(name)
        if match:
            path = f"{table_root.rstrip('/')}/{name}"
            done = bool(fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}")))
            found.append((int(match.group(1)), path, done))
    return sorted(found)


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete version, or None for a table never written."""
    complete = [path for _, path, done in _versions(spark, table_root) if done]
    return complete[-1] if complete else None


def next_version(spark: SparkSession, table_root: str) -> str:
    """Path for a new version, numbered after every existing one (complete or not)."""
    found = _versions(spark, table_root)
    number = found[-1][0] + 1 if found else 1
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{number:06d}"


def publish_table(df: DataFrame, table_root: str, partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None) -> str:
    """Write ``df`` as the next version of a table and return its path.

    The write goes to a fresh folder; it becomes visible to ``read_current`` only when the
    committer has finished it, so a rebuild is atomic for readers.
    """
    spark = df.sparkSession
    path = next_version(spark, table_root)
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def read_current(spark: SparkSession, table_root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest complete version of a versioned table, or None when there is none."""
    path = current_version(spark, table_root)
    if path is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _runs(spark: SparkSession, table_root: str) -> tuple[str | None, str, list[str]]:
    """A keyed table's full version, the folder of the runs after it, and those runs."""
    full = current_version(spark, table_root)
    after = f"{table_root.rstrip('/')}/after-{full.rsplit('-', 1)[1] if full else '000000'}"
    return full, after, [path for _, path, done in _versions(spark, after) if done]


def stored_runs(spark: SparkSession, table_root: str) -> DataFrame | None:
    """All rows of a keyed table with their ``RUN``, replaced ones too; None if never written."""
    full, _, runs = _runs(spark, table_root)
    paths = [full, *runs] if full else runs
    return spark.read.parquet(*paths) if paths else None


def read_runs(spark: SparkSession, table_root: str, resolve: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """A keyed table; ``resolve`` turns all its rows into one row per key."""
    rows = stored_runs(spark, table_root)
    return None if rows is None else resolve(rows).drop(RUN)


def add_run(df: DataFrame, table_root: str, resolve: Callable[[DataFrame], DataFrame]) -> None:
    """Add the rows of one load to a keyed table. Only every ``MOST_RUNS``-th load rewrites it."""
    spark = df.sparkSession
    _, after, runs = _runs(spark, table_root)
    publish_table(df.withColumn(RUN, F.lit(len(runs) + 1)), after)
    if len(runs) + 1 >= MOST_RUNS:
        publish_table(read_runs(spark, table_root, resolve).withColumn(RUN, F.lit(0)), table_root)


def mark_complete(spark: SparkSession, path: str) -> None:
    """Write the ``_SUCCESS`` marker of a folder this job has finished writing."""
    fs, _ = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{SUCCESS}")
    if not fs.exists(marker):
        fs.create(marker, False).close()


def land_partitioned(df: DataFrame, path: str, partition_by: str = "event_date",
                     max_records_per_file: int | None = None) -> None:
    """Write ``df`` into a date-partitioned table, replacing only the partitions it contains.

    Rows are first rebalanced on the partition column: adaptive execution cuts each date into
    tasks of the advisory size, so a busy date is written by several tasks and a quiet one by
    one, instead of every input task writing a small file for every date it touches. Each
    replaced partition is swapped in by the committer when the job commits. The folder is then
    marked complete, as dynamic overwrite leaves no marker of its own.
    """
    writer = (df.hint("rebalance", partition_by).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic")
              .partitionBy(partition_by))
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    mark_complete(df.sparkSession, path)


def file_path() -> Column:
    """The file that a row is read from."""
    return F.col("_metadata.file_path")


def current_files(spark: SparkSession, path: str, load: Callable[[str], DataFrame]) -> list[DataFrame]:
    """What ``load`` reads of a table's own files and of the packed ones, without files that packing replaced.

    Like the file index of a scan, the names of replaced files are held on the driver."""
    lists = [done for _, done, complete in _versions(spark, REPLACED_FILES.format(path)) if complete]
    if not lists:
        return [load(path)]
    replaced = spark.read.schema("pack string, file string").parquet(*lists).collect()
    packed = load(PACKED_ROWS.format(path)).where(F.col("pack").isin(sorted({r.pack for r in replaced})))
    return [rows.where(~file_path().isin([r.file for r in replaced])) for rows in (load(path), packed)]


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a date-partitioned table; the partition column comes from the folder names."""
    parts = current_files(spark, path, spark.read.schema(schema).parquet)
    return parts[0] if len(parts) == 1 else reduce(DataFrame.union, [rows.select(*schema.fieldNames()) for rows in parts])


def landed_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """A date-partitioned table in its newest version, or as a stream fills it; None if missing."""
    if not path_exists(spark, path):
        return None
    return read_partitioned(spark, current_version(spark, path) or path, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to a fresh folder in the shared work folder and read back.

    Later steps then start from files that every executor can read, so losing an executor
    costs a task and not the steps before it.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
