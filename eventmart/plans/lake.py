"""Lake jobs: land the clickstream as date-partitioned raw tables, compact them, count them
and plan their storage classes.

The landed tables live under one lake folder:

* ``raw_events/version-N/event_date=YYYY-MM-DD``   valid events (17 fields, broker position, ts)
* ``dead_letters/version-N/event_date=YYYY-MM-DD`` events lacking user_id or cart_total

Landing writes into the current version with dynamic partition overwrite, so a rerun
replaces the dates it carries. Compaction writes a complete new version and readers switch
to it only once it is committed.

The streaming ingest keeps its tables in the same folders without versions, under its own log of
committed files. The readers here open both kinds; a batch landing needs a lake of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventmart.functions.columns import event_time, utc_date
from eventmart.operators.ingest import dead_letters, landed_events
from eventmart.operators.redrive import dead_events, repaired_events
from eventmart.operators.staging import stage_events
from eventmart.plans.common import RETENTION_AS_OF, delivered
from eventmart.schema import DEAD_LETTER_SCHEMA, LANDED_EVENT_SCHEMA, RAW_EVENT_SCHEMA, RAW_REVENUE_SCHEMA
from eventmart.session import new_run_dir
from eventmart.sources.lake import (
    current_version, land_partitioned, next_version, publish_table, read_partitioned, stored,
)
from eventmart.sources.packing import filled_by_stream, pack_small_files

RAW_EVENTS = "raw_events"
DEAD_LETTERS = "dead_letters"
COMPACT_FILE_ROWS = 100_000

# Storage classes by age in days, oldest threshold first.
STORAGE_CLASSES = [(750, "expired"), (90, "archive"), (30, "infrequent"), (0, "standard")]


def _stored_version(spark: SparkSession, lake: str, table: str) -> str:
    """Folder to read a table from: its newest version, or the table folder that a stream fills."""
    return current_version(spark, f"{lake}/{table}") or f"{lake}/{table}"


def _landing_version(spark: SparkSession, lake: str, table: str) -> str:
    if filled_by_stream(spark, f"{lake}/{table}"):
        raise ValueError(f"{lake}/{table} is filled by a stream; land batches in another lake")
    return current_version(spark, f"{lake}/{table}") or next_version(spark, f"{lake}/{table}")


def emptied_dates(dates: DataFrame, landed: DataFrame) -> DataFrame:
    """Those of ``dates`` without a row in ``landed``. The dates are folded before they meet, as a join
    of rows would sort all those of a date in one task."""
    return dates.join(landed.select("event_date").distinct(), "event_date", "left_anti")


def _clear_emptied_dates(spark: SparkSession, lake: str, table: str, schema: StructType,
                         dates: DataFrame, landed: DataFrame) -> None:
    """Drop ``dates`` that have no row in ``landed`` from a table, as a new version.

    Overwriting by partition can't empty a date. That is rare, so only then is the rest rewritten.
    """
    emptied = emptied_dates(dates, landed)
    current = read_partitioned(spark, _stored_version(spark, lake, table), schema)
    if not current.select("event_date").distinct().join(emptied, "event_date", "left_semi").isEmpty():
        publish_table(current.join(emptied, "event_date", "left_anti").hint("rebalance", "event_date"),
                      f"{lake}/{table}", partition_by=["event_date"])


def land_events(rows: DataFrame, lake: str) -> tuple[str, str]:
    """Land delivered rows as raw events and dead letters; returns the two table paths.

    Exactly the event_date partitions present in ``rows`` are replaced, in both tables, so landing
    the same rows twice stores them once.
    """
    spark = rows.sparkSession
    dates = rows.select(utc_date(event_time("event_timestamp")).alias("event_date")).distinct()
    for table, schema, landed in ((RAW_EVENTS, LANDED_EVENT_SCHEMA, landed_events(rows)),
                                  (DEAD_LETTERS, DEAD_LETTER_SCHEMA, dead_letters(rows))):
        land_partitioned(landed, _landing_version(spark, lake, table))
        _clear_emptied_dates(spark, lake, table, schema, dates, landed)
    return _stored_version(spark, lake, RAW_EVENTS), _stored_version(spark, lake, DEAD_LETTERS)


def read_raw_events(spark: SparkSession, lake: str) -> DataFrame:
    """The current landed raw events; event_date comes from the partition folders."""
    return read_partitioned(spark, _stored_version(spark, lake, RAW_EVENTS), RAW_EVENT_SCHEMA)


def read_landed_events(spark: SparkSession, lake: str) -> DataFrame:
    """The landed raw events with their broker position."""
    return read_partitioned(spark, _stored_version(spark, lake, RAW_EVENTS), LANDED_EVENT_SCHEMA)


def read_dead_letters(spark: SparkSession, lake: str) -> DataFrame:
    return read_partitioned(spark, _stored_version(spark, lake, DEAD_LETTERS), DEAD_LETTER_SCHEMA)


def read_raw_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Revenue windows landed by the stream (date-partitioned), with the date from the folders."""
    return read_partitioned(spark, path, RAW_REVENUE_SCHEMA)


def compact_events(spark: SparkSession, lake: str, max_rows_per_file: int = COMPACT_FILE_ROWS) -> DataFrame:
    """Rewrite the landed raw events as a new version with bounded files per event_date.

    A rebalance on event_date lets adaptive execution give each date as many tasks as its
    size needs (a hot date is split, small dates are packed), and ``maxRecordsPerFile`` caps
    every file. No row is added, dropped or changed. In a lake that a stream fills, only small files
    are packed, by their size.
    """
    table_root = f"{lake}/{RAW_EVENTS}"
    if filled_by_stream(spark, table_root):
        pack_small_files(spark, table_root, LANDED_EVENT_SCHEMA)
        return read_raw_events(spark, lake)
    current = read_landed_events(spark, lake)
    rewritten = current.hint("rebalance", "event_date")
    path = publish_table(rewritten, table_root, partition_by=["event_date"], max_records_per_file=max_rows_per_file)
    return read_partitioned(spark, path, RAW_EVENT_SCHEMA)


def feed_back(repaired: DataFrame, lake: str) -> None:
    """Append repaired events to the raw events of their date and take them out of the dead letters.

    Events that the raw events already hold are left out, so a repeated or resumed run adds nothing
    twice. Only dates with repaired events are searched for them.
    """
    spark = repaired.sparkSession
    events = landed_events(repaired)
    there = read_raw_events(spark, lake).select("event_id", "event_date")
    new = events.join(there, ["event_id", "event_date"], "left_anti").select(*LANDED_EVENT_SCHEMA.fieldNames())
    new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(
        _landing_version(spark, lake, RAW_EVENTS))
    remaining = read_dead_letters(spark, lake).join(repaired.select("event_id"), "event_id", "left_anti")
    publish_table(remaining.select(*DEAD_LETTER_SCHEMA.fieldNames()).hint("rebalance", "event_date"),
                  f"{lake}/{DEAD_LETTERS}", partition_by=["event_date"])


def storage_class(age_days: str = "age_days"):
    """Storage class for an age in days."""
    expr = None
    for threshold, name in STORAGE_CLASSES:
        expr = (F.when(F.col(age_days) >= threshold, name) if expr is None
                else expr.when(F.col(age_days) >= threshold, name))
    return expr.otherwise("standard")


def partition_counts(spark: SparkSession, lake: str) -> DataFrame:
    """Valid rows and dead letters per landed event_date."""
    valid = read_raw_events(spark, lake).groupBy("event_date").agg(F.count("*").alias("valid_rows"))
    letters = read_dead_letters(spark, lake).groupBy("event_date").agg(F.count("*").alias("dead_letters"))
    both = valid.join(letters, "event_date", "full_outer")
    return both.select("event_date", F.coalesce("valid_rows", F.lit(0)).alias("valid_rows"),
                       F.coalesce("dead_letters", F.lit(0)).alias("dead_letters"))


def retention(spark: SparkSession, lake: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    """Each landed event_date with its rows, age at ``as_of`` and storage class. Moves nothing."""
    per_date = read_raw_events(spark, lake).groupBy("event_date").agg(F.count("*").alias("rows"))
    aged = per_date.withColumn("age_days", F.datediff(F.lit(as_of).cast("date"), "event_date"))
    return aged.withColumn("storage_class", storage_class())


# ---------------------------------------------------------------- jobs over the input tables

def backfill_raw_events(spark: SparkSession, root: str) -> DataFrame:
    """Land the whole clickstream in a new lake and return the landed raw events."""
    lake = new_run_dir(spark, "lake")
    land_events(delivered(spark, root), lake)
    return read_raw_events(spark, lake)


def compact_raw_partitions(spark: SparkSession, root: str) -> DataFrame:
    """Land the clickstream, compact the raw events and return the compacted table."""
    lake = new_run_dir(spark, "lake")
    land_events(delivered(spark, root), lake)
    return compact_events(spark, lake)


def redrive_dead_letters(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Repair dead letters from the rest of their session and feed them back into the raw events.

    Returns one row per dead event, repaired or not. Without ``lake``, a new one is landed first.
    """
    rows = delivered(spark, root)
    if lake is None:
        lake = new_run_dir(spark, "lake")
        land_events(rows, lake)
    dead = stored(repaired_events(dead_events(rows), stage_events(rows)), "repaired_events")
    feed_back(dead.filter("repaired"), lake)
    return dead.select("event_id", "session_id", "user_id", "cart_total", "repaired")


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Land the clickstream and count valid rows and dead letters per landed event_date."""
    lake = new_run_dir(spark, "lake")
    land_events(delivered(spark, root), lake)
    return partition_counts(spark, lake)


def retention_plan(spark: SparkSession, root: str, as_of: str = RETENTION_AS_OF) -> DataFrame:
    """Land the clickstream and give each event_date partition its rows, age and storage class."""
    lake = new_run_dir(spark, "lake")
    land_events(delivered(spark, root), lake)
    return retention(spark, lake, as_of)
