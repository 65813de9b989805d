"""Incremental fact tables: rows above a high-water mark.

A load takes the staged rows strictly newer than the table's own mark (the greatest event_time it
holds, in epoch milliseconds), optionally minus a lookback. An incoming row replaces the row with the same event_id,
other incoming rows are added, and no row is ever deleted. An empty table means a full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.schema import FACT_EVENT_COLUMNS, FACT_PURCHASE_COLUMNS, PURCHASE


def event_facts(staged: DataFrame) -> DataFrame:
    """Event facts: every staged event with an event_id and a session."""
    return (staged.filter(F.col("event_id").isNotNull() & F.col("session_id").isNotNull())
            .select(*FACT_EVENT_COLUMNS))


def purchase_facts(staged: DataFrame) -> DataFrame:
    """Purchase facts: staged purchase events."""
    return staged.filter(F.col("event_name") == PURCHASE).select(*FACT_PURCHASE_COLUMNS)


def delivered_since(delivered: DataFrame, mark: int | None) -> DataFrame:
    """Delivered copies with event time strictly after ``mark``, filtered before deduplication.

    The stored milliseconds are compared as they are, so the scan skips row groups without later events.

    Exact for an incremental run: staging keeps each event's copy with the greatest event time,
    so an event whose winning copy is after the mark keeps that copy, and an event with no copy
    after the mark would be skipped by the mark anyway. The session filter still runs after
    deduplication, inside staging.
    """
    if mark is None:
        return delivered
    newer = delivered.filter(F.col("event_timestamp") > F.lit(mark))
    if "event_date" in delivered.columns:
        # Landed tables are partitioned by event_date: prune the partitions before the mark.
        newer = newer.filter(F.col("event_date") >= F.to_date(F.timestamp_millis(F.lit(mark))))
    return newer


def above(facts: DataFrame, mark: int | None) -> DataFrame:
    """Facts strictly after ``mark``; all of them without one."""
    return facts if mark is None else facts.filter(F.col("event_time") > F.timestamp_millis(F.lit(mark)))


def fact_differences(stored: DataFrame, full: DataFrame) -> DataFrame:
    """Events on which a stored fact table and a full load disagree: ``event_id``, ``event_time`` (of
    the full load, if it has the event) and ``problem``. Both have one row per event_id."""
    values = [c for c in full.columns if c != "event_id"]
    sides = [df.select("event_id", F.struct(*values).alias(side)) for df, side in ((stored, "old"), (full, "new"))]
    problem = F.when(F.col("old").isNull(), "missing").when(F.col("new").isNull(), "orphaned").otherwise("outdated")
    return (sides[0].join(sides[1], "event_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
            .select("event_id", F.coalesce("new.event_time", "old.event_time").alias("event_time"), problem.alias("problem")))
