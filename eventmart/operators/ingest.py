"""Routing of delivered events: valid rows, dead letters and event time.

The same functions serve the batch backfill and the streaming ingest, so a stream and a
backfill over the same rows land the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventmart.functions.columns import event_time, is_valid_event, utc_date
from eventmart.schema import BROKER_COLUMNS, EVENT_COLUMNS


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``ts`` (event_timestamp as a UTC instant) and ``event_date`` (its UTC date)."""
    return df.withColumns({"ts": event_time("event_timestamp")}).withColumn("event_date", utc_date("ts"))


def valid_events(df: DataFrame) -> DataFrame:
    """Rows with both user_id and cart_total, as landed raw events: 17 fields, ts, event_date.

    Repeats and redeliveries are kept; nothing is trimmed or case-folded.
    """
    return with_event_time(df.filter(is_valid_event()).select(*EVENT_COLUMNS))


def landed_events(df: DataFrame) -> DataFrame:
    """``valid_events`` with the broker position of each record, as the lake stores them."""
    return with_event_time(df.filter(is_valid_event()).select(*EVENT_COLUMNS, *BROKER_COLUMNS))


def dead_letters(df: DataFrame) -> DataFrame:
    """The exact complement of ``valid_events``: 17 fields and event_date, without ts."""
    routed = df.filter(~is_valid_event()).select(*EVENT_COLUMNS)
    return routed.withColumn("event_date", utc_date(event_time("event_timestamp")))
