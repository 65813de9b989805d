"""Staging: one clean row per event, and typed revenue minutes.

``latest_per_key`` is the one top-1-per-key operator of the package. It is written as
``row_number() == 1`` over a window, which Catalyst plans as a partial ``WindowGroupLimit``
before the shuffle and a final one after it: each task keeps only its newest row per key
before anything moves, so a hot key (a kiosk account holding a tenth of all rows) ships one
row per task instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import event_time, is_valid_event, null_if_empty, utc_date
from eventmart.operators.keys import split_repeated
from eventmart.schema import STAGED_COLUMNS

# Which delivered copy of an event wins: newest event time, then newest broker time, then the
# highest partition and offset. Copies equal on all four are exact repeats.
def copy_order() -> list[Column]:
    return [F.col("event_timestamp").desc(), F.col("kafka_ts").desc(),
            F.col("kafka_partition").desc(), F.col("kafka_offset").desc()]

# Columns emptied to NULL in staging (exactly '', no trimming).
EMPTY_AS_NULL = ["product_id", "category", "transaction_id"]


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order_by`` (ties must be broken by the caller)."""
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def newest_copies(delivered: DataFrame, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The newest valid copy of each event_id, before the session filter."""
    return latest_per_key(delivered.filter(is_valid_event()), ["event_id"], order_by or copy_order())


def clean_staged(kept: DataFrame) -> DataFrame:
    """Drop events whose kept copy lacks a session and shape the staged columns."""
    cleaned = {c: null_if_empty(c) for c in EMPTY_AS_NULL}
    out = (kept.filter(F.col("session_id").isNotNull())
               .withColumn("event_time", event_time("event_timestamp")))
    out = out.withColumn("event_date", utc_date("event_time"))
    return out.select(*[cleaned.get(c, F.col(c)) for c in STAGED_COLUMNS])


def stage_events(delivered: DataFrame) -> DataFrame:
    """Staged events from delivered rows (clickstream with broker columns).

    Keeps the newest valid copy per event_id and then drops the event if that copy has no
    session: an older copy with a session does not stand in for it. Dead-lettered copies
    never compete. The session filter must stay after the dedup, or it would change which
    copy wins.
    """
    return clean_staged(newest_copies(delivered))


def kept_copies(copies: DataFrame) -> DataFrame:
    """The copy of each event that staging keeps, for a table that is written: events with one copy stay
    where they are read, and only copies of one event meet. It reads ``copies`` at once to find those."""
    several, single = split_repeated(copies, "event_id")
    return latest_per_key(several, ["event_id"], copy_order()).union(single)


def stage_once(delivered: DataFrame) -> DataFrame:
    """As ``stage_events``, with the few moved rows of ``kept_copies``."""
    return clean_staged(kept_copies(delivered.filter(is_valid_event())))


def stage_revenue(revenue_minutes: DataFrame) -> DataFrame:
    """Landed revenue minutes with a user; the partition text becomes a date. Repeats stay."""
    return (revenue_minutes.filter(F.col("user_id").isNotNull())
            .select("window_start", "window_end", "user_id", "total_revenue",
                    F.try_to_date(F.col("event_date"), "yyyy-MM-dd").alias("event_date")))


def earliest(columns: Sequence[str], order: Sequence[str] = ("event_time", "event_id")) -> Column:
    """Aggregate: a struct of ``columns`` from the row with the least ``order`` values.

    Used inside ``groupBy(...).agg`` it folds each group map-side (partial aggregation), so a
    first-event lookup costs one aggregation instead of a window over every row.
    """
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(c) for c in columns]))


def latest(columns: Sequence[str], order: Sequence[str] = ("event_time", "event_id")) -> Column:
    """Aggregate: a struct of ``columns`` from the row with the greatest ``order`` values."""
    return F.max(F.struct(*[F.col(c) for c in order], *[F.col(c).alias(c) for c in columns]))


def session_sources(staged: DataFrame) -> DataFrame:
    """session_id and ``source``, the utm_source of the session's earliest staged event."""
    first = staged.groupBy("session_id").agg(earliest(["utm_source"]).alias("_first"))
    return first.select("session_id", F.col("_first.utm_source").alias("source"))
