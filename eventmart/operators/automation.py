"""Crawlers and scripts: sessions with more events within a minute than a person makes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUSY_EVENTS = 60
BUSY_SECONDS = 60


def _pairs() -> Column:
    """The two pairs of neighbouring slots that a slot belongs to, each named by its first slot."""
    return F.explode(F.array(F.col("_slot") - 1, F.col("_slot"))).alias("_pair")


def automated_sessions(staged: DataFrame, events: int = BUSY_EVENTS, seconds: int = BUSY_SECONDS) -> DataFrame:
    """session_id of each session with at least ``events`` events in some span of ``seconds``.

    The span includes its start and not its end. Time is cut into slots of that length, so a span
    touches at most two neighbours. A slot that holds ``events`` events settles its session by a
    count alone. Only pairs of smaller slots that reach ``events`` together are looked at event
    by event, and they hold fewer than twice as many, however busy the session is.
    """
    span = seconds * 1000
    times = (staged.select("session_id", F.unix_millis("event_time").alias("_at"))
             .withColumn("_slot", F.floor(F.col("_at") / span)))
    slots = times.groupBy("session_id", "_slot").agg(F.count("*").alias("_n"))
    full = slots.filter(F.col("_n") >= events).select("session_id")
    close = (slots.select("session_id", "_n", _pairs()).groupBy("session_id", "_pair")
             .agg(F.sum("_n").alias("_both"), F.max("_n").alias("_most"))
             .filter((F.col("_both") >= events) & (F.col("_most") < events)).select("session_id", "_pair"))
    in_order = Window.partitionBy("session_id", "_pair").orderBy("_at")
    straddling = (times.select("session_id", "_at", _pairs()).join(close, ["session_id", "_pair"], "left_semi")
                  .withColumn("_first", F.lag("_at", events - 1).over(in_order))
                  .filter(F.col("_at") - F.col("_first") < span).select("session_id"))
    return full.unionByName(straddling).distinct()


def split_automated(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events of people's sessions, events of automated sessions)."""
    automated = automated_sessions(staged)
    return (staged.join(automated, "session_id", "left_anti").select(*staged.columns),
            staged.join(automated, "session_id", "left_semi").select(*staged.columns))
