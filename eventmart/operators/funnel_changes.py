"""The conversion funnel kept up to date by differences.

A session counts for a traffic source if some client of it has an open user version with that
source. Instead of flags, the state keeps how many events lead there, so contributions can be taken
away again: by events that were replaced, and by user versions that were closed.

* ``client_sessions``: events, and events of each stage, per client and session;
* ``source_sessions``: the same per source and session, each event counted once for every open
  version that its client has with the source.

New events meet the current versions, changed versions meet the earlier events, and the sum of both
is what changes in ``source_sessions``. Neither step reads an event that was there before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.funnel import FUNNEL_COUNTS, STAGES

EVENTS = ["events", "views", "carts", "purchases"]
CLIENT_SESSION, SOURCE_SESSION = ["client_id", "session_id"], ["utm_source", "session_id"]
CLIENT_SESSIONS = f"client_id string, session_id string, {', '.join(f'{c} long' for c in EVENTS)}"
SOURCE_SESSIONS = f"utm_source string, session_id string, {', '.join(f'{c} long' for c in EVENTS)}"


def client_sessions(facts: DataFrame, replaced: DataFrame) -> DataFrame:
    """Differences in events per client and session: ``facts`` came, ``replaced`` went."""
    columns = [*CLIENT_SESSION, "event_name"]
    signed = facts.select(*columns, F.lit(1).alias("n")).union(replaced.select(*columns, F.lit(-1).alias("n")))
    counts = [F.lit(True), *(F.col("event_name") == name for name in STAGES.values())]
    return (signed.where("client_id IS NOT NULL AND session_id IS NOT NULL").groupBy(*CLIENT_SESSION)
            .agg(*[F.sum(F.when(counted, F.col("n")).otherwise(0)).alias(name) for name, counted in zip(EVENTS, counts)]))


def client_sources(versions: DataFrame) -> DataFrame:
    """Open user versions of each client and source, less closed ones."""
    number = F.when(F.col("valid_to").isNull(), 1).otherwise(-1)
    return versions.where("client_id IS NOT NULL").groupBy("client_id", "utm_source").agg(F.sum(number).alias("versions")).where("versions != 0")


def source_sessions(sessions: DataFrame, sources: DataFrame) -> DataFrame:
    """The events per source and session that clients' sessions and sources give together."""
    return sessions.join(sources, "client_id").select(*SOURCE_SESSION, *[(F.col(c) * F.col("versions")).alias(c) for c in EVENTS])


def changed_sources(new_sessions: DataFrame, old_sessions: DataFrame, sources: DataFrame, changed: DataFrame) -> DataFrame:
    """Differences in ``source_sessions``.

    ``new_sessions`` are differences, ``old_sessions`` those of all events before, which need not be added up; ``sources`` are of
    the current versions and ``changed`` their differences.
    """
    both = source_sessions(new_sessions, sources).union(source_sessions(old_sessions, changed))
    return (both.groupBy(*SOURCE_SESSION).agg(*[F.sum(c).alias(c) for c in EVENTS])
            .where(reduce(Column.__or__, [F.col(c) != 0 for c in EVENTS])))


def funnel_changes(funnel: DataFrame, before: DataFrame, changes: DataFrame) -> DataFrame:
    """The funnel after ``changes`` to ``source_sessions``, with the sessions that each source ``gained`` and ``lost``.

    ``funnel`` is the one before and ``before`` the state that it counts, or the differences that add up to it. Sources that lost all their sessions are in the
    result with 0.
    """
    # Sessions without changes add 0 below, so the state needs no search for changed ones: each row moves once.
    rows = before.select(*SOURCE_SESSION, *EVENTS, F.lit(False).alias("new")).union(changes.select(*SOURCE_SESSION, *EVENTS, F.lit(True).alias("new")))
    sessions = rows.repartition("session_id").groupBy(*SOURCE_SESSION).agg(
        *[F.sum(F.when(F.col("new") == new, F.col(c)).otherwise(0)).alias(f"{prefix}{c}") for new, prefix in ((False, ""), (True, "new_")) for c in EVENTS])

    def had(name: str) -> Column:
        return F.col(name) > 0

    def has(name: str) -> Column:
        return F.col(name) + F.col(f"new_{name}") > 0

    moved = sessions.select("utm_source", *[(has(e).cast("long") - had(e).cast("long")).alias(c) for e, c in zip(EVENTS, FUNNEL_COUNTS)],
                            (has("events") & ~had("events")).cast("long").alias("gained"), (had("events") & ~has("events")).cast("long").alias("lost"))
    kept = funnel.select("utm_source", *FUNNEL_COUNTS, F.lit(0).cast("long").alias("gained"), F.lit(0).cast("long").alias("lost"))
    summed = kept.union(moved).groupBy("utm_source").agg(*[F.sum(c).alias(c) for c in [*FUNNEL_COUNTS, "gained", "lost"]])
    return summed.where("total_sessions > 0 OR lost > 0")
