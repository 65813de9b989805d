"""Erase accounts from a lake and build its warehouse again from what remains.

The lake's tables are cleared one after the other. Each gets a new version, so readers see the old
or the new one, never a mix. What is to be erased is stored before the first table changes: a
run that was stopped can be started again and still knows the sessions of rows that are gone.

Old versions, and the warehouse before, still hold the erased rows until an operator expires them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.erasure import ERASED, erased_ids, erased_rows, remaining_rows
from eventmart.operators.keys import MOST_BROADCAST, small
from eventmart.plans.common import SNAPSHOT_AS_OF
from eventmart.plans.lake import DEAD_LETTERS, RAW_EVENTS
from eventmart.plans.schedule import lake_funnel
from eventmart.schema import DEAD_LETTER_SCHEMA, LANDED_EVENT_SCHEMA, REVENUE_MINUTES_SCHEMA, USER_HISTORY_SCHEMA
from eventmart.session import prepare_session
from eventmart.sources.lake import landed_table, path_exists, publish_table, read_current
from eventmart.sources.packing import filled_by_stream

REVENUE, USERS = "revenue_minutes", "user_history"
# Schema of each table with accounts, and the column that dates its rows.
TABLES = {
    RAW_EVENTS: (LANDED_EVENT_SCHEMA, "event_date"),
    DEAD_LETTERS: (DEAD_LETTER_SCHEMA, "event_date"),
    REVENUE: (REVENUE_MINUTES_SCHEMA, "window_start"),
    USERS: (USER_HISTORY_SCHEMA, "valid_from"),
}
PENDING = "erasures"


def cleared(rows: DataFrame, erased: DataFrame, count: int, dated: str) -> DataFrame:
    """The rows to write a table anew with, without those of the ``count`` ids of ``erased``.

    A few ids go to every task. Rows then stay where they are read, and a date keeps about as many files as it had."""
    remaining = remaining_rows(rows, small(erased, count))
    return remaining.hint("rebalance", dated) if dated == "event_date" and count > MOST_BROADCAST else remaining


def _clear(spark: SparkSession, lake: str, name: str, erased: DataFrame) -> DataFrame | None:
    """Clear one table; returns its rows and the removed ones per date, None if the table is missing."""
    schema, dated = TABLES[name]
    before = landed_table(spark, f"{lake}/{name}", schema)
    if before is None:
        return None
    after, count = before, erased.count()
    if not erased_rows(before, small(erased, count)).isEmpty():
        publish_table(cleared(before, erased, count, dated), f"{lake}/{name}", partition_by=[dated] if dated == "event_date" else None)
        after = landed_table(spark, f"{lake}/{name}", schema)
    date = F.to_date(dated).alias("date")
    both = before.select(date, F.lit(1).alias("n"), F.lit(1).alias("left")).union(after.select(date, F.lit(0), F.lit(-1)))
    return both.groupBy("date").agg(F.sum("n").alias("rows"), F.sum("left").alias("removed")).select(F.lit(name).alias("table_name"), "*")


def erase_users(spark: SparkSession, lake: str, requests: DataFrame, warehouse: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Erase the accounts of ``requests`` (user_id) from every table of a lake, with their events that lost the user id.

    Staged events, user dimension, facts and funnel are then built from what remains in ``warehouse``, which must
    be a new folder. Returns ``table_name``, ``date``, ``rows`` before the run and ``removed`` ones. A second run removes
    nothing, and one after a stop removes the rest.
    """
    prepare_session(spark)
    for name in (RAW_EVENTS, DEAD_LETTERS):
        if filled_by_stream(spark, f"{lake}/{name}"):
            raise ValueError(f"{lake}/{name} is filled by a stream; erase from a lake that is landed in batches")
    if path_exists(spark, warehouse):
        raise ValueError(f"{warehouse} exists; the warehouse is built anew, as an old one holds erased rows")
    events = [landed_table(spark, f"{lake}/{name}", TABLES[name][0]) for name in (RAW_EVENTS, DEAD_LETTERS)]
    named = reduce(DataFrame.union, [rows.select("session_id", "user_id") for rows in events if rows is not None])
    found, stopped = erased_ids(requests, named), read_current(spark, f"{lake}/{PENDING}")
    publish_table(found if stopped is None else found.union(stopped).distinct(), f"{lake}/{PENDING}")
    erased = read_current(spark, f"{lake}/{PENDING}")
    cleared = [_clear(spark, lake, name, erased) for name in TABLES]
    publish_table(spark.createDataFrame([], ERASED), f"{lake}/{PENDING}")

    users = landed_table(spark, f"{lake}/{USERS}", USER_HISTORY_SCHEMA)
    lake_funnel(spark, lake, spark.createDataFrame([], USER_HISTORY_SCHEMA) if users is None else users, warehouse, as_of)
    return reduce(DataFrame.union, [rows for rows in cleared if rows is not None])
