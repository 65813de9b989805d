"""Erasure of accounts: which sessions are theirs, and which rows remain.

Some events of an account lost their user id on the way. They are known by their session: if it
also has an event of the account, they go too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

USER, SESSION = "user", "session"
ERASED = "kind string, id string"


def _anonymous() -> Column:
    return F.coalesce("user_id", F.lit("")) == ""


def erased_ids(requests: DataFrame, events: DataFrame) -> DataFrame:
    """The requested ``user_id``s and the sessions in which ``events`` name them, as ``kind`` and ``id``.

    An empty or missing user_id is no account and erases nothing.
    """
    users = requests.filter(~_anonymous()).select("user_id").distinct()
    sessions = events.filter("session_id IS NOT NULL").join(users, "user_id", "left_semi").select("session_id").distinct()
    return users.select(F.lit(USER).alias("kind"), F.col("user_id").alias("id")).union(sessions.select(F.lit(SESSION), "session_id"))


def _matched(rows: DataFrame, erased: DataFrame, how: str) -> DataFrame:
    """Join by user, or by session for events without one, so that a single join finds both."""
    kind, key = F.lit(USER), F.col("user_id")
    if "session_id" in rows.columns:
        kind, key = F.when(_anonymous(), SESSION).otherwise(USER), F.when(_anonymous(), F.col("session_id")).otherwise(key)
    return rows.withColumns({"_kind": kind, "_id": key}).join(
        erased.toDF("_kind", "_id"), ["_kind", "_id"], how).select(*rows.columns)


def erased_rows(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """Rows that belong to ``erased`` ids; repeated rows are all there."""
    return _matched(rows, erased, "left_semi")


def remaining_rows(rows: DataFrame, erased: DataFrame) -> DataFrame:
    """The other rows, unchanged."""
    return _matched(rows, erased, "left_anti")
