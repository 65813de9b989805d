"""Repair of dead letters from the rest of their session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import event_time, is_valid_event
from eventmart.operators.sessions import running_cart_total
from eventmart.operators.staging import copy_order, latest_per_key


def dead_events(delivered: DataFrame) -> DataFrame:
    """One row per event that only arrived without user_id or cart_total: its newest copy."""
    valid = delivered.filter(is_valid_event()).select("event_id")
    dead = latest_per_key(delivered.filter(~is_valid_event()), ["event_id"], copy_order())
    return dead.join(valid, "event_id", "left_anti").select(*delivered.columns)


def repaired_events(dead: DataFrame, staged: DataFrame) -> DataFrame:
    """``dead`` with the missing values filled in where the session tells them, and ``repaired``.

    * A missing user_id becomes the session's user if its staged events name exactly one.
    * A missing cart_total becomes the running cart at that event, over the session's staged and
      dead events.

    Values already present stay. An event without a session, or whose user stays unknown, keeps its
    original values and has ``repaired`` false.
    """
    lacking_user = dead.filter(F.col("user_id").isNull()).select("session_id")
    named = F.nullif(F.col("user_id"), F.lit(""))
    users = (staged.join(lacking_user, "session_id", "left_semi").groupBy("session_id")
             .agg(F.min(named).alias("_user"), F.max(named).alias("_other"))
             .filter(F.col("_user") == F.col("_other")).select("session_id", "_user"))

    needed = ["session_id", "event_id", "event_time", "event_name", "price", "quantity"]
    timed = dead.filter(F.col("session_id").isNotNull()).withColumn("event_time", event_time("event_timestamp"))
    lacking_cart = timed.filter(F.col("cart_total").isNull())
    events = staged.select(*needed).unionByName(timed.select(*needed))
    carts = (running_cart_total(events.join(lacking_cart.select("session_id"), "session_id", "left_semi"))
             .join(lacking_cart.select("event_id"), "event_id", "left_semi")
             .select("event_id", F.col("running_cart").cast("float").alias("_cart")))

    user = F.coalesce("user_id", "_user")
    repaired = F.col("session_id").isNotNull() & user.isNotNull()
    return (dead.join(users, "session_id", "left").join(carts, "event_id", "left")
            .withColumn("repaired", repaired)
            .withColumns({"user_id": F.when(repaired, user).otherwise(F.col("user_id")),
                          "cart_total": F.when(repaired, F.coalesce("cart_total", "_cart")).otherwise(F.col("cart_total"))})
            .select(*dead.columns, "repaired"))
