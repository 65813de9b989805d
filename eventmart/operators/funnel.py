"""Conversion funnels: sessions that viewed an item, added to cart and purchased.

Counting several distinct sessions per group (``COUNT(DISTINCT CASE ...)``) makes Catalyst
expand every row once per distinct aggregate. Instead, rows are first folded to one row per
(group, session) carrying 0/1 stage flags — a hash aggregate with map-side partial
aggregation — and the groups then count sessions and sum flags. The same two levels serve
every funnel variant.

The mart's attribution joins events to *current* user versions by client_id. Events are
folded to one row per (client, session) before that join, so the join shuffles sessions, not
events, and the user dimension (which grows with traffic) is never broadcast blindly:
adaptive execution turns the join into a broadcast only when the measured side is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.staging import earliest
from eventmart.schema import ADD_TO_CART, PURCHASE, VIEW_ITEM

# Stage flag columns and the event that sets each; begin_checkout is not a stage.
STAGES = {"has_view": VIEW_ITEM, "has_cart": ADD_TO_CART, "has_purchase": PURCHASE}
FUNNEL_COUNTS = ["total_sessions", "sessions_with_views", "sessions_with_cart", "sessions_with_purchase"]


def stage_flags() -> list[Column]:
    """Per-row 0/1 flags for each stage (aggregate them with max)."""
    return [F.max((F.col("event_name") == name).cast("int")).alias(flag) for flag, name in STAGES.items()]


def session_stages(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per (keys, session_id) with the session's stage flags."""
    return (events.filter(F.col("session_id").isNotNull())
            .groupBy(*keys, "session_id").agg(*stage_flags()))


def count_funnel(sessions: DataFrame, keys: Sequence[str], names: Sequence[str] = FUNNEL_COUNTS,
                 fold: bool = True) -> DataFrame:
    """Count sessions and stage flags per ``keys`` from rows of (keys, session_id, flags).

    Rows may repeat a (keys, session) pair (a session reached through two dimension rows);
    with ``fold`` the first level folds them, so each session counts once per group. Callers
    whose rows are already one per session pass ``fold=False`` to skip that shuffle.
    """
    folded = sessions
    if fold:
        folded = sessions.groupBy(*keys, "session_id").agg(
            *[F.max(flag).alias(flag) for flag in STAGES])
    total, views, carts, buys = names
    return folded.groupBy(*keys).agg(
        F.count("*").alias(total),
        F.sum("has_view").cast("long").alias(views),
        F.sum("has_cart").cast("long").alias(carts),
        F.sum("has_purchase").cast("long").alias(buys),
    )


def current_versions(dim_user: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Open versions (valid_to NULL) with a client, restricted to client_id and ``columns``."""
    return (dim_user.filter(F.col("valid_to").isNull() & F.col("client_id").isNotNull())
            .select("client_id", *columns))


def attributed_sessions(facts: DataFrame, dim_user: DataFrame, by: str = "utm_source",
                        event_keys: Sequence[str] = ()) -> DataFrame:
    """Sessions of facts joined to every open user version with the same non-null client_id.

    Returns (by, *event_keys, session_id, flags). Events whose client matches no open version
    drop out; a client on open versions of several users reaches each of their groups.
    """
    per_client = session_stages(facts.filter(F.col("client_id").isNotNull()),
                                ["client_id", *event_keys])
    current = current_versions(dim_user, [by])
    return per_client.join(current, "client_id", "inner").drop("client_id")


def conversion_funnel(facts: DataFrame, dim_user: DataFrame, by: str = "utm_source") -> DataFrame:
    """Funnel mart: distinct sessions per dimension attribute ``by`` (default utm_source).

    Stages are independent and unordered; no rates. Output: by, total_sessions,
    sessions_with_views, sessions_with_cart, sessions_with_purchase.
    """
    return count_funnel(attributed_sessions(facts, dim_user, by), [by])


def funnel_by_day(facts: DataFrame, dim_user: DataFrame, by: str = "utm_source") -> DataFrame:
    """The mart's funnel per UTC event date and ``by``; a session counts on each of its dates."""
    sessions = attributed_sessions(facts, dim_user, by, ["event_date"])
    return count_funnel(sessions, ["event_date", by]).select("event_date", by, *FUNNEL_COUNTS)


def funnel_by_session_source(staged: DataFrame) -> DataFrame:
    """Funnel attributing each session to the utm_source of its earliest event; no dimension join.

    One aggregation per session yields both its source and its stage flags.
    """
    sessions = (staged.filter(F.col("session_id").isNotNull())
                .groupBy("session_id")
                .agg(earliest(["utm_source"]).alias("_first"), *stage_flags())
                .withColumn("source", F.col("_first.utm_source")))
    return count_funnel(sessions, ["source"], fold=False)


def unattributed_events(facts: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Events the mart loses: client_id null or on no open user version. Per event_name."""
    current = current_versions(dim_user, []).distinct()
    lost = facts.join(current, "client_id", "left_anti")
    return lost.groupBy("event_name").agg(F.count("*").alias("events"),
                                          F.countDistinct("session_id").alias("sessions"))


def funnel_stage_rates(funnel: DataFrame, by: str = "utm_source") -> DataFrame:
    """Stage conversion rates of a funnel table; cart_to_purchase is null without carts."""
    total = F.col("total_sessions").cast("double")
    return funnel.select(
        by,
        (F.col("sessions_with_views") / total).alias("view_rate"),
        (F.col("sessions_with_cart") / total).alias("cart_rate"),
        (F.col("sessions_with_purchase") / total).alias("purchase_rate"),
        F.when(F.col("sessions_with_cart") > 0,
               F.col("sessions_with_purchase") / F.col("sessions_with_cart").cast("double"))
         .alias("cart_to_purchase"),
    )
