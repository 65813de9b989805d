"""Session analytics over staged events.

Per-session facts that need no order (first event, counts, largest cart) are one
``groupBy("session_id")`` with map-side partial aggregation. Facts that depend on the order of
a session's events (running cart, next step, ordered funnel) follow (event_time, event_id) — a
total order, since event_id is unique in staging — through the bucketed helpers of
``operators.ordered``, so even a session holding a large share of all events is spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import MONEY, cents, line_value, seconds_between
from eventmart.operators.components import absorbed
from eventmart.operators.funnel import count_funnel, funnel_by_session_source
from eventmart.operators.ordered import in_buckets, neighbour_value, running_total, seen_before
from eventmart.operators.staging import earliest
from eventmart.schema import ADD_TO_CART, DROP, PURCHASE, VIEW_ITEM

EVENT_ORDER = ["event_time", "event_id"]


def _is(name: str) -> Column:
    return F.col("event_name") == name


def session_summary(staged: DataFrame) -> DataFrame:
    """One row per session: who and from where (earliest event), when, how long, steps, max cart."""
    per_session = staged.groupBy("session_id").agg(
        earliest(["user_id", "utm_source"]).alias("_first"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.count("*").alias("events"),
        F.count_if(_is(VIEW_ITEM)).alias("views"),
        F.count_if(_is(ADD_TO_CART)).alias("carts"),
        F.count_if(_is(PURCHASE)).alias("purchases"),
        F.max("cart_total").alias("_max_cart"),
    )
    return per_session.select(
        "session_id",
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.utm_source").alias("source"),
        "first_time", "last_time",
        seconds_between("first_time", "last_time").alias("duration_s"),
        "events", "views", "carts", "purchases",
        cents("_max_cart").cast("double").alias("max_cart"),
    )


def duration_percentiles(summary: DataFrame, slot_s: int = 60) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of session duration per source.

    Sessions are counted per slot of ``slot_s`` seconds first, which shows the slot that holds each
    rank. Only that slot's distinct durations are then put in order, so no task orders a source.
    """
    counts = (summary.groupBy("source", "duration_s").agg(F.count("*").alias("_n"))
              .withColumn("_slot", F.floor(F.col("duration_s") / slot_s)))
    of_source = Window.partitionBy("source")
    slots = counts.groupBy("source", "_slot").agg(F.sum("_n").alias("_n")).select(
        "source", "_slot", F.sum("_n").over(of_source).alias("sessions"),
        (F.sum("_n").over(of_source.orderBy("_slot")) - F.col("_n")).alias("_before"), "_n")
    holding = (slots.withColumn("_percent", F.explode(F.array(F.lit(50), F.lit(90))))
               .withColumn("_rank", F.ceil(F.col("sessions") * F.col("_percent") / 100) - F.col("_before"))
               .filter((F.col("_rank") > 0) & (F.col("_rank") <= F.col("_n")))
               .select(F.col("source").alias("_source"), F.col("_slot").alias("_at"), "sessions", "_percent", "_rank"))
    in_slot = Window.partitionBy("source", "_percent").orderBy("duration_s")
    reached = (counts.join(holding, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_slot") == F.col("_at")))
               .withColumn("_upto", F.sum("_n").over(in_slot)).filter(F.col("_upto") >= F.col("_rank")))
    return reached.groupBy("source").agg(
        F.max("sessions").alias("sessions"),
        F.min(F.when(F.col("_percent") == 50, F.col("duration_s"))).alias("median_s"),
        F.min(F.when(F.col("_percent") == 90, F.col("duration_s"))).alias("p90_s"),
    )


def approx_duration_percentiles(summary: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of session duration per source from a mergeable quantile
    sketch; rank error is about n / accuracy."""
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return summary.groupBy("source").agg(F.count("*").alias("sessions"), q.alias("_q")).select(
        "source", "sessions",
        F.col("_q")[0].cast("double").alias("median_s_est"),
        F.col("_q")[1].cast("double").alias("p90_s_est"),
    )


def _with_running_cart(staged: DataFrame, columns: Sequence[str]) -> DataFrame:
    line = F.when(_is(ADD_TO_CART), line_value()).otherwise(F.lit(0).cast(MONEY))
    lines = in_buckets(staged.select(*columns, line.alias("_line")), "session_id", EVENT_ORDER)
    return running_total(lines, "session_id", EVENT_ORDER, "_line", "_cart")


def running_cart_total(staged: DataFrame) -> DataFrame:
    """Each event with the session's running cart: add_to_cart lines (price * quantity, in
    cents) summed up to and including it. Never reset; 0 before the first add."""
    carts = _with_running_cart(staged, ["event_id", "session_id", "event_time"])
    return carts.select("event_id", "session_id", "event_time", F.col("_cart").cast("double").alias("running_cart"))


def cart_total_drift(staged: DataFrame) -> DataFrame:
    """Events whose reported cart_total (in cents) differs from the recomputed running cart."""
    carts = _with_running_cart(staged, ["event_id", "session_id", "event_time", "cart_total"]).select(
        "event_id", "session_id", cents("cart_total").alias("_reported"), F.col("_cart").alias("_recomputed"))
    return carts.filter(~F.col("_reported").eqNullSafe(F.col("_recomputed"))).select(
        "event_id", "session_id",
        F.col("_reported").cast("double").alias("reported"),
        F.col("_recomputed").cast("double").alias("recomputed"),
    )


def transitions(staged: DataFrame) -> DataFrame:
    """(from_event, to_event) per staged event; a session's last event goes to 'drop'."""
    steps = in_buckets(staged.select("session_id", "event_time", "event_id", "event_name"), "session_id", EVENT_ORDER)
    nxt = neighbour_value(steps, "session_id", EVENT_ORDER, "event_name", "to_event", step=1, default=F.lit(DROP))
    return nxt.select(F.col("event_name").alias("from_event"), "to_event")


def transition_matrix(staged: DataFrame) -> DataFrame:
    """Observed step-to-step transition counts and their share of the step's transitions.

    The share window runs over the aggregated matrix (steps squared rows), not over events.
    """
    counts = transitions(staged).groupBy("from_event", "to_event").agg(F.count("*").alias("transitions"))
    out_of = Window.partitionBy("from_event")
    return counts.withColumn("share", F.col("transitions") / F.sum("transitions").over(out_of))


def ordered_funnel(staged: DataFrame) -> DataFrame:
    """Sessions per source reaching view, then a cart after a view, then a purchase after such a cart.

    Steps count only in (event_time, event_id) order within the session.
    """
    steps = in_buckets(staged.select("session_id", "event_time", "event_id", "event_name", "utm_source")
                       .withColumn("_view", _is(VIEW_ITEM).cast("int")), "session_id", EVENT_ORDER)
    step1 = seen_before(steps, "session_id", EVENT_ORDER, "_view", "_viewed_before")
    cart_after_view = (_is(ADD_TO_CART) & (F.col("_viewed_before") == 1)).cast("int")
    step2 = seen_before(step1.withColumn("_cart", cart_after_view), "session_id", EVENT_ORDER, "_cart", "_carted_before")
    buy_after_cart = (_is(PURCHASE) & (F.col("_carted_before") == 1)).cast("int")
    per_session = step2.groupBy("session_id").agg(
        earliest(["utm_source"]).alias("_first"),
        F.max(_is(VIEW_ITEM).cast("int")).alias("has_view"),
        F.max("_cart").alias("has_cart"),
        F.max(buy_after_cart).alias("has_purchase"),
    ).withColumn("source", F.col("_first.utm_source"))
    return count_funnel(per_session, ["source"],
                        ["sessions", "reached_view", "reached_cart", "reached_purchase"], fold=False)


def cart_abandonment(staged: DataFrame) -> DataFrame:
    """Per session date: sessions with a cart, those without any purchase, and their cart value."""
    per_session = staged.groupBy("session_id").agg(
        F.to_date(F.min("event_time")).alias("session_date"),
        F.max(_is(ADD_TO_CART).cast("int")).alias("_cart"),
        F.max(_is(PURCHASE).cast("int")).alias("_buy"),
        F.max("cart_total").alias("_max_cart"),
    ).filter(F.col("_cart") == 1)
    abandoned = F.col("_buy") == 0
    daily = per_session.groupBy("session_date").agg(
        F.count("*").alias("cart_sessions"),
        F.count_if(abandoned).alias("abandoned"),
        F.sum(F.when(abandoned, cents("_max_cart"))).alias("_value"),
    )
    return daily.select(
        "session_date", "cart_sessions", "abandoned",
        (F.col("abandoned") / F.col("cart_sessions").cast("double")).alias("abandon_rate"),
        F.coalesce(F.col("_value"), F.lit(0).cast(MONEY)).cast("double").alias("abandoned_value"),
    )


def time_to_first_purchase(staged: DataFrame) -> DataFrame:
    """Per purchasing user: first event, first purchase and the seconds between them."""
    per_user = (staged.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.min("event_time").alias("first_seen"),
        F.min(F.when(_is(PURCHASE), F.col("event_time"))).alias("first_purchase"),
    ).filter(F.col("first_purchase").isNotNull()))
    return per_user.withColumn("seconds_to_purchase", seconds_between("first_seen", "first_purchase"))


def repeat_purchasers(staged: DataFrame) -> DataFrame:
    """Users whose purchases lie in at least two distinct sessions."""
    purchases = staged.filter(_is(PURCHASE) & F.col("user_id").isNotNull())
    per_user = purchases.groupBy("user_id", "session_id").agg(F.count("*").alias("_n"))
    return (per_user.groupBy("user_id").agg(F.count("*").alias("purchase_sessions"),
                                           F.sum("_n").alias("purchases"))
            .filter(F.col("purchase_sessions") >= 2))


def absorption_probability(matrix: DataFrame) -> DataFrame:
    """Probability that a session at each step reaches a purchase before dropping.

    Reads the transition matrix as a Markov chain whose states are step names plus 'drop',
    with 'purchase' and 'drop' absorbing. States that cannot reach a purchase get 0.
    """
    open_steps = matrix.where(~F.col("from_event").isin(PURCHASE, DROP))
    chain = open_steps.where(F.col("to_event") != DROP).select(
        F.col("from_event").alias("from_state"), F.col("to_event").alias("to_state"), "share")
    reached = absorbed(chain, PURCHASE).withColumnRenamed("from_state", "from_event")
    return open_steps.select("from_event").distinct().join(reached, "from_event", "left").select(
        "from_event", F.least(F.coalesce("chance", F.lit(0.0)), F.lit(1.0)).alias("p_purchase"))


def sampled_sessions(staged: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Staged events of a random sample of sessions, each kept with probability ``fraction``.

    The draw is a hash of (seed, session_id), so every event of a kept session is kept without
    a join, and sessions are drawn independently of each other and of their events.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("session_id")), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return staged.filter(draw < fraction)


def sampled_funnel_estimate(staged: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """The session-source funnel from a session sample, scaled up by 1 / ``fraction``."""
    scale = 1.0 / fraction
    sample = funnel_by_session_source(sampled_sessions(staged, fraction, seed))
    return sample.select(
        "source",
        (F.col("total_sessions") * scale).alias("total_sessions_est"),
        (F.col("sessions_with_views") * scale).alias("views_est"),
        (F.col("sessions_with_cart") * scale).alias("cart_est"),
        (F.col("sessions_with_purchase") * scale).alias("purchase_est"),
    )
