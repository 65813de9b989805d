"""Audience sizes over any span of days, from stored daily sketches.

A day's summary holds three sketches of user ids: active users, those who filled a cart and those
who bought. Sketches of several days combine without counting a user twice, and one can be taken
from another, so a span is answered from its days' summaries alone. Below some thousands of users
the counts are exact; the error grows to under 1 % (standard deviation) of the users compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.schema import ADD_TO_CART, PURCHASE

SKETCH_BITS = 14
SPANS = (7, 28)
SETS = ["active", "carts", "buyers"]


def daily_audience(staged: DataFrame) -> DataFrame:
    """``event_date`` and its sketches. The empty user id is a user like others."""
    # Sketches pass over empty text, so they get its hash.
    user = F.xxhash64("user_id")
    users = [user, F.when(F.col("event_name") == ADD_TO_CART, user), F.when(F.col("event_name") == PURCHASE, user)]
    return (staged.where("user_id IS NOT NULL").groupBy("event_date")
            .agg(*[F.theta_sketch_agg(c, F.lit(SKETCH_BITS)).alias(name) for c, name in zip(users, SETS)]))


def audience_sizes(days: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """For every date of ``days`` and every span ending there: estimated active users, users with a
    cart, and users with a cart but no purchase in the span."""
    ends = days.select(F.col("event_date").alias("end_date"))
    spread = days.withColumn("days", F.explode(F.array(*map(F.lit, spans))))
    # A day counts for the spans that end on it or up to days - 1 later.
    spread = spread.withColumn("end_date", F.explode(F.transform(F.sequence(F.lit(0), F.col("days") - 1), lambda k: F.date_add("event_date", k))))
    joined = (spread.join(ends, "end_date", "left_semi").groupBy("end_date", "days")
              .agg(*[F.theta_union_agg(name, F.lit(SKETCH_BITS)).alias(name) for name in SETS]))
    lost = F.theta_difference("carts", "buyers")
    return joined.select("end_date", "days", *[F.theta_sketch_estimate(sketch).cast("double").alias(name) for sketch, name in (
        ("active", "active_users"), ("carts", "cart_users"), (lost, "lost_cart_users"))])
