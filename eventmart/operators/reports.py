"""Activity, delivery and catalogue reports.

Each report is a single aggregation (with map-side partial aggregation) or an aggregation
followed by a key join of already-aggregated sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions.columns import HOUR_MS, event_time, hour_start_ntz, is_valid_event, utc_date, utc_wall_clock
from eventmart.operators.ordered import in_buckets, neighbour_value
from eventmart.operators.staging import earliest
from eventmart.schema import PURCHASE, VIEW_ITEM

WEEK_DAYS = 7


def daily_active_users(staged: DataFrame) -> DataFrame:
    """Distinct users (non-null, '' counts), distinct sessions and events per UTC date."""
    return staged.groupBy("event_date").agg(
        F.countDistinct("user_id").alias("active_users"),
        F.countDistinct("session_id").alias("sessions"),
        F.count("*").alias("events"),
    )


def approx_distinct_users_by_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Daily distinct users from a HyperLogLog++ sketch with relative standard deviation ``rsd``."""
    return staged.groupBy("event_date").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_est"))


def hourly_event_counts(staged: DataFrame) -> DataFrame:
    """Staged events per UTC hour (wall clock) and event name."""
    return staged.groupBy(hour_start_ntz("event_time").alias("hour"), "event_name").agg(
        F.count("*").alias("events"))


def device_os_breakdown(staged: DataFrame) -> DataFrame:
    """Sessions, users and events per (device_category, os_browser); null is a value."""
    return staged.groupBy("device_category", "os_browser").agg(
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.count("*").alias("events"),
    )


def product_view_to_purchase(staged: DataFrame) -> DataFrame:
    """Per product: sessions that viewed it, sessions that bought it, and their ratio."""
    steps = (staged.filter(F.col("product_id").isNotNull()
                           & F.col("event_name").isin(VIEW_ITEM, PURCHASE))
             .groupBy("product_id", "session_id").agg(
                 F.max((F.col("event_name") == VIEW_ITEM).cast("int")).alias("_viewed"),
                 F.max((F.col("event_name") == PURCHASE).cast("int")).alias("_bought")))
    per_product = steps.groupBy("product_id").agg(
        F.sum("_viewed").cast("long").alias("viewing_sessions"),
        F.sum("_bought").cast("long").alias("purchasing_sessions"))
    return per_product.withColumn(
        "rate", F.when(F.col("viewing_sessions") > 0,
                       F.col("purchasing_sessions") / F.col("viewing_sessions").cast("double")))


def approx_top_products(staged: DataFrame, report_share: float = 0.0075, max_items: int = 10_000) -> DataFrame:
    """Heavily viewed products and their view counts from a frequent-items sketch.

    The sketch tracks ``max_items`` counters, so each estimate is within a small fraction of
    all views; products whose estimate reaches ``report_share`` of all views are reported.
    """
    views = staged.filter((F.col("event_name") == VIEW_ITEM) & F.col("product_id").isNotNull())
    k = int(1 / report_share) + 1
    sketch = views.agg(F.count("*").alias("_n"),
                       F.expr(f"approx_top_k(product_id, {k}, {max_items})").alias("_top"))
    items = sketch.select("_n", F.explode("_top").alias("_item"))
    return (items.filter(F.col("_item.count") >= F.col("_n") * report_share)
            .select(F.col("_item.item").alias("product_id"), F.col("_item.count").cast("long").alias("views_est")))


def cohort_retention_weekly(staged: DataFrame) -> DataFrame:
    """Users per first-active week (Monday, UTC) and week offset in which they were active."""
    weekly = (staged.filter(F.col("user_id").isNotNull())
              .select("user_id", F.date_trunc("week", "event_time").cast("date").alias("_week"))
              .distinct())
    first = weekly.groupBy("user_id").agg(F.min("_week").alias("cohort_week"))
    joined = weekly.join(first, "user_id")
    offsets = joined.select("cohort_week", (F.datediff("_week", "cohort_week") / WEEK_DAYS).cast("int").alias("week_offset"))
    return offsets.groupBy("cohort_week", "week_offset").agg(F.count("*").alias("users"))


def client_sharing_report(staged: DataFrame) -> DataFrame:
    """Clients seen with two or more distinct user accounts."""
    return (staged.filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("session_id").alias("sessions"),
        F.count("*").alias("events"),
    ).filter(F.col("users") >= 2))


def transaction_id_collisions(staged: DataFrame) -> DataFrame:
    """Transaction ids carried by more than one purchase event."""
    return (staged.filter((F.col("event_name") == PURCHASE) & F.col("transaction_id").isNotNull())
            .groupBy("transaction_id").agg(
                F.countDistinct("event_id").alias("events"),
                F.countDistinct("session_id").alias("sessions"),
                F.countDistinct("user_id").alias("users"))
            .filter(F.col("events") > 1))


def observed_price_changes(staged: DataFrame) -> DataFrame:
    """Each event whose price differs from the product's previous observed price.

    The previous price comes from windows over buckets of rows with their edges repaired, so a product that dominates the catalogue is not sorted in one task.
    """
    priced = in_buckets(
        staged.filter(F.col("product_id").isNotNull() & F.col("price").isNotNull())
        .select("product_id", "event_id", "event_time", "price"), "product_id", ["event_time", "event_id"])
    with_prev = neighbour_value(priced, "product_id", ["event_time", "event_id"], "price", "old_price", step=-1)
    with_prev = with_prev.select("product_id", "event_id", F.col("event_time").alias("changed_at"),
                                 "old_price", F.col("price").alias("new_price"))
    return with_prev.filter(F.col("old_price").isNotNull() & (F.col("old_price") != F.col("new_price")))


def first_touch_vs_current_source(staged: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Users by (first observed source, source of their single open version)."""
    first = (staged.filter(F.col("user_id").isNotNull()).groupBy("user_id")
             .agg(earliest(["utm_source"]).alias("_first"))
             .select("user_id", F.col("_first.utm_source").alias("first_source")))
    current = (dim_user.filter(F.col("valid_to").isNull()).groupBy("user_id")
               .agg(F.count("*").alias("_open"), F.max("utm_source").alias("current_source"))
               .filter(F.col("_open") == 1).drop("_open"))
    return (first.join(current, "user_id").groupBy("first_source", "current_source")
            .agg(F.count("*").alias("users")))


def purchase_price_vs_catalog(staged: DataFrame, product_history: DataFrame) -> DataFrame:
    """Each purchase with the product version valid at purchase time and its price.

    An equi-join on product_id with the validity interval as a residual filter; the history
    side holds a few versions per product. Purchases with no matching version keep a row.
    """
    purchases = staged.filter((F.col("event_name") == PURCHASE) & F.col("product_id").isNotNull()).select(
        "event_id", "product_id", F.col("price").alias("event_price"),
        utc_wall_clock("event_time").alias("_at"))
    versions = product_history.select(F.col("product_id").alias("_pid"), "valid_from", "valid_to",
                                      F.col("price").alias("_price"))
    matches = ((F.col("product_id") == F.col("_pid")) & (F.col("valid_from") <= F.col("_at"))
               & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to"))))
    joined = purchases.join(versions, matches, "left")
    return joined.groupBy("event_id", "product_id", "event_price").agg(
        F.count("_pid").alias("versions_matched"),
        F.max("_price").alias("_any_price"),
    ).select("event_id", "product_id", "event_price", "versions_matched",
             F.when(F.col("versions_matched") == 1, F.col("_any_price")).alias("catalog_price"))


def redelivery_report(delivered: DataFrame) -> DataFrame:
    """Per date of an event's first event time: events, redelivered events and extra copies."""
    per_event = delivered.groupBy("event_id").agg(F.count("*").alias("_rows"),
                                                 F.min("event_timestamp").alias("_first_ms"))
    return per_event.groupBy(utc_date(event_time("_first_ms")).alias("event_date")).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("_rows") > 1).alias("redelivered_events"),
        F.sum(F.col("_rows") - 1).cast("long").alias("extra_copies"),
    )


def late_arrival_report(delivered: DataFrame) -> DataFrame:
    """Per event date: rows, rows over 20 s and 1 h late at the broker, and the greatest lateness."""
    lateness = F.unix_millis("kafka_ts") - F.col("event_timestamp")
    return delivered.groupBy(utc_date(event_time("event_timestamp")).alias("event_date")).agg(
        F.count("*").alias("rows"),
        F.count_if(lateness > 20_000).alias("late_20s"),
        F.count_if(lateness > 3_600_000).alias("late_1h"),
        F.max(lateness).alias("max_lateness_ms"),
    )


def dead_letter_rate_by_hour(delivered: DataFrame) -> DataFrame:
    """Per UTC hour of event time: rows, dead letters and their share."""
    hour = utc_wall_clock(F.timestamp_millis(F.col("event_timestamp") - F.pmod("event_timestamp", F.lit(HOUR_MS))))
    counts = delivered.groupBy(hour.alias("hour")).agg(
        F.count("*").alias("rows"), F.count_if(~is_valid_event()).alias("dead_letters"))
    return counts.withColumn("rate", F.col("dead_letters") / F.col("rows").cast("double"))


def topic_partition_stats(delivered: DataFrame) -> DataFrame:
    """Per topic partition: messages, duplicate rows, offset range, gaps and broker time range."""
    per_offset = delivered.groupBy("kafka_partition", "kafka_offset").agg(
        F.count("*").alias("_rows"), F.min("kafka_ts").alias("_ts_lo"), F.max("kafka_ts").alias("_ts_hi"))
    stats = per_offset.groupBy("kafka_partition").agg(
        F.count("*").alias("messages"),
        F.sum("_rows").alias("_rows"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
        F.min("_ts_lo").alias("first_ts"),
        F.max("_ts_hi").alias("last_ts"),
    )
    return stats.select(
        "kafka_partition", "messages",
        (F.col("_rows") - F.col("messages")).alias("duplicate_rows"),
        "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("gaps"),
        "first_ts", "last_ts",
    )
