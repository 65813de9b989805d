"""Revenue: per-minute windows, daily roll-ups, rankings, anomalies and reconciliation.

Money follows one rule everywhere: each amount is rounded to cents as an exact decimal and
summed exactly, then returned as double (``functions.columns.money_sum``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions.columns import (
    MINUTE_MS, MONEY_SUM, cents, floor_millis, is_valid_event, line_value, minute_start_ntz,
    money_sum,
)
from eventmart.operators.staging import session_sources
from eventmart.schema import PURCHASE


def revenue_purchases(delivered: DataFrame) -> DataFrame:
    """Valid purchase rows before deduplication: a redelivered purchase counts again."""
    return delivered.filter(is_valid_event() & (F.col("event_name") == PURCHASE))


def revenue_by_window(delivered: DataFrame) -> DataFrame:
    """Sum of purchase cart totals per user and epoch-aligned one-minute event-time window.

    No late row is dropped (batch). Output: window_start, window_end (UTC wall clock),
    user_id, total_revenue (double), event_date (date of window_start).
    """
    start_ms = floor_millis("event_timestamp", MINUTE_MS)
    sums = (revenue_purchases(delivered)
            .groupBy("user_id", start_ms.alias("_start_ms"))
            .agg(money_sum("cart_total").alias("total_revenue")))
    start = minute_start_ntz("_start_ms")
    return sums.select(
        start.alias("window_start"),
        (start + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        "user_id", "total_revenue",
        F.to_date(start).alias("event_date"),
    )


def revenue_by_user_day(staged_revenue: DataFrame) -> DataFrame:
    """Windows and exact revenue per user and date from staged revenue minutes (repeats count)."""
    return staged_revenue.groupBy("user_id", "event_date").agg(
        F.count("*").alias("windows"), money_sum("total_revenue").alias("revenue"))


def ranked(df: DataFrame, order: list, limit: int) -> DataFrame:
    """The first ``limit`` rows under ``order`` with a 1-based ``rank`` column.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of at most ``limit`` rows
    per partition; only those rows reach the single-partition numbering window.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def top_users_by_revenue(windows: DataFrame, limit: int = 100) -> DataFrame:
    """Users with the highest total windowed revenue; ties by user_id ascending."""
    totals = windows.groupBy("user_id").agg(
        F.sum(F.col("total_revenue").cast(MONEY_SUM)).cast("double").alias("revenue"))
    top = ranked(totals, [F.col("revenue").desc(), F.col("user_id").asc()], limit)
    return top.select(F.col("rank").cast("int"), "user_id", "revenue")


def top_products_by_purchases(staged: DataFrame, limit: int = 20) -> DataFrame:
    """Products with the most purchase events; ties by product_id ascending."""
    counts = (staged.filter((F.col("event_name") == PURCHASE) & F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count("*").alias("purchases")))
    top = ranked(counts, [F.col("purchases").desc(), F.col("product_id").asc()], limit)
    return top.select(F.col("rank").cast("int"), "product_id", "purchases")


def revenue_by_category_day(staged: DataFrame) -> DataFrame:
    """Purchases, units and item value per UTC date and the purchase's own category."""
    purchases = staged.filter(F.col("event_name") == PURCHASE)
    return purchases.groupBy("event_date", "category").agg(
        F.count("*").alias("purchases"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("long").alias("units"),
        F.sum(line_value()).cast("double").alias("item_value"),
    )


def daily_revenue_by_source(staged: DataFrame) -> DataFrame:
    """Purchases and cart-total revenue per date under the source of the purchasing session."""
    purchases = staged.filter(F.col("event_name") == PURCHASE).select("session_id", "event_date", "cart_total")
    keyed = purchases.join(session_sources(staged), "session_id", "inner")
    return keyed.groupBy("event_date", "source").agg(
        F.count("*").alias("purchases"), money_sum("cart_total").alias("revenue"))


def hourly_revenue(windows: DataFrame) -> DataFrame:
    """Exact revenue per UTC hour of window_start, for hours with any window."""
    return (windows.groupBy(F.date_trunc("hour", F.col("window_start")).cast("timestamp_ntz").alias("hour"))
            .agg(F.coalesce(F.sum(F.col("total_revenue").cast(MONEY_SUM)).cast("double"), F.lit(0.0)).alias("revenue")))


def revenue_anomaly_flags(windows: DataFrame, lookback_hours: int = 24, sigmas: float = 3.0) -> DataFrame:
    """Hours whose revenue is more than ``sigmas`` population deviations from the previous
    ``lookback_hours`` hours' mean. Hours without a full lookback are not judged.

    Hours without a window count 0. Where all hours before are 0 there is no deviation, so only
    the hours soon after one with revenue are judged, however long the gaps in between.
    """
    hours = hourly_revenue(windows)
    later = F.explode(F.sequence(F.lit(1), F.lit(lookback_hours))).alias("_later")
    before = (hours.select("hour", "revenue", later)
              .groupBy(F.expr("hour + make_dt_interval(0, _later)").alias("hour"))
              .agg(F.sort_array(F.collect_list("revenue")).alias("_seen")))
    first, last = hours.select(F.min("hour")).scalar(), hours.select(F.max("hour")).scalar()
    judged = (before.filter((F.col("hour") >= first + F.expr(f"make_dt_interval(0, {lookback_hours})")) & (F.col("hour") <= last))
              .withColumn("_prior", F.concat("_seen", F.array_repeat(F.lit(0.0), F.lit(lookback_hours) - F.size("_seen"))))
              .filter(F.array_min("_prior") != F.array_max("_prior")))

    def mean(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / lookback_hours

    stats = (judged.join(hours, "hour", "left").withColumn("mean_24h", mean(F.col("_prior")))
             .withColumn("sd_24h", F.sqrt(mean(F.transform("_prior", lambda x: (x - F.col("mean_24h")) * (x - F.col("mean_24h"))))))
             .select("hour", F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "mean_24h", "sd_24h"))
    return stats.filter(F.abs(F.col("revenue") - F.col("mean_24h")) > sigmas * F.col("sd_24h"))


def revenue_vs_purchases_reconcile(windows: DataFrame, staged: DataFrame) -> DataFrame:
    """User-minutes where windowed revenue and purchase facts disagree or only one side exists."""
    facts = (staged.filter(F.col("event_name") == PURCHASE)
             .groupBy("user_id", floor_millis(F.unix_millis("event_time"), MINUTE_MS).alias("_start_ms"))
             .agg(F.sum(cents("cart_total")).alias("_fact")))
    facts = facts.select(minute_start_ntz("_start_ms").alias("window_start"), "user_id", "_fact")
    stream = windows.select("window_start", "user_id", F.col("total_revenue").cast(MONEY_SUM).alias("_stream"))
    both = stream.join(facts, ["window_start", "user_id"], "full_outer")
    zero = F.lit(0).cast(MONEY_SUM)
    differs = (F.col("_stream").isNull() | F.col("_fact").isNull() | (F.col("_stream") != F.col("_fact")))
    return both.filter(differs).select(
        "window_start", "user_id",
        F.col("_stream").cast("double").alias("stream_revenue"),
        F.col("_fact").cast("double").alias("fact_revenue"),
        (F.coalesce("_stream", zero) - F.coalesce("_fact", zero)).cast("double").alias("difference"),
    )

