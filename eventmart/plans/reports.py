"""Report jobs over the staged events and the landed revenue.

Each job reads the input tables under ``root``, stages them and returns its report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import funnel, history, identity, reports, revenue, sessions
from eventmart.operators.history import user_version_churn as _churn
from eventmart.operators.staging import stage_events
from eventmart.plans.common import delivered, staged_events, staged_revenue, user_dimension
from eventmart.sources.tables import read_product_history, read_user_history


# ---------------------------------------------------------------- funnels

def conversion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Funnel mart by the current user version's traffic source."""
    staged = staged_events(spark, root)
    return funnel.conversion_funnel(staged, user_dimension(spark, root, staged))


def funnel_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The mart's funnel per UTC event date and current-version traffic source; a session counts on each of its dates."""
    staged = staged_events(spark, root)
    return funnel.funnel_by_day(staged, user_dimension(spark, root, staged))


def funnel_by_device(spark: SparkSession, root: str) -> DataFrame:
    """The mart's funnel grouped by the device category of users' current versions."""
    staged = staged_events(spark, root)
    return funnel.conversion_funnel(staged, user_dimension(spark, root, staged), by="device_category")


def funnel_stage_rates(spark: SparkSession, root: str) -> DataFrame:
    """Stage conversion rates of the funnel mart per traffic source."""
    return funnel.funnel_stage_rates(conversion_funnel(spark, root))


def unattributed_events(spark: SparkSession, root: str) -> DataFrame:
    """Events the funnel mart loses because their client matches no current user version."""
    staged = staged_events(spark, root)
    return funnel.unattributed_events(staged, user_dimension(spark, root, staged))


def funnel_by_session_source(spark: SparkSession, root: str) -> DataFrame:
    """Funnel with each session under the source of its earliest event, without the user dimension."""
    return funnel.funnel_by_session_source(staged_events(spark, root))


def ordered_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Sessions per source that viewed, then carted after a view, then bought after such a cart."""
    return sessions.ordered_funnel(staged_events(spark, root))


# ---------------------------------------------------------------- activity

def daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users, distinct sessions and staged events per UTC date."""
    return reports.daily_active_users(staged_events(spark, root))


def approx_distinct_users_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Daily distinct users from a HyperLogLog++ sketch."""
    return reports.approx_distinct_users_by_day(staged_events(spark, root))


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Staged events per UTC hour and event name."""
    return reports.hourly_event_counts(staged_events(spark, root))


def device_os_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Sessions, users and events per device category and browser."""
    return reports.device_os_breakdown(staged_events(spark, root))


def cohort_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Users per first-active week and the later weeks in which they return."""
    return reports.cohort_retention_weekly(staged_events(spark, root))


def client_sharing_report(spark: SparkSession, root: str) -> DataFrame:
    """Clients used by more than one user account."""
    return reports.client_sharing_report(staged_events(spark, root))


def first_touch_vs_current_source(spark: SparkSession, root: str) -> DataFrame:
    """Users by first observed traffic source and the source of their current version."""
    staged = staged_events(spark, root)
    return reports.first_touch_vs_current_source(staged, user_dimension(spark, root, staged))


def user_version_churn(spark: SparkSession, root: str) -> DataFrame:
    """Versions, open versions and version dates per user after the snapshot."""
    return _churn(user_dimension(spark, root))


# ---------------------------------------------------------------- sessions

def session_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per staged session: who, from where, when, how long, steps and largest cart."""
    return sessions.session_summary(staged_events(spark, root))


def session_duration_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of session duration per source."""
    return sessions.duration_percentiles(session_summary(spark, root))


def approx_session_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of session duration per source from a quantile sketch."""
    return sessions.approx_duration_percentiles(session_summary(spark, root))


def running_cart_total(spark: SparkSession, root: str) -> DataFrame:
    """Each staged event with its session's running cart recomputed from add-to-cart lines."""
    return sessions.running_cart_total(staged_events(spark, root))


def cart_total_drift(spark: SparkSession, root: str) -> DataFrame:
    """Staged events whose reported cart total differs from the recomputed running cart."""
    return sessions.cart_total_drift(staged_events(spark, root))


def transition_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Step-to-step transition counts and shares, a session's last step going to 'drop'."""
    return sessions.transition_matrix(staged_events(spark, root))


def cart_abandonment(spark: SparkSession, root: str) -> DataFrame:
    """Per session date: sessions with a cart, those never purchasing, and the value they left."""
    return sessions.cart_abandonment(staged_events(spark, root))


def time_to_first_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per purchasing user, seconds from first event to first purchase."""
    return sessions.time_to_first_purchase(staged_events(spark, root))


def repeat_purchasers(spark: SparkSession, root: str) -> DataFrame:
    """Users whose purchases span at least two sessions."""
    return sessions.repeat_purchasers(staged_events(spark, root))


# ---------------------------------------------------------------- products

def product_view_to_purchase(spark: SparkSession, root: str) -> DataFrame:
    """Per product: sessions viewing it, sessions buying it, and the ratio."""
    return reports.product_view_to_purchase(staged_events(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Heavily viewed products and their view counts from a frequent-items sketch."""
    return reports.approx_top_products(staged_events(spark, root))


def observed_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each point where a product's observed price differs from its previous observed price."""
    return reports.observed_price_changes(staged_events(spark, root))


def purchase_price_vs_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase's price beside the product version valid at purchase time."""
    return reports.purchase_price_vs_catalog(staged_events(spark, root), read_product_history(spark, root))


def top_products_by_purchases(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most purchased products."""
    return revenue.top_products_by_purchases(staged_events(spark, root))


def transaction_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction ids carried by more than one purchase event."""
    return reports.transaction_id_collisions(staged_events(spark, root))


# ---------------------------------------------------------------- revenue

def revenue_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Per-user one-minute revenue in batch, before deduplication."""
    return revenue.revenue_by_window(delivered(spark, root))


def revenue_by_user_day(spark: SparkSession, root: str) -> DataFrame:
    """Windows and exact revenue per user and date from the landed revenue minutes."""
    return revenue.revenue_by_user_day(staged_revenue(spark, root))


def revenue_by_category_day(spark: SparkSession, root: str) -> DataFrame:
    """Purchases, units and item value per date and product category."""
    return revenue.revenue_by_category_day(staged_events(spark, root))


def daily_revenue_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Purchases and cart-total revenue per date under the purchasing session's source."""
    return revenue.daily_revenue_by_source(staged_events(spark, root))


def top_users_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The 100 users with the highest windowed revenue."""
    return revenue.top_users_by_revenue(revenue_by_window(spark, root))


def revenue_anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Hours whose revenue is over three deviations from the previous 24 hours."""
    return revenue.revenue_anomaly_flags(revenue_by_window(spark, root))


def revenue_vs_purchases_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """User-minutes where windowed revenue and purchase facts disagree."""
    rows = delivered(spark, root)
    return revenue.revenue_vs_purchases_reconcile(revenue.revenue_by_window(rows), stage_events(rows))


# ---------------------------------------------------------------- delivery

def redelivery_report(spark: SparkSession, root: str) -> DataFrame:
    """Per date: events, events delivered more than once, and extra copies."""
    return reports.redelivery_report(delivered(spark, root))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event date: how late rows reached the broker."""
    return reports.late_arrival_report(delivered(spark, root))


def dead_letter_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly share of delivered events that lack user_id or cart_total."""
    return reports.dead_letter_rate_by_hour(delivered(spark, root))


def topic_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: messages, duplicate rows, offset gaps and broker time range."""
    return reports.topic_partition_stats(delivered(spark, root))


def purchase_absorption_probability(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a session at each step reaches a purchase before dropping."""
    return sessions.absorption_probability(transition_matrix(spark, root))


def sampled_funnel_estimate(spark: SparkSession, root: str) -> DataFrame:
    """The session-source funnel estimated from a ten percent sample of sessions."""
    return sessions.sampled_funnel_estimate(staged_events(spark, root))


def latest_users(spark: SparkSession, root: str) -> DataFrame:
    """Each user's attributes from their newest staged event: the source of a user snapshot."""
    return history.latest_users(staged_events(spark, root))


def latest_products(spark: SparkSession, root: str) -> DataFrame:
    """Each product's category and price from its newest staged event: the source of a product snapshot."""
    return history.latest_products(staged_events(spark, root))


def identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped by shared clients, over staged events and all user versions."""
    return identity.identity_groups(staged_events(spark, root), read_user_history(spark, root))
