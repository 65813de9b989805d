"""Model jobs over the staged clickstream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.operators import models
from eventmart.plans.common import staged_events
from eventmart.sources.tables import read_user_history

# Sessions starting before this UTC time train the propensity model; later ones are scored.
PROPENSITY_TRAIN_BEFORE = "2026-03-23 00:00:00"


def purchase_propensity_model(spark: SparkSession, root: str,
                              train_before: str = PROPENSITY_TRAIN_BEFORE) -> DataFrame:
    """Purchase probability of each later session from its first three events."""
    return models.propensity(staged_events(spark, root), train_before)


def product_recommendations_implicit(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per user from views, cart adds and purchases (implicit ALS)."""
    return models.recommend(staged_events(spark, root))


def user_behaviour_segments(spark: SparkSession, root: str) -> DataFrame:
    """Behaviour segment of each user from k-means over activity features."""
    return models.segment_users(staged_events(spark, root))


def channel_attribution_markov(spark: SparkSession, root: str) -> DataFrame:
    """Purchases credited to traffic sources by their removal effect in users' source paths."""
    return models.channel_removal(staged_events(spark, root), read_user_history(spark, root))
