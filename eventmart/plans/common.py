"""Inputs shared by the jobs: staged events, staged revenue and snapshotted dimensions.

Jobs take ``(spark, root)``, where ``root`` is the folder holding the input tables, and
return a DataFrame. ``root`` may also be the lake that the ingest lands in: staging then reads
its raw events and revenue windows. Schedule parameters (snapshot times, run cut-offs) are keyword
arguments with the defaults of the regular schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.history import snapshot_products, snapshot_users
from eventmart.operators.staging import stage_events, stage_revenue
from eventmart.schema import LANDED_EVENT_SCHEMA, RAW_REVENUE_SCHEMA
from eventmart.session import prepare_session
from eventmart.sources.lake import landed_table
from eventmart.sources.tables import (
    read_clickstream, read_product_history, read_revenue_minutes, read_user_history,
)

# The regular schedule: the dimension snapshot after the event span, a mid-span run that sees
# only rows the broker had before its cut-off, and the storage-age reference date.
SNAPSHOT_AS_OF = "2026-04-01 00:00:00"
MID_RUN_AS_OF = "2026-03-16 00:00:00"
RETENTION_AS_OF = "2026-04-10"


def _received(rows: DataFrame, before: str | None) -> DataFrame:
    return rows if before is None else rows.filter(F.col("kafka_ts") < F.lit(before).cast("timestamp"))


def delivered(spark: SparkSession, root: str, received_before: str | None = None) -> DataFrame:
    """Clickstream rows, optionally only those the broker received before a UTC time."""
    prepare_session(spark)
    return _received(read_clickstream(spark, root), received_before)


def stageable(spark: SparkSession, root: str, received_before: str | None = None) -> DataFrame:
    """The rows that staging starts from: the raw events of a lake, else the clickstream table."""
    prepare_session(spark)
    landed = landed_table(spark, f"{root}/raw_events", LANDED_EVENT_SCHEMA)
    return _received(read_clickstream(spark, root) if landed is None else landed, received_before)


def staged_events(spark: SparkSession, root: str, received_before: str | None = None) -> DataFrame:
    """Staged events (as seen before ``received_before`` when given)."""
    return stage_events(stageable(spark, root, received_before))


def staged_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Staged revenue windows of a lake, else of the landed revenue table."""
    prepare_session(spark)
    landed = landed_table(spark, f"{root}/raw_revenue", RAW_REVENUE_SCHEMA)
    return stage_revenue(read_revenue_minutes(spark, root) if landed is None else landed)


def user_dimension(spark: SparkSession, root: str, staged: DataFrame | None = None,
                   as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The user history after a snapshot of the staged events at ``as_of``."""
    staged = staged if staged is not None else staged_events(spark, root)
    return snapshot_users(read_user_history(spark, root), staged, as_of)


def product_dimension(spark: SparkSession, root: str, staged: DataFrame | None = None,
                      as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The product history after a snapshot of the staged events at ``as_of``."""
    staged = staged if staged is not None else staged_events(spark, root)
    return snapshot_products(read_product_history(spark, root), staged, as_of)
