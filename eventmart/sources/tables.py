"""Readers for the input tables, always with the fixed schemas of ``eventmart.schema``.

A table ``name`` lives at ``{root}/{name}.parquet`` (a file or a folder of Parquet files).
A first run has no histories yet; they then read as empty tables.
Passing the schema skips inference and lets Catalyst prune columns and push filters into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventmart.schema import TABLE_SCHEMAS
from eventmart.sources.lake import path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def read_clickstream(spark: SparkSession, root: str) -> DataFrame:
    """Decoded click events as the broker delivered them (17 fields + broker columns)."""
    return read_table(spark, root, "clickstream")


def read_shop_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Click events of all visitors, crawlers and scripts included, as the broker delivered them."""
    return read_table(spark, root, "shop_clicks")


def read_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Raw framed records of the event topic."""
    return read_table(spark, root, "event_messages")


def read_revenue_minutes(spark: SparkSession, root: str) -> DataFrame:
    """Per-user revenue of closed one-minute windows landed by the stream."""
    return read_table(spark, root, "revenue_minutes")


def _read_history(spark: SparkSession, root: str, name: str) -> DataFrame:
    if not path_exists(spark, table_path(root, name)):
        return spark.createDataFrame([], TABLE_SCHEMAS[name])
    return read_table(spark, root, name)


def read_user_history(spark: SparkSession, root: str) -> DataFrame:
    """Existing type 2 history of user attributes."""
    return _read_history(spark, root, "user_history")


def read_product_history(spark: SparkSession, root: str) -> DataFrame:
    """Existing type 2 history of product attributes."""
    return _read_history(spark, root, "product_history")
