"""The registered schemas of the event topic, kept as a table beside the lake.

Each row places one field of one schema: ``field`` is the reader's name, ``name`` the key in the
schema's records (NULL if they lack the field) and ``fallback`` the value that then stands in.
Registering a schema adds its rows; those of others stay as they are. The table has a few rows for each
schema, so it is read to the driver and becomes part of the decoding expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField

from eventmart.sources.lake import path_exists
from eventmart.sources.topic import Reader, Version

REGISTRY = "schema_id int, field string, name string, fallback string"


def register(spark: SparkSession, registry: str, schema_id: int, version: Version) -> None:
    """Add a schema. An id can be registered once: its records are out already."""
    if schema_id in registered(spark, registry):
        raise ValueError(f"schema {schema_id} is registered already")
    rows = [(schema_id, name, key, None) for name, key in version.names.items()]
    rows += [(schema_id, name, None, value) for name, value in version.defaults.items()]
    spark.createDataFrame(rows, REGISTRY).coalesce(1).write.mode("append").parquet(registry)


def registered(spark: SparkSession, registry: str) -> dict[int, Version]:
    """The registered schemas by id."""
    versions: dict[int, Version] = {}
    if path_exists(spark, registry):
        for row in spark.read.schema(REGISTRY).parquet(registry).orderBy("schema_id", "field").collect():
            version = versions.setdefault(row.schema_id, Version({}, {}))
            if row.name is None:
                version.defaults[row.field] = row.fallback
            else:
                version.names[row.field] = row.name
    return versions


def reader(spark: SparkSession, registry: str, fields: Sequence[StructField]) -> Reader:
    """A reader of ``fields`` for all registered schemas."""
    return Reader(tuple(fields), registered(spark, registry))
