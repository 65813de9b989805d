"""Jobs over the raw event topic: decode framed records and quarantine contract breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from eventmart.plans.layers import publish
from eventmart.session import new_run_dir, prepare_session
from eventmart.sources import schemas, topic
from eventmart.sources.tables import read_event_messages


def decode_event_messages(spark: SparkSession, root: str) -> DataFrame:
    """Decodable topic records as event rows with their broker coordinates."""
    prepare_session(spark)
    return topic.decode_events(read_event_messages(spark, root))


def contract_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Write the records that break the contract, with their reason, to a reject table."""
    prepare_session(spark)
    rejects = topic.contract_rejects(read_event_messages(spark, root))
    return publish(rejects, f"{new_run_dir(spark, 'contract_rejects')}/rejects")


def decode_topic(records: DataFrame, registry: str, fields: Sequence[StructField], out: str) -> DataFrame:
    """Decode records of all registered schemas in one pass to rows of ``fields``.

    Publishes the rows as ``{out}/events`` and the records of other schemas, or that break the
    contract, as ``{out}/rejects``. Returns the rows.
    """
    spark = prepare_session(records.sparkSession)
    rows, rejects = topic.split_versions(records, schemas.reader(spark, registry, fields))
    publish(rejects, f"{out}/rejects")
    return publish(rows, f"{out}/events")
