"""Topics whose records follow several schemas."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import types as T

from eventmart.plans.topic import decode_topic
from eventmart.schema import EVENT_FIELDS, TOPIC_SCHEMA
from eventmart.session import new_run_dir
from eventmart.sources.lake import read_current
from eventmart.sources.schemas import register, registered
from eventmart.sources.topic import Version

FIELDS = [*EVENT_FIELDS, T.StructField("app_version", T.StringType())]
NEEDED = {name: name for name in ("event_id", "event_timestamp", "event_name", "cart_total")}


def record(offset: int, schema_id: int, **fields) -> tuple:
    """A made-up framed record."""
    body = {"event_id": f"e{offset}", "event_timestamp": offset, "event_name": "page_view"} | fields
    return 0, offset, None, b"\0" + schema_id.to_bytes(4, "big") + json.dumps(body).encode()


def test_fields_are_found_by_schema(spark):
    run = new_run_dir(spark, "schemas")
    versions = {1: Version(NEEDED | {"utm_source": "utm_source"}), 2: Version(NEEDED | {"utm_source": "source"}, {"app_version": "1.0"}),
                70_000: Version(NEEDED | {"app_version": "app"})}
    for schema_id, version in versions.items():
        register(spark, f"{run}/schemas", schema_id, version)
    assert registered(spark, f"{run}/schemas") == versions
    with pytest.raises(ValueError, match="registered already"):
        register(spark, f"{run}/schemas", 2, versions[1])
    records = spark.createDataFrame([
        record(1, 1, utm_source="a", source="no", app="no", cart_total=1.5), record(2, 2, utm_source="no", source="b"),
        record(3, 70_000, app="3.0", utm_source="no"), record(4, 3, utm_source="unregistered"), record(5, 2, source=7), record(6, 70_000, source=7)], TOPIC_SCHEMA)
    rows = {r.kafka_offset: (r.schema_id, r.utm_source, r.app_version, r.cart_total) for r in decode_topic(records, f"{run}/schemas", FIELDS, run).collect()}
    assert rows == {1: (1, "a", None, 1.5), 2: (2, "b", "1.0", None), 3: (70_000, None, "3.0", None), 6: (70_000, None, None, None)}
    rejects = {r.kafka_offset: (r.reason, bytes(r.kafka_value)) for r in read_current(spark, f"{run}/rejects").collect()}
    assert rejects == {4: ("unknown_schema", record(4, 3, utm_source="unregistered")[3]), 5: ("type_mismatch", record(5, 2, source=7)[3])}
    register(spark, f"{run}/schemas", 3, Version(NEEDED))
    more = {r.kafka_offset: (r.schema_id, r.utm_source, r.app_version, r.cart_total) for r in decode_topic(records, f"{run}/schemas", FIELDS, run).collect()}
    assert more == rows | {4: (3, None, None, None)}
