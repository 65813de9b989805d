"""Decoding framed topic records, against a plain-Python reading of each record."""

from __future__ import annotations

import json
import struct

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmart.schema import EVENT_FIELDS, TOPIC_SCHEMA
from eventmart.sources import topic
from eventmart.sources.tables import read_event_messages

STRINGS = {f.name for f in EVENT_FIELDS if f.dataType.simpleString() == "string"}
WHOLE = {"event_timestamp", "quantity"}


def expected_reason(value: bytes | None) -> str | None:
    if value is None:
        return "null_value"
    if len(value) < 5 or value[0] != 0:
        return "bad_magic"
    if int.from_bytes(value[1:5], "big") != 1:
        return "unknown_schema"
    try:
        body = json.loads(value[5:].decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return "malformed_json"
    if not isinstance(body, dict):
        return "malformed_json"
    if any(body.get(k) is None for k in ("event_id", "event_timestamp", "event_name")):
        return "missing_required"
    for f in EVENT_FIELDS:
        v = body.get(f.name)
        if v is None:
            continue
        if f.name in STRINGS:
            ok = isinstance(v, str)
        elif f.name in WHOLE:
            ok = isinstance(v, int) and not isinstance(v, bool)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        if not ok:
            return "type_mismatch"
    return None


def framed(body: bytes, marker: int = 0, schema_id: int = 1) -> bytes:
    return bytes([marker]) + schema_id.to_bytes(4, "big") + body


def test_reasons_on_made_up_records(spark):
    from eventmart.session import prepare_session
    prepare_session(spark)
    # Records made up for the test, one per contract rule.
    good = {"event_id": "e1", "event_timestamp": 1, "event_name": "view_item", "price": 1.5, "quantity": 2,
            "user_id": "u1", "extra": True}
    cases = [
        (None, "null_value"),
        (b"\x00\x00", "bad_magic"),
        (framed(json.dumps(good).encode(), marker=1), "bad_magic"),
        (framed(json.dumps(good).encode(), schema_id=99), "unknown_schema"),
        (framed(b'{"event_id": "e1", "event_'), "malformed_json"),
        (framed(b"\xff\xfe{}"), "malformed_json"),
        (framed(b"[1, 2]"), "malformed_json"),
        (framed(json.dumps({**good, "event_name": None}).encode()), "missing_required"),
        (framed(json.dumps({**good, "cart_total": "error"}).encode()), "type_mismatch"),
        (framed(json.dumps({**good, "quantity": "two"}).encode()), "type_mismatch"),
        (framed(json.dumps({**good, "event_timestamp": "2026-03-02T00:00:00Z"}).encode()), "type_mismatch"),
        (framed(json.dumps(good).encode()), None),
        (framed(b'{"event_id": "e1", "event_timestamp": 1, "event_name": "x", "event_name": "view_item"}'), None),
        (framed(b'{"event_id": "e1", "event_timestamp": 1, "event_name": "x", "event_name": null}'), "missing_required"),
    ]
    records = spark.createDataFrame([(0, i, None, v) for i, (v, _) in enumerate(cases)], TOPIC_SCHEMA)
    got = {r.kafka_offset: r.reason for r in topic.contract_rejects(records).collect()}
    want = {i: reason for i, (_, reason) in enumerate(cases) if reason}
    assert got == want
    [decoded] = topic.decode_events(records.filter("kafka_offset = 11")).collect()
    assert decoded.price == 1.5 and decoded.quantity == 2 and decoded.user_id == "u1"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_rejects_match_a_python_reading_of_the_table(spark, scale):
    from sample_tables import data_root
    records = read_event_messages(spark, data_root(scale))
    want = {}
    for r in records.collect():
        reason = expected_reason(None if r.kafka_value is None else bytes(r.kafka_value))
        if reason:
            want[(r.kafka_partition, r.kafka_offset)] = reason
    got = {(r.kafka_partition, r.kafka_offset): r.reason for r in topic.contract_rejects(records).collect()}
    assert got == want
    decodable = records.count() - sum(1 for v in want.values()
                                      if v in ("null_value", "bad_magic", "unknown_schema", "malformed_json"))
    assert topic.decode_events(records).count() == decodable


def python_decode(value: bytes):
    """The 17 fields of a decodable record by a plain-Python reading, or None."""
    if value is None or len(value) < 5 or value[0] != 0 or int.from_bytes(value[1:5], "big") != 1:
        return None
    try:
        body = json.loads(value[5:].decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(body, dict):
        return None
    out = []
    for f in EVENT_FIELDS:
        v = body.get(f.name)
        if f.name in STRINGS:
            out.append(v if isinstance(v, str) else None)
        elif f.name in WHOLE:
            out.append(v if isinstance(v, int) and not isinstance(v, bool) else None)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(struct.unpack("f", struct.pack("f", v))[0]) if ok else None)
    return tuple(out)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decoded_fields_match_a_python_reading(spark, scale):
    from collections import Counter

    from sample_tables import data_root
    records = read_event_messages(spark, data_root(scale))
    want = Counter()
    for r in records.collect():
        fields = python_decode(None if r.kafka_value is None else bytes(r.kafka_value))
        if fields is not None:
            want[(r.kafka_partition, r.kafka_offset) + fields] += 1
    got = Counter(tuple(r) for r in topic.decode_events(records).drop("kafka_ts").collect())
    assert got == want


json_value = st.one_of(
    st.none(), st.booleans(), st.integers(-2**40, 2**40), st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.text(max_size=8), st.lists(st.integers(0, 3), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(0, 3), max_size=2))
record = st.tuples(
    st.dictionaries(st.sampled_from([f.name for f in EVENT_FIELDS] + ["extra", "Event_ID"]), json_value, max_size=20),
    st.sampled_from([0, 0, 0, 1]), st.sampled_from([1, 1, 1, 99]), st.sampled_from([None, None, None, 7]))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=30))
def test_generated_records_match_a_python_reading(spark, records):
    # Records are generated for the test; some are cut short to make broken bodies.
    from eventmart.session import prepare_session
    prepare_session(spark)
    values = []
    for body, marker, schema_id, cut in records:
        raw = framed(json.dumps(body).encode(), marker=marker, schema_id=schema_id)
        values.append(raw[:cut] if cut is not None else raw)
    df = spark.createDataFrame([(0, i, None, v) for i, v in enumerate(values)], TOPIC_SCHEMA)
    got = {r.kafka_offset: r.reason for r in topic.contract_rejects(df).collect()}
    want = {i: expected_reason(v) for i, v in enumerate(values) if expected_reason(v)}
    assert got == want
    decoded = {r.kafka_offset: tuple(r)[3:] for r in topic.decode_events(df).collect()}
    assert decoded == {i: python_decode(v) for i, v in enumerate(values) if python_decode(v) is not None}
