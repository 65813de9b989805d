"""Decoding and contract checks for framed records of the event topic.

A record's value is framed as: byte 0 a format marker (0), bytes 1-4 a big-endian schema id, then
the body, a UTF-8 JSON object. Schema 1 has the 17 event fields. A topic whose producers moved on
holds records of several schemas; a ``Reader`` names the fields that come out and says where each
registered schema has them (``eventmart.sources.schemas`` keeps that apart from the code).

The body is parsed once into a ``VARIANT`` (``try_parse_json``), which keeps each value's
JSON type. That lets one pass both decode the fields and tell a wrong JSON type from a
missing one, with built-in expressions only (no Python per record):

* strings must be JSON text, ``event_timestamp`` and ``quantity`` whole numbers,
  ``cart_total`` and ``price`` numbers; a value of another type decodes to NULL;
* unknown keys are ignored; strings are kept byte-exact;
* a repeated key reads as its last value when the session allows repeated keys
  (``eventmart.session.prepare_session`` sets ``spark.sql.variant.allowDuplicateKeys``); otherwise
  such a body does not parse and counts as malformed.

For Avro bodies, ``decode_avro_body`` applies ``from_avro`` when the ``spark-avro`` package is on
the classpath.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.schema import BROKER_COLUMNS, EVENT_COLUMNS, EVENT_FIELDS, REQUIRED_EVENT_COLUMNS

FORMAT_MARKER = "00"
EVENT_SCHEMA_ID = 1
HEADER_BYTES = 5

# Contract break reasons, in the order they are tested.
NULL_VALUE = "null_value"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
MALFORMED_JSON = "malformed_json"
MISSING_REQUIRED = "missing_required"
TYPE_MISMATCH = "type_mismatch"

@dataclass(frozen=True)
class Version:
    """Where the records of one schema have the reader's fields. A field without a name in the
    records takes its default, or NULL."""

    names: dict[str, str]
    defaults: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class Reader:
    """The fields that decoding returns, and the registered schemas by id."""

    fields: tuple[T.StructField, ...]
    versions: dict[int, Version]

    def sources(self, name: str) -> dict[str, list[int]]:
        """The names that the reader's field ``name`` has in records, with the schemas that use each."""
        found = defaultdict(list)
        for schema_id, version in self.versions.items():
            if name in version.names:
                found[version.names[name]].append(schema_id)
        return found


EVENTS = Reader(tuple(EVENT_FIELDS), {EVENT_SCHEMA_ID: Version({name: name for name in EVENT_COLUMNS})})

_WHOLE = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def _by_version(reader: Reader, name: str, get) -> Column:
    """``get(key)`` for the key under which the record's schema has the field ``name``; NULL without one."""
    sources = reader.sources(name)
    if len(sources) == 1 and len(reader.versions) == len(next(iter(sources.values()))):
        return get(next(iter(sources)))
    value = F.lit(None)
    for key, schema_ids in sources.items():
        value = F.when(F.col("_schema_id").isin(schema_ids), get(key)).otherwise(value)
    return value


def _json_type(reader: Reader, name: str) -> Column:
    """The JSON type of one field of a parsed object ('VOID' for JSON null, NULL when absent)."""
    return _by_version(reader, name, lambda key: F.schema_of_variant(F.variant_get(F.col("_json"), f"$.{key}", "variant")))


def _type_col(name: str) -> Column:
    """The column ``framed`` adds with the JSON type of field ``name``."""
    return F.col(f"_type_{name}")


def _fits(field: T.StructField, kind: Column) -> Column:
    """Whether a present, non-null JSON value has the type the field needs."""
    if isinstance(field.dataType, T.StringType):
        return kind == "STRING"
    if isinstance(field.dataType, (T.LongType, T.IntegerType)):
        return kind.isin(*_WHOLE)
    return kind.isin(*_WHOLE, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")


def framed(df: DataFrame, value: str = "kafka_value", reader: Reader = EVENTS) -> DataFrame:
    """Add the frame parts: ``_marker_ok``, ``_schema_id``, ``_json`` (the body as VARIANT) and a
    ``_type_<field>`` column with the JSON type of each event field."""
    v = F.col(value)
    long_enough = F.octet_length(v) >= HEADER_BYTES
    body = F.substr(v, F.lit(HEADER_BYTES + 1))
    text = body.cast("string")
    # The parser stops after the first value. Text after it breaks at least one of these frames,
    # which close with different brackets.
    whole = (F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"body":'), text, F.lit("}"))).isNotNull())
    parsed = F.when(long_enough & F.is_valid_utf8(body), F.when(whole, F.try_parse_json(text)))
    with_body = df.withColumns({
        "_marker_ok": long_enough & (F.hex(F.substring(v, 1, 1)) == FORMAT_MARKER),
        "_schema_id": F.when(long_enough, F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("long")),
        "_json": parsed,
    })
    # One projection computes each field's JSON type once; the checks and the decoder read it.
    return with_body.withColumns({f"_type_{f.name}": _json_type(reader, f.name).cast("string") for f in reader.fields})


def _is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def break_reason(value: str = "kafka_value", reader: Reader = EVENTS) -> Column:
    """The first contract rule a framed record breaks, or NULL. Needs the columns of ``framed``."""
    v = F.col("_json")
    missing = [(_type_col(c).isNull() | (_type_col(c) == "VOID")) for c in REQUIRED_EVENT_COLUMNS]
    any_missing = missing[0]
    for m in missing[1:]:
        any_missing = any_missing | m
    mismatches = []
    for field in reader.fields:
        kind = _type_col(field.name)
        present = kind.isNotNull() & (kind != "VOID")
        mismatches.append(present & ~_fits(field, kind))
    any_mismatch = mismatches[0]
    for m in mismatches[1:]:
        any_mismatch = any_mismatch | m
    return (F.when(F.col(value).isNull(), NULL_VALUE)
            .when(~F.col("_marker_ok"), BAD_MAGIC)
            .when(~F.col("_schema_id").isin(list(reader.versions)), UNKNOWN_SCHEMA)
            .when(~_is_object(v), MALFORMED_JSON)
            .when(any_missing, MISSING_REQUIRED)
            .when(any_mismatch, TYPE_MISMATCH))


def decodable(reader: Reader = EVENTS) -> Column:
    """Framing intact, a registered schema and a UTF-8 JSON object body. Needs the columns of ``framed``."""
    return (F.coalesce(F.col("_marker_ok"), F.lit(False))
            & F.col("_schema_id").isin(list(reader.versions)) & _is_object(F.col("_json")))


def event_fields(reader: Reader = EVENTS) -> list[Column]:
    """The reader's fields from the parsed body; values of the wrong JSON type become NULL."""
    out = []
    for field in reader.fields:
        kind = field.dataType.simpleString()
        value = _by_version(reader, field.name, lambda key: F.try_variant_get(F.col("_json"), f"$.{key}", kind)).cast(field.dataType)
        value = F.when(_fits(field, _type_col(field.name)), value)
        for schema_id, version in reader.versions.items():
            if field.name in version.defaults:
                value = F.when(F.col("_schema_id") == schema_id, F.lit(version.defaults[field.name]).cast(field.dataType)).otherwise(value)
        out.append(value.alias(field.name))
    return out


def _checked(records: DataFrame, keep: list[str], reader: Reader = EVENTS) -> DataFrame:
    """``keep`` columns, ``reason``, ``_decodable``, ``schema_id`` and the decoded fields, one row per record.

    The derived columns come out of a one-element ``inline`` generator. A filter on them then
    stays above the generator instead of being pushed into the scan with the whole decoding
    expression copied into it, so each body is parsed once.
    """
    parsed = framed(records, reader=reader)
    derived = F.struct(break_reason(reader=reader).alias("reason"), decodable(reader).alias("_decodable"),
                       F.col("_schema_id").alias("schema_id"), *event_fields(reader))
    return parsed.select(*keep, F.inline(F.array(derived)))


def decode_events(records: DataFrame, keep: tuple[str, ...] = ("kafka_partition", "kafka_offset", "kafka_ts")) -> DataFrame:
    """Decodable records as event rows: ``keep`` columns then the 17 fields. Repeats are kept."""
    checked = _checked(records, list(keep))
    return checked.filter(F.col("_decodable")).select(*keep, *[f.name for f in EVENT_FIELDS])


def contract_rejects(records: DataFrame) -> DataFrame:
    """Records that break the event contract, unchanged, with the first ``reason`` that applies."""
    checked = _checked(records, records.columns)
    return checked.filter(F.col("reason").isNotNull()).select(*records.columns, "reason")


def route_records(records: DataFrame) -> DataFrame:
    """Every record with ``reason`` (NULL when it keeps the contract) and the decoded fields."""
    checked = _checked(records, records.columns)
    return checked.select(*records.columns, "reason", *[f.name for f in EVENT_FIELDS])


def split_versions(records: DataFrame, reader: Reader) -> tuple[DataFrame, DataFrame]:
    """Records of several schemas as rows of the reader's fields, and those that break the contract.

    The first has the broker columns, ``schema_id`` and the fields; the second the unchanged records
    with their ``reason``. Every record is in one of them.
    """
    checked = _checked(records, records.columns, reader)
    rows = checked.filter(F.col("reason").isNull()).select(
        *BROKER_COLUMNS, F.col("schema_id").cast("int").alias("schema_id"), *[f.name for f in reader.fields])
    return rows, checked.filter(F.col("reason").isNotNull()).select(*records.columns, "reason")


def decode_avro_body(records: DataFrame, avro_schema_json: str) -> DataFrame:
    """Decode Avro bodies of framed records with ``from_avro`` (needs the spark-avro package)."""
    from pyspark.sql.avro.functions import from_avro

    body = F.substr(F.col("kafka_value"), F.lit(HEADER_BYTES + 1))
    return records.select("kafka_partition", "kafka_offset", "kafka_ts",
                          from_avro(body, avro_schema_json).alias("event")).select(
        "kafka_partition", "kafka_offset", "kafka_ts", "event.*")
