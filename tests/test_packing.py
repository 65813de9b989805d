"""Packing the small files of a table that a stream fills; all rows are made up for the tests."""

from __future__ import annotations

from urllib.parse import urlparse

import pytest

from eventmart.operators.ingest import landed_events
from eventmart.plans import lake as lake_jobs
from eventmart.schema import CLICKSTREAM_SCHEMA, LANDED_EVENT_SCHEMA
from eventmart.session import new_run_dir
from eventmart.sources import packing
from eventmart.sources.lake import read_partitioned
from eventmart.streaming import ingest
from events import frame, row
from rows import as_multiset

DAY = 86_400


@pytest.fixture
def streamed(spark):
    """A lake folder and a function that streams more events into it, one file per batch and date."""
    run = new_run_dir(spark, "test-packing")
    table = f"{run}/lake/raw_events"

    def add(*rows):
        frame(spark, list(rows)).coalesce(1).write.mode("append").parquet(f"{run}/source")
        events = spark.readStream.schema(CLICKSTREAM_SCHEMA).parquet(f"{run}/source")
        ingest.write_events(events, table, f"{run}/checkpoint", {"availableNow": True}).awaitTermination()

    return f"{run}/lake", table, add


def files(spark, table):
    rows = read_partitioned(spark, table, LANDED_EVENT_SCHEMA)
    return {r.file: r.event_date.day for r in rows.selectExpr("input_file_name() AS file", "event_date").distinct().collect()}


def test_only_small_files_are_rewritten_and_no_row_changes(spark, streamed):
    lake, table, add = streamed
    long_url = "/".join(str(n * n) for n in range(40_000))
    add(row("large", 1, page_url=long_url))
    for n in range(3):
        add(row(f"e{n}", n), row("copy", 5), row(f"next day {n}", DAY + n))
    add(row("alone", 3 * DAY))
    before, rows = files(spark, table), as_multiset(read_partitioned(spark, table, LANDED_EVENT_SCHEMA).collect())
    assert sorted(before.values()) == [1, 1, 1, 1, 2, 2, 2, 4]

    assert packing.pack_small_files(spark, table, LANDED_EVENT_SCHEMA, target_bytes=50_000) == 6
    after = files(spark, table)
    assert sorted(after.values()) == [1, 1, 2, 4]
    assert len(after.keys() & before.keys()) == 2  # the large file and the one that is alone on its date
    assert as_multiset(read_partitioned(spark, table, LANDED_EVENT_SCHEMA).collect()) == rows
    assert packing.pack_small_files(spark, table, LANDED_EVENT_SCHEMA, target_bytes=50_000) == 0

    # The stream goes on, and packed files are packed again with new ones.
    add(row("late", 7))
    assert sorted(files(spark, table).values()) == [1, 1, 1, 2, 4]
    lake_jobs.compact_events(spark, lake)
    assert sorted(files(spark, table).values()) == [1, 2, 4]
    want = rows + as_multiset(landed_events(frame(spark, [row("late", 7)])).select(*LANDED_EVENT_SCHEMA.fieldNames()).collect())
    assert as_multiset(lake_jobs.read_landed_events(spark, lake).collect()) == want


def test_a_stopped_packing_changes_nothing(spark, streamed, monkeypatch):
    _, table, add = streamed
    add(row("a", 1))
    add(row("b", 2))
    before = files(spark, table)

    def stops(*_):
        raise RuntimeError("stopped")

    publish = packing.publish_table
    monkeypatch.setattr(packing, "publish_table", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        packing.pack_small_files(spark, table, LANDED_EVENT_SCHEMA)
    assert files(spark, table) == before
    monkeypatch.setattr(packing, "publish_table", publish)
    assert packing.pack_small_files(spark, table, LANDED_EVENT_SCHEMA) == 2
    # Replaced files are not opened again: they are damaged here, deliberately.
    for path in before:
        with open(urlparse(path).path, "r+b") as small:
            small.write(b"damaged")
    assert sorted(r.event_id for r in read_partitioned(spark, table, LANDED_EVENT_SCHEMA).collect()) == ["a", "b"]


def test_tables_landed_in_batches_are_refused(spark):
    with pytest.raises(ValueError, match="not filled by a stream"):
        packing.pack_small_files(spark, new_run_dir(spark, "test-packing"), LANDED_EVENT_SCHEMA)
