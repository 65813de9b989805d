"""Landing, compaction and streaming ingest on hand-made rows."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from eventmart.operators import staging
from eventmart.plans.lake import compact_events, land_events, read_dead_letters, read_raw_events
from eventmart.schema import CLICKSTREAM_SCHEMA
from eventmart.session import new_run_dir
from eventmart.streaming import ingest, tables
from events import frame, row
from rows import as_multiset


def test_landing_twice_stores_rows_once_and_compaction_keeps_every_row(spark):
    rows = [row(f"e{i}", i * 3600 * 7, event_name="view_item") for i in range(12)]
    rows += [row("e1", 7 * 3600), row("x", 5, user_id=None)]            # a repeat and a dead letter
    lake = new_run_dir(spark, "test-lake")
    df = frame(spark, rows)
    land_events(df, lake)
    land_events(df, lake)
    landed = read_raw_events(spark, lake)
    assert landed.count() == 13 and read_dead_letters(spark, lake).count() == 1
    before = as_multiset(landed.collect())
    compacted = compact_events(spark, lake, max_rows_per_file=2)
    assert as_multiset(compacted.collect()) == before
    per_file = compacted.groupBy("event_date", __import__("pyspark.sql.functions", fromlist=["x"]).input_file_name()).count()
    assert max(r["count"] for r in per_file.collect()) <= 2
    assert as_multiset(read_raw_events(spark, lake).collect()) == before


ARROW_TYPES = {"string": pa.string(), "float": pa.float32(), "bigint": pa.int64(), "int": pa.int32(),
               "timestamp": pa.timestamp("us", tz="UTC")}
ARROW_SCHEMA = pa.schema([(f.name, ARROW_TYPES[f.dataType.simpleString()]) for f in CLICKSTREAM_SCHEMA])


def _write_batches(spark, folder: str, batches: list[list[dict]]) -> None:
    """One Parquet file per micro-batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, batch in enumerate(batches):
        path = f"{folder}/batch-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pylist(batch, schema=ARROW_SCHEMA), path)
        os.utime(path, (base + i, base + i))


def _purchase(t: float, amount: float, n: int) -> dict:
    return row(f"p{n}", t, event_name="purchase", cart_total=float(amount), kafka_offset=n)


def test_revenue_stream_drops_rows_behind_the_watermark(spark):
    run = new_run_dir(spark, "test-stream")
    batches = [[_purchase(10, 1, 0), _purchase(100, 2, 1)], [_purchase(20, 10, 2)],
               [_purchase(30, 100, 3), _purchase(61, 20, 4)], [_purchase(200, 5, 5)]]
    _write_batches(spark, f"{run}/topic", batches)
    paths = ingest.IngestPaths(f"{run}/lake")
    events = ingest.read_event_stream(spark, f"{run}/topic", max_files_per_trigger=1)
    ingest.await_all(ingest.start_ingest(events, paths, {"availableNow": True}))
    revenue = {r.window_start.second + 60 * r.window_start.minute: r.total_revenue
               for r in spark.read.parquet(paths.revenue).collect()}
    assert revenue == {0: 11.0, 60: 22.0}
    assert spark.read.parquet(paths.raw_events).count() == 6


def test_watermark_advances_on_any_event(spark):
    run = new_run_dir(spark, "test-stream")
    _write_batches(spark, f"{run}/topic", [[_purchase(10, 1, 0)], [row("v", 200, event_name="view_item", kafka_offset=9)]])
    paths = ingest.IngestPaths(f"{run}/lake")
    events = ingest.read_event_stream(spark, f"{run}/topic", max_files_per_trigger=1)
    ingest.await_all(ingest.start_ingest(events, paths, {"availableNow": True}))
    assert [r.total_revenue for r in spark.read.parquet(paths.revenue).collect()] == [1.0]


def test_restarted_ingest_lands_every_row_once(spark):
    run = new_run_dir(spark, "test-stream")
    batches = [[row(f"e{b}-{i}", b * 60 + i, kafka_offset=b * 10 + i, user_id=None if i == 0 else "u1")
                for i in range(3)] for b in range(6)]
    _write_batches(spark, f"{run}/topic", batches)
    paths = ingest.IngestPaths(f"{run}/lake")
    for limit in (2, 3):
        events = ingest.read_event_stream(spark, f"{run}/topic", max_files_per_trigger=1)
        queries = ingest.start_ingest(events, paths, {"processingTime": "0 seconds"})
        deadline = time.time() + 60
        while time.time() < deadline and min(len(q.recentProgress) for q in queries) < limit:
            time.sleep(0.1)
        for q in queries:
            q.stop()
    events = ingest.read_event_stream(spark, f"{run}/topic", max_files_per_trigger=1)
    ingest.await_all(ingest.start_ingest(events, paths, {"availableNow": True}))
    assert spark.read.parquet(paths.raw_events).count() == 12
    assert spark.read.parquet(paths.dead_letters).count() == 6


def test_maintained_tables_match_their_batch_definitions(spark):
    from eventmart.operators.funnel import funnel_by_session_source
    from eventmart.operators.staging import stage_events
    run = new_run_dir(spark, "test-stream")
    batches = [[row("e1", 1, event_name="view_item"), row("e2", 2, event_name="add_to_cart")],
               [row("e1", 3, event_name="view_item", session_id=None, kafka_offset=5),
                row("e3", 4, session_id="s2", utm_source="email", event_name="purchase")],
               [row("e1", 1, event_name="view_item", kafka_offset=6), row("e3", 4, session_id="s2", kafka_offset=7)]]
    _write_batches(spark, f"{run}/topic", batches)
    everything = frame(spark, [r for b in batches for r in b])
    funnel = tables.SessionFunnel(f"{run}/tables")
    events = ingest.read_event_stream(spark, f"{run}/topic", max_files_per_trigger=1)
    ingest.await_all([funnel.start(events, f"{run}/_checkpoints/funnel", {"availableNow": True})])
    assert as_multiset(funnel.current(spark).collect()) == as_multiset(stage_events(everything).collect())
    assert as_multiset(tables.current_table(spark, funnel.funnel_root).collect()) == \
        as_multiset(funnel_by_session_source(stage_events(everything)).collect())
    first = tables.FirstCopies(f"{run}/tables/first")
    events = ingest.read_event_stream(spark, f"{run}/topic", max_files_per_trigger=1)
    ingest.await_all([first.start(events, f"{run}/_checkpoints/first", {"availableNow": True})])
    kept = {r.event_id: r.session_id for r in first.current(spark).collect()}
    assert kept == {"e1": "s1", "e2": "s1", "e3": "s2"}


def test_replayed_batches_leave_the_same_tables(spark):
    run = new_run_dir(spark, "test-replay")
    first = tables.FirstCopies(f"{run}/first")
    b0 = frame(spark, [row("e1", 1), row("e2", 2)])
    b1 = frame(spark, [row("e2", 3, kafka_offset=5), row("e3", 4)])
    for batch_id, batch in [(0, b0), (1, b1), (1, b1), (0, b0)]:
        first(batch, batch_id)
    got = sorted((r.event_id, r.event_timestamp) for r in first.current(spark).collect())
    assert [e for e, _ in got] == ["e1", "e2", "e3"] and dict(got)["e2"] == b0.collect()[1].event_timestamp

    counts = tables.MinuteCounts(f"{run}/counts")
    update = spark.createDataFrame([(dt_(0), "view_item", 2), (dt_(1), "purchase", 1)],
                                   "window_start timestamp_ntz, event_name string, events long")
    later = spark.createDataFrame([(dt_(0), "view_item", 3)], "window_start timestamp_ntz, event_name string, events long")
    for batch_id, batch in [(0, update), (1, later), (1, later)]:
        counts(batch, batch_id)
    assert sorted((r.window_start.minute, r.event_name, r.events) for r in counts.current(spark).collect()) == \
        [(0, "view_item", 3), (1, "purchase", 1)]


def test_first_copies_survive_a_stop_at_any_point_and_read_no_earlier_batch(spark, monkeypatch):
    run = new_run_dir(spark, "test-first")
    first = tables.FirstCopies(f"{run}/first")
    batches = [[row("e1", 1), row("e2", 2)], [row("e2", 3, kafka_offset=5), row(None, 3)],
               [row("e1", 9, kafka_offset=7), row(None, 4), row("e4", 8, kafka_offset=9), row("e4", 6, kafka_offset=8)]]
    first(frame(spark, batches[0]), 0)
    with monkeypatch.context() as stopped:
        stopped.setattr(first, "pass_on", lambda spark: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            first(frame(spark, batches[1]), 1)
    again = tables.FirstCopies(f"{run}/first")
    for batch_id in (1, 2, 2):
        again(frame(spark, batches[batch_id]), batch_id)
    want = [frame(spark, [r]).first().event_timestamp for r in (row("e1", 1), row("e2", 2), row("e4", 6), row(None, 3))]
    got = again.current(spark).orderBy(F.col("event_id").asc_nulls_last()).collect()
    assert [(r.event_id, r.event_timestamp) for r in got] == list(zip(["e1", "e2", "e4", None], want))
    progress = spark.read.text(f"{run}/first/_seen/sources/0").where("value LIKE '{%'")
    assert progress.selectExpr("get_json_object(value, '$.path') AS path").distinct().count() == progress.count()


def test_replayed_merges_leave_the_same_staged_events(spark):
    from eventmart.operators.staging import stage_events
    run = new_run_dir(spark, "test-replay")
    staged = tables.StagedEvents(f"{run}/tables")
    b0 = [row("e1", 1), row("e2", 2), row("e3", 86_399)]
    b1 = [row("e1", 3, session_id=None, kafka_offset=4), row("e3", 86_401, kafka_offset=5), row("e4", 5)]
    b2 = [row("e1", 1, kafka_offset=6)]
    for batch_id, batch in [(0, b0), (1, b1), (1, b1), (2, b2), (0, b0)]:
        staged(frame(spark, batch), batch_id)
    want = stage_events(frame(spark, b0 + b1 + b2))
    assert as_multiset(staged.current(spark).collect()) == as_multiset(want.collect())


def dt_(minute: int):
    import datetime as dt
    return dt.datetime(2024, 1, 1, 0, minute)


def test_backfill_and_compaction_keep_every_valid_row(spark, sf001):
    from eventmart.operators.ingest import valid_events
    from eventmart.plans import lake as lake_jobs
    from eventmart.sources.tables import read_clickstream
    want = as_multiset(valid_events(read_clickstream(spark, sf001)).collect())
    assert as_multiset(lake_jobs.backfill_raw_events(spark, sf001).collect()) == want
    assert as_multiset(lake_jobs.compact_raw_partitions(spark, sf001).collect()) == want


def test_storage_class_thresholds(spark):
    from eventmart.plans.lake import storage_class
    ages = [-1, 0, 29, 30, 89, 90, 749, 750, 2000]
    df = spark.createDataFrame([(a,) for a in ages], "age_days int")
    got = [r.c for r in df.select(storage_class().alias("c")).collect()]
    assert got == ["standard", "standard", "standard", "infrequent", "infrequent", "archive", "archive",
                   "expired", "expired"]


def test_a_batch_of_the_session_funnel_moves_only_events_with_several_copies(spark, monkeypatch):
    moved, pick = [], staging.latest_per_key
    monkeypatch.setattr(staging, "latest_per_key", lambda rows, *by: moved.append(sorted(r.event_id for r in rows.collect())) or pick(rows, *by))
    funnel = tables.SessionFunnel(new_run_dir(spark, "test-funnel"))
    batches = [[row("e1", 1), row("e2", 2, utm_source="email", session_id="s2")], [row("e2", 3, kafka_offset=5), row("e3", 4, session_id="s3")]]
    for number, batch in enumerate(batches):
        funnel(frame(spark, batch), number)
    assert moved == [[], [], [], ["e2", "e2"]]
    assert [tuple(r)[:2] for r in tables.current_table(spark, funnel.funnel_root).collect()] == [("Google", 2)]
