"""Stream jobs over a replayed table end where their batch definitions do."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmart.plans import streams
from sample_tables import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def bag(df):
    from collections import Counter
    return Counter(tuple(r) for r in df.collect())


def test_ingest_equals_batch_routing(spark, root):
    from eventmart.operators.ingest import dead_letters, valid_events
    from eventmart.sources.tables import read_clickstream
    rows = read_clickstream(spark, root)
    assert bag(streams.stream_ingest_events(spark, root)) == bag(valid_events(rows))
    assert bag(streams.stream_dead_letters(spark, root)) == bag(dead_letters(rows))


def test_maintained_tables_equal_batch_results(spark, root):
    from eventmart.plans import layers, reports
    assert bag(streams.stream_merge_staged_events(spark, root)) == bag(layers.stage_clickstream(spark, root))
    assert bag(streams.stream_session_funnel(spark, root)) == bag(reports.funnel_by_session_source(spark, root))


def test_minute_counts_and_first_copies(spark, root):
    from eventmart.functions.columns import MINUTE_MS, floor_millis, minute_start_ntz
    from eventmart.sources.tables import read_clickstream
    rows = read_clickstream(spark, root)
    counts = (rows.groupBy(floor_millis("event_timestamp", MINUTE_MS).alias("m"), "event_name").count()
              .select(minute_start_ntz("m").alias("window_start"), "event_name", F.col("count").alias("events")))
    assert bag(streams.stream_event_counts_per_minute(spark, root)) == bag(counts)
    valid = rows.filter(F.col("user_id").isNotNull() & F.col("cart_total").isNotNull())
    first = (valid.withColumn("_n", F.row_number().over(
        Window.partitionBy("event_id").orderBy("kafka_ts", "kafka_partition", "kafka_offset")))
        .filter("_n = 1").drop("_n", "kafka_partition", "kafka_offset", "kafka_ts")
        .withColumn("ts", F.timestamp_millis("event_timestamp")))
    assert bag(streams.stream_dedup_events(spark, root)) == bag(first)


def test_topic_ingest_splits_every_record_once(spark, root):
    from eventmart.sources import topic
    from eventmart.sources.tables import read_event_messages
    records = read_event_messages(spark, root)
    landed = streams.ingest_raw_topic(spark, root)
    decoded = topic.route_records(records).filter("reason IS NULL")
    valid = decoded.filter(F.col("user_id").isNotNull() & F.col("cart_total").isNotNull())
    rejects = topic.contract_rejects(records).count()
    letters = decoded.count() - valid.count()
    assert landed.count() == valid.count()
    assert rejects + letters + landed.count() == records.count()


def test_streamed_revenue_never_exceeds_batch_revenue(spark, root):
    from eventmart.plans import reports
    streamed = {(r.window_start, r.user_id): r.total_revenue for r in streams.stream_revenue_windows(spark, root).collect()}
    batch = {(r.window_start, r.user_id): r.total_revenue for r in reports.revenue_by_window(spark, root).collect()}
    assert streamed and set(streamed) <= set(batch)
    assert all(streamed[k] <= batch[k] + 1e-9 for k in streamed)


def test_topic_to_funnel_equals_the_batch_funnel(spark, root):
    from eventmart.operators.funnel import conversion_funnel
    from eventmart.operators.history import snapshot_users
    from eventmart.operators.staging import stage_events
    from eventmart.plans.common import SNAPSHOT_AS_OF
    from eventmart.sources.tables import read_event_messages, read_user_history
    from eventmart.sources.topic import route_records
    staged = stage_events(route_records(read_event_messages(spark, root)).filter("reason IS NULL"))
    users = snapshot_users(read_user_history(spark, root), staged, SNAPSHOT_AS_OF)
    assert bag(streams.topic_to_funnel(spark, root)) == bag(conversion_funnel(staged, users))


def test_late_revenue_does_not_depend_on_batches_or_stops(spark, root, monkeypatch):
    from eventmart.session import new_run_dir
    from eventmart.sources.tables import read_clickstream
    from eventmart.streaming import ingest
    from eventmart.streaming.late import LateRevenue
    from eventmart.streaming.replay import replay
    whole = streams.stream_late_revenue(spark, root)
    folder = new_run_dir(spark, "late")
    source = replay(read_clickstream(spark, root), f"{folder}/topic", files=3)
    late = LateRevenue(f"{folder}/revenue")
    events = ingest.read_event_stream(spark, source, max_files_per_trigger=1)

    def breaks(batch, batch_id):
        late(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped after writing")

    query = events.writeStream.option("checkpointLocation", f"{folder}/state").foreachBatch(breaks).trigger(availableNow=True).start()
    with pytest.raises(Exception, match="stopped after writing"):
        query.awaitTermination()
    ingest.await_all([late.start(events, f"{folder}/state", {"availableNow": True})])
    assert bag(late.revenue(spark)) == bag(whole)
    assert late.late_purchases(spark).count() > 0
