"""Stream jobs over stored tables, which are replayed in the order in which the broker got them.

Each job replays its table as files that arrive one after the other and runs the streaming ingest
or a continuously maintained table over them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans import lake, schedule
from eventmart.schema import DEAD_LETTER_SCHEMA, RAW_EVENT_SCHEMA
from eventmart.session import new_run_dir, prepare_session
from eventmart.sources.tables import read_clickstream, read_event_messages, read_user_history
from eventmart.streaming import ingest, tables
from eventmart.streaming.late import LateRevenue
from eventmart.streaming.replay import replay

AVAILABLE_NOW = {"availableNow": True}


def _replayed_clickstream(spark: SparkSession, root: str) -> tuple[str, str]:
    prepare_session(spark)
    run = new_run_dir(spark, "stream")
    return run, replay(read_clickstream(spark, root), f"{run}/topic")


def _run_ingest(spark: SparkSession, root: str) -> ingest.IngestPaths:
    run, source = _replayed_clickstream(spark, root)
    paths = ingest.IngestPaths(f"{run}/lake")
    events = ingest.read_event_stream(spark, source, max_files_per_trigger=1)
    ingest.await_all(ingest.start_ingest(events, paths, AVAILABLE_NOW))
    return paths


def stream_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the replayed clickstream through the ingest; return the landed raw events."""
    paths = _run_ingest(spark, root)
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(paths.raw_events)


def compact_streamed_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream the replayed clickstream into a lake and pack the small files; return the landed raw events."""
    return lake.compact_events(spark, _run_ingest(spark, root).root)


def stream_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Stream the replayed clickstream through the ingest; return the landed dead letters."""
    paths = _run_ingest(spark, root)
    return spark.read.schema(DEAD_LETTER_SCHEMA).parquet(paths.dead_letters)


def stream_revenue_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the replayed clickstream through the ingest; return the closed revenue windows."""
    paths = _run_ingest(spark, root)
    return lake.read_raw_revenue(spark, paths.revenue)


def topic_revenue_windows(spark: SparkSession, root: str) -> DataFrame:
    """Stream the replayed raw topic through the ingest; return the closed revenue windows."""
    prepare_session(spark)
    run = new_run_dir(spark, "topic-revenue")
    source = replay(read_event_messages(spark, root), f"{run}/topic")
    paths = ingest.IngestPaths(f"{run}/lake")
    records = ingest.read_topic_stream(spark, source, max_files_per_trigger=1)
    ingest.await_all(ingest.start_topic_ingest(records, paths, AVAILABLE_NOW))
    return lake.read_raw_revenue(spark, paths.revenue)


def topic_to_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Land the replayed raw topic, stopping the stream once, and build the funnel from the lake."""
    prepare_session(spark)
    run = new_run_dir(spark, "topic-funnel")
    source = replay(read_event_messages(spark, root), f"{run}/topic")
    paths = ingest.IngestPaths(f"{run}/lake")
    records = ingest.read_topic_stream(spark, source, max_files_per_trigger=2)
    stopped = ingest.start_topic_ingest(records, paths, {"processingTime": "0 seconds"})
    deadline = time.time() + 60
    while time.time() < deadline and min(len(q.recentProgress) for q in stopped) < 1:
        time.sleep(0.2)
    for query in stopped:
        query.stop()
    ingest.await_all(ingest.start_topic_ingest(records, paths, AVAILABLE_NOW))
    return schedule.lake_funnel(spark, paths.root, read_user_history(spark, root), f"{run}/warehouse")


def stream_restart_recovery(spark: SparkSession, root: str, stops: int = 2) -> DataFrame:
    """Run the ingest, stopping it after a few micro-batches ``stops`` times, then drain it."""
    run, source = _replayed_clickstream(spark, root)
    paths = ingest.IngestPaths(f"{run}/lake")
    for _ in range(stops):
        events = ingest.read_event_stream(spark, source, max_files_per_trigger=1)
        queries = ingest.start_ingest(events, paths, {"processingTime": "0 seconds"})
        deadline = time.time() + 120
        while time.time() < deadline and min(len(q.recentProgress) for q in queries) < 2:
            time.sleep(0.2)
        for q in queries:
            q.stop()
    events = ingest.read_event_stream(spark, source, max_files_per_trigger=1)
    ingest.await_all(ingest.start_ingest(events, paths, AVAILABLE_NOW))
    valid = spark.read.schema(RAW_EVENT_SCHEMA).parquet(paths.raw_events)
    letters = spark.read.schema(DEAD_LETTER_SCHEMA).parquet(paths.dead_letters)
    counts = [valid.groupBy("event_date").count().withColumn("sink", F.lit("events")),
              letters.groupBy("event_date").count().withColumn("sink", F.lit("dead_letters"))]
    return counts[0].unionByName(counts[1]).select("sink", "event_date", F.col("count").alias("rows"))


def ingest_raw_topic(spark: SparkSession, root: str) -> DataFrame:
    """Stream the replayed raw topic: rejects, dead letters and raw events; return the raw events."""
    prepare_session(spark)
    run = new_run_dir(spark, "topic_stream")
    source = replay(read_event_messages(spark, root), f"{run}/topic")
    paths = ingest.IngestPaths(f"{run}/lake")
    records = ingest.read_topic_stream(spark, source, max_files_per_trigger=1)
    ingest.await_all(ingest.start_topic_ingest(records, paths, AVAILABLE_NOW))
    return spark.read.schema(RAW_EVENT_SCHEMA).parquet(paths.raw_events)


def _maintained(spark: SparkSession, root: str, make) -> tuple[object, str]:
    run, source = _replayed_clickstream(spark, root)
    events = ingest.read_event_stream(spark, source, max_files_per_trigger=1)
    maintainer = make(f"{run}/tables")
    query = maintainer.start(events, f"{run}/_checkpoints/table", AVAILABLE_NOW)
    ingest.await_all([query])
    return maintainer, run


def stream_event_counts_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Maintain per-minute event counts over the replayed stream; return the final table."""
    maintainer, _ = _maintained(spark, root, lambda root: tables.MinuteCounts(f"{root}/minute_counts"))
    return maintainer.current(spark)


def stream_dedup_events(spark: SparkSession, root: str) -> DataFrame:
    """Keep the first arriving copy of each valid event over the replayed stream."""
    maintainer, _ = _maintained(spark, root, lambda root: tables.FirstCopies(f"{root}/first_copies"))
    return maintainer.current(spark)


def stream_merge_staged_events(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the staged events over the replayed stream by merging each micro-batch."""
    maintainer, _ = _maintained(spark, root, tables.StagedEvents)
    return maintainer.current(spark)


def stream_session_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Maintain the session-source funnel over the replayed stream."""
    maintainer, _ = _maintained(spark, root, tables.SessionFunnel)
    return tables.current_table(spark, maintainer.funnel_root)


def stream_late_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per window and user over the replayed stream: of closed windows, of open ones, and late."""
    run, source = _replayed_clickstream(spark, root)
    revenue = LateRevenue(f"{run}/revenue")
    events = ingest.read_event_stream(spark, source, max_files_per_trigger=1)
    ingest.await_all([revenue.start(events, f"{run}/_checkpoints/revenue", AVAILABLE_NOW)])
    return revenue.revenue(spark)
