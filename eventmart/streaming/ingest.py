"""Streaming ingest: one event source fanned out to three checkpointed Parquet sinks.

* raw events    valid rows (user_id and cart_total present) with their broker position, by event_date
* dead letters  the exact complement, 17 fields, by event_date
* revenue       closed one-minute windows of purchase cart totals per user

Each sink is its own streaming query with its own checkpoint, and Spark's file sink commits
files through its metadata log, so a restart resumes from the last committed offsets without
losing or repeating rows, and readers never see partial files.

The revenue query puts the 20-second event-time watermark on *all* events and sums purchase
totals inside the aggregate (``sum(when(...))``). Filtering to purchases first would let the
filter run before the watermark, so only purchases would advance event time and a quiet user's
window would never close.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.columns import cents, is_valid_event
from eventmart.operators.ingest import dead_letters, landed_events, with_event_time
from eventmart.schema import CLICKSTREAM_SCHEMA, PURCHASE, TOPIC_SCHEMA
from eventmart.sources.topic import route_records

WATERMARK_DELAY = "20 seconds"
WINDOW = "1 minute"
FILE_ROLL_RECORDS = 100_000


@dataclass(frozen=True)
class IngestPaths:
    """Where one ingest pipeline lands its tables and keeps its checkpoints."""

    root: str

    @property
    def raw_events(self) -> str:
        return f"{self.root}/raw_events"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def revenue(self) -> str:
        return f"{self.root}/raw_revenue"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    def checkpoint(self, sink: str) -> str:
        return f"{self.root}/_checkpoints/{sink}"


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered events (17 fields + broker columns) from Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(CLICKSTREAM_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_topic_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw framed topic records from Parquet files arriving in ``source``."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Raw records of a Kafka topic from the earliest offset (needs the Kafka connector)."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", "earliest")
           .load())
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("kafka_ts"), F.col("value").alias("kafka_value"))


def revenue_windows(events: DataFrame, delay: str = WATERMARK_DELAY, size: str = WINDOW) -> DataFrame:
    """Closed per-user revenue windows of a stream of events (with ``ts``)."""
    amount = F.when(is_valid_event() & (F.col("event_name") == PURCHASE), cents("cart_total"))
    sums = (with_watermark(events, delay)
            .groupBy(F.window("ts", size), "user_id")
            .agg(F.sum(amount).alias("_total")))
    return sums.filter(F.col("_total").isNotNull()).select(
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("window.end").cast("timestamp_ntz").alias("window_end"),
        "user_id",
        F.col("_total").cast("double").alias("total_revenue"),
        F.to_date(F.col("window.start")).alias("event_date"),
    )


def _file_sink(df: DataFrame, path: str, checkpoint: str, trigger: dict, partition_by: str | None,
               max_records: int, mode: str = "append", name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode(mode)
              .option("path", path).option("checkpointLocation", checkpoint)
              .option("maxRecordsPerFile", max_records)
              .trigger(**trigger))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def with_watermark(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Event-time watermark ``delay`` behind the newest ``ts`` seen, over events of any kind."""
    return events.withWatermark("ts", delay)


def write_events(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                 max_records_per_file: int = FILE_ROLL_RECORDS) -> StreamingQuery:
    """Append valid events to date-partitioned Parquet."""
    return _file_sink(landed_events(events), path, checkpoint, trigger or {"processingTime": "1 minute"},
                      "event_date", max_records_per_file)


def write_dead_letters(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                       max_records_per_file: int = FILE_ROLL_RECORDS) -> StreamingQuery:
    """Append events lacking user_id or cart_total to date-partitioned Parquet."""
    return _file_sink(dead_letters(events), path, checkpoint, trigger or {"processingTime": "1 minute"},
                      "event_date", max_records_per_file)


def write_revenue(events: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                  max_records_per_file: int = FILE_ROLL_RECORDS) -> StreamingQuery:
    """Append closed one-minute revenue windows to date-partitioned Parquet."""
    return _file_sink(revenue_windows(with_event_time(events)), path, checkpoint,
                      trigger or {"processingTime": "1 minute"}, "event_date", max_records_per_file)


def start_ingest(events: DataFrame, paths: IngestPaths, trigger: dict | None = None,
                 max_records_per_file: int = FILE_ROLL_RECORDS, revenue: bool = True) -> list[StreamingQuery]:
    """Start the raw-events, dead-letter and revenue queries over a stream of delivered events.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: one minute, the file roll
    interval); ``max_records_per_file`` rolls files by record count.
    """
    queries = [
        write_events(events, paths.raw_events, paths.checkpoint("raw_events"), trigger, max_records_per_file),
        write_dead_letters(events, paths.dead_letters, paths.checkpoint("dead_letters"), trigger, max_records_per_file),
    ]
    if revenue:
        queries.append(write_revenue(events, paths.revenue, paths.checkpoint("raw_revenue"), trigger,
                                     max_records_per_file))
    return queries


def start_topic_ingest(records: DataFrame, paths: IngestPaths, trigger: dict | None = None,
                       max_records_per_file: int = FILE_ROLL_RECORDS) -> list[StreamingQuery]:
    """Decode a stream of framed topic records: rejects with their reason, then events routed
    as in ``start_ingest``, revenue windows included."""
    trigger = trigger or {"processingTime": "1 minute"}
    routed = route_records(records)
    rejects = routed.filter(F.col("reason").isNotNull()).select(*records.columns, "reason")
    decoded = routed.filter(F.col("reason").isNull())
    return [
        _file_sink(rejects, paths.rejects, paths.checkpoint("rejects"), trigger, None, max_records_per_file),
        *start_ingest(decoded, paths, trigger, max_records_per_file),
    ]


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to finish (use with an ``availableNow`` trigger)."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
