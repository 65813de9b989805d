"""Continuously maintained tables fed by micro-batches.

Each maintainer is a ``foreachBatch`` function. A batch replayed after a restart leaves the
same table, and readers never see a half-written batch:

* ``MinuteCounts``     events per event-time minute and event name; no watermark, so no row
                       is ever dropped for lateness (state lives in the streaming state store)
* ``FirstCopies``      the first arriving copy of each valid event_id; append-only, with the
                       ids seen so far as keyed state on disk
* ``StagedEvents``     the staged events, merged by event_id with staging's rules
* ``SessionFunnel``    the session-source funnel, republished as a new version after each merge

Keyed tables are kept as runs: a batch adds its own rows and overwrites none, so a crash at any
point loses nothing, and readers resolve the rows by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.columns import MINUTE_MS, event_time, floor_millis, is_valid_event, minute_start_ntz
from eventmart.operators.funnel import funnel_by_session_source
from eventmart.operators.staging import clean_staged, copy_order, kept_copies, latest_per_key
from eventmart.schema import CLICKSTREAM_SCHEMA, EVENT_COLUMNS
from eventmart.session import prepare_session
from eventmart.sources.lake import SUCCESS, add_run, path_exists, publish_table, read_current, read_runs

ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]
FIRST_COPIES_SCHEMA = T.StructType([f for f in CLICKSTREAM_SCHEMA.fields if f.name in EVENT_COLUMNS] + [
    T.StructField("ts", T.TimestampType()),
])
# Keyed state that outgrows memory. Without the last setting, every partition claims megabytes of disk at once.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def minute_counts(events: DataFrame) -> DataFrame:
    """Streaming aggregate: events per epoch-aligned event-time minute and event name."""
    start_ms = floor_millis("event_timestamp", MINUTE_MS)
    return (events.groupBy(start_ms.alias("_start_ms"), "event_name").agg(F.count("*").alias("events"))
            .select(minute_start_ntz("_start_ms").alias("window_start"), "event_name", "events"))


def _latest_counts(rows: DataFrame) -> DataFrame:
    """One row per window and event name; counts only grow, so the largest is the newest."""
    return rows.groupBy("window_start", "event_name").agg(F.max("events").alias("events"))


class MinuteCounts:
    """Keeps the changed (window_start, event_name) counts of each update-mode batch.

    A batch writes just what it changed, however far back its late rows reach; a replayed one
    adds the same counts again, which changes nothing.
    """

    def __init__(self, table_root: str):
        self.table_root = table_root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        add_run(batch.select("window_start", "event_name", "events"), self.table_root, _latest_counts)

    def start(self, events: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        return (minute_counts(events).writeStream.outputMode("update")
                .option("checkpointLocation", checkpoint).foreachBatch(self)
                .trigger(**trigger).start())

    def current(self, spark: SparkSession) -> DataFrame:
        return read_runs(spark, self.table_root, _latest_counts)


class FirstCopies:
    """Keeps the first arriving valid copy of each event_id; later copies are dropped, however late.

    A batch writes the first of its own copies in a folder of its own. A second stream takes that folder in
    and passes on the events whose id it has not seen. The ids are its keyed state, kept on disk by the
    executors and checkpointed, so no batch reads earlier events. A batch replayed after a restart
    finds its folder finished, and what the second stream took from it is not taken again.
    """

    def __init__(self, table_root: str):
        self.copies_root = f"{table_root}/copies"
        self.events_root = f"{table_root}/events"
        self.seen_root = f"{table_root}/_seen"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.copies_root}/batch-{batch_id:09d}"
        if not path_exists(spark, f"{folder}/{SUCCESS}"):
            first = latest_per_key(batch.filter(is_valid_event()), ["event_id"], [F.col(c).asc() for c in ARRIVAL_ORDER])
            first.select(*EVENT_COLUMNS, event_time("event_timestamp").alias("ts")).write.mode("overwrite").parquet(folder)
        self.pass_on(spark)

    def pass_on(self, spark: SparkSession) -> None:
        """Append the events of new folders whose ids have not been seen."""
        session = prepare_session(spark.newSession())
        for key, value in STATE_ON_DISK.items():
            session.conf.set(key, value)
        copies = session.readStream.schema(FIRST_COPIES_SCHEMA).parquet(f"{self.copies_root}/batch-*")
        (copies.dropDuplicates(["event_id"]).writeStream.format("parquet").option("path", self.events_root)
         .option("checkpointLocation", self.seen_root).trigger(availableNow=True).start().awaitTermination())

    def start(self, events: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        return (events.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(self).trigger(**trigger).start())

    def current(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(FIRST_COPIES_SCHEMA).parquet(self.events_root)


def _kept_copies(rows: DataFrame) -> DataFrame:
    """The copy of each event that staging keeps."""
    return latest_per_key(rows, ["event_id"], copy_order())


class StagedEvents:
    """Keeps, per event_id, the copy staging would keep among all valid copies seen so far.

    A batch writes the best of its own copies, with their broker columns and even when they lack
    a session, and reads nothing. Which copy wins does not depend on when it came, so a replayed
    batch changes nothing.

    The staged table is those copies with staging's session filter and cleaning applied, so an
    older copy arriving later can never stand in for a newer one without a session.
    """

    def __init__(self, root: str):
        self.state_root = f"{root}/kept_copies"

    def merge(self, batch: DataFrame) -> None:
        copies = batch.filter(is_valid_event()).select(*CLICKSTREAM_SCHEMA.fieldNames())
        add_run(kept_copies(copies), self.state_root, kept_copies)

    def current(self, spark: SparkSession) -> DataFrame:
        """The staged events: one row per event whose kept copy has a session, cleaned."""
        return clean_staged(read_runs(spark, self.state_root, _kept_copies))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch)

    def start(self, events: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        return (events.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(self).trigger(**trigger).start())


class SessionFunnel(StagedEvents):
    """Merges each batch into the staged events, then republishes the session-source funnel
    (a small table: one row per source) as a new version.

    The funnel reads all events, but moves only those with several copies and one row per session."""

    def __init__(self, root: str):
        super().__init__(root)
        self.funnel_root = f"{root}/session_funnel"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.merge(batch)
        staged = clean_staged(read_runs(batch.sparkSession, self.state_root, kept_copies))
        publish_table(funnel_by_session_source(staged), self.funnel_root)


def current_table(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The latest published version of a maintained table."""
    return read_current(spark, table_root)
