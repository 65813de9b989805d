"""Revenue windows of a stream with nothing lost: late purchases are kept apart.

A window closes when the watermark, the newest event time so far less a delay, reaches its end.
The purchases that arrive afterwards are what closed windows miss. Whether one is late depends on the
rows that arrived before it and not on how the stream is cut into batches.

Each batch writes a folder of its own in each of three tables: the sums of purchases in time, the
late purchases as they came, and the newest event time so far. A batch that is repeated after a stop
replaces its folders, so nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.functions.columns import MINUTE_MS, cents, floor_millis, minute_start_ntz
from eventmart.operators.ordered import in_buckets, seen_before
from eventmart.operators.revenue import revenue_purchases
from eventmart.schema import CLICKSTREAM_SCHEMA
from eventmart.sources.lake import path_exists
from eventmart.streaming.replay import ARRIVAL

DELAY_MS = 20_000
TIMELY = "start_ms long, user_id string, amount decimal(38,2), batch_id long"
MARK = "newest long, batch_id long"


class LateRevenue:
    """Keeps timely revenue, late purchases and the newest event time under ``root``."""

    def __init__(self, root: str, delay_ms: int = DELAY_MS):
        self.root, self.delay_ms = root, delay_ms

    def _newest_before(self, spark: SparkSession, batch_id: int) -> int:
        path = f"{self.root}/newest/batch_id={batch_id - 1}"
        return spark.read.schema("newest long").parquet(path).first().newest if path_exists(spark, path) else 0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = self._newest_before(spark, batch_id)
        rows = in_buckets(batch.withColumn("_stream", F.lit(0)), "_stream", ARRIVAL)
        newest = rows.agg(F.greatest(F.max("event_timestamp"), F.lit(earlier))).first()[0]
        if newest is None:
            newest = earlier
        reached = F.greatest(F.col("_newest"), F.lit(earlier)) - self.delay_ms
        start = floor_millis("event_timestamp", MINUTE_MS)
        placed = (revenue_purchases(seen_before(rows, "_stream", ARRIVAL, "event_timestamp", "_newest"))
                  .withColumns({"start_ms": start, "_late": reached >= start + MINUTE_MS}))
        timely = placed.where("NOT _late").groupBy("start_ms", "user_id").agg(F.sum(cents("cart_total")).alias("amount"))
        for name, table in (("timely", timely), ("late_purchases", placed.where("_late").select(*CLICKSTREAM_SCHEMA.fieldNames())),
                            ("newest", spark.createDataFrame([(newest,)], "newest long"))):
            table.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def start(self, events: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        return events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(self).trigger(**trigger).start()

    def late_purchases(self, spark: SparkSession) -> DataFrame:
        """The purchases that came after their window had closed."""
        return spark.read.schema(CLICKSTREAM_SCHEMA).parquet(f"{self.root}/late_purchases")

    def revenue(self, spark: SparkSession) -> DataFrame:
        """Per window and user: revenue of closed windows, of open ones, and late revenue. They add
        up to the revenue of all purchases."""
        reached = (spark.read.schema(MARK).parquet(f"{self.root}/newest").agg(F.max("newest")).first()[0] or 0) - self.delay_ms
        timely = spark.read.schema(TIMELY).parquet(f"{self.root}/timely")
        late = self.late_purchases(spark).select(floor_millis("event_timestamp", MINUTE_MS).alias("start_ms"), "user_id", cents("cart_total").alias("amount"), F.lit("late").alias("part"))
        part = F.when(F.col("start_ms") + MINUTE_MS <= reached, "closed").otherwise("open")
        both = timely.select("start_ms", "user_id", "amount", part.alias("part")).union(late)
        sums = both.groupBy("start_ms", "user_id").agg(*[
            F.coalesce(F.sum(F.when(F.col("part") == name, F.col("amount"))), F.lit(0)).cast("double").alias(f"{name}_revenue") for name in ("closed", "open", "late")])
        window = minute_start_ntz("start_ms")
        return sums.select(window.alias("window_start"), "user_id", "closed_revenue", "open_revenue", "late_revenue", F.to_date(window).alias("event_date"))
