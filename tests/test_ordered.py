"""Bucketed order-dependent values equal plain per-key windows, across bucket edges."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventmart.operators.ordered import BUCKET, in_buckets, neighbour_value, running_total, seen_before


def sample(spark, seed: int = 3):
    rng = random.Random(seed)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(600):
        key = "hot" if rng.random() < 0.5 else f"k{rng.randrange(20)}"      # one dominant key
        t = base + dt.timedelta(seconds=rng.randrange(60))
        value = None if rng.random() < 0.2 else rng.randrange(5)
        rows.append((key, t, f"id{i:04d}", value, rng.random() < 0.1))
    df = spark.createDataFrame(rows, "k string, t timestamp, id string, v int, flag boolean")
    return df.withColumn("flag", F.col("flag").cast("int"))


def test_matches_plain_windows(spark):
    df = sample(spark)
    w = Window.partitionBy("k").orderBy("t", "id")
    plain = df.select(
        "id", F.lag("v").over(w).alias("prev"), F.lead("v", 1, -1).over(w).alias("next"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.coalesce(F.max("flag").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("seen"))
    # Without merging of small partitions, as with rows enough to fill them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        b = in_buckets(df, "k", ["t", "id"])
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    held = [r["count"] for r in b.where("k = 'hot'").groupBy(BUCKET).count().collect()]
    assert len(held) > 2 and max(held) < 200
    b = neighbour_value(b, "k", ["t", "id"], "v", "prev", step=-1)
    b = neighbour_value(b, "k", ["t", "id"], "v", "next", step=1, default=F.lit(-1))
    b = running_total(b, "k", ["t", "id"], "v", "total")
    b = seen_before(b, "k", ["t", "id"], "flag", "seen")
    got = {r.id: (r.prev, r.next, r.total, r.seen) for r in b.select("id", "prev", "next", "total", "seen").collect()}
    want = {r.id: (r.prev, r.next, r.total, r.seen) for r in plain.collect()}
    assert got == want
