"""Order-dependent values within a key (previous, next, running totals) that survive hot keys.

A plain window ``partitionBy(key).orderBy(t)`` sends every row of a key to one task, so one
dominant product or session would be sorted by a single task. Here all rows are first cut into
buckets of about equal size, in the order of key and time (``in_buckets``). The helpers use windows
over (key, bucket) and repair the bucket edges from a per-(key, bucket) summary:

* the summary is an aggregation (one row per key and bucket, folded map-side);
* a window over the summary carries values across buckets; a key has at most as many rows in it
  as there are buckets;
* the summary joins back on (key, bucket), the partitioning the row-level window already
  has, so only the small side moves.

A key's rows are then spread over as many tasks as they need, also when all lie in one second.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.sources.lake import stored

BUCKET = "_bucket"


def in_buckets(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``df`` with ``_bucket``: its range of rows in the order of ``key`` and ``order``.

    Ranges are cut by sampling, so the rows are stored with their bucket: every later step, and
    every task that runs again, then sees the same ones.
    """
    ranges = df.repartitionByRange(key, *order).withColumn(BUCKET, F.spark_partition_id())
    return stored(ranges, "ordered-rows")


def _within(key: str, order: Sequence[str]) -> Window:
    return Window.partitionBy(key, BUCKET).orderBy(*order)


def _across(key: str) -> Window:
    return Window.partitionBy(key).orderBy(BUCKET)


def neighbour_value(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                    step: int, default: Column | None = None) -> DataFrame:
    """``out`` = ``value`` of the previous (``step=-1``) or next (``step=1``) row of the key.

    ``df`` must carry ``_bucket``. Rows without a neighbour get ``default``.
    """
    w = _within(key, order)
    shifted = F.lag if step < 0 else F.lead
    local = df.withColumns({out: shifted(value).over(w), "_edge": shifted(F.lit(1)).over(w).isNull()})
    edge_row = F.max if step < 0 else F.min
    summary = df.groupBy(key, BUCKET).agg(
        edge_row(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_e"))
    # The neighbouring bucket's edge row as a whole struct: NULL only when there is no such
    # bucket, so a NULL value in an existing row is kept rather than replaced by ``default``.
    carry = summary.select(key, BUCKET, shifted("_e").over(_across(key)).alias("_carry"))
    joined = local.join(carry, [key, BUCKET], "left")
    fallback = F.col("_carry._v")
    if default is not None:
        fallback = F.when(F.col("_carry").isNull(), default).otherwise(fallback)
    return joined.withColumn(out, F.when(F.col("_edge"), fallback).otherwise(F.col(out))).drop("_edge", "_carry")


def running_total(df: DataFrame, key: str, order: Sequence[str], amount: str, out: str) -> DataFrame:
    """``out`` = sum of ``amount`` over the key's rows up to and including this one.

    ``df`` must carry ``_bucket``; ``amount`` should be an exact type (decimal or integer).
    """
    upto = _within(key, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn(out, F.sum(amount).over(upto))
    totals = df.groupBy(key, BUCKET).agg(F.sum(amount).alias("_t"))
    before = _across(key).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, BUCKET, F.sum("_t").over(before).alias("_offset"))
    joined = local.join(offsets, [key, BUCKET], "left")
    # Like a plain running sum, the result is NULL only while every amount so far is NULL.
    total = F.when(F.col(out).isNull() & F.col("_offset").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col(out), F.lit(0)) + F.coalesce(F.col("_offset"), F.lit(0)))
    return joined.withColumn(out, total).drop("_offset")


def seen_before(df: DataFrame, key: str, order: Sequence[str], flag: str, out: str) -> DataFrame:
    """``out`` = 1 when some earlier row of the key has ``flag`` = 1, else 0.

    ``df`` must carry ``_bucket``.
    """
    earlier = _within(key, order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn(out, F.coalesce(F.max(flag).over(earlier), F.lit(0)))
    per_bucket = df.groupBy(key, BUCKET).agg(F.max(flag).alias("_m"))
    before = _across(key).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, BUCKET, F.max("_m").over(before).alias("_carry"))
    joined = local.join(carry, [key, BUCKET], "left")
    return joined.withColumn(out, F.greatest(F.col(out), F.coalesce(F.col("_carry"), F.lit(0)))).drop("_carry")
