"""A sample of documents that resembles a target text collection.

Words and pairs of neighbouring words are hashed into buckets. How much more often the target has
a bucket than the corpus is the bucket's gain, and a document's weight is the mean gain of its
features. Adding Gumbel noise to the weights and taking the highest scores draws documents without
replacement, the likelier the more they resemble the target. The noise comes from the id, so a
repeated run draws the same documents.

The lowest score that is drawn is found by quickselect over the distributed table: random pivots
cut the candidates, exact counts tell which cut holds the wanted place, and only its key comes to
the driver. The drawn documents alone are sorted and ranked.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.frames import before_each_part, table
from eventmart.sources.lake import stored

BUCKETS = 10_000
PERCENT = 25
MIN_WORDS = 20
SEED = 7
PIVOTS = 16
# Turns A-Z into lower case and every other ASCII sign than letters and digits into a space.
_PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def feature_buckets(text: str | None, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """The bucket of each word and of each pair of neighbouring words, and the number of words."""
    words = (text or "").encode().translate(_PLAIN).split()
    single = list(map(crc32, words))
    # A checksum goes on from that of the first word.
    pairs = map(crc32, [b" " + word for word in words[1:]], single)
    return np.fromiter((*single, *pairs), np.int64, max(2 * len(words) - 1, 0)) % buckets, len(words)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features the only column of ``texts`` has in each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                counts += np.bincount(feature_buckets(text.as_py(), buckets)[0], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "found"])

    totals = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(run, "bucket long, found long").groupBy("bucket").agg(F.sum("found").alias("found")).collect():
        totals[row.bucket] = row.found
    return totals


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed share in the target to that in the source."""
    in_source, in_target, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (in_source + buckets) / ((s + 1.0) * (in_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number that only depends on the id and the seed."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))


def _scores(gains: np.ndarray, seed: int):
    """Map (id, text) to the document's counts, weight and score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found, words = feature_buckets(text.as_py(), len(gains))
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((words, len(found), weight, weight + noise(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(column, pa.int64()) for column in columns)],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    return run


def _key(score: Column, doc_id: Column) -> Column:
    """Sorts higher scores first, then smaller ids; rows without an id come last."""
    return F.struct((-score).alias("a"), doc_id.isNull().alias("b"), doc_id.alias("c"))


def key_at(rows: DataFrame, place: int, pivots: int = PIVOTS) -> Column:
    """The key of the row at ``place`` (from 1) of ``rows`` (score, doc_id) in the order of ``_key``.

    Each pass counts the rows before and at each of some random keys. The place lies at one of them or between two."""
    key, low, high, passed, turn = _key(F.col("score"), F.col("doc_id")), None, None, 0, 0
    while True:
        left = rows
        if low is not None:
            left = left.where(key > low)
        if high is not None:
            left = left.where(key < high)
        turn += 1
        drawn = left.orderBy(F.rand(turn)).limit(pivots).select("score", "doc_id").distinct().collect()
        ordered = [_key(F.lit(r.score), F.lit(r.doc_id).cast("long")) for r in sorted(drawn, key=lambda r: (-r.score, r.doc_id is None, r.doc_id or 0))]
        counts = left.agg(*[F.count_if(key < p).alias(f"before{i}") for i, p in enumerate(ordered)],
                          *[F.count_if(key == p).alias(f"at{i}") for i, p in enumerate(ordered)]).first()
        start = passed
        for i, pivot in enumerate(ordered):
            before = start + counts[f"before{i}"]
            if place <= before:
                high = pivot
                break
            low, passed = pivot, before + counts[f"at{i}"]
            if place <= passed:
                return pivot


def sample_like(docs: DataFrame, target: DataFrame, percent: int = PERCENT, min_words: int = MIN_WORDS, buckets: int = BUCKETS, seed: int = SEED,
                id_column: str = "doc_id", text_column: str = "text", target_column: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, those like ``target`` more often.

    Returns one row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the drawn
    documents from the highest score on and is null for others. Null and empty texts have no features and weight 0.
    Equal scores go to the smaller id; of equal rows, any. Rows without an id share one noise and come last among equal scores.
    Other columns of both tables are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    gains = bucket_gains(bucket_counts(texts.select("text"), buckets), bucket_counts(target.select(F.col(target_column).cast("string")), buckets))
    scored = stored(texts.mapInArrow(_scores(gains, seed), "doc_id long, n_words long, n_features long, weight long, score long"), "scored-documents")
    columns, no_rank = ["doc_id", "n_features", "weight", "score"], F.lit(None).cast("long").alias("rank")
    able = F.col("n_words") >= min_words
    wanted = percent * scored.where(able).count() // 100
    if not wanted:
        return scored.select(*columns, no_rank)
    key = _key(F.col("score"), F.col("doc_id"))
    drawn = able & (key <= key_at(scored.where(able), wanted))
    # Sorted rows are numbered by task and place; tasks follow the order.
    place = F.monotonically_increasing_id()
    winners = stored(scored.where(drawn).select(*columns).orderBy(key).withColumn("place", place)
                     .select(*columns, F.shiftright("place", 33).alias("part"), F.col("place").bitwiseAND(2**33 - 1).alias("place"), F.lit(1).alias("one")), "drawn-documents")
    rank = F.col("before") + F.col("place") + 1
    ranked = winners.join(F.broadcast(before_each_part(winners, "part", "one")), "part")
    return (scored.where(~drawn).select(*columns, no_rank)
            .union(ranked.select(*columns, F.when(rank <= wanted, rank).alias("rank"))))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a quarter of all documents, with more of those that resemble the benchmark."""
    return sample_like(table(spark, root, "documents"), table(spark, root, "benchmark"))
