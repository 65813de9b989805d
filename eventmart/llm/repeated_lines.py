"""Removal of lines that many documents share.

A line's key is the line without white space at its ends, A-Z in lower case. Two Bloom filters
over all documents' keys hold what was seen once and what was seen at least twice. Only lines
that the second filter suspects are shuffled: their full keys are counted over documents, which
settles whether they are common. A cascade of filters then tells the common keys from the other
suspected ones without error, and every task drops lines from the texts it reads.

The filters' size follows the number of lines up to ``MOST_BITS``, so what is broadcast has a
fixed bound. Beyond that, more lines are suspected and counted, and the result stays the same.
More than ``MOST_COMMON`` common keys are joined with the texts, as are first occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import bloom
from eventmart.llm.frames import table
from eventmart.llm.text import LOWER, Texts, code_points, line_spans, span_hashes, strip_spans, texts_of
from eventmart.llm.url_filter import build_cascade
from eventmart.sources.lake import stored

MOST_BITS = 1 << 29
BITS_PER_LINE = 16
FUNCTIONS = 2
MOST_COMMON = 1 << 24
RESULT = "doc_id long, text string, n_lines long, n_dropped long"


def _keys(texts: Texts, shortest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Every line's key: its start, end and hash, whether it has ``shortest`` code points, and
    for each document the index of its first line."""
    starts, ends, first = line_spans(texts)
    starts, ends = strip_spans(texts, starts, ends)
    chars = code_points(texts.data)
    return starts, ends, span_hashes(texts, starts, ends, LOWER), chars[ends] - chars[starts] >= shortest, first


def _distinct_keys(shortest: int):
    """Map text batches to the distinct key hashes of each document, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in texts_of(batch.column(0)).slices():
                _, _, hashes, counted, first = _keys(texts, shortest)
                packed = [np.unique(hashes[a:b][counted[a:b]]).tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["keys"])

    return run


def seen_twice(keys: DataFrame) -> np.ndarray:
    """The filter of key hashes that at least two documents have."""
    lines = (keys.agg(F.sum(F.length("keys"))).first()[0] or 0) // 8
    return bloom.seen(keys, bloom.bits_for(lines, BITS_PER_LINE, MOST_BITS), FUNCTIONS)[1]


def _without(ids: pa.Array, texts: Texts, gone: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
    """Documents without the lines that are ``gone``. Their lines begin at the indices ``first``."""
    starts, ends, _ = line_spans(texts)
    dropped = np.diff(np.concatenate([[0], np.cumsum(gone)])[first])
    kept = []
    for i, some in enumerate(dropped > 0):
        own = slice(first[i], first[i + 1])
        kept.append(b"\n".join(texts.data[a:b].tobytes() for a, b in zip(starts[own][~gone[own]], ends[own][~gone[own]])) if some
                    else texts.data[texts.bounds[i]:texts.bounds[i + 1]].tobytes())
    return pa.RecordBatch.from_arrays([ids, pa.array(kept, pa.binary()).cast(pa.string()), pa.array(np.diff(first), pa.int64()), pa.array(dropped, pa.int64())],
                                      ["doc_id", "text", "n_lines", "n_dropped"])


def remove_common_lines(docs: DataFrame, documents: int = 10, shortest: int = 1, keep_first: bool = False,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Drop the lines whose key at least ``documents`` documents (two or more) have.

    Keys of fewer than ``shortest`` code points stay. With ``keep_first``, the line's first
    occurrence, in the document with the smallest id, stays too. Returns one row per row of
    ``docs``: ``doc_id``, ``text`` (the lines that stay, joined by newlines), ``n_lines`` and
    ``n_dropped``. A null or empty text is one empty line. Repeated rows count as documents of
    their own. Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    # Rows are told apart by id and text; where both repeat, the same lines go.
    texts = texts.withColumn("row", F.md5(F.concat_ws("\n", "doc_id", "text")))
    filters = texts.sparkSession.sparkContext.broadcast(
        seen_twice(stored(texts.select("text").mapInArrow(_distinct_keys(shortest), "keys binary"), "line-keys")))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = filters.value
        for batch in batches:
            for offset, part in texts_of(batch.column(1)).slices():
                starts, ends, hashes, counted, first = _keys(part, shortest)
                document = np.repeat(np.arange(len(part)), np.diff(first))
                suspected = np.flatnonzero(counted)
                suspected = suspected[bloom.contains(bitmap, bloom.positions(hashes[suspected], len(bitmap) * 8, FUNCTIONS))]
                # One row for each key of a document.
                pairs = np.stack([document[suspected].astype(np.uint64), hashes[suspected]], axis=1)
                suspected = suspected[np.sort(np.unique(pairs, axis=0, return_index=True)[1])]
                folded = LOWER[part.data]
                at = pa.array(document[suspected] + offset)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(at), batch.column(2).take(at), pa.array(hashes[suspected].view(np.int64)),
                     pa.array([folded[a:b].tobytes() for a, b in zip(starts[suspected], ends[suspected])], pa.binary())],
                    ["doc_id", "row", "hash", "key"])

    suspected = stored(texts.mapInArrow(suspects, "doc_id long, row string, hash long, key binary"), "suspected-lines")
    common = stored(suspected.groupBy("key").agg(F.count("*").alias("found"), F.first("hash").alias("hash"), F.min(F.struct("doc_id", "row")).alias("first"))
                    .where(F.col("found") >= documents).select("key", "hash", F.col("first.row").alias("first_row")), "common-lines")

    if not keep_first and common.count() <= MOST_COMMON:
        listed = common.select("hash").distinct()
        others = stored(suspected.select("hash").distinct().join(listed, "hash", "left_anti"), "other-lines")
        cascade = texts.sparkSession.sparkContext.broadcast(build_cascade(listed, others))

        def uncommon(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bitmap = filters.value
            for batch in batches:
                for offset, part in texts_of(batch.column(1)).slices():
                    _, _, hashes, gone, first = _keys(part, shortest)
                    at = np.flatnonzero(gone)
                    at = at[bloom.contains(bitmap, bloom.positions(hashes[at], len(bitmap) * 8, FUNCTIONS))]
                    gone = np.zeros(len(hashes), bool)
                    gone[at[cascade.value.lists(hashes[at])]] = True
                    yield _without(batch.column(0).slice(offset, len(part)), part, gone, first)

        return texts.select("doc_id", "text").mapInArrow(uncommon, RESULT)

    stays = (F.col("row") == F.col("first_row")) & F.lit(keep_first)
    drops = suspected.join(common.drop("hash"), "key").groupBy("row").agg(
        F.collect_set(F.when(~stays, F.col("hash"))).alias("all"), F.collect_set(F.when(stays, F.col("hash"))).alias("later"))

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, part in texts_of(batch.column(1)).slices():
                _, _, hashes, _, first = _keys(part, shortest)
                gone = np.zeros(len(hashes), bool)
                for i in range(len(part)):
                    own = slice(first[i], first[i + 1])
                    every, later = (batch.column(c)[offset + i] for c in (2, 3))
                    if every.is_valid:
                        keys = hashes[own].view(np.int64)
                        again = np.isin(keys, later.values.to_numpy())
                        again[np.unique(keys, return_index=True)[1]] = False
                        gone[own] = again | np.isin(keys, every.values.to_numpy())
                yield _without(batch.column(0).slice(offset, len(part)), part, gone, first)

    return (texts.join(drops, "row", "left").select("doc_id", "text", "all", "later")
            .mapInArrow(rest, RESULT))


def document_common_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines each document loses because ten or more documents share them, and the
    SHA-256 of what stays."""
    return (remove_common_lines(table(spark, root, "documents"))
            .select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")))
