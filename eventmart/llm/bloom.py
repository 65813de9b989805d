"""Bloom filters over 64-bit hashes, built by Spark tasks and held as numpy byte arrays."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from eventmart.llm.text import mix, texts_of

# Tasks pass their filters on in segments of so many bytes.
SEGMENT = 1 << 16
# A filter of fewer keys than this allows has at most a few false positives in a hundred.
MOST_BITS = 1 << 29
BITS_PER_KEY = 12
FUNCTIONS = 3


def bits_for(keys: int, per_key: int, most: int) -> int:
    """A power of two of about ``per_key`` bits for each key, at most ``most``."""
    return min(most, 1 << max(10, math.ceil(math.log2(max(keys, 1) * per_key))))


def positions(hashes: np.ndarray, bits: int, functions: int, salt: int = 0) -> np.ndarray:
    """The bits of each hash, one row per hash function; ``bits`` is a power of two."""
    first = mix(hashes + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64))
    step = mix(first) | np.uint64(1)
    return np.stack([(first + np.uint64(k) * step) & np.uint64(bits - 1) for k in range(functions)])


def add(bitmap: np.ndarray, at: np.ndarray) -> None:
    """Set the bits ``at``."""
    np.bitwise_or.at(bitmap, (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, (at & np.uint64(7)).astype(np.uint8)).astype(np.uint8))


def contains(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which hashes have all their bits set; ``at`` has one row per hash function."""
    return ((bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def hashes_of(column: pa.Array) -> np.ndarray:
    """Hashes from a column of longs, or of bytes with eight for each hash; a null long
    counts as 0."""
    if pa.types.is_integer(column.type):
        # With nulls, numpy would get floats, which round large values.
        return column.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64, copy=False).view(np.uint64)
    return np.frombuffer(texts_of(column).data, np.uint64)


def _own(bits: int, functions: int, salt: int):
    """Map hashes to a task's own two filters, in segments that hold anything."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            at, times = np.unique(positions(hashes_of(batch.column(0)), bits, functions, salt), return_counts=True)
            new, again = np.zeros_like(once), np.zeros_like(once)
            add(new, at)
            add(again, at[times > 1])
            twice |= again | (once & new)
            once |= new
        size = min(SEGMENT, len(once))
        for k in np.flatnonzero(once.reshape(-1, size).any(axis=1)):
            part = slice(k * size, (k + 1) * size)
            yield pa.RecordBatch.from_pydict({"segment": pa.array([k], pa.int32()), "once": [once[part].tobytes()], "twice": [twice[part].tobytes()]})

    return run


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the tasks' segments, which come in order: seen twice is what any task saw twice or
    two tasks saw."""
    current, once, twice = None, None, None

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"segment": pa.array([current], pa.int32()), "once": [once.tobytes()], "twice": [twice.tobytes()]})

    for batch in batches:
        for segment, a, b in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            if segment == current:
                twice, once = twice | b | (once & a), once | a
                continue
            if current is not None:
                yield done()
            current, once, twice = segment, a, b
    if current is not None:
        yield done()


def seen(hashes: DataFrame, bits: int, functions: int, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Two filters over the only column of ``hashes``: of what occurs, and of what occurs twice
    or more. The driver gets ``bits`` bits for each, however many rows there are."""
    schema = "segment int, once binary, twice binary"
    segments = (hashes.mapInArrow(_own(bits, functions, salt), schema)
                .repartition("segment").sortWithinPartitions("segment").mapInArrow(_merged, schema))
    once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
    size = min(SEGMENT, len(once))
    for row in segments.toLocalIterator():
        part = slice(row.segment * size, (row.segment + 1) * size)
        once[part], twice[part] = np.frombuffer(row.once, np.uint8), np.frombuffer(row.twice, np.uint8)
    return once, twice


def filter_of(keys: DataFrame) -> Broadcast:
    """A filter of the only column of ``keys`` (longs), of at most ``MOST_BITS`` bits, shipped to
    the tasks. They use it to leave out most rows that a join would drop, before they are moved."""
    bitmap, _ = seen(keys, bits_for(keys.count(), BITS_PER_KEY, MOST_BITS), FUNCTIONS)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(shipped: Broadcast, hashes: np.ndarray, functions: int = FUNCTIONS, salt: int = 0) -> np.ndarray:
    """Which hashes a shipped filter lets through."""
    return contains(shipped.value, positions(hashes, len(shipped.value) * 8, functions, salt))


def may_be_in(shipped: Broadcast, key: Column, functions: int = FUNCTIONS, salt: int = 0) -> Column:
    """Whether a shipped filter lets the long ``key`` through."""

    @F.arrow_udf(BooleanType())
    def test(column: pa.Array) -> pa.Array:
        return pa.array(may_hold(shipped, hashes_of(column), functions, salt))

    return test(key)
