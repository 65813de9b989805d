"""Short codes for vectors: each part of a vector becomes the number of a codebook's nearest entry.

Components are scaled to integers, so every distance is exact. Within a batch, each dimension gets
a dictionary of its distinct values, and a table has the squared difference of every one of them
to every entry. The distance of a part is then a sum of rows gathered from these tables, however
many vectors share a value.

The codebooks start as the vectors with the smallest ids. Each round assigns all parts and moves
every entry to the mean of its parts. Tasks return sums for each entry only, so what reaches the
driver does not depend on the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.frames import table
from eventmart.sources.lake import stored

SCALE = 256
PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Greatest scaled component whose squared distances surely fit 64 bits.
LARGEST = 1 << 25
# Vectors whose distances are worked out at a time.
ROWS = 4096
# A key with at least one in so many rows is one of at most so many keys.
HOT_SHARE = 10_000


def _scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map (id, label, vector) to the same with integer components, without incomplete vectors."""
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        lengths = pc.list_value_length(batch.column(2)).to_numpy(zero_copy_only=False)
        values = batch.column(2).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        finite = np.isfinite(values)
        row = np.repeat(np.arange(len(batch)), lengths)
        whole = np.bincount(row[~finite], minlength=len(batch)) == 0
        scaled = np.floor(SCALE * values[whole[row]])
        if len(scaled) and np.abs(scaled).max() > LARGEST:
            raise ValueError(f"components beyond {LARGEST // SCALE} can't be coded exactly")
        offsets = np.concatenate([[0], np.cumsum(lengths[whole])]).astype(np.int32)
        kept = batch.filter(pa.array(whole))
        yield pa.RecordBatch.from_arrays([kept.column(0), kept.column(1), pa.ListArray.from_arrays(pa.array(offsets), pa.array(scaled.astype(np.int32)))],
                                         ["vec_id", "label", "components"])


def nearest(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the lower one of equally near ones), and the squared
    distances summed over parts. ``codebooks`` has the axes part, entry and position in the part."""
    parts, entries, width = codebooks.shape
    codes, errors = np.empty((len(vectors), parts), np.int64), np.zeros(len(vectors), np.int64)
    for part in range(parts):
        distances = np.zeros((len(vectors), entries), np.int64)
        for at in range(width):
            values, place = np.unique(vectors[:, part * width + at], return_inverse=True)
            distances += ((values[:, None] - codebooks[part, :, at]) ** 2)[place]
        codes[:, part] = distances.argmin(axis=1)
        errors += distances[np.arange(len(vectors)), codes[:, part]]
    return codes, errors


def _matrices(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The batch's vectors in slices, each with the index of its first row."""
    components = batch.column("components")
    if pc.any(pc.not_equal(pc.list_value_length(components), size)).as_py():
        raise ValueError(f"all vectors need {size} components")
    for first in range(0, len(batch), ROWS):
        part = components.slice(first, ROWS)
        yield first, part.flatten().to_numpy().reshape(len(part), size).astype(np.int64)


def _entry_sums(codebooks: np.ndarray):
    """Map vectors to the sum of the parts nearest to each entry, one row for each position."""
    parts, entries, width = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(codebooks.shape, np.int64), np.zeros((parts, entries), np.int64)
        for batch in batches:
            for _, vectors in _matrices(batch, parts * width):
                codes, _ = nearest(vectors, codebooks)
                for part in range(parts):
                    counts[part] += np.bincount(codes[:, part], minlength=entries)
                    np.add.at(sums[part], codes[:, part], vectors[:, part * width:(part + 1) * width])
        part, entry, at = np.indices(codebooks.shape).reshape(3, -1)
        used = counts[part, entry] > 0
        yield pa.RecordBatch.from_arrays([pa.array(x[used]) for x in (part, entry, at, sums.ravel(), counts[part, entry])],
                                         ["part", "entry", "at", "total", "found"])

    return run


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for ``vectors`` (vec_id, components), with the axes part, entry and position.

    Fewer vectors than ``entries`` give as many entries as there are vectors."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = np.array([row.components for row in first], np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        moved = (vectors.select("components").mapInArrow(_entry_sums(codebooks), "part long, entry long, at long, total long, found long")
                 .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("found").alias("found")))
        codebooks = codebooks.copy()
        for row in moved.collect():  # parts * entries * width rows at most
            codebooks[row.part, row.entry, row["at"]] = row.total // row.found
    return codebooks


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in order, as comma-separated decimals."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def decoded(code: str, codebooks: np.ndarray) -> np.ndarray:
    """The integer vector that a code stands for."""
    return np.concatenate([codebooks[part, entry] for part, entry in enumerate(bytes.fromhex(code))])


def with_group_sum(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """``rows`` with ``name``, the sum of ``value`` over all rows with an equal ``key`` (nulls are equal).

    Sums of keys with a large share of the rows are broadcast; there can be no more than
    ``HOT_SHARE`` of them. Only rows of other keys are moved to their sums."""
    sums = stored(rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name), F.count("*").alias("_found")), "group-sums")
    total = sums.agg(F.sum("_found")).first()[0] or 0
    hot = F.col("_found") * HOT_SHARE >= total
    marked = rows.join(F.broadcast(sums.where(hot)), F.col(key).eqNullSafe(F.col("_key")), "left")
    rest = marked.where("_found IS NULL").select(*rows.columns).join(sums.where(~hot), F.col(key).eqNullSafe(F.col("_key")))
    return marked.where("_found IS NOT NULL").select(*rows.columns, name).union(rest.select(*rows.columns, name))


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, id_column: str = "vec_id",
                     vector_column: str = "embedding", label_column: str = "label") -> tuple[DataFrame, np.ndarray]:
    """Code every vector; returns the codes and the codebooks that they refer to.

    The codes have a row for each vector that is not null and holds neither nulls nor infinite or
    undefined components: ``vec_id``, ``label``, ``code`` (two hex digits for each part) and
    ``error`` (its squared distance to the scaled vector). Rows with a repeated or missing id are coded like others;
    a missing id never starts a codebook while others are left. All vectors need one length, a multiple of ``parts``.
    At most 256 ``entries``. Other columns of ``vectors`` are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).alias("vector"))
    scaled = stored(rows.mapInArrow(_scaled, "vec_id long, label string, components array<int>"), "integer-vectors")
    codebooks = fit_codebooks(scaled, parts, entries, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, part in _matrices(batch, codebooks.shape[0] * codebooks.shape[2]):
                codes, errors = nearest(part, codebooks)
                digits, size = codes.astype(np.uint8).tobytes().hex(), 2 * parts
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(part)), batch.column(1).slice(first, len(part)),
                     pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    return scaled.mapInArrow(run, "vec_id long, label string, code string, error long"), codebooks


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all embeddings with their errors, alone and summed over each label."""
    codes, codebooks = compress_vectors(table(spark, root, "embeddings"))
    return (with_group_sum(stored(codes, "vector-codes"), "label", "error", "label_error")
            .select("vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")))
