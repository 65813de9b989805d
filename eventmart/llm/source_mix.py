"""Mixing of sources to target weights, by proportionate-fair scheduling.

Each source's documents are numbered in random order and cut into blocks. A source with share
``a`` of ``A`` slots gets for its ``i``-th block the release time ``floor(i * A / a)`` and the
deadline ``ceil((i + 1) * A / a)``. Of the released blocks the one with the earliest deadline
goes next. So at every point, each source is less than one block away from its share.

Shares are exact fractions of the given weights, and the whole run is planned block by block. When
a source has run out, the others go on in their order: every document appears exactly once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from heapq import heappop, heappush
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm.frames import table, unused
from eventmart.session import new_run_dir

BLOCK_ROWS = 8
# Planned blocks that the driver holds at a time.
PLAN_ROWS = 1 << 19
# Rows that one task numbers at a time.
BUCKET_ROWS = 5000


def planned(weights: dict[str | None, float], blocks: dict[str | None, int], slot: int = 0) -> Iterator[tuple]:
    """Every block as (source, number, slot, release, deadline), in the order of slots from
    ``slot`` on. Sources without a positive weight come after all others, in equal shares."""
    parts = {source: Fraction(weight) for source, weight in weights.items() if weight > 0}
    scale = math.lcm(*(part.denominator for part in parts.values()))
    sources = sorted(parts, key=str)
    shares = [int(parts[source] * scale) for source in sources]
    total, first = sum(shares), slot
    done = [0] * len(sources)
    waiting, released = [(first, k) for k, source in enumerate(sources) if blocks[source]], []
    while waiting or released:
        if not released:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            release, k = heappop(waiting)
            heappush(released, (first - (-(done[k] + 1) * total // shares[k]), k, release))
        deadline, k, release = heappop(released)
        yield sources[k], done[k], slot, release, deadline
        slot += 1
        done[k] += 1
        if done[k] < blocks[sources[k]]:
            heappush(waiting, (first + done[k] * total // shares[k], k))
    last = {source: 1 for source in weights if source not in parts}
    if last:
        yield from planned(last, blocks, slot)


def weights_by_size(sizes: dict[str | None, int], power: float = 0.5) -> dict[str | None, float]:
    """Weights that grow with a power of the size, so that small sources are heard more."""
    return {source: size**power for source, size in sizes.items()}


def _stored_plan(spark: SparkSession, weights: dict[str | None, float], blocks: dict[str | None, int], names: list[str]) -> DataFrame:
    """The plan as a table with the columns ``names``; a source is written as ``=`` and its name,
    a missing one as an empty text."""
    path = new_run_dir(spark, "mix-plan")
    kinds = [pa.string(), *[pa.int64()] * 4]
    for rows in batched(planned(weights, blocks), PLAN_ROWS):
        source, *numbers = zip(*rows)
        columns = [["" if s is None else f"={s}" for s in source], *numbers]
        part = pa.table([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)
        spark.createDataFrame(part).write.mode("append").parquet(path)
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, ["string", *["long"] * 4]))
    return spark.read.schema(schema).parquet(path) if blocks else spark.createDataFrame([], schema)


def scheduled(docs: DataFrame, weights: dict[str | None, float] | None = None, block_rows: int = BLOCK_ROWS,
              id_column: str = "doc_id", source_column: str = "source") -> tuple[DataFrame, list[str]]:
    """``docs`` with five more columns, and their names: the number of its block within the
    source, the block's slot, release and deadline, and the document's place in its source.

    ``weights`` are the target weights by source, by default those of ``weights_by_size``;
    sources without one get the smallest. Rows without a source form a source of their own.
    Nothing is dropped or repeated. The driver sees one row per source and plans the blocks one
    after the other, a few microseconds for each.
    """
    source, bucket, order, before, times, place = (
        unused(docs, name) for name in ("mix_source", "mix_bucket", "mix_order", "mix_before", "mix_times", "place"))
    names = [unused(docs, name) for name in ("block", "slot", "release", "deadline")]
    block = names[0]
    sizes = {row[0]: row[1] for row in docs.groupBy(F.col(source_column).cast("string")).count().collect()}
    weights = weights_by_size(sizes) if weights is None else {s: weights.get(s, min(weights.values())) for s in sizes}
    plan = _stored_plan(docs.sparkSession, weights, {s: math.ceil(size / block_rows) for s, size in sizes.items()}, [source, *names])
    buckets = max(1, math.ceil(sum(sizes.values()) / BUCKET_ROWS))

    # Documents are numbered within (source, bucket) and the buckets' sizes are added up, so a
    # source with most of the rows is numbered by many tasks.
    rows = (docs.withColumn(source, F.coalesce(F.concat(F.lit("="), F.col(source_column).cast("string")), F.lit("")))
            .withColumn(order, F.xxhash64(F.col(id_column), F.lit(17))).withColumn(bucket, F.pmod(F.xxhash64(order), F.lit(buckets))))
    spans = (rows.groupBy(source, bucket).agg(F.count("*").alias("size"))
             .withColumn(before, F.sum("size").over(Window.partitionBy(source).orderBy(bucket)) - F.col("size")))
    # Each bucket takes the times of its own blocks along, so documents are not moved for them.
    first = F.floor(F.col(before) / block_rows)
    spans = (spans.withColumn(block, F.explode(F.sequence(first, F.floor((F.col(before) + F.col("size") - 1) / block_rows))))
             .join(plan, [source, block]).groupBy(source, bucket, before).agg(F.sort_array(F.collect_list(F.struct(*names))).alias(times)))
    ranked = rows.withColumn(place, F.row_number().over(Window.partitionBy(source, bucket).orderBy(order, id_column)) - 1)
    mixed = ranked.join(spans, [source, bucket]).withColumn(place, F.col(place) + F.col(before))
    own = F.get(times, (F.floor(F.col(place) / block_rows) - first).cast("int"))
    return mixed.select(*docs.columns, *(own[name].alias(name) for name in names), place), [*names, place]


def mixed_documents(docs: DataFrame, position: str | None = None, **settings) -> DataFrame:
    """``docs`` in the order of the mix; columns stay.

    Files are not read back in the order of their rows. ``position`` names a further column that
    keeps it: a number that rises from row to row, with gaps.
    """
    rows, (_, slot, _, _, place) = scheduled(docs, **settings)
    size = settings.get("block_rows", BLOCK_ROWS)
    kept = [] if position is None else [(F.col(slot) * size + F.col(place) % size).alias(position)]
    return rows.orderBy(slot, place).select(*docs.columns, *kept)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Slot of every document in a mix of all sources, each weighted by the root of its size."""
    rows, _ = scheduled(table(spark, root, "documents").select("doc_id", "source"))
    return rows
