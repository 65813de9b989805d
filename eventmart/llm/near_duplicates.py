"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Two documents are linked when the Jaccard similarity of their sets of word shingles reaches a
threshold; linked documents form groups.

1. Each document gets its shingle set's size, fingerprint and MinHash signature. Documents with
   the same set count as one from here on, so a thousand copies cost as much as one.
2. A signature is a set of (coordinate, value) pairs, and a document is posted under such
   pairs. Two similar documents agree on at least ``least`` of the ``k`` coordinates, so they
   share one of the ``k - least + 1`` rarest pairs of either: only that prefix is posted. Pairs
   held by many documents, such as those of a common passage, come last and are skipped.
3. Within a posting list, every document is first compared with the list's most central one
   only. It has to agree on ``least`` coordinates and is confirmed on the full sets. Documents
   which that links need no comparison among themselves; the others are then compared with all
   that have the same central document and lie in another group: by coordinates first, and on the
   full sets only if they agree on ``least``. So lists of thousands of alike documents cost their
   length, and no link between groups is lost.

``least`` follows from the threshold: the chance that a pair at exactly the threshold agrees on
fewer coordinates is below ``MISS``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from eventmart.llm import bloom
from eventmart.llm.frames import table, unused
from eventmart.llm.text import LOWER, Texts, mix, ngram_hashes, span_hashes, texts_of, word_spans
from eventmart.operators.components import connected_components
from eventmart.sources.lake import stored

COORDINATES = 64
MISS = 1e-6
# A task compares about so many documents of a list with as many others at a time, of at most
# about so many shingles.
BLOCK = 1024
BLOCK_SHINGLES = 1 << 20


def least_matches(coordinates: int, percent: int) -> int:
    """The most coordinates that a pair at ``percent`` similarity agrees on but for ``MISS``."""
    share, below = percent / 100, 0.0
    for matches in range(coordinates + 1):
        below += math.comb(coordinates, matches) * share**matches * (1 - share)**(coordinates - matches)
        if below > MISS:
            return max(matches, 1)
    return coordinates


def shingle_sets(texts: Texts, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingle hashes in order, end to end, and where they begin.

    A document with fewer than ``words`` words has one shingle, its whole sequence; one without
    words has none.
    """
    starts, ends, first = word_spans(texts)
    hashes = span_hashes(texts, starts, ends, LOWER)
    grams, _, bounds = ngram_hashes(hashes, first, words)
    sets = []
    for i, count in enumerate(np.diff(first)):
        if count >= words:
            sets.append(np.unique(grams[bounds[i]:bounds[i + 1]]))
        elif count:
            short, _, _ = ngram_hashes(hashes[first[i]:first[i + 1]], np.array([0, count]), count)
            sets.append(mix(short + np.uint64(count)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def _sketch(words: int, coordinates: int):
    """Map (id, text) batches to (id, n_shingles, set_a, set_b, signature)."""
    factors = np.random.default_rng(3).integers(1, 2**63, (2, coordinates), dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in texts_of(batch.column(1)).slices():
                shingles, bounds = shingle_sets(texts, words)
                sizes = np.diff(bounds)
                some = sizes > 0
                signatures = np.zeros((len(texts), coordinates), np.uint32)
                prints = np.zeros((2, len(texts)), np.uint64)
                if some.any():
                    at = bounds[:-1][some]
                    prints[0, some] = np.add.reduceat(shingles, at)
                    prints[1, some] = np.add.reduceat(mix(shingles), at)
                    for k in range(coordinates):
                        values = (shingles * (factors[0, k] | np.uint64(1)) + factors[1, k]) >> np.uint64(32)
                        signatures[some, k] = np.minimum.reduceat(values, at)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * coordinates), pa.array(signatures.view(np.int32).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), pa.array(sizes), *(pa.array(p.view(np.int64)) for p in prints), lists],
                    ["id", "n_shingles", "set_a", "set_b", "signature"])

    return run


def _sets(words: int, wanted: Broadcast):
    """Map (id, text) batches to (id, shingles), the sorted 64-bit hashes as bytes, for the ids
    that the filter ``wanted`` lets through."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch.column(0).is_valid())
            batch = batch.filter(pa.array(bloom.may_hold(wanted, bloom.hashes_of(batch.column(0)))))
            for first, texts in texts_of(batch.column(1)).slices():
                shingles, bounds = shingle_sets(texts, words)
                packed = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(packed, pa.binary())], ["id", "shingles"])

    return run


@F.arrow_udf(IntegerType())
def equal_coordinates(a: pa.Array, b: pa.Array) -> pa.Array:
    """On how many coordinates two signatures agree."""
    left, right = (x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), -1) for x in (a, b))
    return pa.array((left == right).sum(axis=1), pa.int32())


def _linked_in_lists(percent: int, least: int):
    """Map members and outsiders of lists, sorted by list, to similar pairs (a, b) of different
    groups. Pairs that agree on ``least`` coordinates are compared on their full sets. Only whole
    lists are compared; the last one waits for its next rows."""

    def pairs(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        ids, groups = (rows.column(name).to_numpy() for name in ("id", "group"))
        other = rows.column("outsider").to_numpy(zero_copy_only=False)
        sets = texts_of(rows.column("shingles"))
        starts, sizes = sets.bounds[:-1] // 8, np.diff(sets.bounds) // 8
        signatures = rows.column("signature").flatten().to_numpy().reshape(len(rows), -1)
        codes, own = None, None
        found = [np.zeros((0, 2), np.int64)]
        for x in np.flatnonzero(other):
            alike = np.flatnonzero(~other & (groups != groups[x]) & (np.count_nonzero(signatures == signatures[x], axis=1) >= least))
            if not len(alike):
                continue
            if codes is None:
                _, codes = np.unique(sets.data.view(np.uint64), return_inverse=True)
                own = np.zeros(codes.max() + 1, bool)
            mine = codes[starts[x]:starts[x] + sizes[x]]
            own[mine] = True
            common = np.array([np.count_nonzero(own[codes[starts[i]:starts[i] + sizes[i]]]) for i in alike])
            own[mine] = False
            near = alike[100 * common >= percent * (sizes[alike] + sizes[x] - common)]
            found.append(np.stack([np.minimum(ids[near], ids[x]), np.maximum(ids[near], ids[x])], axis=1))
        both = np.concatenate(found)
        return both[:, 0], both[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def compared(done: pa.RecordBatch) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in pairs(done)], ["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            lists = batch.column("list").to_numpy()
            if waiting and waiting[-1].column("list")[-1].as_py() != lists[0]:
                yield compared(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])
                waiting = []
            starts = np.concatenate([[0], np.flatnonzero(np.diff(lists)) + 1, [len(lists)]])
            for start, end in zip(starts[:-1], starts[1:]):
                part = batch.slice(start, end - start)
                if waiting and end < len(lists):
                    yield compared(pa.Table.from_batches([*waiting, part]).combine_chunks().to_batches()[0])
                    waiting = []
                elif end < len(lists):
                    yield compared(part)
                else:
                    waiting.append(part)
        if waiting:
            yield compared(pa.Table.from_batches(waiting).combine_chunks().to_batches()[0])

    return run


def _linked_across_groups(members: DataFrame, sets: DataFrame, percent: int, least: int) -> DataFrame:
    """Links (a, b) between an outsider and any member of the same list in another group.
    ``members`` has ``centre``, which names the list, ``id``, ``n_shingles``, ``group`` and
    ``outsider``; ``sets`` has the shingles and the signature of each id. Long lists are compared
    in blocks, each by a task of its own."""
    size = F.lit(1 / BLOCK) + F.col("n_shingles") / BLOCK_SHINGLES
    blocks = (members.groupBy("centre").agg(F.ceil(F.sum(size)).alias("rows"), F.ceil(F.sum(F.when(F.col("outsider"), size))).alias("columns"))
              .where("columns > 0"))
    placed = members.join(blocks, "centre")
    block = F.xxhash64("id")
    inner = placed.select("id", "group", "centre", F.pmod(block, "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
                          F.lit(False).alias("outsider"))
    outer = placed.where("outsider").select("id", "group", "centre", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"),
                                            F.pmod(block, "columns").alias("column"), "outsider")
    return (inner.union(outer).join(sets, "id").select(F.xxhash64("centre", "row", "column").alias("list"), "id", "group", "shingles", "signature", "outsider")
            .repartition("list").sortWithinPartitions("list").mapInArrow(_linked_in_lists(percent, least), "a long, b long"))


@F.arrow_udf(LongType())
def common_shingles(a: pa.Array, b: pa.Array) -> pa.Array:
    """Size of the intersection of two shingle sets."""
    pairs = zip(a, b)
    return pa.array([len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                        assume_unique=True)) for x, y in pairs], pa.int64())


def _side(df: DataFrame, name: str) -> DataFrame:
    """``df`` with ``id`` called ``name`` and the other columns ending in it."""
    return df.select(*(F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in df.columns))


def _confirmed(pairs: DataFrame, sizes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) whose full sets are similar enough."""
    both = F.col("n_shingles_a") + F.col("n_shingles_b")
    return (pairs.join(_side(sets.join(sizes, "id"), "a"), "a").join(_side(sets.join(sizes, "id"), "b"), "b")
            .select("a", "b", both.alias("both"), common_shingles("shingles_a", "shingles_b").alias("common"))
            .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common"))).select("a", "b"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                    percent: int = 80, coordinates: int = COORDINATES) -> DataFrame:
    """Group the documents whose shingle sets reach ``percent`` Jaccard similarity.

    Returns one row per row of ``docs``: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest id reachable over links, itself included) and ``kept``
    (whether it is that id). Null and blank texts have no shingles and are linked with nothing.
    Rows with the same id are judged as one document whose text is any of theirs for links, so
    ids should be unique; a row without an id keeps a null component and is kept.
    Other columns of ``docs`` are ignored.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    least = least_matches(coordinates, percent)
    sketches = stored(texts.mapInArrow(_sketch(words, coordinates),
                                       "id long, n_shingles long, set_a long, set_b long, signature array<int>"), "sketches")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = stored(sketches.where("n_shingles > 0 AND id IS NOT NULL").groupBy(same_set)
                     .agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "classes")
    compared = classes.select("id", "n_shingles", "signature")

    # Posting lists: the rarest coordinate-value pairs of each signature, if anyone shares them.
    entries = classes.select("id", F.posexplode("signature").alias("at", "value"))
    shared = entries.groupBy("at", "value").agg(F.count("*").alias("held")).where("held > 1")
    ranked = entries.join(shared, ["at", "value"]).groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("held", "at", "value"))).alias("entries"), F.sum("held").alias("weight"))
    alone = F.lit(coordinates) - F.size("entries")
    prefix = F.greatest(F.lit(coordinates - least + 1) - alone, F.lit(0))
    postings = stored(ranked.select("id", "weight", F.explode(F.slice("entries", F.lit(1), prefix)).alias("entry"))
                      .select("id", "weight", "entry.at", "entry.value"), "postings")

    # Compare every member of a list with its most central one.
    central = postings.groupBy("at", "value").agg(
        F.max(F.struct("weight", (-F.col("id")).alias("id"))).alias("top"), F.count("*").alias("members")).where("members > 1")
    central = central.select("at", "value", (-F.col("top.id")).alias("centre"))
    listed = postings.join(central, ["at", "value"])
    stars = (listed.where("id != centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
             .join(_side(compared, "a"), "a").join(_side(compared, "b"), "b")
             .where(100 * F.least("n_shingles_a", "n_shingles_b") >= percent * F.greatest("n_shingles_a", "n_shingles_b"))
             .where(equal_coordinates("signature_a", "signature_b") >= least).select("a", "b"))
    stars = stored(stars, "stars")
    sets = stored(texts.mapInArrow(_sets(words, bloom.filter_of(postings.select("id").distinct())), "id long, shingles binary"), "sets")
    sizes = classes.select("id", "n_shingles")
    links = stored(_confirmed(stars, sizes, sets, percent), "links")

    # What a centre did not link is compared with all members of other groups.
    grouped = connected_components(links)
    hubs = grouped.select(F.col("id").alias("centre"), F.col("component").alias("hub"))
    group = F.coalesce("component", "id")
    members = (listed.select("id", "centre").distinct().join(grouped, "id", "left").join(hubs, "centre", "left")
               .select("id", "centre", group.alias("group"), (group != F.coalesce("hub", "centre")).alias("outsider")).where("id != centre").join(sizes, "id"))
    links = links.union(_linked_across_groups(stored(members, "members"), sets.join(compared.select("id", "signature"), "id"), percent, least))

    groups = connected_components(links)
    members = classes.join(groups, "id", "left").select(*same_set, F.coalesce("component", "id").alias("component_id"))
    return (sketches.join(members, same_set, "left")
            .select(F.col("id").alias("doc_id"), "n_shingles",
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def one_of_each_group(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group; all columns stay."""
    found = near_duplicates(docs, **settings)
    key = unused(docs, "dropped_id")
    return docs.join(found.where(~F.col("kept")).select(F.col("doc_id").alias(key)).distinct(),
                     F.col(settings.get("id_column", "doc_id")) == F.col(key), "left_anti")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, on four-word shingles at 80 % similarity."""
    return near_duplicates(table(spark, root, "documents"), words=4, percent=80)
