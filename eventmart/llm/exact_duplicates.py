"""Exact duplicates among arriving documents, found by a stream that remembers every text.

Two checkpointed streams run over the files of a folder. The first writes one small row per
document: its digest, its id and where its content lies (file and row). The second keeps one
state entry per digest, on disk in RocksDB and without expiry: how many documents had it, and
the id and content locator of the one that stays. A digest seen before is a hit. Texts of hits
are then compared byte for byte; should different texts share a digest, they are told apart by
their full text. Documents that arrive later in the same folder are judged against everything
remembered when the job is run again with the same ``index`` folder.

Texts are equal when identical after lower-casing A-Z. Null counts as empty.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import bloom
from eventmart.llm.frames import unused
from eventmart.session import new_run_dir
from eventmart.sources.lake import stored

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without it, every partition of the state claims megabytes of disk before it holds a row.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
# Streams pass over files that are older than the newest one by more than this; none is.
FILE_AGE = {"maxFileAge": "365000d"}


def normalised(text: Column) -> Column:
    """The text that is compared: A-Z in lower case, null as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _locator() -> list[Column]:
    """Where a row lies: its file and its place in it."""
    return [F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row")]


def _remember(spark: SparkSession, path: str, index: str, id_column: str, text_column: str,
              digest: Callable[[Column], Column]) -> None:
    """Bring the index up to date with the files in ``path``."""
    # The stream takes a table in a single file only as a pattern, so the last letter becomes one.
    arrivals = spark.readStream.options(**FILE_AGE).schema(spark.read.parquet(path).schema).parquet(f"{path[:-1]}[{path[-1]}]")
    prints = arrivals.select(digest(normalised(F.col(text_column))).alias("digest"),
                             F.col(id_column).cast("long").alias("doc_id"), *_locator())
    (prints.writeStream.format("parquet").option("path", f"{index}/prints")
     .option("checkpointLocation", f"{index}/prints-state").trigger(availableNow=True).start().awaitTermination())

    def keep_hits(groups: DataFrame, batch: int) -> None:
        groups.where("group_size > 1").write.mode("overwrite").parquet(f"{index}/hits/batch={batch}")

    with _state_on_disk(spark):
        seen = (spark.readStream.options(**FILE_AGE).schema(prints.schema).parquet(f"{index}/prints").groupBy("digest")
                .agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("stays")))
        (seen.writeStream.outputMode("update").foreachBatch(keep_hits)
         .option("checkpointLocation", f"{index}/seen-state").trigger(availableNow=True).start().awaitTermination())


def exact_duplicates(spark: SparkSession, path: str, index: str | None = None, id_column: str = "doc_id",
                     text_column: str = "text", digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Judge every document in the Parquet files of ``path``.

    Returns one row per document: ``digest``, ``doc_id``, its locator ``file`` and ``row``,
    ``keep_id`` (the largest id of the equal texts), ``group_size`` and ``kept``. Of rows that
    repeat the largest id, the last one stays. A null id counts as the smallest. An empty table
    gives an empty result. ``index`` is the folder of what the job remembers, by default a
    fresh one; files may be added to ``path`` between runs, not changed or removed.
    """
    path = path.rstrip("/")
    index = index or new_run_dir(spark, "seen-texts")
    _remember(spark, path, index, id_column, text_column, digest)
    stays = "struct<doc_id:long,file:string,row:long>"
    prints = spark.read.schema("digest string, doc_id long, file string, row long").parquet(f"{index}/prints")
    hits = spark.read.schema(f"digest string, group_size long, stays {stays}").parquet(f"{index}/hits")
    # A digest that got more copies in a later batch has a row for each; the largest count is the newest.
    groups = hits.groupBy("digest").agg(F.max(F.struct("group_size", "stays")).alias("newest")).select("digest", "newest.*")

    # Compare the full texts of the hits: all of a digest are equal if its least and greatest are.
    contents = spark.read.parquet(path).select(normalised(F.col(text_column)).alias("content"),
                                               F.col(id_column).cast("long").alias("doc_id"), *_locator())
    contents = contents.withColumn("digest", digest(F.col("content")))
    # A Bloom filter of the hits keeps nearly all other texts from being moved.
    hit = bloom.may_be_in(bloom.filter_of(groups.select(F.xxhash64("digest"))), F.xxhash64("digest"))
    mixed = (contents.where(hit).groupBy("digest")
             .agg((F.min("content") != F.max("content")).alias("differ")).where("differ").select("digest"))
    mixed = stored(mixed, "mixed-digests")
    judged = prints.join(groups, "digest", "left")
    if not mixed.isEmpty():
        clashing = contents.join(mixed, "digest")
        by_text = clashing.groupBy("digest", "content").agg(
            F.count("*").alias("group_size"), F.max(F.struct("doc_id", "file", "row")).alias("stays"))
        judged = judged.join(mixed, "digest", "left_anti").unionByName(
            clashing.join(by_text, ["digest", "content"]).drop("content"))
    own = F.struct("doc_id", "file", "row")
    return judged.select("digest", "doc_id", "file", "row", F.coalesce("stays.doc_id", "doc_id").alias("keep_id"),
                         F.coalesce("group_size", F.lit(1)).alias("group_size"),
                         F.coalesce(F.col("stays").eqNullSafe(own) | F.col("stays").isNull(), F.lit(True)).alias("kept"))


def distinct_documents(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` with one row of each group of equal texts; all its columns stay."""
    path = new_run_dir(docs.sparkSession, "arrived")
    docs.write.parquet(path)
    dropped = exact_duplicates(docs.sparkSession, path, **settings).where("NOT kept").select("file", "row")
    arrived = docs.sparkSession.read.schema(docs.schema).parquet(path)
    file, row = unused(docs, "file"), unused(docs, "row")
    return (arrived.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))
            .join(dropped.select(F.col("file").alias(file), F.col("row").alias(row)), [file, row], "left_anti")
            .select(*docs.columns))


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document: which of its equal texts stays, how many there are, and its SHA-256."""
    return exact_duplicates(spark, f"{root}/documents.parquet").select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
