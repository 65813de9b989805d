"""Type 2 history (slowly changing dimensions) for users and products.

A snapshot compares each key's newest observed attributes with the key's open versions:

* an open version that differs (NULL equal to NULL) is closed at ``as_of``;
* a new version opens at ``as_of`` unless some open version already equals the source;
* keys absent from the source, and closed versions, are left as they are.

Rerunning with the same input at a later ``as_of`` therefore changes nothing. The merge is
two key joins and a union; the result is a new DataFrame that callers publish as a new
table version (Parquet has no in-place MERGE).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.operators.staging import latest
from eventmart.schema import PRODUCT_ATTRIBUTES, USER_ATTRIBUTES
from eventmart.session import shared_dir

HISTORY_COLUMNS = ["scd_id", "updated_at", "valid_from", "valid_to"]


def as_of_literal(as_of: str | dt.datetime) -> Column:
    """A snapshot time as a UTC wall-clock TIMESTAMP_NTZ literal."""
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(as_of)).cast("timestamp_ntz")


def version_id(key: str, as_of: Column) -> Column:
    """32-hex id of the version a snapshot opens for ``key`` at ``as_of`` (unique per key and run)."""
    return F.md5(F.concat_ws("|", F.col(key), as_of.cast("string")))


def _all_equal(left: DataFrame, right: DataFrame, columns: Sequence[str], prefix: str = "") -> Column:
    return reduce(lambda a, b: a & b,
                  [left[c].eqNullSafe(right[f"{prefix}{c}"]) for c in columns])


def scd2_merge(history: DataFrame, source: DataFrame, key: str, check_cols: Sequence[str],
               as_of: str | dt.datetime, materialize_source: bool = False) -> DataFrame:
    """Merge ``source`` (one row per ``key``) into a type 2 ``history`` at ``as_of``.

    Returns every history row after the merge, with the history's column order. The source
    feeds two joins; with ``materialize_source`` it is checkpointed to the shared checkpoint
    folder first (one row per key), so the events it is derived from are read once.
    """
    stamp = as_of_literal(as_of)
    compared = [key, *[c for c in check_cols if c != key]]
    src = source.select(*compared)
    if materialize_source:
        shared_dir(source.sparkSession)
        src = src.checkpoint(eager=True)
    tagged = src.select(*[F.col(c).alias(f"_src_{c}") for c in compared])

    # Close open versions whose key is in the source but whose values differ.
    joined = history.join(tagged, history[key] == tagged[f"_src_{key}"], "left")
    differs = ~_all_equal(history, tagged, compared, "_src_")
    closing = F.col("valid_to").isNull() & F.col(f"_src_{key}").isNotNull() & differs
    kept = joined.select(*[
        F.when(closing, stamp).otherwise(F.col("valid_to")).alias("valid_to") if c == "valid_to"
        else history[c] for c in history.columns])

    return kept.unionByName(_opened(history.filter(F.col("valid_to").isNull()), src, key, compared, stamp))


def _opened(open_versions: DataFrame, source: DataFrame, key: str, compared: Sequence[str], stamp: Column) -> DataFrame:
    """New versions for the rows of ``source`` that no open version equals."""
    there = open_versions.select(*[F.col(c).alias(f"_open_{c}") for c in compared])
    opening = source.join(there, _all_equal(source, there, compared, "_open_"), "left_anti")
    added = opening.select(
        *[F.col(c) for c in compared],
        version_id(key, stamp).alias("scd_id"),
        stamp.alias("updated_at"),
        stamp.alias("valid_from"),
        F.lit(None).cast("timestamp_ntz").alias("valid_to"),
    )
    return added.select(*open_versions.columns)


def version_changes(open_versions: DataFrame, source: DataFrame, key: str, check_cols: Sequence[str],
                    as_of: str | dt.datetime) -> DataFrame:
    """What ``scd2_merge`` would change, from the open versions alone: those it closes, with their
    ``valid_to``, and those it opens. Closed versions never change, so they need not be read.

    ``source`` has one row per non-null ``key``. One join by key shows both kinds of changes, so a source that was
    aggregated by key stays where it is."""
    stamp = as_of_literal(as_of)
    compared = [key, *[c for c in check_cols if c != key]]
    tagged = source.select(*[F.col(c).alias(f"_src_{c}") for c in compared])
    same = F.col(key).isNotNull() & reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_src_{c}")) for c in compared])
    of_key = Window.partitionBy(f"_src_{key}")
    pairs = (tagged.join(open_versions, F.col(f"_src_{key}") == F.col(key), "left").withColumn("_same", same)
             .withColumn("_stays", F.max("_same").over(of_key))
             .withColumn("_row", F.row_number().over(of_key.orderBy(f"_src_{key}"))))

    new = {c: F.col(f"_src_{c}") for c in compared} | {
        "scd_id": version_id(f"_src_{key}", stamp), "updated_at": stamp, "valid_from": stamp, "valid_to": F.lit(None).cast("timestamp_ntz")}
    closed = F.struct(*[(stamp if c == "valid_to" else F.col(c)).alias(c) for c in open_versions.columns])
    opened = F.struct(*[new[c].alias(c) for c in open_versions.columns])
    changes = F.array(F.when(F.col(key).isNotNull() & ~F.col("_same"), closed), F.when(~F.col("_stays") & (F.col("_row") == 1), opened))
    return pairs.select(F.explode(changes).alias("_version")).where("_version IS NOT NULL").select("_version.*")


def latest_attributes(staged: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per non-null ``key``: ``columns`` of its newest staged event (event_time, then event_id).

    An aggregation, so each task folds a hot key (one shared kiosk account) to one row before
    the shuffle.
    """
    newest = (staged.filter(F.col(key).isNotNull())
              .groupBy(key).agg(latest(columns, ("event_time", "event_id")).alias("_newest")))
    return newest.select(key, *[F.col(f"_newest.{c}").alias(c) for c in columns])


def latest_users(staged: DataFrame) -> DataFrame:
    """Each user's attributes from their newest staged event."""
    return latest_attributes(staged, "user_id", USER_ATTRIBUTES)


def latest_products(staged: DataFrame) -> DataFrame:
    """Each product's category and price from its newest staged event."""
    return latest_attributes(staged, "product_id", PRODUCT_ATTRIBUTES)


def snapshot_users(history: DataFrame, staged: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """User history after a snapshot at ``as_of``: key user_id, all attributes checked."""
    return scd2_merge(history, latest_users(staged), "user_id", USER_ATTRIBUTES, as_of, materialize_source=True)


def snapshot_products(history: DataFrame, staged: DataFrame, as_of: str | dt.datetime) -> DataFrame:
    """Product history after a snapshot at ``as_of``: key product_id, category and price checked."""
    return scd2_merge(history, latest_products(staged), "product_id", PRODUCT_ATTRIBUTES, as_of,
                      materialize_source=True)


def user_version_churn(history: DataFrame) -> DataFrame:
    """Per user: versions, open versions and the first and last valid_from; nothing is repaired."""
    return history.groupBy("user_id").agg(
        F.count("*").alias("versions"),
        F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
        F.min("valid_from").alias("first_valid_from"),
        F.max("valid_from").alias("last_valid_from"),
    )
