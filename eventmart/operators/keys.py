"""Rows with given keys, found without moving all rows.

A key is often long and a row longer, while few rows have one of the keys looked for. So numbers made
from the keys are compared first, and only the rows that they point to meet the keys themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.session import new_run_dir

# Rows, and numbers made from keys, that every task may hold in memory: by estimate 50 MB and 150 MB.
MOST_BROADCAST = 500_000
MOST_NUMBERS = 4_000_000


def small(rows: DataFrame, count: int, most: int = MOST_BROADCAST) -> DataFrame:
    """``rows``, to be sent to every task if there are no more than ``most``; ``count`` is their number."""
    return F.broadcast(rows) if count <= most else rows


def same_key(keys: Sequence[str]) -> Column:
    """Whether ``keys`` equal the columns of the same names after an underscore (null equal to null)."""
    return reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])


def counted(rows: DataFrame, name: str) -> tuple[DataFrame, int]:
    """``rows`` written to a fresh shared folder and read back, with their number."""
    path = new_run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    there = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return there, there.count()


def with_keys_of(rows: DataFrame, others: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """The ``rows`` whose keys are on one of the ``count`` rows of ``others``."""
    wanted = others.select(*[F.col(c).alias(f"_{c}") for c in keys])
    if count > MOST_BROADCAST:
        number, other = F.xxhash64(*keys), F.xxhash64(*[f"_{c}" for c in keys])
        found, count = counted(rows.select(number.alias("_number")).join(wanted.select(other.alias("_number")), "_number", "left_semi").distinct(), "same-keys")
        rows = rows.join(small(found, count, MOST_NUMBERS), number == F.col("_number"), "left_semi")
        wanted = wanted.join(small(found, count, MOST_NUMBERS), other == F.col("_number"), "left_semi")
    return rows.join(small(wanted, count), same_key(keys), "left_semi")


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` may be on several rows, and those whose key surely is on one.

    Only numbers made from the keys are moved to tell them apart."""
    number = F.xxhash64(key)
    repeated, count = counted(rows.groupBy(number.alias("_number")).agg(F.count(F.lit(1)).alias("_rows"))
                              .where("_rows > 1").select("_number"), "repeated-keys")
    there = small(repeated, count, MOST_NUMBERS)
    return tuple(rows.join(there, number == F.col("_number"), kind) for kind in ("left_semi", "left_anti"))
