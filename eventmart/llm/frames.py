"""DataFrame helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (columns ignore case)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def before_each_part(rows: DataFrame, part: str, amount: str) -> DataFrame:
    """For each value of ``part``, the number of a task: ``before``, the total of ``amount`` in the
    parts before it. One row for each task, so it can be broadcast."""
    totals = rows.groupBy(part).agg(F.sum(amount).alias("before"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(part, F.coalesce(F.sum("before").over(earlier), F.lit(0)).alias("before"))
