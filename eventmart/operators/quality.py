"""Declarative data-quality checks with severities.

A check passes when it finds no violating row. ``warn`` checks only report; ``error`` checks
(the default) stop a gated refresh. The report computes every not-null and expression check
of a table in one aggregation pass (``count_if`` per check), and unique and relationship
checks as one aggregation or anti join each, so a suite costs a few scans, not one per rule.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.operators.keys import split_repeated

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIP = "relationship"
EXPRESSION = "expression"
ERROR = "error"
WARN = "warn"

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "severity", "failures", "status"]


@dataclass(frozen=True)
class Check:
    """One declared rule on one column of one table."""

    table: str
    column: str
    kind: str
    severity: str = ERROR
    parent: str | None = None          # relationship: parent table name
    parent_column: str | None = None   # relationship: parent key column
    expression: str | None = None      # expression: SQL predicate that must hold


def nn(table: str, column: str, severity: str = ERROR) -> Check:
    return Check(table, column, NOT_NULL, severity)


# The checks the pipeline declares for each layer, in layer order.
STAGING_CHECKS = [
    nn("stg_clickstream", "session_id"),
    nn("stg_clickstream", "event_time"),
    nn("stg_clickstream", "client_id", WARN),
    nn("stg_clickstream", "event_id"),
    Check("stg_clickstream", "event_id", UNIQUE),
    nn("stg_total_revenue", "event_date"),
]
DIMENSION_CHECKS = [
    nn("dim_products", "product_id"),
    nn("dim_products", "price"),
    Check("dim_products", "price", EXPRESSION, expression="price >= 0"),
    nn("dim_user", "client_id"),
]
MART_CHECKS = [
    nn("fact_purchases", "session_id"),
    nn("fact_purchases", "event_id"),
    Check("fact_purchases", "event_id", UNIQUE),
    nn("fact_purchases", "transaction_id"),
    nn("fact_purchases", "product_id"),
    Check("fact_purchases", "product_id", RELATIONSHIP, parent="dim_products", parent_column="product_id"),
    nn("fact_purchases", "quantity"),
    nn("fact_purchases", "event_name"),
    nn("fact_events", "session_id"),
    nn("fact_events", "event_id"),
    Check("fact_events", "event_id", UNIQUE),
    nn("fact_events", "event_time"),
    nn("fact_events", "event_name"),
    nn("mart_conversion_funnel", "utm_source"),
]
LAYER_CHECKS = [STAGING_CHECKS, DIMENSION_CHECKS, MART_CHECKS]
ALL_CHECKS = STAGING_CHECKS + DIMENSION_CHECKS + MART_CHECKS


# ---------------------------------------------------------------- violating rows

def not_null_violations(df: DataFrame, columns: Sequence[str], id_column: str) -> DataFrame:
    """One row per (column_name, id) where that column is null."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).isNull().alias("_null"))
                      for c in columns])
    exploded = df.select(F.col(id_column), F.explode(pairs).alias("_p"))
    return exploded.filter("_p._null").select(F.col("_p.column_name").alias("column_name"), id_column)


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Each non-null value of ``column`` on more than one row, with ``copies``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count("*").alias("copies")).filter(F.col("copies") > 1))


def relationship_violations(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Rows whose non-null ``column`` matches no ``parent_column`` value of ``parent``."""
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return df.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def expression_violations(df: DataFrame, expression: str) -> DataFrame:
    """Rows where ``expression`` is false; a NULL result passes."""
    return df.filter(F.coalesce(~F.expr(expression), F.lit(False)))


# ---------------------------------------------------------------- report

def _status(severity: Column, failures: Column) -> Column:
    return (F.when(failures == 0, "pass").when(severity == WARN, "warn").otherwise("fail"))


def _row_checks(name: str, df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Not-null and expression checks of one table in one aggregation, unpivoted."""
    counts = []
    for i, c in enumerate(checks):
        bad = F.col(c.column).isNull() if c.kind == NOT_NULL else F.coalesce(~F.expr(c.expression), F.lit(False))
        counts.append(F.count_if(bad).alias(f"_c{i}"))
    one_row = df.agg(*counts)
    entries = F.array(*[F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_name"),
                                 F.lit(c.severity).alias("severity"), F.col(f"_c{i}").alias("failures"))
                        for i, c in enumerate(checks)])
    return one_row.select(F.explode(entries).alias("_e")).select(
        F.lit(name).alias("table_name"), "_e.column_name", "_e.check_name", "_e.severity", "_e.failures")


def _single(name: str, check: Check, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(name).alias("table_name"), F.lit(check.column).alias("column_name"),
                           F.lit(check.kind).alias("check_name"), F.lit(check.severity).alias("severity"),
                           F.col("failures"))


def check_report(tables: Mapping[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Run ``checks`` over named tables; one report row per check, in declaration order."""
    parts = []
    order = {(c.table, c.column, c.kind): i for i, c in enumerate(checks)}
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in (NOT_NULL, EXPRESSION):
            by_table.setdefault(c.table, []).append(c)
    for name, row_checks in by_table.items():
        parts.append(_row_checks(name, tables[name], row_checks))
    for c in checks:
        df = tables[c.table] if c.kind in (UNIQUE, RELATIONSHIP) else None
        if c.kind == UNIQUE:
            # Only values that may be on several rows are compared themselves.
            several, _ = split_repeated(df.select(c.column), c.column)
            counted = unique_violations(several, c.column).agg(F.count("*").alias("failures"))
            parts.append(_single(c.table, c, counted))
        elif c.kind == RELATIONSHIP:
            counted = relationship_violations(df, c.column, tables[c.parent], c.parent_column).agg(
                F.count("*").alias("failures"))
            parts.append(_single(c.table, c, counted))
    report = reduce(DataFrame.unionByName, parts)
    rank = F.create_map(*[x for (t, col, kind), i in order.items()
                          for x in (F.lit(f"{t}|{col}|{kind}"), F.lit(i))])
    key = F.concat_ws("|", "table_name", "column_name", "check_name")
    return (report.withColumn("failures", F.col("failures").cast("long"))
            .withColumn("status", _status(F.col("severity"), F.col("failures")))
            .withColumn("_order", rank[key]).orderBy("_order").drop("_order")
            .select(*REPORT_COLUMNS))


def has_errors(report_rows: Sequence) -> bool:
    """Whether collected report rows contain a failing error check."""
    return any(r["severity"] == ERROR and r["failures"] > 0 for r in report_rows)
