"""The batch refresh on its schedule: run after run into one warehouse.

A run sees what the broker had received by its time. It stages that, merges the dimensions, loads
the facts above their marks and updates the funnel. All its tables become visible at once, so
readers see those of one run, never a mix. Checks are stored beside the tables and stop
nothing here; ``layers.refresh`` is the gated form.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators.funnel import FUNNEL_COUNTS
from eventmart.operators.keys import same_key, small
from eventmart.plans.common import SNAPSHOT_AS_OF
from eventmart.plans.layers import DIMENSIONS, FUNNEL_MART, given_histories, read_table, repair_facts, run_layers
from eventmart.session import new_run_dir, prepare_session
from eventmart.sources.warehouse import Run, Warehouse

WEEKLY_RUNS = ("2026-03-09 00:00:00", "2026-03-16 00:00:00", "2026-03-23 00:00:00", SNAPSHOT_AS_OF)
KEYS = {"dim_user": "scd_id", "dim_products": "scd_id", "fact_events": "event_id",
        "fact_purchases": "event_id", "mart_conversion_funnel": "utm_source"}
CHANGES_SCHEMA = "as_of timestamp_ntz, table_name string, rows bigint, added bigint, changed bigint"


def _missing_from(rows: DataFrame, others: DataFrame, columns: Sequence[str]) -> int:
    """Number of ``rows`` without an equal row in ``others`` (null equal to null)."""
    there = others.select(*[F.col(c).alias(f"_{c}") for c in columns])
    return rows.join(small(there, others.count()), same_key(columns), "left_anti").count()


def table_changes(before: DataFrame | None, after: DataFrame, key: str) -> tuple[int, int, int]:
    """(rows, rows with a new key, rows whose key stayed but another value differs) of ``after``."""
    rows = after.count()
    if before is None:
        return rows, rows, 0
    added = _missing_from(after, before, [key])
    return rows, added, _missing_from(after, before, after.columns) - added


def run_changes(seen: Warehouse, run: Run, name: str) -> tuple[int, int, int]:
    """``table_changes`` of a table between ``seen`` and the ``run`` after it, from the rows that the run wrote and replaced.

    A new dimension is compared with the history that it started from."""
    after = read_table(run, name)
    if name == FUNNEL_MART:
        return table_changes(read_table(seen, name), after, KEYS[name])
    stored = [f"{name}_open", f"{name}_closed"] if name in DIMENSIONS else [name]
    started = name in DIMENSIONS and read_table(seen, name) is None
    came, went = (reduce(DataFrame.unionByName, rows) for rows in zip(*[run.changes(part, int(started)) for part in stored]))
    return after.count(), *table_changes(went, came, KEYS[name])[1:]


def scheduled_run(spark: SparkSession, root: str, warehouse: str, as_of: str, received_before: str | None,
                  stop_after: str | None = None) -> Run:
    """One run at ``as_of`` over what the broker had received; see ``layers.run_layers``."""
    run = Run(spark, warehouse, as_of)
    run_layers(run, root, given_histories(spark, root), received_before, revenue=False, gated=False, stop_after=stop_after)
    return run


def _received_before(as_of: str, runs: Sequence[str]) -> str | None:
    return None if as_of == runs[-1] else as_of


def scheduled_refresh(spark: SparkSession, root: str, runs: Sequence[str] = WEEKLY_RUNS,
                      warehouse: str | None = None) -> DataFrame:
    """Refresh one warehouse at each time of ``runs`` and report what every run did to each table.

    A run sees rows that the broker received before its time; the last one sees all rows.
    """
    prepare_session(spark)
    warehouse = warehouse or new_run_dir(spark, "scheduled_refresh")
    report = []
    for as_of in runs:
        seen = Warehouse(spark, warehouse)
        run = scheduled_run(spark, root, warehouse, as_of, _received_before(as_of, runs))
        report += [(dt.datetime.fromisoformat(as_of), name, *run_changes(seen, run, name)) for name in KEYS]
    return spark.createDataFrame(report, CHANGES_SCHEMA)


def refresh_recovery(spark: SparkSession, root: str, runs: Sequence[str] = WEEKLY_RUNS, stop_after: str = "dimensions") -> DataFrame:
    """Stop the last of ``runs`` after a layer and start it again.

    Returns what readers find before that run, while it is stopped, and once it is finished: the
    time of the run whose tables they see, and the rows of each.
    """
    prepare_session(spark)
    warehouse, report = new_run_dir(spark, "refresh_recovery"), []

    def look(moment: str) -> None:
        seen = Warehouse(spark, warehouse)
        report.extend((moment, name, dt.datetime.fromisoformat(seen.as_of), read_table(seen, name).count()) for name in KEYS)

    for as_of in runs[:-1]:
        scheduled_run(spark, root, warehouse, as_of, as_of)
    look("before")
    scheduled_run(spark, root, warehouse, runs[-1], None, stop_after)
    look("stopped")
    scheduled_run(spark, root, warehouse, runs[-1], None)
    look("finished")
    return spark.createDataFrame(report, "moment string, table_name string, as_of timestamp_ntz, rows bigint")


def funnel_changes_by_run(spark: SparkSession, root: str, runs: Sequence[str] = WEEKLY_RUNS, warehouse: str | None = None) -> DataFrame:
    """The funnel after each of ``runs``, with the sessions that each source gained and lost in it.

    Users who changed their source take their past sessions along."""
    prepare_session(spark)
    warehouse = warehouse or new_run_dir(spark, "funnel_changes")
    for as_of in runs:
        scheduled_run(spark, root, warehouse, as_of, _received_before(as_of, runs))
    return Warehouse(spark, warehouse).read("funnel_changes").select("as_of", "utm_source", *FUNNEL_COUNTS, "gained", "lost")


def repair_skipped_facts(spark: SparkSession, root: str, runs: Sequence[str] = WEEKLY_RUNS, warehouse: str | None = None) -> DataFrame:
    """Find and repair the facts that the incremental loads of ``runs`` skipped, left outdated or kept in error."""
    prepare_session(spark)
    warehouse = warehouse or new_run_dir(spark, "repair_skipped_facts")
    for as_of in runs:
        scheduled_run(spark, root, warehouse, as_of, _received_before(as_of, runs))
    run = Run(spark, warehouse, runs[-1])
    problems = repair_facts(run, run.read("stg_clickstream"))
    run.finish()
    return problems


def lake_funnel(spark: SparkSession, lake: str, users: DataFrame, warehouse: str,
                as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """From a landed lake to the conversion funnel: staging, user dimension, facts, funnel.

    ``users`` is the user history that a new warehouse starts from.
    """
    run = Run(spark, warehouse, as_of)
    run_layers(run, lake, {"dim_user": users}, revenue=False, gated=False)
    return run.read("mart_conversion_funnel")
