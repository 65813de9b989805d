"""The layered batch refresh: staging, dimension snapshots, facts and the funnel mart.

A refresh is a run of the warehouse (``eventmart.sources.warehouse``). Each layer reads what the
previous one wrote, so staging is computed once and the lineage of later layers starts at a Parquet
scan. After each layer its declared checks run; with gating, a failing ``error`` check stops the
refresh before the next layer. Readers see the tables of a run once all of them are written, and a
refresh that was stopped goes on after its last finished layer.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.operators import quality
from eventmart.operators.automation import split_automated
from eventmart.operators.funnel import FUNNEL_COUNTS, conversion_funnel
from eventmart.operators.funnel_changes import (
    CLIENT_SESSION, CLIENT_SESSIONS, EVENTS, SOURCE_SESSION, SOURCE_SESSIONS, changed_sources, client_sessions, client_sources, funnel_changes,
)
from eventmart.operators.history import (
    as_of_literal, latest_products, latest_users, snapshot_products, snapshot_users, version_changes,
)
from eventmart.operators.incremental import above, delivered_since, event_facts, fact_differences, purchase_facts
from eventmart.operators.ingest import valid_events
from eventmart.operators.keys import small
from eventmart.operators.staging import stage_events, stage_once
from eventmart.plans.common import (
    MID_RUN_AS_OF, SNAPSHOT_AS_OF, delivered, product_dimension, stageable, staged_events, staged_revenue,
    user_dimension,
)
from eventmart.session import new_run_dir, shared_dir, prepare_session
from eventmart.schema import PRODUCT_ATTRIBUTES, USER_ATTRIBUTES
from eventmart.sources.lake import publish_table, read_current, stored
from eventmart.sources.tables import read_product_history, read_shop_clicks, read_user_history
from eventmart.sources.warehouse import Run, Warehouse

# How staged events become each fact table.
FACTS = {"fact_events": event_facts, "fact_purchases": purchase_facts}
# Key, checked columns and source of each dimension.
DIMENSIONS = {"dim_user": ("user_id", USER_ATTRIBUTES, latest_users), "dim_products": ("product_id", PRODUCT_ATTRIBUTES, latest_products)}
FUNNEL_MART = "mart_conversion_funnel"
CHANGES = f"as_of timestamp_ntz, utm_source string, {', '.join(f'{c} long' for c in [*FUNNEL_COUNTS, 'gained', 'lost'])}"


def publish(df: DataFrame, table_root: str) -> DataFrame:
    """Write ``df`` as the table's next version and return the table read back."""
    spark = df.sparkSession
    publish_table(df, table_root)
    return read_current(spark, table_root)


def publish_checked(df: DataFrame, out: str, name: str, checks, others: dict | None = None) -> DataFrame:
    """Publish ``df`` as table ``name`` under ``out``, run its checks on what was written and
    publish their report beside it as ``{name}_check_report``. Returns the published table."""
    table = publish(df, f"{out}/{name}")
    tables = {name: table, **(others or {})}
    publish_table(quality.check_report(tables, checks), f"{out}/{name}_check_report")
    return table


def _declared(table: str, layer) -> list:
    return [c for c in layer if c.table == table]


# ---------------------------------------------------------------- staging

def stage_clickstream(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the staged events as a table and a view, with their checks.

    Tables go under ``out`` (a warehouse folder; by default a fresh run folder)."""
    out = out or new_run_dir(spark, "stage_clickstream")
    staged = publish_checked(staged_events(spark, root), out, "stg_clickstream",
                             _declared("stg_clickstream", quality.STAGING_CHECKS))
    staged.createOrReplaceTempView("stg_clickstream")
    return staged


def filter_automated_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Stage the clicks of all visitors and publish people's sessions and automated ones apart.

    Returns the events of people's sessions."""
    prepare_session(spark)
    out = out or new_run_dir(spark, "filter_automated_sessions")
    staged = publish(stage_events(read_shop_clicks(spark, root)), f"{out}/stg_shop_clicks")
    people, automated = split_automated(staged)
    publish_table(automated, f"{out}/automated_events")
    return publish(people, f"{out}/visitor_events")


def stage_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the staged revenue minutes as a table and a view, with their check."""
    out = out or new_run_dir(spark, "stage_revenue")
    staged = publish_checked(staged_revenue(spark, root), out, "stg_total_revenue",
                             _declared("stg_total_revenue", quality.STAGING_CHECKS))
    staged.createOrReplaceTempView("stg_total_revenue")
    return staged


# ---------------------------------------------------------------- dimensions

def snapshot_users_job(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF,
                       out: str | None = None) -> DataFrame:
    """Publish the user history after one snapshot and record its check."""
    out = out or new_run_dir(spark, "snapshot_users")
    return publish_checked(user_dimension(spark, root, as_of=as_of), out, "dim_user",
                           _declared("dim_user", quality.DIMENSION_CHECKS))


def snapshot_products_job(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF,
                          out: str | None = None) -> DataFrame:
    """Publish the product history after one snapshot and record its checks."""
    out = out or new_run_dir(spark, "snapshot_products")
    return publish_checked(product_dimension(spark, root, as_of=as_of), out, "dim_products",
                           _declared("dim_products", quality.DIMENSION_CHECKS))


def snapshot_users_two_runs(spark: SparkSession, root: str, mid_as_of: str = MID_RUN_AS_OF,
                            final_as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The user history after a mid-span run (seeing rows received before ``mid_as_of``) and a
    final run seeing everything; the history is written after each run."""
    out = f"{new_run_dir(spark, 'snapshot_users_two_runs')}/dim_user"
    first = snapshot_users(read_user_history(spark, root),
                           staged_events(spark, root, received_before=mid_as_of), mid_as_of)
    after_first = publish(first, out)
    second = snapshot_users(after_first, staged_events(spark, root), final_as_of)
    return publish(second, out)


# ---------------------------------------------------------------- facts

def fact_mark(warehouse: Warehouse, name: str, lookback: str | None = None) -> int | None:
    """The greatest event_time of a fact table minus ``lookback``, in epoch milliseconds; None for an empty table.

    Replaced rows count too: staging never moves an event to an earlier time.
    """
    newest = warehouse.newest(name)
    if newest is None or not lookback:
        return newest
    return warehouse.spark.range(1).select(F.unix_millis(F.timestamp_millis(F.lit(newest)) - F.expr(f"INTERVAL {lookback}"))).first()[0]


def load_facts(run: Run, name: str, facts: DataFrame, mark: int | None) -> DataFrame:
    """Add the facts after ``mark`` to a fact table. Only they are written, and returned."""
    return run.add(name, above(facts, mark), keys=["event_id"], time="event_time")


def _two_run_facts(spark: SparkSession, root: str, name: str, lookback: str | None, cutoff: str, checks) -> DataFrame:
    """Run 1 sees rows received before ``cutoff``, run 2 sees all; each run loads above the
    table's own mark and checks the table."""
    out = new_run_dir(spark, name)
    for seen in (cutoff, None):
        run = Run(spark, out, seen or SNAPSHOT_AS_OF)
        mark = fact_mark(run, name, lookback if seen is None else None)
        # Only copies newer than the mark can change the table; filter them before staging.
        load_facts(run, name, FACTS[name](stage_events(delivered_since(stageable(spark, root, received_before=seen), mark))), mark)
        tables = {name: run.read(name)}
        if any(c.kind == quality.RELATIONSHIP for c in checks):
            tables["dim_products"] = product_dimension(spark, root, staged_events(spark, root, received_before=seen))
        run.replace(f"{name}_check_report", quality.check_report(tables, checks))
        run.finish()
    return Warehouse(spark, out).read(name)


def refresh_fact_events(spark: SparkSession, root: str, cutoff: str = MID_RUN_AS_OF) -> DataFrame:
    """Event facts after a first load of rows received before ``cutoff`` and one incremental run."""
    prepare_session(spark)
    return _two_run_facts(spark, root, "fact_events", None, cutoff,
                          _declared("fact_events", quality.MART_CHECKS))


def refresh_fact_events_lookback(spark: SparkSession, root: str, cutoff: str = MID_RUN_AS_OF,
                                 lookback: str = "6 HOURS") -> DataFrame:
    """As ``refresh_fact_events`` with the incremental run reaching ``lookback`` before the mark."""
    prepare_session(spark)
    return _two_run_facts(spark, root, "fact_events", lookback, cutoff,
                          [c for c in quality.MART_CHECKS if c.table == "fact_events" and c.kind == quality.UNIQUE])


def refresh_fact_purchases(spark: SparkSession, root: str, cutoff: str = MID_RUN_AS_OF) -> DataFrame:
    """Purchase facts with their own mark, after a first load and one incremental run."""
    prepare_session(spark)
    return _two_run_facts(spark, root, "fact_purchases", None, cutoff,
                          _declared("fact_purchases", quality.MART_CHECKS))


def incremental_facts(spark: SparkSession, root: str, warehouse: str, lookback: str | None = None) -> dict[str, DataFrame]:
    """One scheduled incremental run of both fact tables in ``warehouse``.

    Each table takes the delivered copies newer than its own mark (all of them when the table
    is missing or empty), stages them, adds them by event_id and checks the table. Returns the published tables by name.
    """
    prepare_session(spark)
    run = Run(spark, warehouse, f"{dt.datetime.now(dt.timezone.utc):%Y-%m-%d %H:%M:%S.%f}")
    for name, project in FACTS.items():
        mark = fact_mark(run, name, lookback)
        added = load_facts(run, name, project(stage_events(delivered_since(stageable(spark, root), mark))), mark)
        if name == "fact_events":
            update_funnel(run, run.left[name], added, run.left[name], None, run.as_of)
        # Products are checked against the stored dimension, once a refresh has written it.
        products = read_table(run, "dim_products")
        checks = [c for c in _declared(name, quality.MART_CHECKS) if c.kind != quality.RELATIONSHIP or products is not None]
        run.replace(f"{name}_check_report", quality.check_report({name: run.read(name), "dim_products": products}, checks))
    run.finish()
    return {name: run.read(name) for name in FACTS}


# ---------------------------------------------------------------- checks

def check_not_null_violations(spark: SparkSession, root: str) -> DataFrame:
    """(column_name, event_id) for each null in a not-null column of the purchase facts."""
    facts = purchase_facts(staged_events(spark, root))
    columns = ["session_id", "event_id", "transaction_id", "product_id", "quantity", "event_name"]
    return quality.not_null_violations(facts, columns, "event_id")


def check_unique_violations(spark: SparkSession, root: str) -> DataFrame:
    """Event ids on more than one landed raw event, with their copy counts."""
    return quality.unique_violations(valid_events(delivered(spark, root)), "event_id")


def check_relationship_violations(spark: SparkSession, root: str) -> DataFrame:
    """Purchase facts whose product is on no row of the existing product history."""
    facts = purchase_facts(staged_events(spark, root))
    bad = quality.relationship_violations(facts, "product_id", read_product_history(spark, root), "product_id")
    return bad.select("event_id", "product_id")


def check_expression_violations(spark: SparkSession, root: str) -> DataFrame:
    """Product history versions (after the snapshot) whose price breaks price >= 0."""
    dim = product_dimension(spark, root)
    return quality.expression_violations(dim, "price >= 0").select("product_id", "valid_from", "price")


# ---------------------------------------------------------------- refresh

def read_table(warehouse: Warehouse, name: str) -> DataFrame | None:
    """A table of the warehouse by its name; None if it was never written.

    Dimensions keep their open versions apart from the closed ones, which never change."""
    if name not in DIMENSIONS:
        return warehouse.read(name)
    versions = warehouse.read(f"{name}_open")
    return None if versions is None else versions.unionByName(warehouse.read(f"{name}_closed"))


def snapshot_dimension(run: Run, name: str, history: DataFrame, staged: DataFrame, as_of: str) -> None:
    """Merge the newest attributes into a dimension. Writes the versions that it closes and opens,
    and reads the open ones only. A new dimension starts from ``history``."""
    key, columns, newest = DIMENSIONS[name]
    start = run.read(f"{name}_open") is None
    if start:
        run.add(f"{name}_closed", history.where("valid_to IS NOT NULL"))
        run.add(f"{name}_open", history.where("valid_to IS NULL"), keys=["scd_id"])
    before = run.read(f"{name}_open")
    changes = stored(version_changes(before, newest(staged), key, columns, as_of), f"{name}-changes")
    closed = changes.where("valid_to IS NOT NULL")
    run.replace(f"{name}_changes", changes.unionByName(before) if start else changes)
    run.add(f"{name}_closed", closed)
    run.add(f"{name}_open", changes.where("valid_to IS NULL"), keys=["scd_id"], gone=closed)


def update_funnel(run: Run, before: DataFrame | None, facts: DataFrame, touched: DataFrame, changed_users: DataFrame | None, as_of: str) -> None:
    """Bring the funnel up to date after a change of the event facts or of the users.

    ``before`` is the fact table without the change, or those of its rows that changed or left. ``facts`` are the rows
    that came, and ``touched`` has the event_id of all that came, changed or left; ``changed_users`` are the user versions opened and
    closed, if any were. What changes in the funnel also goes to the table ``funnel_changes``. Without a user
    dimension there is no funnel yet; its first update then counts all facts."""
    empty = run.spark.createDataFrame
    users = run.read("dim_user_open")
    if users is None:
        return
    if run.read("client_sessions") is None:
        before, facts = None, run.read("fact_events")
    replaced = facts.limit(0) if before is None else before if before is touched else before.join(touched.select("event_id"), "event_id", "left_semi")
    changed_users = users.limit(0) if changed_users is None else changed_users
    old_sessions, old_sources = run.differences("client_sessions"), run.differences("source_sessions")
    old_sessions = empty([], CLIENT_SESSIONS) if old_sessions is None else old_sessions
    old_sources = empty([], SOURCE_SESSIONS) if old_sources is None else old_sources
    funnel = run.read(FUNNEL_MART)
    funnel = empty([], f"utm_source string, {', '.join(f'{c} long' for c in FUNNEL_COUNTS)}") if funnel is None else funnel

    sessions = run.add("client_sessions", client_sessions(facts, replaced), CLIENT_SESSION, EVENTS)
    changes = run.add("source_sessions", changed_sources(
        sessions, old_sessions, client_sources(users), client_sources(changed_users)), SOURCE_SESSION, EVENTS)
    changed = run.add("funnel_changes", funnel_changes(funnel, old_sources, changes).select(as_of_literal(as_of).alias("as_of"), "utm_source", *FUNNEL_COUNTS, "gained", "lost"))
    run.replace(FUNNEL_MART, changed.where("total_sessions > 0").select("utm_source", *FUNNEL_COUNTS))


def publish_marts(run: Run, staged: DataFrame, as_of: str) -> None:
    """Load both fact tables above their own marks and update the funnel."""
    for name, project in FACTS.items():
        added = load_facts(run, name, project(staged), fact_mark(run, name))
        if name == "fact_events":
            update_funnel(run, run.left[name], added, run.left[name], run.read("dim_user_changes"), as_of)


def repair_facts(run: Run, staged: DataFrame) -> DataFrame:
    """Make both fact tables equal to full loads of ``staged``, and the funnel with them.

    Returns what was wrong: ``table_name``, ``event_id``, ``event_time`` and ``problem``, which is
    ``missing``, ``outdated`` or ``orphaned`` (no longer staged). Only these rows are written.
    """
    reports = []
    for name, project in FACTS.items():
        before, full = run.read(name), project(staged)
        found = stored(fact_differences(before, full).select(F.lit(name).alias("table_name"), "*"), f"{name}-differences")
        wrong = found.where("problem != 'orphaned'").select("event_id")
        added = run.add(name, full.join(small(wrong, wrong.count()), "event_id", "left_semi"), keys=["event_id"], time="event_time", gone=found.where("problem = 'orphaned'"))
        if name == "fact_events":
            update_funnel(run, run.left[name], added, run.left[name], None, run.as_of)
        reports.append(found)
    return run.replace("fact_repairs", reduce(DataFrame.unionByName, reports))


def given_histories(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The histories that a new warehouse's dimensions start from."""
    return {"dim_user": read_user_history(spark, root), "dim_products": read_product_history(spark, root)}


def run_layers(run: Run, root: str, histories: dict[str, DataFrame], received_before: str | None = None, revenue: bool = True,
               gated: bool = True, stop_after: str | None = None) -> list[DataFrame]:
    """Build staging, dimensions and marts in a run, each with its checks; returns their check reports.

    ``histories`` names the dimensions to build, each with the history that it starts from in a new
    warehouse. The run is finished unless, with ``gated``, an error check fails, or it is to
    ``stop_after`` a layer. Started again at the same time, it goes on from there.
    """
    spark, as_of, reports = run.spark, run.as_of, []

    def staging() -> None:
        run.replace("stg_clickstream", stage_once(stageable(spark, root, received_before)))
        if revenue:
            run.replace("stg_total_revenue", staged_revenue(spark, root))

    def dimensions() -> None:
        for name, history in histories.items():
            snapshot_dimension(run, name, history, run.read("stg_clickstream"), as_of)

    def marts() -> None:
        publish_marts(run, run.read("stg_clickstream"), as_of)

    for (layer, build), checks in zip({"staging": staging, "dimensions": dimensions, "marts": marts}.items(), quality.LAYER_CHECKS):
        report = f"{layer}_check_report"

        def checked() -> bool:
            build()
            tables = {name: read_table(run, name) for name in {c.table for c in checks} | {"dim_products"}}
            there = [c for c in checks if tables[c.table] is not None and (c.kind != quality.RELATIONSHIP or tables[c.parent] is not None)]
            return not (quality.has_errors(run.replace(report, quality.check_report(tables, there)).collect()) and gated)

        run.step(layer, checked)
        reports.append(run.read(report))
        if layer not in run.record["steps"] or layer == stop_after:
            return reports
    run.finish()
    return reports


def refresh(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF, gated: bool = True,
            out: str | None = None) -> DataFrame:
    """Build staging, dimensions, facts and the funnel mart in layer order with checks.

    Returns the check report of every check that ran. With ``gated``, a layer with a failing
    error check is the last one built; warnings never stop the refresh. Layers already written
    stay for the next start at the same ``as_of``, while readers keep the tables of the run before. A
    warehouse folder ``out`` that already has dimensions or facts keeps their history: snapshots
    merge into its own versions, and only facts above its marks are added.
    """
    prepare_session(spark)
    run = Run(spark, out or new_run_dir(spark, "refresh"), as_of)
    return reduce(DataFrame.unionByName, run_layers(run, root, given_histories(spark, root), gated=gated))


def refresh_all_layers(spark: SparkSession, root: str) -> DataFrame:
    """One gated refresh; returns the report of the checks that ran."""
    return refresh(spark, root, gated=True)


def layer_tables(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF) -> dict[str, DataFrame]:
    """Every layer's table as a DataFrame, without publishing: staging is checkpointed to the
    shared folder once and the dimensions, facts and mart are derived from it."""
    prepare_session(spark)
    shared_dir(spark)
    stg = staged_events(spark, root).checkpoint(eager=True)
    dim_user = snapshot_users(read_user_history(spark, root), stg, as_of)
    facts = event_facts(stg)
    return {
        "stg_clickstream": stg,
        "stg_total_revenue": staged_revenue(spark, root),
        "dim_user": dim_user,
        "dim_products": snapshot_products(read_product_history(spark, root), stg, as_of),
        "fact_events": facts,
        "fact_purchases": purchase_facts(stg),
        "mart_conversion_funnel": conversion_funnel(facts, dim_user),
    }


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 24 declared checks over every layer's table, built without gating (full fact loads)."""
    return quality.check_report(layer_tables(spark, root), quality.ALL_CHECKS)


def funnel_mart(spark: SparkSession, root: str, as_of: str = SNAPSHOT_AS_OF, out: str | None = None) -> DataFrame:
    """Rebuild the funnel mart in full from a full event-fact load and the user snapshot."""
    prepare_session(spark)
    out = out or new_run_dir(spark, "funnel_mart")
    # Staging feeds both the user snapshot and the facts; checkpoint it once.
    shared_dir(spark)
    staged = staged_events(spark, root).checkpoint(eager=True)
    dim = snapshot_users(read_user_history(spark, root), staged, as_of)
    return publish_checked(conversion_funnel(event_facts(staged), dim), out, "mart_conversion_funnel",
                           _declared("mart_conversion_funnel", quality.MART_CHECKS))

