"""Type 2 snapshots and incremental facts on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from eventmart.operators.history import scd2_merge
from eventmart.operators.incremental import event_facts
from eventmart.operators.staging import stage_events
from eventmart.schema import PRODUCT_HISTORY_SCHEMA
from events import frame, loaded_facts, row

T0 = dt.datetime(2024, 1, 1)


def history(spark, rows):
    return spark.createDataFrame(rows, PRODUCT_HISTORY_SCHEMA)


def source(spark, rows):
    return spark.createDataFrame(rows, "product_id string, category string, price float")


def test_scd2_closes_changed_opens_new_and_keeps_the_rest(spark):
    hist = history(spark, [
        ("P1", "Toys", 10.0, "a" * 32, T0, T0, None),                  # will change price
        ("P2", "Toys", None, "b" * 32, T0, T0, None),                  # null equals null
        ("P3", "Home", 3.0, "c" * 32, T0, T0, None),                   # absent from source
        ("P1", "Toys", 9.0, "d" * 32, T0, T0, T0),                     # already closed
    ])
    src = source(spark, [("P1", "Toys", 12.0), ("P2", "Toys", None), ("P4", "Sports", 1.0)])
    merged = scd2_merge(hist, src, "product_id", ["category", "price"], "2024-01-16 00:00:00")
    rows = merged.collect()
    assert len(rows) == 6
    as_of = dt.datetime(2024, 1, 16)
    p1 = sorted((r.price, r.valid_to) for r in rows if r.product_id == "P1")
    assert p1 == [(9.0, T0), (10.0, as_of), (12.0, None)]
    assert [r.valid_to for r in rows if r.product_id == "P2"] == [None]
    assert [r.valid_from for r in rows if r.product_id == "P4"] == [as_of]
    assert len({r.scd_id for r in rows}) == 6 and all(len(r.scd_id) == 32 for r in rows)
    again = scd2_merge(merged, src, "product_id", ["category", "price"], "2024-02-01 00:00:00")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))


def test_two_open_versions_close_the_differing_one(spark):
    hist = history(spark, [("P1", "Toys", 10.0, "a" * 32, T0, T0, None),
                           ("P1", "Toys", 11.0, "b" * 32, T0, T0, None)])
    merged = scd2_merge(hist, source(spark, [("P1", "Toys", 10.0)]), "product_id", ["category", "price"],
                        "2024-01-16 00:00:00").collect()
    assert len(merged) == 2
    assert {r.price: r.valid_to is None for r in merged} == {10.0: True, 11.0: False}


def test_incremental_facts_skip_at_or_before_the_mark_and_upsert(spark):
    run1 = [row("e1", 1), row("e2", 80)]
    run2 = run1 + [row("e3", 80), row("e4", 75, event_name="purchase"), row("e5", 120),
                   row("e2", 200, event_name="view_item", kafka_offset=3)]
    _, second = loaded_facts(spark, *([event_facts(stage_events(frame(spark, run)))] for run in (run1, run2)))
    got = {r.event_id: r.event_name for r in second.collect()}
    assert got == {"e1": "page_view", "e2": "view_item", "e5": "page_view"}


def test_incremental_lookback_takes_late_rows(spark):
    run1 = [row("e1", 1), row("e2", 80)]
    run2 = run1 + [row("e4", 75)]
    _, second = loaded_facts(spark, [event_facts(stage_events(frame(spark, run1)))], [event_facts(stage_events(frame(spark, run2))), "1 MINUTE"])
    assert sorted(r.event_id for r in second.collect()) == ["e1", "e2", "e4"]
    assert second.filter(F.col("event_id") == "e2").count() == 1


def test_scheduled_incremental_runs_against_a_warehouse(spark, sf001):
    from eventmart.plans import layers
    from eventmart.session import new_run_dir
    warehouse = new_run_dir(spark, "test-warehouse")
    first = {k: v.count() for k, v in layers.incremental_facts(spark, sf001, warehouse).items()}
    again = {k: v.count() for k, v in layers.incremental_facts(spark, sf001, warehouse).items()}
    assert first == again and first["fact_events"] > first["fact_purchases"] > 0
    assert layers.stage_clickstream(spark, sf001).count() == first["fact_events"]
