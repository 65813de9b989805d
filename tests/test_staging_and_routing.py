"""Routing, staging and revenue windows on hand-made events."""

from __future__ import annotations

from eventmart.functions.columns import is_valid_event
from eventmart.operators import keys
from eventmart.operators.ingest import dead_letters, valid_events
from eventmart.operators.revenue import revenue_by_window
from eventmart.operators.staging import kept_copies, stage_events, stage_once
from events import frame, row
from rows import as_multiset


def test_routing_is_an_exact_split(spark):
    rows = [row("e1", 1), row("e2", 2, user_id=None), row("e3", 3, cart_total=None),
            row("e4", 4, user_id=""), row("e5", 5, cart_total=-3.0), row("e1", 1)]
    df = frame(spark, rows)
    valid, letters = valid_events(df), dead_letters(df)
    assert valid.count() + letters.count() == len(rows)
    assert sorted(r.event_id for r in valid.collect()) == ["e1", "e1", "e4", "e5"]
    assert "ts" not in letters.columns and "ts" in valid.columns


def test_newest_copy_wins_and_session_loss_drops_the_event(spark):
    rows = [
        row("e4", 30, event_name="purchase"),
        row("e4", 31, event_name="purchase", kafka_offset=9),           # redelivered, newer
        row("e8", 70, event_name="view_item"),
        row("e8", 71, event_name="view_item", session_id=None),         # newest copy has no session
        row("e9", 80, product_id="", category="", transaction_id=""),   # empty strings
        row("e10", 90, user_id=None),                                   # dead letter only
        row("e11", 95), row("e11", 99, cart_total=None),                # dead copy never competes
    ]
    staged = {r.event_id: r for r in stage_events(frame(spark, rows)).collect()}
    assert set(staged) == {"e4", "e9", "e11"}
    assert staged["e4"].event_time.second == 31
    assert staged["e11"].event_time.second == 35
    assert staged["e9"].product_id is None and staged["e9"].category is None and staged["e9"].transaction_id is None


def test_ties_on_event_time_break_by_broker_time_then_partition_and_offset(spark):
    rows = [row("e1", 10, utm_source="a", kafka_partition=1, kafka_offset=5),
            row("e1", 10, utm_source="b", kafka_partition=2, kafka_offset=1),
            row("e1", 10, utm_source="c", kafka_partition=2, kafka_offset=3)]
    [kept] = stage_events(frame(spark, rows)).collect()
    assert kept.utm_source == "c"


def test_only_events_with_several_copies_are_moved(spark, monkeypatch):
    rows = [row("e1", 10), row("e2", 20), row("e2", 21, utm_source="b", kafka_offset=4), row("e2", 20),
            row("e3", 30, session_id=None), row("e4", 40), row("e4", 41, session_id=None), row("e5", 50, user_id=None)]
    delivered = frame(spark, rows)
    valid = delivered.where(is_valid_event())
    several, single = keys.split_repeated(valid, "event_id")
    assert sorted(r.event_id for r in several.collect()) == ["e2"] * 3 + ["e4"] * 2
    assert "Exchange hashpartitioning" not in single._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.event_id for r in kept_copies(valid).collect()) == ["e1", "e2", "e3", "e4"]
    for most in (keys.MOST_NUMBERS, 0):
        monkeypatch.setattr(keys, "MOST_NUMBERS", most)
        assert as_multiset(stage_once(delivered).collect()) == as_multiset(stage_events(delivered).collect())


def test_revenue_counts_redeliveries_and_aligns_windows(spark):
    rows = [row("e4", 30, event_name="purchase", cart_total=20.0),
            row("e4", 31, event_name="purchase", cart_total=20.0, session_id=None),
            row("e5", 60, user_id="u2", event_name="purchase", cart_total=5.0),
            row("e6", 61, user_id="u2", event_name="view_item", cart_total=99.0),
            row("e7", 62, user_id=None, event_name="purchase", cart_total=7.0)]
    out = {(r.window_start.minute, r.user_id): r.total_revenue for r in revenue_by_window(frame(spark, rows)).collect()}
    assert out == {(0, "u1"): 40.0, (1, "u2"): 5.0}
