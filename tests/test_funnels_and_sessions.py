"""Funnels, session analytics and checks on hand-made rows."""

from __future__ import annotations

import datetime as dt

from eventmart.operators import funnel, quality, sessions
from eventmart.operators.staging import stage_events
from eventmart.schema import USER_HISTORY_SCHEMA
from events import frame, row

T0 = dt.datetime(2024, 1, 1)


def users(spark, rows):
    full = [(c, u, "ip", "mobile", "IOS", src, f"{i:032x}", T0, T0, to) for i, (c, u, src, to) in enumerate(rows)]
    return spark.createDataFrame(full, USER_HISTORY_SCHEMA)


def test_funnel_attributes_by_client_to_every_open_version(spark):
    staged = stage_events(frame(spark, [
        row("e1", 1, session_id="s1", client_id="c1", event_name="view_item"),
        row("e2", 2, session_id="s1", client_id="c1", event_name="purchase"),
        row("e3", 3, session_id="s2", client_id="shared", event_name="add_to_cart"),
        row("e4", 4, session_id="s3", client_id="gone", event_name="view_item"),
        row("e5", 5, session_id="s4", client_id=None, event_name="view_item"),
    ]))
    dim = users(spark, [("c1", "u1", "Google", None), ("shared", "u2", "email", None),
                        ("shared", "u3", "TikTok", None), ("gone", "u4", "direct", T0)])
    out = {r.utm_source: tuple(r)[1:] for r in funnel.conversion_funnel(staged, dim).collect()}
    assert out == {"Google": (1, 1, 0, 1), "email": (1, 0, 1, 0), "TikTok": (1, 0, 1, 0)}
    lost = {r.event_name: (r.events, r.sessions) for r in funnel.unattributed_events(staged, dim).collect()}
    assert lost == {"view_item": (2, 2)}


def test_session_order_drives_running_cart_transitions_and_ordered_funnel(spark):
    staged = stage_events(frame(spark, [
        row("a1", 1, event_name="add_to_cart", product_id="P1", price=10.0, quantity=2),
        row("a2", 2, event_name="view_item", product_id="P1", price=10.0, quantity=1),
        row("a3", 3, event_name="purchase", product_id="P1", price=10.0, quantity=1),
        row("a4", 4, event_name="add_to_cart", product_id="P2", price=2.5, quantity=None),
        row("b1", 1, session_id="s2", event_name="view_item"),
        row("b2", 1, session_id="s2", event_name="add_to_cart", product_id="P3", price=1.25, quantity=3),
        row("b3", 2, session_id="s2", event_name="purchase"),
    ]))
    carts = {r.event_id: r.running_cart for r in sessions.running_cart_total(staged).collect()}
    assert carts == {"a1": 20.0, "a2": 20.0, "a3": 20.0, "a4": 20.0, "b1": 0.0, "b2": 3.75, "b3": 3.75}
    matrix = {(r.from_event, r.to_event): r.transitions for r in sessions.transition_matrix(staged).collect()}
    assert matrix[("add_to_cart", "drop")] == 1 and matrix[("purchase", "drop")] == 1
    assert sum(v for (f, t), v in matrix.items() if t == "drop") == 2
    ordered = {r.source: tuple(r)[1:] for r in sessions.ordered_funnel(staged).collect()}
    # s1 carts after its view only at a4, after its purchase; s2 views, then carts (same second,
    # later id), then buys.
    assert ordered == {"Google": (2, 2, 2, 1)}


def test_check_report_statuses_follow_severity(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", -1.0), (None, None)], "k string, price double")
    checks = [quality.nn("t", "k", quality.WARN), quality.Check("t", "k", quality.UNIQUE),
              quality.Check("t", "price", quality.EXPRESSION, expression="price >= 0"),
              quality.nn("t", "price")]
    report = [tuple(r) for r in quality.check_report({"t": df}, checks).collect()]
    assert report == [("t", "k", "not_null", "warn", 1, "warn"), ("t", "k", "unique", "error", 1, "fail"),
                      ("t", "price", "expression", "error", 1, "fail"), ("t", "price", "not_null", "error", 1, "fail")]
    assert quality.has_errors(report and quality.check_report({"t": df}, checks).collect())


def test_absorption_probability_solves_the_chain(spark):
    matrix = spark.createDataFrame([
        ("page_view", "view_item", 0.5), ("page_view", "drop", 0.5),
        ("view_item", "purchase", 0.5), ("view_item", "view_item", 0.25), ("view_item", "drop", 0.25),
        ("loop", "loop", 1.0), ("purchase", "drop", 1.0),
    ], "from_event string, to_event string, share double")
    got = {r.from_event: r.p_purchase for r in sessions.absorption_probability(matrix).collect()}
    assert set(got) == {"page_view", "view_item", "loop"}
    assert abs(got["view_item"] - 2 / 3) < 1e-9 and abs(got["page_view"] - 1 / 3) < 1e-9
    assert abs(got["loop"]) < 1e-9


def test_session_sample_keeps_whole_sessions(spark):
    staged = stage_events(frame(spark, [row(f"e{i}", i, session_id=f"s{i % 40}") for i in range(400)]))
    kept = sessions.sampled_sessions(staged, 0.5).groupBy("session_id").count().collect()
    assert all(r["count"] == 10 for r in kept) and 5 < len(kept) < 35


def test_a_purchase_with_a_broken_clock_changes_no_anomaly(spark):
    """Two days of revenue with one odd hour, and one purchase from 1970."""
    import datetime as dt
    from eventmart.operators.revenue import revenue_anomaly_flags
    start = dt.datetime(2024, 1, 1)
    amounts = [(start + dt.timedelta(hours=h), 500.0 if h == 30 else 10.0 + h % 3) for h in range(48)]

    def flags(rows):
        frame = spark.createDataFrame(rows, "window_start timestamp_ntz, total_revenue double")
        return {r.hour: r.revenue for r in revenue_anomaly_flags(frame).collect()}

    assert flags(amounts) == {start + dt.timedelta(hours=30): 500.0}
    late = flags([(dt.datetime(1970, 1, 1), 5.0), *amounts])
    assert late[start + dt.timedelta(hours=30)] == 500.0 and min(late) >= start
