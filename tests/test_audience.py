"""Audience sizes from daily sketches against exact counts."""

from __future__ import annotations

import datetime as dt

import pytest

from eventmart.operators.audience import audience_sizes, daily_audience
from eventmart.plans import audience, reports
from eventmart.session import new_run_dir
from eventmart.sources.warehouse import Run
from sample_tables import data_root


def exact(events):
    """Sizes by sets, from (date, user, event name)."""
    out = {}
    for end in {d for d, _, _ in events}:
        for days in (7, 28):
            span = [(u, n) for d, u, n in events if end - dt.timedelta(days) < d <= end]
            carts, buyers = ({u for u, n in span if n == name} for name in ("add_to_cart", "purchase"))
            out[end, days] = (len({u for u, _ in span}), len(carts), len(carts - buyers))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sizes_are_within_the_error(spark, scale):
    root = data_root(scale)
    events = [tuple(r) for r in reports.staged_events(spark, root).select("event_date", "user_id", "event_name").collect()]
    got = {(r.end_date, r.days): r for r in audience.audience_sizes(spark, root).collect()}
    want = exact(events)
    assert set(got) == set(want)
    for key, (active, carts, lost) in want.items():
        r = got[key]
        assert abs(r.active_users - active) <= 0.05 * active and abs(r.cart_users - carts) <= 0.05 * carts and abs(r.lost_cart_users - lost) <= 0.05 * carts


def test_many_users_stay_within_the_error(spark):
    rows = spark.range(400_000).selectExpr("date_add(DATE'2024-01-01', int(id % 10)) AS event_date", "string(id % 150000) AS user_id",
                                           "CASE WHEN id % 3 = 0 THEN 'purchase' ELSE 'add_to_cart' END AS event_name")
    rows.createOrReplaceTempView("made_up_events")
    got = {(r.end_date.day, r.days): r for r in audience_sizes(daily_audience(rows)).collect()}
    total, carts, lost = (spark.sql(f"SELECT count(DISTINCT user_id) FROM made_up_events {rest}").first()[0] for rest in (
        "", "WHERE event_name = 'add_to_cart'", "WHERE user_id NOT IN (SELECT user_id FROM made_up_events WHERE event_name = 'purchase')"))
    r = got[10, 28]
    assert abs(r.active_users - total) < 0.05 * total and abs(r.cart_users - carts) < 0.05 * carts and abs(r.lost_cart_users - lost) < 0.05 * carts


def test_a_late_event_renews_its_own_date(spark):
    def events(*rows):
        return spark.createDataFrame([(dt.date(2024, 1, d), u, n) for d, u, n in rows], "event_date date, user_id string, event_name string")

    first = [(1, "", "add_to_cart"), (1, "a", "add_to_cart"), (5, "a", "purchase"), (9, "b", "view_item")]
    run = Run(spark, new_run_dir(spark, "audience"), "1")
    audience.renew_days(run, events(*first))
    late = (5, "c", "add_to_cart")
    audience.renew_days(run, events(*first, late), events(late))
    assert [part["rows"] for part in run.record["tables"][audience.DAYS]["parts"]] == [3, 1]
    got = {(r.end_date, r.days): tuple(r)[2:] for r in audience_sizes(run.read(audience.DAYS)).collect()}
    assert got == exact([(dt.date(2024, 1, d), u, n) for d, u, n in (*first, late)])
