"""A hand-sized two-run scenario through routing, staging, facts, revenue, snapshots and the
funnel, and the gating of a refresh on failing checks. All rows are made up for the test."""

from __future__ import annotations


import pytest

from eventmart.operators import funnel
from eventmart.operators.history import snapshot_products, snapshot_users
from eventmart.operators.incremental import event_facts, purchase_facts
from eventmart.operators.ingest import dead_letters, valid_events
from eventmart.operators.revenue import revenue_by_window
from eventmart.operators.staging import stage_events
from eventmart.plans import layers
from eventmart.schema import PRODUCT_HISTORY_SCHEMA, USER_HISTORY_SCHEMA
from eventmart.session import new_run_dir
from events import frame, loaded_facts, row


def ev(eid, t, session, client, user, source, name, product=None, price=None, cart=0.0, **kw):
    fields = dict(session_id=session, client_id=client, user_id=user, utm_source=source, event_name=name,
                  product_id=product, price=price, cart_total=cart, category="Toys" if product else None,
                  quantity=(2 if eid == "e3" else 1) if product else None,
                  transaction_id=f"TXN-{eid}" if name == "purchase" else None, kafka_offset=int(t))
    fields.update(kw)
    return row(eid, t, **fields)


RUN1 = [
    ev("e1", 1, "s1", "c1", "u1", "Google", "page_view"),
    ev("e2", 5, "s1", "c1", "u1", "Google", "view_item", "P1", 10.0),
    ev("e3", 10, "s1", "c1", "u1", "Google", "add_to_cart", "P1", 10.0, 20.0),
    ev("e4", 30, "s1", "c1", "u1", "Google", "purchase", "P1", 10.0, 20.0),
    ev("e4", 31, "s1", "c1", "u1", "Google", "purchase", "P1", 10.0, 20.0),
    ev("e5", 60, "s2", "c2", "u2", "email", "purchase", "P2", 5.0, 5.0),
    ev("e6", 65, "s3", "c3", None, "direct", "page_view"),
    ev("e7", 66, "s2", "c2", "u2", "email", "view_item", "P2", 5.0, None),
    ev("e8", 70, "s2", "c2", "u2", "email", "view_item", "P2", 5.0, 5.0),
    ev("e8", 71, None, "c2", "u2", "email", "view_item", "P2", 5.0, 5.0),
    ev("e9", 80, "s2", "c2", "u2", "email", "page_view", "", None, 5.0),
]
RUN2 = RUN1 + [
    ev("e10", 80, "s2", "c2", "u2", "email", "add_to_cart", "P2", 5.0, 10.0),
    ev("e11", 75, "s2", "c2", "u2", "email", "purchase", "P2", 5.0, 10.0),
    ev("e12", 120, "s4", "c4", "u1", "TikTok", "view_item", "P1", 12.0, 0.0),
]


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def materialize(df):
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def test_two_runs(spark):
    d1, d2 = frame(spark, RUN1), frame(spark, RUN2)
    assert (valid_events(d1).count(), dead_letters(d1).count()) == (9, 2)
    assert (valid_events(d2).count(), dead_letters(d2).count()) == (12, 2)
    s1, s2 = stage_events(d1), stage_events(d2)
    assert sorted(r.event_id for r in s1.collect()) == ["e1", "e2", "e3", "e4", "e5", "e9"]
    assert sorted(r.event_id for r in s2.collect()) == ["e1", "e10", "e11", "e12", "e2", "e3", "e4", "e5", "e9"]

    events1, events2 = loaded_facts(spark, [event_facts(s1)], [event_facts(s2)])
    assert sorted(r.event_id for r in events2.collect()) == ["e1", "e12", "e2", "e3", "e4", "e5", "e9"]
    buys1, buys2 = loaded_facts(spark, [purchase_facts(s1)], [purchase_facts(s2)])
    assert sorted(r.event_id for r in buys1.collect()) == ["e4", "e5"]
    assert sorted(r.event_id for r in buys2.collect()) == ["e11", "e4", "e5"]

    rev = {(r.window_start.minute, r.user_id): r.total_revenue for r in revenue_by_window(d2).collect()}
    assert rev == {(0, "u1"): 40.0, (1, "u2"): 15.0}

    users = materialize(snapshot_users(empty(spark, USER_HISTORY_SCHEMA), s1, "2024-01-01 00:10:00"))
    products = materialize(snapshot_products(empty(spark, PRODUCT_HISTORY_SCHEMA), s1, "2024-01-01 00:10:00"))
    assert users.filter("valid_to IS NULL").count() == 2 and products.filter("valid_to IS NULL").count() == 2
    users2 = materialize(snapshot_users(users, s2, "2024-01-01 00:20:00"))
    products2 = snapshot_products(products, s2, "2024-01-01 00:20:00")
    assert users2.count() == 3 and products2.count() == 3
    assert users2.filter("user_id = 'u1' AND valid_to IS NOT NULL").count() == 1
    assert products2.filter("product_id = 'P1' AND valid_to IS NOT NULL").count() == 1

    out1 = {r.utm_source: tuple(r)[1:] for r in funnel.conversion_funnel(events1, users).collect()}
    assert out1 == {"Google": (1, 1, 1, 1), "email": (1, 0, 0, 1)}
    out2 = {r.utm_source: tuple(r)[1:] for r in funnel.conversion_funnel(events2, users2).collect()}
    assert out2 == {"TikTok": (1, 1, 0, 0), "email": (1, 0, 0, 1)}


def write_tables(spark, clickstream_rows, user_rows=(), product_rows=()):
    root = new_run_dir(spark, "test-tables")
    frame(spark, clickstream_rows).write.parquet(f"{root}/clickstream.parquet")
    spark.createDataFrame([("2024-01-01 00:00:00", "2024-01-01 00:01:00", "u1", 1.0, "2024-01-01")],
                          "a string, b string, user_id string, total_revenue float, event_date string") \
        .selectExpr("CAST(a AS TIMESTAMP_NTZ) AS window_start", "CAST(b AS TIMESTAMP_NTZ) AS window_end",
                    "user_id", "total_revenue", "event_date").write.parquet(f"{root}/revenue_minutes.parquet")
    spark.createDataFrame(list(user_rows), USER_HISTORY_SCHEMA).write.parquet(f"{root}/user_history.parquet")
    spark.createDataFrame(list(product_rows), PRODUCT_HISTORY_SCHEMA).write.parquet(f"{root}/product_history.parquet")
    return root


@pytest.mark.parametrize("defect, layers_run", [
    ("older_null_client", 3),     # staging warns only; the refresh goes on
    ("newest_null_client", 2),    # the user dimension errors; marts are not built
    ("negative_price", 2),        # the price expression errors
])
def test_refresh_gates_on_error_checks(spark, defect, layers_run):
    rows = [ev("a1", 1, "s1", "c1", "u1", "Google", "view_item", "P1", 10.0),
            ev("a2", 2, "s1", "c1", "u1", "Google", "purchase", "P1", 10.0, 10.0)]
    if defect == "older_null_client":
        rows[0]["client_id"] = None
    if defect == "newest_null_client":
        rows[1]["client_id"] = None
    if defect == "negative_price":
        rows[1]["price"] = -1.0
    root = write_tables(spark, rows)
    report = layers.refresh(spark, root, as_of="2024-02-01 00:00:00").collect()
    tables = {r.table_name for r in report}
    expected_tables = [{"stg_clickstream", "stg_total_revenue"}, {"dim_user", "dim_products"},
                       {"fact_events", "fact_purchases", "mart_conversion_funnel"}]
    assert tables == set().union(*expected_tables[:layers_run])
    statuses = {(r.table_name, r.column_name, r.check_name): r.status for r in report}
    if defect == "older_null_client":
        assert statuses[("stg_clickstream", "client_id", "not_null")] == "warn"
        assert all(s == "pass" for k, s in statuses.items() if k[1] != "client_id")
    if defect == "newest_null_client":
        assert statuses[("dim_user", "client_id", "not_null")] == "fail"
    if defect == "negative_price":
        assert statuses[("dim_products", "price", "expression")] == "fail"
