"""Snapshots against SQL (version ids aside), and estimates against exact answers."""

from __future__ import annotations

import math

import duckdb
import pytest

from eventmart.plans import layers, reports
from eventmart.plans.sql import compose
from rows import as_multiset

USER_COLUMNS = ["client_id", "user_id", "ip_address", "device_category", "os_browser", "utm_source",
                "valid_from", "valid_to"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ["clickstream", "user_history", "product_history"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


def test_user_snapshot_matches_sql(spark, sf001, duck):
    sql = compose("-- uses: stg newest_user dim_user\nSELECT " + ", ".join(USER_COLUMNS) + " FROM dim_user")
    expected = as_multiset(duck.execute(sql).fetchall())
    dim = layers.snapshot_users_job(spark, sf001)
    assert as_multiset(dim.select(*USER_COLUMNS).collect()) == expected
    ids = dim.select("scd_id").collect()
    assert len({r.scd_id for r in ids}) == len(ids)
    opened = dim.filter("valid_from = TIMESTAMP_NTZ'2026-04-01 00:00:00'")
    assert opened.filter("updated_at != valid_from").count() == 0


def test_product_snapshot_matches_sql(spark, sf001, duck):
    sql = compose("-- uses: stg newest_product dim_products\n"
                  "SELECT product_id, category, price, valid_from, valid_to FROM dim_products")
    expected = as_multiset(duck.execute(sql).fetchall())
    dim = layers.snapshot_products_job(spark, sf001)
    got = dim.select("product_id", "category", "price", "valid_from", "valid_to").collect()
    assert as_multiset(got) == expected


def test_two_snapshot_runs_keep_versions_apart(spark, sf001):
    from pyspark.sql import Window, functions as F
    dim = layers.snapshot_users_two_runs(spark, sf001)
    ordered = Window.partitionBy("user_id").orderBy("valid_from")
    nxt = dim.withColumn("_next_from", F.lead("valid_from").over(ordered))
    new_overlaps = nxt.filter(F.col("valid_from") >= F.lit("2026-03-16").cast("timestamp_ntz")).filter(
        F.col("_next_from").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next_from"))))
    assert new_overlaps.count() == 0
    assert dim.filter("valid_from = TIMESTAMP_NTZ'2026-03-16 00:00:00'").count() > 0


def test_estimates_stay_within_their_bounds(spark, sf001):
    exact = {r.event_date: r.active_users for r in reports.daily_active_users(spark, sf001).collect()}
    est = {r.event_date: r.active_users_est for r in reports.approx_distinct_users_by_day(spark, sf001).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)

    summary = reports.session_summary(spark, sf001).collect()
    by_source: dict = {}
    for r in summary:
        by_source.setdefault(r.source, []).append(r.duration_s)
    for r in reports.approx_session_duration_quantiles(spark, sf001).collect():
        values = sorted(by_source[r.source])
        n = len(values)
        assert r.sessions == n
        for p, got in ((0.5, r.median_s_est), (0.9, r.p90_s_est)):
            rank = math.ceil(p * n)
            slack = math.ceil(0.01 * n)
            window = values[max(rank - 1 - slack, 0): rank + slack]
            assert got in window

    staged = layers.stage_clickstream(spark, sf001)
    views = staged.filter("event_name = 'view_item' AND product_id IS NOT NULL").groupBy("product_id").count().collect()
    total = sum(r["count"] for r in views)
    true = {r.product_id: r["count"] for r in views}
    top = {r.product_id: r.views_est for r in reports.approx_top_products(spark, sf001).collect()}
    assert all(p in top for p, c in true.items() if c >= 0.01 * total)
    assert all(true.get(p, 0) >= 0.005 * total for p in top)
    assert all(abs(v - true[p]) <= 0.001 * total for p, v in top.items())

    exact_funnel = {r.source: r for r in reports.funnel_by_session_source(spark, sf001).collect()}
    for r in reports.sampled_funnel_estimate(spark, sf001).collect():
        x = exact_funnel[r.source]
        for est_v, true_v in ((r.total_sessions_est, x.total_sessions), (r.views_est, x.sessions_with_views),
                              (r.cart_est, x.sessions_with_cart), (r.purchase_est, x.sessions_with_purchase)):
            assert abs(est_v - true_v) <= 15 * math.sqrt(true_v) + 10


def test_exact_percentiles_use_nearest_rank(spark, sf001):
    summary = reports.session_summary(spark, sf001).collect()
    by_source: dict = {}
    for r in summary:
        by_source.setdefault(r.source, []).append(r.duration_s)
    for r in reports.session_duration_percentiles(spark, sf001).collect():
        values = sorted(by_source[r.source])
        n = len(values)
        assert (r.median_s, r.p90_s) == (values[math.ceil(0.5 * n) - 1], values[math.ceil(0.9 * n) - 1])
