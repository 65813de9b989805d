"""Model jobs: propensity quality, recommendation shape, segments, and Markov attribution
against a plain-Python computation."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Observation
from pyspark.sql import functions as F

from sample_tables import data_root
from eventmart.operators import models
from eventmart.plans import models as jobs
from eventmart.plans import layers, reports
from eventmart.sources.tables import read_user_history


def test_propensity_ranks_purchasing_sessions_higher(spark):
    scored = jobs.purchase_propensity_model(spark, data_root("sf0.01"))
    assert scored.columns == ["session_id", "label", "score"]
    assert models.area_under_roc(scored) >= 0.60
    staged = layers.stage_clickstream(spark, data_root("sf0.01"))
    late = staged.groupBy("session_id").agg({"event_time": "min"}).withColumnRenamed("min(event_time)", "t")
    assert scored.count() == late.filter("t >= TIMESTAMP'2026-03-23 00:00:00'").count()


def test_propensity_scores_in_a_session_with_observed_queries(spark):
    seen = Observation()
    spark.range(5).observe(seen, F.count(F.lit(1)).alias("rows")).collect()
    assert seen.get == {"rows": 5}
    days = [(f"s{i}", f"e{i}-{k}", f"2026-03-{10 + 15 * (i % 2)} 10:0{k}:00", name) for i in range(12)
            for k, name in enumerate(["view_item", "purchase" if i % 3 else "page_view"])]
    staged = spark.createDataFrame(days, "session_id string, event_id string, event_time string, event_name string").select(
        "session_id", "event_id", F.to_timestamp("event_time").alias("event_time"), "event_name", F.lit("p").alias("product_id"),
        *[F.lit(1.0).alias(c) for c in ("price", "quantity", "cart_total")], *[F.lit("x").alias(c) for c in ("utm_source", "device_category", "os_browser")])
    scored = models.propensity(staged, "2026-03-20 00:00:00")
    assert {r.session_id: r.label for r in scored.collect()} == {f"s{i}": int(i % 3 > 0) for i in range(1, 12, 2)}
    assert models.area_under_roc(scored) == 1.0


def test_recommendations_are_ten_distinct_ranked_products(spark):
    recs = jobs.product_recommendations_implicit(spark, data_root("sf0.001")).collect()
    per_user = defaultdict(list)
    for r in recs:
        per_user[r.user_id].append(r)
    assert per_user
    for rows in per_user.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= 10
        assert len({r.product_id for r in rows}) == len(rows)
        assert all(a.score >= b.score for a, b in zip(rows, rows[1:]))


def test_segments_cover_every_user_once(spark):
    seg = jobs.user_behaviour_segments(spark, data_root("sf0.001")).collect()
    staged = layers.stage_clickstream(spark, data_root("sf0.001"))
    users = {r.user_id for r in staged.select("user_id").distinct().collect() if r.user_id is not None}
    assert sorted(r.user_id for r in seg) == sorted(users)
    assert {r.segment for r in seg} <= set(range(4))


def _python_removal_effects(staged_rows, known):
    sessions = {}
    for r in staged_rows:
        if r.user_id is None:
            continue
        key = (r.user_id, r.session_id)
        first = sessions.get(key)
        if first is None or (r.event_time, r.event_id) < first[0]:
            bought = first[2] if first else 0
            sessions[key] = ((r.event_time, r.event_id), r.utm_source or known.get(r.user_id) or "(none)", bought)
        if r.event_name == "purchase":
            t, s, _ = sessions[key]
            sessions[key] = (t, s, sessions[key][2] + 1)
    journeys = defaultdict(list)
    for (user, sid), (t, source, bought) in sessions.items():
        journeys[user].append((t[0], sid, source, bought))
    edges = defaultdict(int)
    for steps in journeys.values():
        steps.sort()
        prev = "(start)"
        for _, _, source, bought in steps:
            edges[(prev, source)] += 1
            if bought:
                edges[(source, "(conversion)")] += bought
                edges[("(start)", source)] += bought - 1
            prev = "(start)" if bought else source
        if prev != "(start)":
            edges[(prev, "(null)")] += 1

    def p_conv(removed):
        out = defaultdict(int)
        for (f, _), n in edges.items():
            out[f] += n
        prob = defaultdict(float)
        for _ in range(2000):
            nxt = defaultdict(float)
            for (f, t), n in edges.items():
                if f == removed:
                    continue
                v = 1.0 if t == "(conversion)" else (0.0 if t in ("(null)", removed) else prob[t])
                nxt[f] += n / out[f] * v
            prob = nxt
        return prob["(start)"]

    base = p_conv(None)
    channels = {f for f, _ in edges} - {"(start)"}
    return {c: 1 - p_conv(c) / base for c in channels}


def test_markov_attribution_matches_python(spark):
    root = data_root("sf0.001")
    got = {r.source: r for r in jobs.channel_attribution_markov(spark, root).collect()}
    staged = layers.stage_clickstream(spark, root)
    users = read_user_history(spark, root).where("valid_to IS NULL AND utm_source != ''").orderBy("utm_source").collect()
    known = {r.user_id: r.utm_source for r in users}
    rows = staged.collect()
    assert any(r.utm_source is None and r.user_id in known for r in rows)
    want = _python_removal_effects(rows, known)
    purchases = staged.where("event_name = 'purchase' AND user_id IS NOT NULL").count()
    assert abs(sum(r.attributed_conversions for r in got.values()) - purchases) < 1e-6
    assert set(got) == set(want)
    for source, effect in want.items():
        assert abs(got[source].removal_effect - effect) < 1e-6


def test_absorption_matches_iteration_on_the_table(spark):
    root = data_root("sf0.01")
    matrix = [(r.from_event, r.to_event, r.share) for r in reports.transition_matrix(spark, root).collect()]
    p = defaultdict(float, {"purchase": 1.0})
    for _ in range(5000):
        nxt = defaultdict(float, {"purchase": 1.0})
        for f, t, share in matrix:
            if f != "purchase":
                nxt[f] += share * p[t]
        p = nxt
    got = {r.from_event: r.p_purchase for r in reports.purchase_absorption_probability(spark, root).collect()}
    assert set(got) == {f for f, _, _ in matrix} - {"purchase"}
    assert all(abs(got[s] - p[s]) < 1e-9 for s in got)
