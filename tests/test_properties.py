"""Properties over generated event sets: routing splits exactly, staging keeps one valid row
per event, snapshots are idempotent with one open version per key, funnel stages never exceed
their totals. The events are made up by the generator."""

from __future__ import annotations


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmart.operators import funnel
from eventmart.operators.history import snapshot_users
from eventmart.operators.ingest import dead_letters, valid_events
from eventmart.operators.staging import stage_events
from eventmart.schema import USER_HISTORY_SCHEMA
from events import frame, row
from rows import as_multiset

NAMES = ["page_view", "view_item", "add_to_cart", "begin_checkout", "purchase"]

event = st.fixed_dictionaries({
    "id": st.integers(0, 12),
    "t": st.integers(0, 7200),
    "session": st.sampled_from(["s1", "s2", "s3", None]),
    "client": st.sampled_from(["c1", "c2", None]),
    "user": st.sampled_from(["u1", "u2", "", None]),
    "source": st.sampled_from(["Google", "email", " Google", None]),
    "name": st.sampled_from(NAMES),
    "cart": st.sampled_from([0.0, 12.5, -1.0, None]),
    "offset": st.integers(0, 3),
})


def build(spark, events):
    return frame(spark, [row(f"e{e['id']}", e["t"], session_id=e["session"], client_id=e["client"],
                             user_id=e["user"], utm_source=e["source"], event_name=e["name"],
                             cart_total=e["cart"], kafka_offset=e["offset"]) for e in events])


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(event, min_size=1, max_size=25))
def test_routing_staging_snapshot_and_funnel_properties(spark, events):
    df = build(spark, events)
    assert valid_events(df).count() + dead_letters(df).count() == len(events)

    staged = stage_events(df).collect()
    ids = [r.event_id for r in staged]
    assert len(ids) == len(set(ids))
    valid_ids = {f"e{e['id']}" for e in events if e["user"] is not None and e["cart"] is not None}
    assert set(ids) <= valid_ids and all(r.session_id is not None for r in staged)

    staged_df = stage_events(df)
    empty = spark.createDataFrame([], USER_HISTORY_SCHEMA)
    first = spark.createDataFrame(snapshot_users(empty, staged_df, "2024-02-01 00:00:00").collect(), USER_HISTORY_SCHEMA)
    again = snapshot_users(first, staged_df, "2024-03-01 00:00:00").collect()
    assert as_multiset(again) == as_multiset(first.collect())
    open_per_user = {}
    for r in again:
        if r.valid_to is None:
            open_per_user[r.user_id] = open_per_user.get(r.user_id, 0) + 1
    assert all(n == 1 for n in open_per_user.values())

    for r in funnel.conversion_funnel(staged_df, first).collect():
        assert max(r.sessions_with_views, r.sessions_with_cart, r.sessions_with_purchase) <= r.total_sessions
    for r in funnel.funnel_by_session_source(staged_df).collect():
        assert max(r.sessions_with_views, r.sessions_with_cart, r.sessions_with_purchase) <= r.total_sessions
