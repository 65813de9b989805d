"""The type 2 merge and the incremental upsert against plain-Python statements of their rules,
on generated rows (repeated open versions, nulls, absent keys, ties with the mark). All rows
are made up."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventmart.operators.history import scd2_merge
from eventmart.schema import PRODUCT_HISTORY_SCHEMA

T0 = dt.datetime(2024, 1, 1)
AS_OF = dt.datetime(2024, 2, 1)

category = st.sampled_from(["Toys", "Home", None])
price = st.sampled_from([1.0, 2.5, None])
version = st.tuples(st.sampled_from(["P1", "P2", "P3"]), category, price, st.booleans())
source_row = st.tuples(category, price)


def python_merge(history, source):
    out = []
    for pid, cat, pr, is_open in history:
        closes = is_open and pid in source and source[pid] != (cat, pr)
        out.append((pid, cat, pr, None if is_open and not closes else (AS_OF if closes else T0)))
    for pid, values in source.items():
        if not any(h[0] == pid and h[3] and (h[1], h[2]) == values for h in history):
            out.append((pid, values[0], values[1], None))
    return Counter(out)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(version, max_size=8), st.dictionaries(st.sampled_from(["P1", "P2", "P4"]), source_row, max_size=3))
def test_merge_follows_its_rules(spark, history, source):
    rows = [(pid, cat, pr, f"{i:032x}", T0, T0, None if is_open else T0) for i, (pid, cat, pr, is_open) in enumerate(history)]
    hist = spark.createDataFrame(rows, PRODUCT_HISTORY_SCHEMA)
    src = spark.createDataFrame([(k, c, p) for k, (c, p) in source.items()], "product_id string, category string, price float")
    merged = scd2_merge(hist, src, "product_id", ["category", "price"], "2024-02-01 00:00:00").collect()
    got = Counter((r.product_id, r.category, r.price, r.valid_to) for r in merged)
    assert got == python_merge(history, source)
    opened = [r for r in merged if r.valid_from == AS_OF]
    assert all(r.updated_at == AS_OF and r.valid_to is None and len(r.scd_id) == 32 for r in opened)


fact = st.tuples(st.sampled_from(["e1", "e2", "e3", "e4", "e5"]), st.integers(0, 10), st.sampled_from(["a", "b"]))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(fact, max_size=6, unique_by=lambda f: f[0]), st.lists(fact, max_size=6, unique_by=lambda f: f[0]),
       st.sampled_from([None, 3]))
def test_incremental_upsert_follows_its_rules(spark, target, staged, lookback_s):
    from events import loaded_facts
    schema = "event_id string, event_time timestamp, event_name string"

    def at(second):
        return dt.datetime(2024, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc)

    tgt = spark.createDataFrame([(e, at(t), n) for e, t, n in target], schema) if target else None
    src = spark.createDataFrame([(e, at(t), n) for e, t, n in staged], schema)
    lookback = f"{lookback_s} SECONDS" if lookback_s else None
    got = Counter((r.event_id, r.event_time.second, r.event_name) for r in loaded_facts(spark, *([[tgt]] if target else []), [src, lookback])[-1].collect())
    if target:
        mark = max(t for _, t, _ in target) - (lookback_s or 0)
        incoming = [f for f in staged if f[1] > mark]
    else:
        incoming = list(staged)
    ids = {f[0] for f in incoming}
    want = Counter([f for f in target if f[0] not in ids] + incoming)
    assert got == want
