"""Builders for small, hand-made clickstream rows (all made up for the tests)."""

from __future__ import annotations

import datetime as dt

from eventmart.plans import layers
from eventmart.schema import CLICKSTREAM_SCHEMA
from eventmart.session import new_run_dir
from eventmart.sources.warehouse import Run

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)

DEFAULTS = dict(session_id="s1", client_id="c1", user_id="u1", ip_address="10.0.0.1",
                device_category="mobile", os_browser="IOS", utm_source="Google", cart_total=0.0,
                event_id=None, event_timestamp=None, event_name="page_view", page_url="https://shop.test/x",
                product_id=None, category=None, price=None, quantity=None, transaction_id=None,
                kafka_partition=0, kafka_offset=0, kafka_ts=None)


def row(event_id: str, t: float, **fields) -> dict:
    """One delivered event ``t`` seconds after 2024-01-01 UTC; broker time defaults to event time."""
    r = dict(DEFAULTS, event_id=event_id, event_timestamp=BASE_MS + int(t * 1000))
    r.update(fields)
    if r["kafka_ts"] is None:
        r["kafka_ts"] = BASE + dt.timedelta(seconds=t)
    return r


def frame(spark, rows: list[dict]):
    names = CLICKSTREAM_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], CLICKSTREAM_SCHEMA)


def loaded_facts(spark, *loads):
    """The fact table after each of ``loads``: facts with an optional lookback."""
    root, after = new_run_dir(spark, "test-facts"), []
    for number, (facts, *lookback) in enumerate(loads):
        run = Run(spark, root, str(number))
        layers.load_facts(run, "facts", facts, layers.fact_mark(run, "facts", *lookback))
        run.finish()
        after.append(run.read("facts"))
    return after
