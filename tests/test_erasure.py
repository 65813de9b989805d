"""Erasing accounts from a small lake; all rows are made up for the tests."""

from __future__ import annotations

import pytest

from eventmart.operators.erasure import erased_ids
from eventmart.plans import erasure
from eventmart.plans.lake import land_events, read_dead_letters, read_landed_events
from eventmart.session import new_run_dir
from eventmart.sources.lake import current_version, publish_table
from eventmart.sources.warehouse import Warehouse
from events import frame, row

ROWS = [
    row("asked", 1, user_id="u1", session_id="s1"),
    row("asked", 1, user_id="u1", session_id="s1"),
    row("lost its user", 2, user_id=None, session_id="s1"),
    row("empty user", 3, user_id="", session_id="s1"),
    row("another user of the session", 4, user_id="u2", session_id="s1"),
    row("no cart", 5, user_id="u1", session_id="s2", cart_total=None),
    row("known by a dead letter", 6, user_id="", session_id="s2"),
    row("no session", 7, user_id=None, session_id=None),
    row("stays", 8, user_id="u10", session_id="s3"),
    row("stays", 8, user_id="u10", session_id="s3"),
    row("anonymous elsewhere", 9, user_id=None, session_id="s3"),
]
RAW_LEFT = ["another user of the session", "stays", "stays"]
DEAD_LEFT = ["anonymous elsewhere", "no session"]


@pytest.fixture
def lake(spark):
    lake = new_run_dir(spark, "test-erasure")
    land_events(frame(spark, ROWS), lake)
    return lake


def left(spark, lake):
    return [sorted(r.event_id for r in rows.collect()) for rows in (read_landed_events(spark, lake), read_dead_letters(spark, lake))]


def erase(spark, lake, *users):
    report = erasure.erase_users(spark, lake, spark.createDataFrame([(u,) for u in users], "user_id string"), new_run_dir(spark, "test-warehouse"))
    return {r.table_name: (r.rows, r.removed) for r in report.collect()}


def test_accounts_leave_with_events_that_lost_their_user(spark, lake):
    assert erase(spark, lake, "u1", "", None) == {"raw_events": (7, 4), "dead_letters": (4, 2)}
    assert left(spark, lake) == [RAW_LEFT, DEAD_LEFT]
    versions = [current_version(spark, f"{lake}/{name}") for name in ("raw_events", "dead_letters")]
    assert {removed for _, removed in erase(spark, lake, "u1").values()} == {0}
    assert [current_version(spark, f"{lake}/{name}") for name in ("raw_events", "dead_letters")] == versions


def test_a_stopped_run_still_knows_the_sessions(spark, lake, monkeypatch):
    clear, done = erasure._clear, []

    def stops(*args):
        if done:
            raise RuntimeError("stopped")
        done.append(clear(*args))
        return done[0]

    monkeypatch.setattr(erasure, "_clear", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        erase(spark, lake, "u1")
    monkeypatch.setattr(erasure, "_clear", clear)
    erase(spark, lake, "u1")
    assert left(spark, lake) == [RAW_LEFT, DEAD_LEFT]


def test_the_warehouse_holds_what_remains(spark, lake):
    warehouse = new_run_dir(spark, "test-warehouse")
    requests = spark.createDataFrame([("u1",)], "user_id string")
    erasure.erase_users(spark, lake, requests, warehouse)
    built = Warehouse(spark, warehouse)
    assert sorted(r.event_id for r in built.read("fact_events").collect()) == ["another user of the session", "stays"]
    assert sorted(r.user_id for r in built.read("dim_user_open").collect()) == ["u10", "u2"]
    with pytest.raises(ValueError, match="exists"):
        erasure.erase_users(spark, lake, requests, warehouse)


def test_empty_requests_erase_nothing(spark):
    none = spark.createDataFrame([], "user_id string")
    assert erased_ids(none, frame(spark, ROWS)).isEmpty()
