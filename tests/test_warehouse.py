"""Runs of the warehouse: what they write, what readers see, and going on after a stop. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import shutil
from pathlib import Path

import pytest

from eventmart.operators import keys
from eventmart.operators.funnel import conversion_funnel
from eventmart.operators.history import scd2_merge
from eventmart.plans import layers, schedule
from eventmart.schema import PRODUCT_ATTRIBUTES, PRODUCT_HISTORY_SCHEMA
from eventmart.session import new_run_dir
from eventmart.sources import warehouse as module
from eventmart.sources.warehouse import Run, Warehouse
from rows import as_multiset
from sample_tables import data_root

DAY = 86_400_000


def facts(spark, *rows):
    return spark.createDataFrame([(key, n, dt.datetime(1970, 1, 1 + n)) for key, n in rows], "event_id string, n int, event_time timestamp")


def content(table):
    return sorted(tuple(r)[:2] for r in table.collect())


def test_keyed_tables_take_new_changed_and_gone_rows(spark, monkeypatch):
    monkeypatch.setattr(module, "MOST_PARTS", 3)
    root, want = new_run_dir(spark, "warehouse"), {}
    for n in range(1, 8):
        run = Run(spark, root, str(n))
        added = run.add("t", facts(spark, ("same", n), (f"e{n}", n)), keys=["event_id"], time="event_time", gone=facts(spark, (f"e{n - 2}", 0)))
        assert content(added) == [(f"e{n}", n), ("same", n)] and content(Warehouse(spark, root).read("t") or facts(spark)) == sorted(want.items())
        run.finish()
        want = {k: v for k, v in want.items() if k != f"e{n - 2}"} | {"same": n, f"e{n}": n}
        assert content(run.read("t")) == sorted(want.items()) and len(run.record["tables"]["t"]["parts"]) <= 3
        assert run.newest("t") == n * DAY


def test_the_mark_and_newer_rows_open_no_older_part(spark):
    root = new_run_dir(spark, "warehouse")
    for n in (1, 2, 3):
        run = Run(spark, root, str(n))
        run.add("t", facts(spark, (f"e{n}", n)), keys=["event_id"], time="event_time")
        run.add("t", facts(spark), keys=["event_id"], time="event_time")
        run.finish()
    parts = run.record["tables"]["t"]["parts"]
    assert [(p["rows"], p["first"], p["last"]) for p in parts] == [(1, n * DAY, n * DAY) for n in (1, 2, 3)]
    for part in parts[:2]:
        shutil.move(Path(root.removeprefix("file:")) / part["path"], Path(root.removeprefix("file:")) / f"{part['path']}-away")
    seen = Warehouse(spark, root)
    assert seen.newest("t") == 3 * DAY and content(seen.read("t", since=2 * DAY)) == [("e3", 3)] and content(seen.read("t", since=9 * DAY)) == [("e3", 3)]


def test_a_stopped_run_goes_on_and_another_starts_anew(spark):
    root, done = new_run_dir(spark, "warehouse"), []

    def start(as_of: str, fail: bool) -> Run:
        run = Run(spark, root, as_of)
        for step in ("one", "two"):
            def build(step=step):
                run.add("t", facts(spark, (step + as_of, 1)), keys=["event_id"])
                done.append(step + as_of)
                if fail and step == "two":
                    raise RuntimeError("stopped")
            run.step(step, build)
        run.finish()
        return run

    start("a", False)
    with pytest.raises(RuntimeError, match="stopped"):
        start("b", True)
    assert Warehouse(spark, root).as_of == "a" and content(Warehouse(spark, root).read("t")) == [("onea", 1), ("twoa", 1)]
    start("b", False)
    assert done == ["onea", "twoa", "oneb", "twob", "twob"]
    assert [k for k, _ in content(Warehouse(spark, root).read("t"))] == ["onea", "oneb", "twoa", "twob"]
    with pytest.raises(RuntimeError, match="stopped"):
        start("c", True)
    start("d", False)
    assert not any(k.endswith("c") for k, _ in content(Warehouse(spark, root).read("t")))
    late, early = Run(spark, root, "e"), Run(spark, root, "e")
    early.finish()
    with pytest.raises(RuntimeError, match="another run"):
        late.finish()


def test_dimensions_write_only_changes_and_equal_the_full_merge(spark):
    draw, at = random.Random(5), dt.datetime(2024, 1, 1)
    history = spark.createDataFrame([(f"P{draw.randrange(9)}", draw.choice(["a", None]), float(draw.randrange(3)), f"{i:032x}", at, at, draw.choice([None, at]))
                                     for i in range(30)], PRODUCT_HISTORY_SCHEMA)
    root, plain = new_run_dir(spark, "warehouse"), history
    for n in range(1, 5):
        staged = spark.createDataFrame([(f"P{draw.randrange(12)}", draw.choice(["a", None]), float(draw.randrange(3)), f"e{i}", at) for i in range(8)],
                                       "product_id string, category string, price float, event_id string, event_time timestamp")
        as_of = f"2024-02-0{n} 00:00:00"
        run = Run(spark, root, as_of)
        layers.snapshot_dimension(run, "dim_products", history, staged, as_of)
        run.finish()
        merged = scd2_merge(plain, layers.latest_products(staged), "product_id", PRODUCT_ATTRIBUTES, as_of)
        plain = spark.createDataFrame(merged.collect(), PRODUCT_HISTORY_SCHEMA)
        assert as_multiset(layers.read_table(run, "dim_products").select(*plain.columns).collect()) == as_multiset(plain.collect())
        if n > 1:
            changed = run.read("dim_products_changes").count()
            assert run.record["tables"]["dim_products_open"]["parts"][-1]["rows"] <= changed < 30


def test_the_funnel_follows_late_events_and_changed_users(spark):
    """Differences give the same funnel as counting all stored facts again."""
    draw, root = random.Random(3), new_run_dir(spark, "warehouse")
    users = "client_id string, user_id string, utm_source string, scd_id string, valid_to timestamp_ntz"
    event = "session_id string, client_id string, event_id string, event_name string, event_time timestamp"
    open_versions, before = {}, {}
    for n in range(1, 6):
        run = Run(spark, root, f"2024-01-0{n} 00:00:00")
        closed = [(*open_versions.pop(k), dt.datetime(2024, 1, n)) for k in draw.sample(sorted(open_versions), len(open_versions) // 3)]
        opened = [(draw.choice(["c1", "c2", "c3", None]), "u", draw.choice(["x", "y", None]), f"{n}-{i}") for i in range(4)]
        open_versions |= {v[3]: v for v in opened}
        changes = spark.createDataFrame(closed + [(*v, None) for v in opened], users)
        run.replace("dim_user_changes", changes)
        run.add("dim_user_open", changes.where("valid_to IS NULL"), keys=["scd_id"], gone=changes.where("valid_to IS NOT NULL"))
        rows = {f"e{draw.randrange(60)}": None for _ in range(25)}
        new = spark.createDataFrame([(draw.choice(["s1", "s2", "s3", "s4", "s5"]), draw.choice(["c1", "c2", "c3", "c4", None]), key,
                                      draw.choice(["view_item", "add_to_cart", "purchase", "page_view"]), dt.datetime(2024, 1, n)) for key in rows], event)
        stored = run.read("fact_events")
        added = layers.load_facts(run, "fact_events", new, None)
        layers.update_funnel(run, stored, added, added, changes, run.as_of)
        run.finish()
        want = {r.utm_source: tuple(r)[1:] for r in conversion_funnel(run.read("fact_events"), run.read("dim_user_open")).collect()}
        assert {r.utm_source: tuple(r)[1:] for r in run.read("mart_conversion_funnel").collect()} == want
        moved = {r.utm_source: r for r in run.read("funnel_changes").where(f"day(as_of) = {n}").collect()}
        assert set(moved) == set(want) | set(before)
        assert all(r.total_sessions == before.get(s, (0,))[0] + r.gained - r.lost for s, r in moved.items())
        before = want


def test_recovery_shows_one_run_at_a_time_and_ends_like_an_unbroken_one(spark):
    root = data_root("sf0.001")
    runs = schedule.WEEKLY_RUNS[1:]
    got = {(r.moment, r.table_name): (r.as_of, r.rows) for r in schedule.refresh_recovery(spark, root, runs).collect()}
    whole = {(r.as_of, r.table_name): r.rows for r in schedule.scheduled_refresh(spark, root, runs).collect()}
    for name in schedule.KEYS:
        before, last = dt.datetime.fromisoformat(runs[-2]), dt.datetime.fromisoformat(runs[-1])
        assert got["before", name] == got["stopped", name] == (before, whole[before, name])
        assert got["finished", name] == (last, whole[last, name])


def test_repaired_facts_equal_full_loads(spark):
    root, folder = data_root("sf0.001"), new_run_dir(spark, "warehouse")
    runs = schedule.WEEKLY_RUNS[2:]
    first = schedule.repair_skipped_facts(spark, root, runs, folder).collect()
    seen = Warehouse(spark, folder)
    staged = seen.read("stg_clickstream")
    for name, project in layers.FACTS.items():
        assert as_multiset(seen.read(name).select(*project(staged).columns).collect()) == as_multiset(project(staged).collect())
    want = conversion_funnel(seen.read("fact_events"), layers.read_table(seen, "dim_user"))
    assert as_multiset(seen.read("mart_conversion_funnel").collect()) == as_multiset(want.collect())
    assert {r.problem for r in first} >= {"missing"} and len({(r.table_name, r.event_id) for r in first}) == len(first)
    run = Run(spark, folder, "2026-04-02 00:00:00")
    assert layers.repair_facts(run, staged).count() == 0


def test_differences_between_stored_facts_and_a_full_load(spark):
    at, late = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    kind = "event_id string, session_id string, event_time timestamp"
    stored = spark.createDataFrame([("same", None, at), ("old", "s", at), ("null", None, at), ("gone", None, None)], kind)
    full = spark.createDataFrame([("same", None, at), ("old", "s", late), ("null", "s", at), ("new", "s", at)], kind)
    got = {r.event_id: (r.event_time, r.problem) for r in layers.fact_differences(stored, full).collect()}
    assert got == {"old": (late, "outdated"), "null": (at, "outdated"), "gone": (None, "orphaned"), "new": (at, "missing")}


def test_facts_loaded_before_the_first_refresh_count_in_the_funnel(spark):
    root, folder = data_root("sf0.001"), new_run_dir(spark, "warehouse")
    layers.incremental_facts(spark, root, folder)
    assert Warehouse(spark, folder).read("mart_conversion_funnel") is None
    layers.refresh(spark, root, gated=False, out=folder)
    layers.incremental_facts(spark, root, folder, lookback="2 DAYS")
    seen = Warehouse(spark, folder)
    want = conversion_funnel(seen.read("fact_events"), layers.read_table(seen, "dim_user"))
    assert as_multiset(seen.read("mart_conversion_funnel").collect()) == as_multiset(want.collect())


def test_readers_of_keyed_tables_move_no_rows_and_runs_know_their_changes(spark, monkeypatch):
    root = new_run_dir(spark, "warehouse")
    for n, most in ((1, 9), (2, 9), (3, 1)):
        monkeypatch.setattr(module, "MOST_REPLACED", most)
        run = Run(spark, root, str(n))
        run.add("t", facts(spark, ("same", n), (f"e{n}", n)), keys=["event_id"], time="event_time", gone=facts(spark, (f"e{n - 2}", 0)))
        run.finish()
        assert "Exchange hashpartitioning" not in run.read("t")._jdf.queryExecution().executedPlan().toString()
        came, went = run.changes("t")
        assert content(came) == [(f"e{n}", n), ("same", n)]
        assert content(went) == ([("e1", 1)] if n == 3 else []) + ([("same", n - 1)] if n > 1 else [])
    assert len(run.record["tables"]["t"]["parts"]) == 1 and content(run.read("t")) == [("e2", 2), ("e3", 3), ("same", 3)]


def test_keys_are_found_the_same_way_by_their_numbers(spark, monkeypatch):
    rows, others = facts(spark, ("a", 1), ("b", 2), (None, 3), ("c", 4)), facts(spark, ("b", 0), (None, 0), ("z", 0))
    for most in (9, 0):
        monkeypatch.setattr(keys, "MOST_BROADCAST", most)
        assert sorted(r.n for r in keys.with_keys_of(rows, others, ["event_id"], 3).collect()) == [2, 3]
