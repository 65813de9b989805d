"""The refresh on its schedule, the lake as an input, and landing a date again."""

from __future__ import annotations

from sample_tables import data_root
from eventmart.operators.automation import automated_sessions
from eventmart.operators.staging import stage_events
from eventmart.plans import lake, layers, reports, schedule
from eventmart.plans.common import delivered
from eventmart.session import new_run_dir
from eventmart.sources.warehouse import Warehouse
from events import frame, row
from rows import as_multiset


def test_a_late_run_on_unchanged_input_changes_nothing(spark):
    root, warehouse = data_root("sf0.001"), new_run_dir(spark, "weekly")
    runs = ("2026-03-16 00:00:00", "2026-04-01 00:00:00")
    first = {(r.as_of.day, r.table_name): r for r in schedule.scheduled_refresh(spark, root, runs, warehouse).collect()}
    assert len(first) == 10
    for name in schedule.KEYS:
        early, late = first[16, name], first[1, name]
        assert late.rows == early.rows + late.added
    assert first[16, "fact_events"].added == first[16, "fact_events"].rows > 0 < first[1, "fact_events"].added
    # The same two loads by the job that only keeps the fact table.
    facts = as_multiset(Warehouse(spark, warehouse).read("fact_events").collect())
    assert facts == as_multiset(layers.refresh_fact_events(spark, root, cutoff=runs[0]).collect())
    again = schedule.scheduled_refresh(spark, root, ["2026-04-08 00:00:00"], warehouse).collect()
    assert [(r.added, r.changed) for r in again] == [(0, 0)] * 5


def test_changes_tell_new_rows_from_changed_ones(spark):
    before = spark.createDataFrame([(None, 1), ("a", 1), ("b", None), ("gone", 1)], "k string, v int")
    after = spark.createDataFrame([(None, 2), ("a", 1), ("b", None), ("new", None)], "k string, v int")
    assert schedule.table_changes(before, after, "k") == (4, 1, 1)
    assert schedule.table_changes(None, after, "k") == (4, 4, 0)


def test_reports_and_refresh_read_a_landed_lake(spark):
    root, folder = data_root("sf0.001"), new_run_dir(spark, "lake")
    lake.land_events(delivered(spark, root), folder)
    for report in (reports.session_summary, reports.funnel_by_session_source):
        assert as_multiset(report(spark, folder).collect()) == as_multiset(report(spark, root).collect())
    facts = layers.incremental_facts(spark, folder, new_run_dir(spark, "warehouse"))
    assert facts["fact_events"].count() == reports.staged_events(spark, root).count()


def test_landing_a_date_again_clears_the_side_left_without_rows(spark):
    folder, day = new_run_dir(spark, "lake"), 86_400
    lake.land_events(frame(spark, [row("a", 0), row("b", day), row("c", day, user_id=None)]), folder)
    lake.land_events(frame(spark, [row("a", 0, cart_total=None)]), folder)
    assert [r.event_id for r in lake.read_raw_events(spark, folder).collect()] == ["b"]
    assert sorted(r.event_id for r in lake.read_dead_letters(spark, folder).collect()) == ["a", "c"]


def test_repaired_events_are_fed_back_once(spark):
    root, folder = data_root("sf0.001"), new_run_dir(spark, "lake")
    lake.land_events(delivered(spark, root), folder)
    landed, letters = lake.read_raw_events(spark, folder).count(), lake.read_dead_letters(spark, folder)
    dead_ids = {r.event_id for r in letters.collect()}
    for _ in range(2):
        dead = lake.redrive_dead_letters(spark, root, folder).collect()
        repaired = {r.event_id for r in dead if r.repaired}
        assert repaired and lake.read_raw_events(spark, folder).count() == landed + len(repaired)
        assert {r.event_id for r in lake.read_dead_letters(spark, folder).collect()} == dead_ids - repaired


def test_sixty_events_within_a_minute_make_a_session_automated(spark):
    def burst(session: str, start: float, gap: float, n: int = 60) -> list[dict]:
        return [row(f"{session}-{i}", start + i * gap, session_id=session) for i in range(n)]

    rows = (burst("in one minute", 0, 0.5) + burst("across two minutes", 40, 1) + burst("a minute apart", 40, 60 / 59)
            + burst("too few", 30, 0.1, 59) + burst("at one moment", 7, 0) + burst("slow", 0, 30, 200))
    found = {r.session_id for r in automated_sessions(stage_events(frame(spark, rows))).collect()}
    assert found == {"in one minute", "across two minutes", "at one moment"}
