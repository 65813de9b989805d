"""Physical plans: pruning and pushdown reach the scans, hot keys are folded before shuffles,
funnels avoid row expansion, and no Python runs per row."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest

from eventmart.operators import quality
from eventmart.operators.funnel import FUNNEL_COUNTS
from eventmart.operators.funnel_changes import SOURCE_SESSIONS, funnel_changes
from eventmart.operators.history import latest_users, version_changes
from eventmart.operators.ingest import landed_events
from eventmart.plans import common, erasure, lake, layers, reports
from eventmart.schema import USER_ATTRIBUTES
from eventmart.session import new_run_dir, prepare_session
from eventmart.sources.tables import read_user_history


def plan(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_staging_limits_copies_before_the_shuffle(spark, sf001):
    text = plan(common.staged_events(spark, sf001))
    assert text.count("WindowGroupLimit") >= 2 and "Partial" in text
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(cart_total)]" in text


def test_landing_compares_dates_and_not_their_rows(spark, sf001):
    landed = landed_events(common.delivered(spark, sf001))
    text = plan(lake.emptied_dates(spark.sql("SELECT DATE'2026-03-01' AS event_date"), landed))
    assert "LeftAnti" in text and "HashAggregate" in text


def test_dated_tables_are_written_without_sorting_their_rows(spark):
    prepare_session(spark)
    spark.sql(f"CREATE TABLE dated (n long, event_date date) USING parquet PARTITIONED BY (event_date) LOCATION '{new_run_dir(spark, 'dated')}'")
    try:
        text = spark.sql("EXPLAIN INSERT INTO dated SELECT /*+ REBALANCE(event_date) */ id, date_add(DATE'2026-03-01', int(id % 9)) AS event_date FROM range(99)").first()[0]
        assert "REBALANCE" in text and "Sort" not in text
    finally:
        spark.sql("DROP TABLE dated")


def test_erasing_a_few_accounts_leaves_rows_where_they_are_read(spark, sf001):
    rows = landed_events(common.delivered(spark, sf001))
    erased = spark.createDataFrame([("user", "u1")], "kind string, id string")
    text = plan(erasure.cleared(rows, erased, 1, "event_date"))
    assert "BroadcastHashJoin" in text and "hashpartitioning" not in text
    assert "REBALANCE" in plan(erasure.cleared(rows, erased, 10**6, "event_date")).upper()


def test_unique_checks_move_only_values_that_may_repeat(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("b",), (None,), (None,)], "event_id string")
    report = quality.check_report({"t": rows}, [quality.Check("t", "event_id", quality.UNIQUE)])
    assert "LeftSemi" in plan(report) and report.first().failures == 1


def test_funnels_fold_sessions_without_expand(spark, sf001):
    for df in (reports.funnel_by_session_source(spark, sf001),
               reports.conversion_funnel(spark, sf001),
               reports.funnel_by_day(spark, sf001)):
        text = plan(df)
        assert "Expand" not in text
    scan = plan(reports.funnel_by_session_source(spark, sf001))
    assert "page_url" not in scan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["daily_active_users", "session_summary", "transition_matrix", "running_cart_total",
                                  "observed_price_changes", "revenue_by_window", "ordered_funnel",
                                  "daily_revenue_by_source", "top_users_by_revenue", "late_arrival_report"])
def test_no_python_in_report_plans(spark, sf001, name):
    text = plan(getattr(reports, name)(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_date_filters_prune_landed_partitions(spark, sf001):
    from pyspark.sql import functions as F
    landed = new_run_dir(spark, "test-plan-lake")
    lake.land_events(common.delivered(spark, sf001), landed)
    text = plan(lake.read_raw_events(spark, landed).filter(F.col("event_date") >= F.lit("2026-03-20").cast("date")))
    assert "PartitionFilters: [isnotnull(event_date" in text and "2026-03-20" in text


def test_decoding_parses_each_body_once(spark, sf001):
    from eventmart.sources import topic
    from eventmart.sources.tables import read_event_messages
    text = plan(topic.contract_rejects(read_event_messages(spark, sf001)))
    assert "Generate" in text
    filter_lines = [line for line in text.splitlines() if line.startswith("Condition")]
    assert all("try_parse_json" not in line for line in filter_lines)


def test_refresh_reads_each_layer_from_what_it_wrote(spark, sf001):
    report = layers.refresh(spark, sf001, gated=False)
    assert report.count() == 24


def test_incremental_reads_prune_landed_dates(spark, sf001):
    from eventmart.operators.incremental import delivered_since
    landed = new_run_dir(spark, "test-plan-lake")
    lake.land_events(common.delivered(spark, sf001), landed)
    raw = lake.read_raw_events(spark, landed)
    noon = 1_774_008_000_000
    text = plan(delivered_since(raw, noon))
    assert "PartitionFilters: [isnotnull(event_date" in text and "2026-03-20" in text
    assert f"GreaterThan(event_timestamp,{noon})" in text
    assert f"GreaterThan(event_timestamp,{noon})" in plan(delivered_since(common.delivered(spark, sf001), noon))


def test_the_funnel_moves_each_session_of_its_state_once(spark):
    """Two moves in all: sessions, and then the few sums per source."""
    prepare_session(spark)
    funnel = spark.createDataFrame([], f"utm_source string, {', '.join(f'{c} long' for c in FUNNEL_COUNTS)}")
    state, changes = (spark.createDataFrame([("x", "s", 1, 0, 0, 0)], SOURCE_SESSIONS) for _ in range(2))
    assert plan(funnel_changes(funnel, state, changes)).count("- Exchange (") == 2


def test_a_snapshot_moves_staged_users_and_open_versions_once(spark, sf001):
    users = read_user_history(spark, sf001).where("valid_to IS NULL")
    staged = spark.createDataFrame([], common.staged_events(spark, sf001).schema)
    assert plan(version_changes(users, latest_users(staged), "user_id", USER_ATTRIBUTES, common.SNAPSHOT_AS_OF)).count("- Exchange (") == 2
