"""Each job with expected-result SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import duckdb
import pytest

from eventmart.plans import lake, layers, reports, streams, topic
from eventmart.plans.sql import expected_sql
from rows import as_multiset

TABLES = ["clickstream", "shop_clicks", "event_messages", "revenue_minutes", "user_history", "product_history"]
# Jobs whose registered name differs from their function name.
RENAMED = {"conversion_funnel": layers.funnel_mart}


def job(name: str):
    if name in RENAMED:
        return RENAMED[name]
    for module in (reports, layers, lake, topic, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duck_over(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_over(sf001)


@pytest.fixture(scope="module")
def odd_duck(odd_root):
    return duck_over(odd_root)


def compare(spark, con, root, name):
    result = con.execute(expected_sql()[name])
    cols = [d[0] for d in result.description]
    expected = as_multiset(result.fetchall())
    df = job(name)(spark, root)
    assert df.columns == cols
    got = as_multiset(df.collect())
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_matches_expected_sql(spark, sf001, duck, name):
    compare(spark, duck, sf001, name)


@pytest.mark.parametrize("name", sorted(expected_sql()))
def test_matches_expected_sql_on_odd_rows(spark, odd_root, odd_duck, name):
    compare(spark, odd_duck, odd_root, name)
