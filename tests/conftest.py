"""Shared fixtures: one local Spark session for the test run, pinned to UTC."""

from __future__ import annotations

import os
import tempfile
import time

import pytest

from eventmart.session import build_session
from sample_tables import data_root

os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    folder = tempfile.mkdtemp(prefix="eventmart-test-")
    session = build_session("local[4]", app_name="eventmart-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": folder,
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    """The small tables with nulls, repeated rows and repeated keys, beside the scales."""
    return data_root("odd")
