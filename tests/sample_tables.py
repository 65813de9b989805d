"""Where the sample tables lie."""

from __future__ import annotations

import os

import pytest


def data_root(sf: str) -> str:
    """Folder of one scale of the sample tables, from TEST_DATA_DIR."""
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return f"{base.rstrip('/')}/{sf}"
