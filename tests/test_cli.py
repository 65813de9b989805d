"""The command line runs jobs by name and the checks."""

from __future__ import annotations

import pytest

from eventmart.__main__ import find_job, main


def test_cli_runs_a_job_and_the_checks(spark, sf001, capsys):
    assert main(["job", "daily_active_users", "--root", sf001, "--show", "3"]) == 0
    assert "active_users" in capsys.readouterr().out
    assert main(["checks", "--root", sf001]) == 0
    assert "stg_clickstream" in capsys.readouterr().out


def test_unknown_job_is_reported():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
