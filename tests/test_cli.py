"""Tests for the command-line interface."""

from datetime import date

import pytest

from tests.support.tables import sorted_tuples
from tillworks import Warehouse, cli


@pytest.fixture
def run(spark, folders, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    path_args = ["--warehouse", str(tmp_path), "--source", folders["odd"]]
    return lambda command: cli.main([*command.split(), *path_args])


def test_job_accepts_parameters_as_options(spark, run, tmp_path, capsys):
    assert run("build-settlements --dates 2021-06-29 2021-06-30 --stored-settings") == 0
    assert "OPEN" in capsys.readouterr().out
    dates_df = (
        Warehouse(spark, str(tmp_path)).read("settlements").select("settlement_date")
    )
    assert sorted_tuples(dates_df.distinct()) == [
        (date(2021, 6, 29),),
        (date(2021, 6, 30),),
    ]


def test_dry_run_writes_nothing(run, tmp_path, capsys):
    assert run("run-reorder --business-date 2021-06-30 --what-if") == 0
    assert "PO-2021-000001" in capsys.readouterr().out
    assert not list(tmp_path.iterdir())


def test_failing_data_tests_return_nonzero_exit_code(run):
    assert run("run-data-tests") == 1


def test_reports_missing_required_option(run, capsys):
    with pytest.raises(SystemExit):
        run("nightly-batch")
    assert "--business-date" in capsys.readouterr().err
