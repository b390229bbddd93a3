"""End-to-end CLI tests that run commands in sequence against one data lake, as an operator would."""

import shutil

import pytest

from airledger import cli
from airledger.sources.dataset import get_table_path
from airledger.sources.jdbc import Database
from tests.awkward import CODE_FILES, FLIGHT_FILES
from tests.support import write_files


@pytest.fixture
def run(lake):
    return lambda *args: cli.main(
        [*map(str, args), "--lake", lake.root, "--prefix", lake.prefix]
    )


@pytest.fixture
def source(tmp_path):
    airport_files = {
        "airports.csv": "iata_code,airport,city,state\nLAX,Lakeside,Lake,CA\nSFO,Bay,Bay,CA"
    }
    return write_files(tmp_path / "in", FLIGHT_FILES | CODE_FILES | airport_files)


def test_failed_job_logs_error_and_returns_nonzero_exit_code(run, source, caplog):
    assert run("gold") == 1 and "lacks" in caplog.text
    assert run("bronze", "--source", source) == 0
    assert run("check") == 1 and "rules are broken" in caplog.text


def test_pipeline_runs_end_to_end_with_incremental_reports(
    run, source, lake, awkward_data, tmp_path, capsys
):
    reports_dir = tmp_path / "reports"
    reports_dir.mkdir()
    shutil.copy(get_table_path(awkward_data, "flight_batches"), reports_dir)
    commands = [
        ("bronze", "--source", source),
        ("append", "--reports", reports_dir),
        ("merge-kpis", "--reports", reports_dir, "--start"),
        ("gold",),
        ("stream", "quality", "--reports", reports_dir),
        (
            "forecast-series",
            "--series",
            get_table_path(awkward_data, "traffic_series"),
            "--cutoff",
            "2015-06-01",
        ),
        (
            "sql",
            "SELECT concat(count(*), ' flights, first ', min(airline_name)) FROM vuelos_analitica",
        ),
        (
            "sql",
            "SELECT concat(count(DISTINCT model), ' models') FROM series_forecast",
            "--layer",
            "models",
        ),
        ("catalog",),
    ]
    assert [run(*command) for command in commands] == [0] * len(commands)
    stdout = capsys.readouterr().out
    assert (
        "254 flights, first Alpha Aérea" in stdout
        and "3 models" in stdout
        and lake.namespace("models") in stdout
    )
    assert {"flights_monthly", "kpi_state", "report_quality"} < set(
        lake.list_tables("silver")
    )
    assert lake.list_tables("models") == ["series_forecast"]


def test_builds_report_from_relational_database(spark, run, source, lake):
    jdbc_args = ("--jdbc-url", Database.embedded(spark).url)
    assert run("bronze", "--source", source) == run("silver") == 0
    assert (
        run("relational", "--source", source, *jdbc_args)
        == run("relational-report", *jdbc_args)
        == 0
    )
    assert len(lake.list_tables("reports")) == 9
    assert spark.table(f"{lake.namespace('reports')}.first_departures").count() == 2
