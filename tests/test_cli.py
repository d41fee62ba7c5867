"""End-to-end CLI tests, from fetch to report. A file of synthetic tickers replaces the exchange API."""

import json

import pytest

from quotemill.cli import main
from quotemill.sources.tables import read_table
from quotemill.storage.reports import ReportStore
from quotemill.streaming.dashboards import IncrementalKpis
from tests.support import assert_same_rows, make_payload


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that points each path option at a temporary directory of the same name."""

    def run_command(command: str, path_options: str, *options: str) -> int:
        return main(
            [
                command,
                *(f"--{name}={tmp_path / name}" for name in path_options.split()),
                *options,
            ]
        )

    return run_command


@pytest.mark.parametrize(
    ("command", "notes"), [("ingest-dumps", "rejects"), ("stream-dumps", "state")]
)
def test_ingests_and_publishes_saved_dump(spark, run, tmp_path, command, notes):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/saved.json").write_text(make_payload("A", "B") + "%")
    assert run(command, f"inbox landing archive {notes}") == 0
    assert run("publish-latest", "landing reports") == 0
    assert_same_rows(
        ReportStore(spark, f"{tmp_path}/reports").kpis().select("count_cryptos"), [(2,)]
    )


def test_unknown_report_exits_with_usage_error(run, capsys):
    with pytest.raises(SystemExit):
        run("report", "data output", "plans.series.no_such_thing")
    assert "there is no report" in capsys.readouterr().err
