"""Tests for fetching, snapshot and dump ingestion, and the hourly pipeline. All responses and dumps are synthetic."""

from datetime import timedelta
from http.client import IncompleteRead
from unittest import mock
from urllib.error import HTTPError, URLError

import pytest

from quotemill.errors import IngestError
from quotemill.jobs.dump_ingest import DumpIngestResult, ingest_dumps
from quotemill.jobs.history import history_by_batch, load_landed
from quotemill.jobs.hourly_chain import HourlyChain
from quotemill.jobs.publish import backfill_kpis, backfill_lists, publish_latest
from quotemill.jobs.snapshot_ingest import ingest_snapshots
from quotemill.sources.exchange import TIMEOUT_S, fetch_with_retries, http_get
from tests.support import (
    FIRST_BATCH,
    THIRD_BATCH,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    parse_utc,
    make_payload,
    collect_sorted_rows,
    make_ticker,
)

START = parse_utc("2024-03-01T00:00:00")
PICKUP = "20240301T000000.000000Z"
DUMP_BATCH = f"{FIRST_BATCH}_test"


@pytest.fixture
def logs(spark):
    """Return response and run logs for three hourly runs (the second has no data) and a request from an unknown run."""
    response_rows = [
        (10, 1, 1, 429, make_payload("REFUSED")),
        (10, 1, 2, 200, make_payload("CUT")[:-1]),
        *[(10, 1, 3, 200, make_payload("A", "B"))] * 2,
        (10, 1, 4, 200, make_payload("TOO_LATE")),
        (20, 2, 1, None, None),
        (21, 2, 1, 200, "[]"),
        (21, 2, 2, 200, make_payload("TOO_LATE")),
        (22, 2, 1, 200, '{"code": -1}'),
        (30, 3, 1, 200, make_payload("C")),
        (90, 9, 1, 200, make_payload("STRAY")),
    ]
    responses_df = make_df(
        spark, "api_responses", [(*row[:3], START, *row[3:]) for row in response_rows]
    )
    return responses_df, make_df(
        spark,
        "job_runs",
        [(run_id, START + timedelta(hours=run_id - 1), None) for run_id in (1, 2, 3)],
    )


@pytest.fixture
def chain(spark, tmp_path):
    """Return a factory that creates a new `HourlyChain` on the same directories."""
    return lambda: HourlyChain(
        spark, *(f"{tmp_path}/{name}" for name in ("landing", "reports", "state"))
    )


def test_fetch_retries_with_exponential_backoff_until_valid_json():
    mock_get = mock.Mock(
        side_effect=[(429, None), (None, None), (200, "<p>"), (200, "[]")]
    )
    with mock.patch("time.sleep") as mock_sleep:
        assert [
            attempt["http_status"] for attempt in fetch_with_retries("any", mock_get, 2)
        ] == [429, None, 200, 200]
    assert [call.args for call in mock_sleep.call_args_list] == [(2,), (4,), (8,)]


def test_fetch_stops_after_five_attempts():
    assert [
        attempt["attempt"]
        for attempt in fetch_with_retries("any", lambda url: (503, None), 0)
    ] == [1, 2, 3, 4, 5]


@pytest.mark.parametrize(
    ("failure", "status"),
    [
        (HTTPError("any", 429, "Too Many Requests", {}, None), 429),
        (TimeoutError(), None),
        (URLError("no route"), None),
        (IncompleteRead(b"["), None),
    ],
)
def test_http_get_returns_status_on_http_error_and_none_on_network_error(
    failure, status
):
    with mock.patch(
        "quotemill.sources.exchange.urlopen", side_effect=failure
    ) as mock_urlopen:
        assert http_get("https://exchange.example") == (status, None)
    mock_urlopen.assert_called_once_with("https://exchange.example", timeout=TIMEOUT_S)


def test_http_get_returns_status_and_decoded_body():
    with mock.patch("quotemill.sources.exchange.urlopen") as mock_urlopen:
        mock_urlopen().__enter__().configure_mock(
            status=200, read=lambda: '["Ø"]'.encode()
        )
        assert http_get("https://exchange.example") == (200, '["Ø"]')


def test_ingests_first_successful_responses_and_reports_rejected_requests(
    spark, logs, tmp_path
):
    result = ingest_snapshots(*logs, f"{tmp_path}/landing", f"{tmp_path}/rejects")
    assert (result.rows_per_batch, result.n_rejected) == (
        {FIRST_BATCH: 2, THIRD_BATCH: 1},
        4,
    )
    rerun_result = ingest_snapshots(*logs, f"{tmp_path}/landing", f"{tmp_path}/rejects")
    assert (rerun_result.folders, rerun_result.rows_per_batch) == (result.folders, {})
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/rejects").select(
            "run_id", "request_id", "reason"
        ),
        [
            (2, 20, "unanswered"),
            (2, 21, "empty_array"),
            (2, 22, "not_array"),
            (9, 90, "unknown_run"),
        ],
    )


def test_ingest_fails_on_write_error(logs, tmp_path):
    (tmp_path / "landing").write_text("a file where the folder should be")
    with pytest.raises(Exception, match="landing"):
        ingest_snapshots(*logs, f"{tmp_path}/landing", f"{tmp_path}/rejects")


def test_runs_in_same_second_record_separate_outcomes(spark, chain):
    runs_df = make_df(
        spark,
        "job_runs",
        [(1, START, ""), (2, START + timedelta(microseconds=5), "2024-03-01")],
    )
    for run_id, body in enumerate([make_payload("A"), make_payload("A", "B")], 1):
        chain().run(
            make_df(spark, "api_responses", [(run_id, run_id, 1, START, 200, body)]),
            runs_df,
        )
    assert_same_rows(
        chain().outcomes().select("run_id", "n_rows", "created_at"),
        [(1, 1, None), (2, 2, "2024-03-01")],
    )


def test_hourly_chain_shares_report_store_with_other_publishers(spark, chain, logs):
    chain().run(*logs)
    chain().area.land(
        make_df(spark, "tickers", [make_ticker("A", 1, batch_id=f"{THIRD_BATCH}_test")])
    )
    latest_batch_id = publish_latest(chain().area, chain().store)
    assert_same_rows(
        chain().store.kpis().select("batch_id"),
        [(FIRST_BATCH,), (THIRD_BATCH,), (latest_batch_id,)],
    )


def test_republishing_batch_preserves_run_and_label(spark, chain, logs):
    responses_df, runs_df = logs
    chain().run(responses_df, runs_df.fillna("2024-03-01"))
    rows_before = collect_sorted_rows(chain().outcomes()), collect_sorted_rows(
        chain().store.lists()
    )
    publish_latest(chain().area, chain().store)
    backfill_kpis(chain().area.read(), chain().store)
    backfill_lists(chain().area.read(), chain().store)
    assert (
        collect_sorted_rows(chain().outcomes()),
        collect_sorted_rows(chain().store.lists()),
    ) == rows_before


class TestDumps:
    @pytest.fixture(autouse=True)
    def folders(self, spark, tmp_path):
        self.spark, self.root = spark, tmp_path

    def put(self, path: str, content: str | bytes) -> None:
        (self.root / path).parent.mkdir(parents=True, exist_ok=True)
        (self.root / path).write_bytes(
            content.encode() if isinstance(content, str) else content
        )

    def ingest(self, offset_hours: int = 0) -> DumpIngestResult:
        paths = (
            f"{self.root}/{name}" for name in ("inbox", "landing", "archive", "rejects")
        )
        return ingest_dumps(
            self.spark, *paths, picked_at=START + timedelta(hours=offset_hours)
        )

    def names_in(self, directory: str) -> set[str]:
        return {path.name for path in get_file_mtimes(self.root / directory)}

    def test_ingests_and_archives_valid_dumps_and_leaves_rejects_in_inbox(self):
        invalid_dumps = {
            "empty": (b"", "bad_json"),
            "latin": (b"[\xe9]", "unreadable"),
            "object": (b"{}", "not_array"),
        }
        for name, (content, _) in invalid_dumps.items():
            self.put(f"inbox/{name}", content)
        self.put("inbox/saved 100%.json", make_payload("ØRE", "B") + "%\n")

        assert self.ingest() == DumpIngestResult(
            {DUMP_BATCH: 2}, n_refused=3, n_unarchived=0
        )
        assert (self.names_in("inbox"), self.names_in("archive")) == (
            set(invalid_dumps),
            {"saved 100%.json"},
        )
        rejects_df = self.spark.read.parquet(f"{self.root}/rejects").selectExpr(
            "split_part(path, '/', -1)", "reason"
        )
        assert_same_rows(
            rejects_df, [(name, reason) for name, (_, reason) in invalid_dumps.items()]
        )

    def test_missing_inbox_raises_error(self):
        with pytest.raises(IngestError):
            self.ingest()

    def test_archive_failure_keeps_landed_batch_and_retry_is_idempotent(self):
        self.put(f"inbox/{PICKUP}/a.json", make_payload("A"))
        self.put(f"archive/{PICKUP}", "a file where the folder should be")
        for _ in range(2):
            assert self.ingest() == DumpIngestResult(
                {DUMP_BATCH: 1}, n_refused=0, n_unarchived=1
            )

    def test_ingests_partially_archived_batch_in_full(self):
        self.put(f"archive/{PICKUP}/a.json", make_payload("A"))
        self.put(f"inbox/{PICKUP}/b.json", make_payload("B", "C"))
        assert self.ingest().rows_per_batch == {DUMP_BATCH: 3}

    def test_ingests_hidden_files_and_skips_in_progress_copies(self):
        for name in ("_b.json", ".c.json", "d.json._COPYING_"):
            self.put(f"inbox/{name}", make_payload("A"))
        assert self.ingest() == DumpIngestResult(
            {DUMP_BATCH: 2}, n_refused=0, n_unarchived=0
        )
        assert (self.root / "inbox/d.json._COPYING_").exists()
