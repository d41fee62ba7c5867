"""Hourly pipeline: land each run's snapshot, then publish its KPIs from the landed files.

Each step processes all pending runs together, so a backlog of a thousand runs takes the same
number of Spark jobs as a single run. A ledger tracks the status of each run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from quotemill.frames import cached, collect_calendar_values
from quotemill.functions.batches import batch_id_at
from quotemill.jobs.documents import send_batches
from quotemill.jobs.snapshot_ingest import ingest_snapshots, run_folder
from quotemill.operators.kpis import (
    KPI_INPUTS,
    rank_volumes_by_batch,
    compute_kpis,
    with_metrics,
)
from quotemill.sources.landing import LandingArea
from quotemill.sources.tables import read_table
from quotemill.storage.documents import DocumentStore
from quotemill.storage.ledger import (
    COMPLETED,
    INGEST_FAILED,
    LANDED,
    STARTED,
    Run,
    RunLedger,
)
from quotemill.storage.reports import ReportStore
from quotemill.storage.scratch import scratch_path

_RUN_KEYS = ("batch_id", "run_id")


class HourlyChain:
    """A pipeline that persists all its state, so a new instance resumes where another stopped.

    Each step writes its output idempotently before updating the ledger, so an interruption never
    loses or duplicates a batch or a volume ranking. Published reports are also sent to the document
    store, if given, which may receive the same documents under the same `_id` after a restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing: str,
        reports: str,
        state: str,
        document_store: DocumentStore | None = None,
    ):
        self.area = LandingArea(spark, landing)
        self.store = ReportStore(spark, reports)
        self.ledger = RunLedger(spark, f"{state}/ledger")
        self._rejects = f"{state}/rejects"
        self._documents = document_store

    def run(self, responses: DataFrame, runs: DataFrame) -> list[Run]:
        """Land and publish all pending runs that have responses, and return those that failed ingestion."""
        failed_runs = self.land(responses, runs)
        self.publish()
        return failed_runs

    def land(self, responses: DataFrame, runs: DataFrame) -> list[Run]:
        """Ingest the runs in `responses` that have neither landed nor failed yet, and return those that fail."""
        uningested_runs = self._not_ingested(runs)
        attempts, runs = (
            df.filter(col("run_id").isin(list(uningested_runs)))
            for df in (responses, runs)
        )
        pending_runs = [
            uningested_runs[run_id]
            for run_id in collect_calendar_values(attempts, "run_id")
        ]
        if not pending_runs:
            return []
        self.ledger.note(pending_runs, STARTED)
        landed_folders = set(
            ingest_snapshots(
                attempts, runs, self.area.folder.uri, self._rejects
            ).folders
        )
        failed_runs = [
            run for run in pending_runs if _get_run_folder(run) not in landed_folders
        ]
        self.ledger.note(
            [run for run in pending_runs if _get_run_folder(run) in landed_folders],
            LANDED,
        )
        self.ledger.note(failed_runs, INGEST_FAILED)
        return failed_runs

    def publish(self) -> None:
        """Publish the KPI record and both volume rankings for every run whose status is `LANDED`."""
        status_by_run = self.ledger.progress()
        pending_runs = [
            run for run, status in status_by_run.items() if status == LANDED
        ]
        if not pending_runs:
            return
        # A batch is published as a unit, so include all runs that started in the same second.
        batch_ids = {run.batch_id for run in pending_runs}
        landed_runs = [
            run
            for run in status_by_run
            if run.batch_id in batch_ids and status_by_run[run] in (LANDED, COMPLETED)
        ]
        tickers = self.area.read_pieces([_get_run_folder(run) for run in landed_runs])
        run_id = col("piece").cast("bigint").alias("run_id")
        run_metadata = (
            self.ledger.entries()
            .filter(col("status") == LANDED)
            .select("run_id", "created_at")
        )
        with cached(
            with_metrics(tickers).select("batch_id", run_id, *KPI_INPUTS)
        ) as metrics:
            self.store.write_kpis(
                compute_kpis(metrics, _RUN_KEYS).join(run_metadata, "run_id")
            )
            self.store.write_lists(rank_volumes_by_batch(metrics, _RUN_KEYS), batch_ids)
        if self._documents:
            send_batches(self.store, batch_ids, self._documents)
        self.ledger.note(pending_runs, COMPLETED)

    def outcomes(self) -> DataFrame:
        """Return each run's `status` and current KPI record, even if another job has republished it."""
        return (
            self.ledger.statuses()
            .select("run_id", "status")
            .join(self.store.kpis(), "run_id", "left")
        )

    def _not_ingested(self, runs: DataFrame) -> dict[int, Run]:
        """Return the logged runs that the ledger does not show as landed or failed, keyed by run ID."""
        status_by_run = self.ledger.progress()
        logged_runs = map(
            Run._make,
            collect_calendar_values(
                runs, struct("run_id", batch_id_at("started_at"), "date_arg")
            ),
        )
        return {
            run.run_id: run
            for run in logged_runs
            if status_by_run.get(run, STARTED) == STARTED
        }


def _get_run_folder(run: Run) -> str:
    return run_folder(run.batch_id, run.run_id)


def hourly_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline for every logged run and return each run's status and KPI record."""
    chain = _create_chain(spark, scratch_path(spark, "hourly-chain"))
    chain.run(
        read_table(spark, data_dir, "api_responses"),
        read_table(spark, data_dir, "job_runs"),
    )
    return chain.outcomes()


def hourly_chain_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the pipeline after landing, resume from persisted state, and return the published volume rankings."""
    work_dir = scratch_path(spark, "hourly-chain")
    responses = read_table(spark, data_dir, "api_responses")
    runs = read_table(spark, data_dir, "job_runs")
    _create_chain(spark, work_dir).land(responses, runs)

    resumed_chain = _create_chain(spark, work_dir)
    resumed_chain.run(responses, runs)
    return resumed_chain.store.lists().drop("batch_id")


def _create_chain(spark: SparkSession, work_dir: str) -> HourlyChain:
    return HourlyChain(
        spark, f"{work_dir}/landing", f"{work_dir}/reports", f"{work_dir}/state"
    )
