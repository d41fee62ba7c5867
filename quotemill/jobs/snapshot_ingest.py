"""Land the tickers that each run fetched as one timestamped CSV batch."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, isnull, size, struct, when

from quotemill.frames import collect_calendar_values
from quotemill.functions.batches import batch_id_at
from quotemill.functions.payloads import ACCEPTED
from quotemill.operators.joins import lookup_join
from quotemill.operators.records import with_snapshot_metadata, parse_ticker_records
from quotemill.sources.landing import LandingArea
from quotemill.sources.responses import get_request_outcomes
from quotemill.sources.tables import read_table
from quotemill.storage.partitioned import PARTITION_COUNT_THRESHOLD, PartitionedTable
from quotemill.storage.scratch import materialize_with_metrics, release, scratch_path

log = logging.getLogger(__name__)

_REJECT_SCHEMA = "run_id bigint, request_id bigint, reason string"


@dataclass(frozen=True)
class SnapshotIngestResult:
    """Folders of newly and previously landed runs, new row counts per batch, and the rejected request count."""

    folders: list[str]
    rows_per_batch: dict[str, int]
    n_rejected: int


def ingest_snapshots(
    responses: DataFrame, runs: DataFrame, landing: str, rejects: str
) -> SnapshotIngestResult:
    """Land the accepted responses for all `runs`, and record each rejected request once in `rejects`.

    The batch ID is derived from the run's start time. Previously landed runs are skipped before
    parsing, and a run with no accepted response lands nothing. Files are partitioned by run ID within
    the batch folder, so runs that started in the same second do not collide.
    """
    spark = responses.sparkSession
    is_accepted = col("status") == ACCEPTED
    landing_area = LandingArea(spark, landing)
    already_landed = _find_landed_runs(landing_area, runs)
    outcomes, stats = materialize_with_metrics(
        _join_responses_to_runs(
            responses.filter(~col("run_id").isin(list(already_landed))), runs
        ),
        n_rejected=count_if(~is_accepted),
        n_runs=size(collect_set("started_at")),
    )
    has_few_partitions = stats["n_runs"] <= PARTITION_COUNT_THRESHOLD
    rejected = outcomes.filter(~is_accepted).withColumnRenamed("status", "reason")
    PartitionedTable(spark, rejects, _REJECT_SCHEMA, ["run_id"]).write(
        rejected, clustered=has_few_partitions
    )
    log.info("%d requests rejected, listed in %s", stats["n_rejected"], rejects)

    records = with_snapshot_metadata(
        parse_ticker_records(outcomes.filter(is_accepted), "run_id", "started_at"),
        "started_at",
    )
    folders = landing_area.land(records, piece="run_id", clustered=has_few_partitions)
    release(outcomes)
    return SnapshotIngestResult(
        [*already_landed.values(), *folders],
        landing_area.report_rows(),
        stats["n_rejected"],
    )


def run_folder(batch_id: str, run_id: int) -> str:
    """Return a run's folder path relative to the landing area."""
    return f"{batch_id}/run_id={run_id}"


def _find_landed_runs(landing_area: LandingArea, runs: DataFrame) -> dict[int, str]:
    batch_ids = set(landing_area.batches())
    logged_runs = (
        collect_calendar_values(runs, struct(batch_id_at("started_at"), "run_id"))
        if batch_ids
        else []
    )
    folders = {
        run.run_id: run_folder(*run) for run in logged_runs if run.batch_id in batch_ids
    }
    return {
        run_id: folder
        for run_id, folder in folders.items()
        if landing_area.folder.exists(folder)
    }


def _join_responses_to_runs(responses: DataFrame, runs: DataFrame) -> DataFrame:
    outcomes = lookup_join(
        get_request_outcomes(responses).drop("n_records"),
        runs.drop("date_arg"),
        "run_id",
        "left",
    )
    return outcomes.withColumn(
        "status", when(isnull("started_at"), "unknown_run").otherwise(col("status"))
    )


def snapshot_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every logged run and read back the landed rows."""
    work_dir = scratch_path(spark, "snapshot-ingest")
    responses = read_table(spark, data_dir, "api_responses")
    runs = read_table(spark, data_dir, "job_runs")
    result = ingest_snapshots(
        responses, runs, landing=f"{work_dir}/landing", rejects=f"{work_dir}/rejects"
    )
    return LandingArea(spark, f"{work_dir}/landing").read(result.folders).drop("source")
