"""Validate the JSON dumps in an inbox, land them as batches tagged with their source, and archive them."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count_if, when

from quotemill.functions.payloads import ACCEPTED
from quotemill.operators.records import with_dump_metadata, parse_ticker_records
from quotemill.sources.inbox import (
    archive_dumps,
    batch_of_pickup,
    with_path_metadata,
    claim_inbox_files,
    list_pickup_folders,
    read_pickups,
    restore_inbox,
    validate_dumps,
    with_payloads,
)
from quotemill.sources.landing import LandingArea
from quotemill.sources.tables import read_table
from quotemill.storage.folders import Folder
from quotemill.storage.partitioned import PARTITION_COUNT_THRESHOLD, PartitionedTable
from quotemill.storage.scratch import materialize_with_metrics, release, scratch_path

log = logging.getLogger(__name__)

_REJECT_SCHEMA = "path string, picked_at timestamp, reason string, pickup string"


@dataclass(frozen=True)
class DumpIngestResult:
    """Ingestion counts: rows per batch, rejected dumps, and landed dumps still in the inbox."""

    rows_per_batch: dict[str, int]
    n_refused: int
    n_unarchived: int


def ingest_dumps(
    spark: SparkSession,
    inbox: str,
    landing: str,
    archive: str,
    rejects: str,
    picked_at: datetime | None = None,
) -> DumpIngestResult:
    """Land the valid dumps in an inbox, overwriting each pickup's batch, and then archive them.

    Unclaimed files are first moved to the pickup folder for `picked_at` (default: now). Rejected dumps
    stay in their pickup folder and are recorded once in `rejects` with a reason. A dump that cannot be
    archived also stays, and its landed rows are not rolled back. Archiving only moves files; it never
    deletes or overwrites them.
    """
    files = claim_inbox_files(spark, inbox, picked_at)
    archive_folder = Folder(spark, archive)
    is_accepted = col("status") == ACCEPTED
    dumps, stats = materialize_with_metrics(
        validate_dumps(with_payloads(with_path_metadata(files))).drop("payload"),
        n_refused=count_if(~is_accepted),
        pickups=collect_set(when(is_accepted, col("pickup"))),
    )
    rejected = dumps.filter(~is_accepted).withColumnRenamed("status", "reason")
    PartitionedTable(spark, rejects, _REJECT_SCHEMA, ["pickup"]).write(
        rejected, max_pieces=1
    )
    log.info("%d dumps refused, listed in %s", stats["n_refused"], rejects)

    accepted = dumps.filter(is_accepted)
    records = with_dump_metadata(
        parse_ticker_records(
            _union_archived_dumps(accepted, stats["pickups"], archive_folder),
            "picked_at",
        ),
        "picked_at",
    )
    landing_area = LandingArea(spark, landing)
    landing_area.land(
        records,
        replace=True,
        clustered=len(stats["pickups"]) <= PARTITION_COUNT_THRESHOLD,
    )

    result = DumpIngestResult(
        landing_area.report_rows(),
        stats["n_refused"],
        archive_dumps(accepted, archive_folder),
    )
    release(files, dumps)
    return result


def _union_archived_dumps(
    accepted: DataFrame, pickups: list[str], archive_folder: Folder
) -> DataFrame:
    """Union the accepted dumps with previously archived dumps from the same batches.

    A run interrupted while archiving leaves part of a pickup in the inbox. Overwriting the batch
    with only those files would lose the rows from the archived ones.
    """
    batch_ids = set(map(batch_of_pickup, pickups))
    archived_pickups = [
        archive_folder / name
        for name in list_pickup_folders(archive_folder)
        if batch_of_pickup(name) in batch_ids
    ]
    if not archived_pickups:
        return accepted
    archived_dumps = validate_dumps(
        read_pickups(accepted.sparkSession, archived_pickups)
    ).drop("payload")
    not_redelivered = archived_dumps.join(
        accepted, ["pickup", "file_name"], "left_anti"
    )
    return accepted.unionByName(not_redelivered)


def dump_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every recorded dump from an inbox and read back the landed rows."""
    work_dir = scratch_path(spark, "dump-ingest")
    inbox = f"{work_dir}/inbox"
    landing = f"{work_dir}/landing"
    restore_inbox(read_table(spark, data_dir, "json_dumps"), inbox)
    ingest_dumps(spark, inbox, landing, f"{work_dir}/archive", f"{work_dir}/rejects")
    return LandingArea(spark, landing).read()
