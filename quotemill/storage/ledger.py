"""A persistent, append-only JSON Lines log of the status of each scheduled run."""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, max_by, struct

from quotemill.frames import collect_calendar_values, create_empty_df
from quotemill.storage.folders import Folder

log = logging.getLogger(__name__)

STATUSES = STARTED, INGEST_FAILED, LANDED, COMPLETED = (
    "started",
    "ingest_failed",
    "landed",
    "completed",
)

_SCHEMA = "run_id bigint, batch_id string, created_at string, status string, noted_at timestamp"


class Run(NamedTuple):
    """A run of the hourly job, with the batch it ingests and its optional date argument."""

    run_id: int
    batch_id: str
    created_at: str | None


class RunLedger:
    """Tracks run statuses. With a few entries per run, it grows with time rather than with market size."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def note(self, runs: Sequence[Run], status: str) -> None:
        """Atomically record `status` for all the given runs."""
        if not runs:
            return
        status_fields = {
            "status": status,
            "noted_at": datetime.now(timezone.utc).isoformat(),
        }
        lines = (json.dumps(run._asdict() | status_fields) + "\n" for run in runs)
        self._folder.write_text(f"{uuid.uuid4().hex}.json", "".join(lines))
        for run in runs:
            log.info("run %d of batch %s: %s", run.run_id, run.batch_id, status)

    def entries(self) -> DataFrame:
        """Return the status history of all runs, with the time each entry was recorded."""
        if not self._folder.exists():
            return create_empty_df(self._spark, _SCHEMA)
        return self._spark.read.json(self._folder.uri, _SCHEMA)

    def statuses(self) -> DataFrame:
        """Return each run with its most advanced `status`, in `STATUSES` order."""
        status_rank = array_position(lit(list(STATUSES)), col("status"))
        return (
            self.entries()
            .groupBy(*Run._fields)
            .agg(max_by("status", status_rank).alias("status"))
        )

    def progress(self) -> dict[Run, str]:
        """Collect `statuses` into a dictionary ordered by run ID."""
        rows = collect_calendar_values(self.statuses(), struct(*Run._fields, "status"))
        return {Run(*run_fields): status for *run_fields, status in rows}
