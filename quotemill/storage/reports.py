"""Report tables for the dashboards: the KPI history and each batch's two volume rankings.

<path>/stats/batch_id=...
<path>/top_lists/side=asc/batch_id=...
<path>/top_lists/side=desc/batch_id=...
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quotemill.schema import KPI_SCHEMA, RANKING_SCHEMA, SORT_DIRECTIONS
from quotemill.storage.partitioned import PartitionedTable

_STATS_SCHEMA = f"batch_id string, {KPI_SCHEMA}, created_at string, run_id bigint"
_RANKINGS_SCHEMA = f"batch_id string, run_id bigint, {RANKING_SCHEMA}"


class ReportStore:
    """Stores the three report outputs. Republishing a batch overwrites only that batch's partitions.

    `run_id` identifies the scheduled run that produced a record, and `created_at` is a free-form label.
    Both are null if missing from the input.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._stats = PartitionedTable(
            spark, f"{path}/stats", _STATS_SCHEMA, ["batch_id"]
        )
        self._lists = PartitionedTable(
            spark, f"{path}/top_lists", _RANKINGS_SCHEMA, ["side", "batch_id"]
        )

    def write_kpis(self, kpis_df: DataFrame) -> None:
        """Write KPI records, converting an empty `created_at` to null."""
        self._stats.write_small_partitions(
            kpis_df.to(self._stats.schema).replace("", None, "created_at")
        )

    def write_lists(self, rankings_df: DataFrame, batch_ids: Iterable[str]) -> None:
        """Write the rankings for the given batches. Empty rankings are skipped and their stale partitions dropped."""
        table_existed = self._lists.folder.exists()
        written_partitions = self._lists.write_small_partitions(rankings_df)
        if table_existed:
            self._lists.withdraw(
                {(side, batch_id) for batch_id in batch_ids for side in SORT_DIRECTIONS}
                - written_partitions
            )

    def with_labels(
        self, df: DataFrame, batch_ids: Iterable[str] | None = None
    ) -> DataFrame:
        """Join each batch's stored `run_id` and `created_at` onto rows that are being republished.

        If several runs published a batch, its rows are repeated once per run. Pass `batch_ids`
        to avoid reading the records of other batches.
        """
        labels_df = self._stats.read(batch_ids).select(
            "batch_id", "run_id", "created_at"
        )
        return df.join(labels_df, "batch_id", "left")

    def kpis(self) -> DataFrame:
        """Read all KPI records."""
        return self._stats.read()

    def lists(self) -> DataFrame:
        """Read all ranking entries, each with its `side` and `list_rank`."""
        return self._lists.read()
