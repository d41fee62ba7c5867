"""Load incoming batches into the history table and compact it by day."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_distinct, lit, when

from quotemill.frames import collect_calendar_values
from quotemill.functions.batches import batch_day
from quotemill.functions.cells import typed_cell
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.schema import LANDED_COLUMNS, TABLE_SCHEMAS
from quotemill.sources.landing import LandingArea, data_lines, with_cells
from quotemill.sources.tables import read_table, read_tickers
from quotemill.storage.partitioned import PartitionedTable
from quotemill.storage.scratch import scratch_path

log = logging.getLogger(__name__)

FULL_RESOLUTION_DAYS = 2


@dataclass(frozen=True)
class CompactionResult:
    """Row and file counts of the history before and after compaction."""

    rows_before: int
    files_before: int
    rows_after: int
    files_after: int


def history_by_batch(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> PartitionedTable:
    """Return the history table with the full ticker schema, partitioned by batch."""
    return PartitionedTable(
        spark, path, TABLE_SCHEMAS["tickers"], ["batch_id"], file_format
    )


def history_by_day(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the compacted history table with the full ticker schema, partitioned by day."""
    return PartitionedTable(
        spark, path, f"batch_day string, {TABLE_SCHEMAS['tickers']}", ["batch_day"]
    )


def load_batches(history: PartitionedTable, incoming: DataFrame) -> DataFrame:
    """Overwrite or add the incoming batch partitions, then return a summary of every stored batch.

    `outcome` is `kept`, `replaced` or `added`. The files of `kept` batches are not modified.
    """
    existing_partitions = set(history.partitions())
    written_partitions = history.write(incoming)
    replaced, added = (
        [batch_id for (batch_id,) in keys]
        for keys in (
            written_partitions & existing_partitions,
            written_partitions - existing_partitions,
        )
    )
    log.info("%d batches replaced and %d added", len(replaced), len(added))

    batch_id = col("batch_id")
    outcome = (
        when(batch_id.isin(replaced), "replaced")
        .when(batch_id.isin(added), "added")
        .otherwise("kept")
    )
    return (
        history.read()
        .groupBy("batch_id")
        .agg(
            outcome.alias("outcome"),
            count("*").alias("n_rows"),
            count_distinct("symbol").alias("n_symbols"),
            F.max("close_time").alias("max_close_time"),
        )
    )


def load_landed(
    history: PartitionedTable,
    landing_area: LandingArea,
    since: str = "",
    replace: bool = False,
) -> list[str]:
    """Load new or changed landed batches and return their IDs. `replace` also reloads unchanged ones.

    Streams and runs that start in the same second can add files to a batch after it has landed. To
    detect this, each partition has a marker file with the batch's fingerprint, taken before the read.
    """
    batch_ids = [batch_id for batch_id in landing_area.batches() if batch_id >= since]
    marker_paths = {
        batch_id: f"batch_id={batch_id}/_LOADED_{landing_area.fingerprint(batch_id)}"
        for batch_id in batch_ids
    }
    pending_batch_ids = [
        batch_id
        for batch_id in batch_ids
        if replace or not history.folder.exists(marker_paths[batch_id])
    ]
    if pending_batch_ids:
        written_partitions = history.write(landing_area.read(pending_batch_ids))
        history.withdraw(
            {(batch_id,) for batch_id in pending_batch_ids} - written_partitions
        )
        for (batch_id,) in written_partitions:
            history.folder.write_text(marker_paths[batch_id], "")
    log.info("%d batches loaded", len(pending_batch_ids))
    return pending_batch_ids


def compact(
    history: PartitionedTable,
    compacted: PartitionedTable,
    full_resolution_days: int = FULL_RESOLUTION_DAYS,
) -> CompactionResult:
    """Downsample the history into daily partitions. The source is only read, so an interruption loses no data."""
    if compacted.folder.uri == history.folder.uri:
        raise ValueError("a history must be compacted into another folder than its own")
    size_before = history.size()
    compacted.write(
        downsample_history(history.read(), full_resolution_days), max_pieces=1
    )
    result = CompactionResult(*size_before, *compacted.size())
    log.info("%s", result)
    return result


def downsample_history(
    tickers: DataFrame, full_resolution_days: int = FULL_RESOLUTION_DAYS
) -> DataFrame:
    """Reduce older days to the deduplicated rows of each symbol's last batch of the day.

    The latest `full_resolution_days` days in the data keep all their rows.
    """
    dated_tickers = tickers.drop("batch_day").select(batch_day(), "*")
    is_recent = col("batch_day").isin(
        collect_calendar_values(dated_tickers, "batch_day")[::-1][:full_resolution_days]
    )

    # Use a null-safe join key: null symbols form one group, but would never match in a plain equi-join.
    older_tickers = dated_tickers.filter(~is_recent).withColumn(
        "symbol_key", concat_ws("=", lit(""), "symbol")
    )
    last_batches = (
        older_tickers.groupBy("batch_day", "symbol_key")
        .agg(F.max("batch_id").alias("batch_id"))
        .drop("batch_day")
    )
    downsampled = lookup_join(
        older_tickers,
        prepare_lookup(last_batches),
        ["batch_id", "symbol_key"],
        "left_semi",
    )
    return dated_tickers.filter(is_recent).unionByName(
        downsampled.drop("symbol_key").distinct()
    )


def batch_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the recorded landing area into the history, overwriting matching batches, and summarize each batch."""
    history = history_by_batch(spark, scratch_path(spark, "history"))
    history.write(read_tickers(spark, data_dir))
    cells = with_cells(data_lines(read_table(spark, data_dir, "landed_lines")))
    return load_batches(
        history, cells.select("batch_id", *map(typed_cell, LANDED_COLUMNS))
    )


def history_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by batch, compact it by day, and return the compacted rows."""
    history = history_by_batch(spark, scratch_path(spark, "history"))
    history.write(read_tickers(spark, data_dir))
    compacted = history_by_day(spark, scratch_path(spark, "compacted"))
    compact(history, compacted)
    return compacted.read().select(
        "batch_day",
        "batch_id",
        "symbol",
        "close_time",
        "last_price",
        "quote_volume",
        "timestamp_ingestion",
    )
