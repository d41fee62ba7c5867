"""Trading pair lifecycle reports: listing spans, change data capture (CDC) and trading halts."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from quotemill.functions.clock import HOUR_MS, epoch_period
from quotemill.functions.structs import explode_rows, alias_columns
from quotemill.functions.windows import symbol_window, cumulative_window, lag_contiguous
from quotemill.operators.joins import lookup_join
from quotemill.operators.kpis import with_metrics
from quotemill.operators.prices import IS_READING, latest_value
from quotemill.operators.snapshots import (
    build_snapshot_calendar,
    filter_snapshots,
    find_consecutive_runs,
)
from quotemill.sources.tables import read_tickers

# Sentinel the feed reports as the last trade ID when there were no trades in 24 hours.
NO_TRADE_ID = -1


def find_listing_spans(tickers: DataFrame) -> DataFrame:
    """Find each symbol's runs of consecutive snapshots and the number of snapshots missed before each run."""
    symbol_snapshots = (
        filter_snapshots(tickers)
        .filter("symbol IS NOT NULL")
        .select("batch_id", "symbol")
        .distinct()
    )
    is_current = bool_or(isnull("next_batch_id")).alias("is_current")
    span_window = symbol_window("first_no")
    return find_consecutive_runs(
        symbol_snapshots, build_snapshot_calendar(tickers), is_current
    ).select(
        "symbol",
        row_number().over(span_window).alias("span_no"),
        "first_batch_id",
        "last_batch_id",
        "n_snapshots",
        (
            col("first_no")
            - lag(col("first_no") + col("n_snapshots")).over(span_window)
        ).alias("missed_before"),
        "is_current",
    )


def compute_snapshot_changes(tickers: DataFrame) -> DataFrame:
    """Compute the inserts, updates and deletes of prices and volumes between consecutive snapshots.

    Inserts and updates are detected with `lag` and deletes with `lead`, so a single window
    replaces an outer self-join of the history.
    """
    states = (
        with_metrics(filter_snapshots(tickers), finite_only=True)
        .filter("symbol IS NOT NULL")
        .withColumn("state", struct("last_price", "quote_volume"))
        .groupBy("batch_id", "symbol")
        .agg(latest_value("state").alias("state"))
    )
    is_still_listed = (
        lead("batch_id")
        .over(symbol_window("snapshot_no"))
        .eqNullSafe(col("next_batch_id"))
    )
    upsert_and_delete_rows = explode_rows(
        {"batch_id": "batch_id", "old": "before", "new": "state"},
        {"batch_id": "gone_in", "old": "state", "new": lit(None)},
    )
    change_kind = (
        when(isnull("old"), "insert").when(isnull("new"), "delete").otherwise("update")
    )
    return (
        lookup_join(states, build_snapshot_calendar(tickers), "batch_id")
        .withColumn("before", lag_contiguous("state", "snapshot_no"))
        .withColumn("gone_in", when(~is_still_listed, col("next_batch_id")))
        .select("symbol", upsert_and_delete_rows)
        .filter("batch_id IS NOT NULL AND old IS DISTINCT FROM new")
        .select(
            "batch_id",
            "symbol",
            change_kind.alias("change_kind"),
            *alias_columns(old_price="old.last_price", old_volume="old.quote_volume"),
            *alias_columns(new_price="new.last_price", new_volume="new.quote_volume"),
        )
    )


def find_halts(tickers: DataFrame, min_duration_ms: int = 3 * HOUR_MS) -> DataFrame:
    """Find intervals of at least `min_duration_ms` in which a symbol was reported without a new trade.

    Runs are first detected within time blocks of at most an hour. A run that is neither first nor last
    in its block is too short to qualify, so at most two partial runs per block reach the per-symbol merge.
    """
    boundary_runs = _find_runs_within_blocks(
        tickers, min(min_duration_ms, HOUR_MS)
    ).filter("piece = 0 OR closing_id IS NOT NULL")
    run_window = symbol_window("start_time")
    starts_run = (col("piece") > 0) | _has_traded(
        col("opening_id"), lag("closing_id").over(run_window)
    )
    return (
        boundary_runs.withColumns(
            {
                "starts_run": starts_run,
                "is_last": lead("start_time").over(run_window).isNull(),
            }
        )
        .withColumn("run", count_if("starts_run").over(cumulative_window(run_window)))
        .groupBy("symbol", "run")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_readings").alias("n_readings"),
            bool_or("is_last").alias("is_ongoing"),
        )
        .filter(col("end_time") - col("start_time") >= min_duration_ms)
        .drop("run")
    )


def _find_runs_within_blocks(tickers: DataFrame, block_ms: int) -> DataFrame:
    """Find the runs in each time block, numbered from 0 in `piece`. Only a block's last run has a `closing_id`."""
    block_window = Window.partitionBy("symbol", "block").orderBy("close_time")
    last_id = col("last_id")
    boundary_columns = {
        "has_traded": _has_traded(last_id, lag(last_id).over(block_window)),
        "closing_id": when(lead(last_id).over(block_window).isNull(), last_id),
    }
    return (
        tickers.filter(IS_READING)
        .filter(last_id.isNotNull())
        .groupBy("symbol", "close_time")
        .agg(F.max(last_id).alias("last_id"))
        .withColumn("block", epoch_period("close_time", block_ms))
        .withColumns(boundary_columns)
        .withColumn(
            "piece", count_if("has_traded").over(cumulative_window(block_window))
        )
        .groupBy("symbol", "block", "piece")
        .agg(
            F.min("close_time").alias("start_time"),
            F.max("close_time").alias("end_time"),
            count("*").alias("n_readings"),
            min_by(last_id, "close_time").alias("opening_id"),
            F.max("closing_id").alias("closing_id"),
        )
    )


def _has_traded(last_id: Column, previous_id: Column) -> Column:
    return (last_id != NO_TRADE_ID) & (last_id != previous_id)


def listing_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each pair entered and left the feed."""
    return find_listing_spans(read_tickers(spark, data_dir))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshot history into a change data feed for downstream stores."""
    return compute_snapshot_changes(read_tickers(spark, data_dir))


def trading_halts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trading halts of three hours or more in the ticker history."""
    return find_halts(read_tickers(spark, data_dir))
