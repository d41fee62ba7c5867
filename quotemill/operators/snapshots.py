"""Operators for the latest batch and the sequence of full snapshots, which excludes dump batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lead, row_number

from quotemill.errors import NoBatchError
from quotemill.functions.batches import is_dump_batch
from quotemill.functions.numbers import finite
from quotemill.functions.windows import batch_window, symbol_window
from quotemill.operators.joins import lookup_join, prepare_lookup


def newest_batch(tickers: DataFrame) -> DataFrame:
    """Return the rows with the maximum `batch_id`. Raises NoBatchError if there are no batches.

    The id is collected first and then used as a literal, so the second scan prunes the partitions
    and row groups of all other batches.
    """
    latest_batch_id = tickers.agg(F.max("batch_id")).first()[0]
    if latest_batch_id is None:
        raise NoBatchError("the history holds no batch")
    return tickers.filter(col("batch_id") == latest_batch_id)


def filter_snapshots(tickers: DataFrame) -> DataFrame:
    """Keep only rows from full snapshots."""
    return tickers.filter(~is_dump_batch())


def build_snapshot_calendar(tickers: DataFrame) -> DataFrame:
    """Return one row per snapshot with its `batch_id`, one-based `snapshot_no` and `next_batch_id`."""
    return prepare_lookup(
        filter_snapshots(tickers)
        .select("batch_id")
        .distinct()
        .select(
            "batch_id",
            row_number().over(batch_window()).cast("bigint").alias("snapshot_no"),
            lead("batch_id").over(batch_window()).alias("next_batch_id"),
        )
    )


def get_snapshot_prices(tickers: DataFrame) -> DataFrame:
    """Return the maximum finite positive last price per snapshot and symbol as `price`."""
    return (
        filter_snapshots(tickers)
        .select("batch_id", "symbol", finite("last_price").alias("price"))
        .filter("symbol IS NOT NULL AND price > 0")
        .groupBy("batch_id", "symbol")
        .agg(F.max("price").alias("price"))
    )


def find_consecutive_runs(
    batch_symbols: DataFrame, calendar: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per symbol and maximal run of consecutive snapshots containing it (gaps and islands).

    `batch_symbols` must have one row per `batch_id` and `symbol`. Each run has `first_no`,
    `first_batch_id`, `last_batch_id`, `n_snapshots` and any additional `aggregates`.
    """
    return (
        lookup_join(batch_symbols, calendar, "batch_id")
        .withColumn(
            "n_missed",
            col("snapshot_no") - row_number().over(symbol_window("snapshot_no")),
        )
        .groupBy("symbol", "n_missed")
        .agg(
            F.min("snapshot_no").alias("first_no"),
            F.min("batch_id").alias("first_batch_id"),
            F.max("batch_id").alias("last_batch_id"),
            count("*").alias("n_snapshots"),
            *aggregates,
        )
        .drop("n_missed")
    )
