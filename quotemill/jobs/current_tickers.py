"""Maintain a table of each pair's current ticker through batch upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from quotemill.functions.structs import alias_columns
from quotemill.operators.instalments import build_range_predicates
from quotemill.operators.kpis import with_metrics
from quotemill.sources.tables import read_tickers
from quotemill.storage.scratch import scratch_path
from quotemill.storage.versioned import VersionedTable

_SCHEMA = (
    "symbol string, batch_id string, close_time bigint, last_price double, quote_volume double, "
    "first_batch_id string, last_batch_id string"
)
_RECENCY_COLUMNS = ("close_time", "batch_id", "last_price", "quote_volume")


class CurrentTickers:
    """Table of the latest record per symbol, with the first and last batch in which the symbol appeared.

    Recency is based on event time rather than arrival time, so a late record never overwrites a
    newer one. Merges are idempotent and can be applied in any order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, _SCHEMA)

    def merge(self, tickers: DataFrame) -> None:
        """Upsert tickers by symbol. An interrupted merge leaves the table unchanged."""
        updates_df = with_metrics(tickers.filter("symbol IS NOT NULL"))
        batch_id_cols = alias_columns(
            first_batch_id="batch_id", last_batch_id="batch_id"
        )
        self._table.merge(
            updates_df.select("symbol", *_RECENCY_COLUMNS, *batch_id_cols),
            _get_latest_per_symbol,
        )

    def read(self) -> DataFrame:
        """Return the current record for each symbol."""
        return self._table.read()


def _get_latest_per_symbol(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("symbol")
        .agg(
            F.max(struct(*_RECENCY_COLUMNS)).alias("newest"),
            F.min("first_batch_id").alias("first_batch_id"),
            F.max("last_batch_id").alias("last_batch_id"),
        )
        .select("symbol", "newest.*", "first_batch_id", "last_batch_id")
    )


def current_ticker_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the history into the current tickers table and return the result."""
    tickers = read_tickers(spark, data_dir)
    table = CurrentTickers(spark, scratch_path(spark, "current-tickers"))
    for predicate in build_range_predicates(tickers, col("batch_id")):
        table.merge(tickers.filter(predicate))
    return table.read()
