"""Publish KPI, volume ranking and daily per-pair documents for the dashboards' document store."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, lit, pmod, sort_array

from quotemill.frames import cached
from quotemill.functions.clock import epoch_period, trade_date
from quotemill.functions.structs import make_struct
from quotemill.operators.kpis import rank_volumes_by_batch, compute_kpis, with_metrics
from quotemill.operators.prices import compute_hourly_closes
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.documents import (
    RANKING_COLLECTIONS,
    STATS_COLLECTION,
    DocumentStore,
)
from quotemill.storage.partitioned import PartitionedTable
from quotemill.storage.reports import ReportStore
from quotemill.storage.scratch import scratch_path

DAY_DOCUMENT_SCHEMA = (
    "symbol string, trade_date date, base_asset string, quote_asset string, "
    "close_hours array<int>, closes array<double>"
)


def send_batches(
    reports: ReportStore, batch_ids: Collection[str], store: DocumentStore
) -> None:
    """Write the KPI records and volume rankings of the given published batches to the document store."""
    batch_filter = col("batch_id").isin(*batch_ids)
    store.add_kpis(reports.kpis().filter(batch_filter))
    store.add_lists(reports.lists().filter(batch_filter), batch_ids)


def build_day_documents(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build one document per symbol and day, with its assets and up to 24 hourly closes in time order."""
    bar = make_struct(hour=pmod("hour", 24).cast("int"), close="close_price")
    return (
        compute_hourly_closes(tickers)
        .join(pairs, "symbol", "left")
        .groupBy(
            "symbol", "base_asset", "quote_asset", epoch_period("hour", 24).alias("day")
        )
        .agg(sort_array(collect_list(bar)).alias("bars"))
        .withColumns({"close_hours": col("bars.hour"), "closes": col("bars.close")})
        .select(
            "symbol", trade_date(), "base_asset", "quote_asset", "close_hours", "closes"
        )
    )


def publish_day_documents(tickers: DataFrame, pairs: DataFrame, path: str) -> DataFrame:
    """Write daily documents as JSON Lines, overwriting the affected partitions, and return all stored documents.

    The date is stored in each document as well as in the partition path, because importers only read file contents.
    """
    table = PartitionedTable(
        tickers.sparkSession, path, f"{DAY_DOCUMENT_SCHEMA}, day date", ["day"], "json"
    )
    table.write(
        build_day_documents(tickers, pairs).withColumn("day", col("trade_date"))
    )
    return table.read().drop("day")


def symbol_day_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily documents for the full history and read them back."""
    tickers = read_tickers(spark, data_dir)
    pairs = read_pairs(spark, data_dir)
    return publish_day_documents(tickers, pairs, scratch_path(spark, "day-documents"))


def kpi_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's KPI document to JSON twice to simulate an idempotent rerun, then read the result."""
    store = _create_json_store(spark)
    with cached(compute_kpis(with_metrics(read_tickers(spark, data_dir)))) as kpis_df:
        store.add_kpis(kpis_df)
        store.add_kpis(kpis_df)
    return store.read(STATS_COLLECTION).drop("_id")


def top_list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each batch's volume rankings to JSON twice to simulate an idempotent rerun, then read both collections."""
    store = _create_json_store(spark)
    with cached(
        rank_volumes_by_batch(with_metrics(read_tickers(spark, data_dir)))
    ) as rankings_df:
        store.add_lists(rankings_df)
        store.add_lists(rankings_df)
    smallest_df, largest_df = (
        store.read(name).select(lit(side).alias("side"), "*")
        for side, name in RANKING_COLLECTIONS.items()
    )
    return smallest_df.union(largest_df).drop("_id")


def _create_json_store(spark: SparkSession) -> DocumentStore:
    return DocumentStore(
        spark, "json", {"path": scratch_path(spark, "documents") + "/{collection}"}
    )
