"""Summary KPIs and extracts of the ticker history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, grouping_id, lit, struct

from quotemill.functions.batches import batch_day
from quotemill.functions.numbers import is_finite
from quotemill.operators.kpis import (
    rank_volumes_by_batch,
    kpi_aggregates,
    compute_kpis,
    merge_partial_kpis,
    rank_volumes_overall,
    filter_priced,
    to_partial_kpis,
    filter_tradable,
    rank_volumes_by_group,
    with_metrics,
)
from quotemill.operators.snapshots import newest_batch
from quotemill.sources.tables import read_pairs, read_tickers

_METRIC_COLUMNS = ("batch_id", "symbol", "last_price", "quote_volume")


def rank_peak_volumes(tickers: DataFrame) -> DataFrame:
    """Rank the symbols with the highest and lowest peak volume, using each symbol's earliest peak row."""
    peak_row = F.min(
        struct(-col("quote_volume"), "batch_id", "last_price", "quote_volume")
    )
    peaks = (
        filter_tradable(with_metrics(tickers, finite_only=True))
        .filter("symbol IS NOT NULL")
        .groupBy("symbol")
        .agg(peak_row.alias("peak"))
    )
    return rank_volumes_by_group(
        peaks.select("symbol", "peak.batch_id", "peak.last_price", "peak.quote_volume")
    )


def build_kpi_cube(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute KPIs over finite prices at each `grain`: day_quote, day, quote and all.

    Rows are pre-aggregated by day and symbol before being joined to `pairs` and cubed.
    Unlisted symbols have a null `quote_asset`.
    """
    metrics = with_metrics(tickers, finite_only=True).select("*", batch_day())
    grain = get(lit(["day_quote", "day", "quote", "all"]), grouping_id().cast("int"))
    cube = (
        merge_partial_kpis(to_partial_kpis(metrics, ["batch_day"]), ["batch_day"])
        .join(pairs.select("symbol", "quote_asset"), "symbol", "left")
        .cube("batch_day", "quote_asset")
        .agg(grain.alias("grain"), *kpi_aggregates(symbols_repeat=True))
    )
    return cube.select("grain", *cube.drop("grain").columns)


def latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all columns of the latest batch, with price and volume parsed as numbers."""
    return with_metrics(newest_batch(read_tickers(spark, data_dir)))


def latest_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main columns of the latest batch, with price and volume parsed as numbers."""
    return latest_batch(spark, data_dir).select(
        "batch_id",
        "symbol",
        "close_time",
        "trade_count",
        "last_price",
        "quote_volume",
        "timestamp_ingestion",
    )


def history_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row's price and volume as numbers, with null for unparsable values."""
    return with_metrics(read_tickers(spark, data_dir)).select(
        *_METRIC_COLUMNS, "timestamp_ingestion"
    )


def priced_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows used to compute the minimum and mean price."""
    return filter_priced(history_metrics(spark, data_dir)).select(
        "batch_id", "symbol", "last_price"
    )


def tradable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows eligible for the volume rankings."""
    return filter_tradable(history_metrics(spark, data_dir)).select(*_METRIC_COLUMNS)


def tradable_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tradable rows, with `is_finite` flagging those with no NaN or infinite values."""
    return tradable_rows(spark, data_dir).withColumn(
        "is_finite", is_finite("last_price") & is_finite("quote_volume")
    )


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the history."""
    return _compute_history_kpi(spark, data_dir, "n_rows")


def distinct_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct symbols in the history."""
    return _compute_history_kpi(spark, data_dir, "count_cryptos")


def lowest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum non-zero price."""
    return _compute_history_kpi(spark, data_dir, "last_price_min")


def highest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum price, including zero prices."""
    return _compute_history_kpi(spark, data_dir, "last_price_max")


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted mean of the non-zero prices."""
    return _compute_history_kpi(spark, data_dir, "last_price_avg")


def latest_ingestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ingestion timestamp."""
    return _compute_history_kpi(spark, data_dir, "latest_ingestion")


def _compute_history_kpi(spark: SparkSession, data_dir: str, kpi: str) -> DataFrame:
    """Compute one KPI over the full history. The optimizer prunes the other KPIs and their input columns."""
    partial_kpis = to_partial_kpis(history_metrics(spark, data_dir), keys=())
    return partial_kpis.agg(*kpi_aggregates(symbols_repeat=True)).select(kpi)


def newest_batch_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for the latest batch."""
    return compute_kpis(latest_batch(spark, data_dir))


def kpis_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each batch."""
    return compute_kpis(history_metrics(spark, data_dir))


def smallest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bottom 20 tradable rows by volume across the full history."""
    return rank_volumes_overall(tradable_rows(spark, data_dir).drop("batch_id"), "asc")


def largest_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tradable rows by volume across the full history."""
    return rank_volumes_overall(tradable_rows(spark, data_dir).drop("batch_id"), "desc")


def volume_lists_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom volume rankings for each batch."""
    return rank_volumes_by_batch(history_metrics(spark, data_dir))


def all_time_top_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 and bottom 20 pairs by all-time peak volume."""
    return rank_peak_volumes(read_tickers(spark, data_dir))


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute historical KPIs by day, by quote asset, by both and overall."""
    return build_kpi_cube(read_tickers(spark, data_dir), read_pairs(spark, data_dir))
