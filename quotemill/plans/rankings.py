"""Pair rankings by volume and by price change."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, least, lit, min_by, when

from quotemill.functions.numbers import finite, finite_columns
from quotemill.functions.windows import lag_contiguous
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.operators.kpis import filter_tradable, with_metrics
from quotemill.operators.prices import latest_value
from quotemill.operators.ranking import with_row_number, top_k
from quotemill.operators.snapshots import (
    build_snapshot_calendar,
    filter_snapshots,
    find_consecutive_runs,
)
from quotemill.schema import RANKING_SIZE
from quotemill.sources.tables import read_pairs, read_tickers


def find_top_movers(
    tickers: DataFrame, pairs: DataFrame, top_n: int = RANKING_SIZE
) -> DataFrame:
    """Find the top 24-hour gainers and losers (`side` is gain or loss) per batch and quote asset."""
    changes = (
        tickers.select(
            "batch_id",
            "symbol",
            "close_time",
            finite("price_change_percent").alias("change"),
        )
        .filter("change IS NOT NULL")
        .groupBy("batch_id", "symbol")
        .agg(latest_value("change").alias("change_percent"))
        .filter("change_percent != 0")
        .join(pairs.select("symbol", "quote_asset"), "symbol")
        .withColumn("side", when(col("change_percent") > 0, "gain").otherwise("loss"))
    )
    keys = ["batch_id", "quote_asset", "side"]
    ranked = top_k(changes, keys, [F.abs("change_percent").desc(), "symbol"], top_n)
    return ranked.select(*keys, "list_rank", "symbol", "change_percent")


def compute_volume_concentration(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute total turnover, top-20 share, Herfindahl index and top symbol per batch and quote asset."""
    keys = ["batch_id", "quote_asset"]
    volume = col("quote_volume")
    total_volume = col("total_volume")
    volumes = (
        tickers.select("batch_id", "symbol", *finite_columns("quote_volume"))
        .filter(volume > 0)
        .groupBy("batch_id", "symbol")
        .agg(F.max(volume).alias("quote_volume"))
        .join(pairs.select("symbol", "quote_asset"), "symbol")
    )
    group_totals = volumes.groupBy(*keys).agg(F.sum(volume).alias("total_volume"))
    group_stats = (
        lookup_join(volumes, prepare_lookup(group_totals), keys)
        .groupBy(*keys, total_volume)
        .agg(
            count("*").alias("n_pairs"),
            F.sum((volume / total_volume) ** 2).alias("squared_shares"),
        )
    )
    leaders = (
        top_k(volumes, keys, _volume_sort_order(), RANKING_SIZE)
        .groupBy(*keys)
        .agg(
            F.sum(volume).alias("top_volume"),
            min_by("symbol", "list_rank").alias("leader"),
        )
    )
    # Floating-point sums depend on summation order, so cap the shares at 1.
    top_share = least(
        when(col("n_pairs") > RANKING_SIZE, col("top_volume") / total_volume), lit(1.0)
    )
    hhi = least(col("squared_shares"), lit(1.0))
    return group_stats.join(leaders, keys).select(
        *keys,
        "n_pairs",
        total_volume,
        top_share.alias("top_20_share"),
        hhi.alias("hhi"),
        "leader"
    )


def compute_rank_changes(tickers: DataFrame) -> DataFrame:
    """Rank symbols by volume in each snapshot and compare with their rank in the previous snapshot."""
    ranked = with_row_number(
        _get_snapshot_volumes(tickers),
        ["batch_id"],
        _volume_sort_order(),
        "volume_rank",
    )
    rank = col("volume_rank")
    prev_rank = col("prev_rank")
    return (
        lookup_join(ranked, build_snapshot_calendar(tickers), "batch_id")
        .select(
            *ranked.columns,
            lag_contiguous("volume_rank", "snapshot_no").alias("prev_rank")
        )
        .withColumn("places_gained", prev_rank - rank)
        .withColumn(
            "entered_top_20",
            (rank <= RANKING_SIZE) & (prev_rank.isNull() | (prev_rank > RANKING_SIZE)),
        )
    )


def compute_top_list_tenure(tickers: DataFrame, top_n: int = RANKING_SIZE) -> DataFrame:
    """Summarize appearances, best rank and streaks for each symbol ever in a snapshot's `top_n` by volume."""
    top_ranked = top_k(
        _get_snapshot_volumes(tickers), ["batch_id"], _volume_sort_order(), top_n
    )
    streaks = find_consecutive_runs(
        top_ranked,
        build_snapshot_calendar(tickers),
        F.min("list_rank").alias("best_rank"),
    )
    return streaks.groupBy("symbol").agg(
        F.sum("n_snapshots").alias("n_lists"),
        F.min("best_rank").alias("best_rank"),
        F.min("first_batch_id").alias("first_batch_id"),
        F.max("last_batch_id").alias("last_batch_id"),
        count("*").alias("n_stays"),
        F.max("n_snapshots").alias("longest_stay"),
    )


def _get_snapshot_volumes(tickers: DataFrame) -> DataFrame:
    return (
        filter_tradable(with_metrics(filter_snapshots(tickers), finite_only=True))
        .filter("symbol IS NOT NULL")
        .groupBy("batch_id", "symbol")
        .agg(F.max("quote_volume").alias("quote_volume"))
    )


def _volume_sort_order() -> list[Column]:
    return [desc("quote_volume"), asc("symbol")]


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's 20 biggest gainers and losers per quote asset."""
    return find_top_movers(read_tickers(spark, data_dir), read_pairs(spark, data_dir))


def volume_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each quote asset's turnover is in its largest pairs."""
    return compute_volume_concentration(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def volume_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume rank changes and new top-20 entries for each snapshot."""
    return compute_rank_changes(read_tickers(spark, data_dir))


def top_list_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each pair has stayed in the top 20 by volume."""
    return compute_top_list_tenure(read_tickers(spark, data_dir))
