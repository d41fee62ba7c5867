"""Asset-level aggregates: one composite price and total turnover across all of an asset's markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, try_divide, when

from quotemill.functions.numbers import finite_columns
from quotemill.functions.structs import alias_columns
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.operators.snapshots import filter_snapshots
from quotemill.schema import COMMON_CURRENCY
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.scratch import materialize, materialize_and_release


def compute_composite_prices(
    tickers: DataFrame, pairs: DataFrame, currency: str = COMMON_CURRENCY
) -> DataFrame:
    """Compute turnover, turnover share and volume-weighted price in `currency` per snapshot and base asset.

    Each market is a listed symbol's latest row with a positive price and volume. It is included only
    if its quote asset is `currency` or trades against it in the same snapshot.
    """
    latest_tickers = materialize(
        filter_snapshots(tickers)
        .select(
            "batch_id",
            "symbol",
            "close_time",
            *finite_columns("last_price", "quote_volume")
        )
        .filter("last_price > 0 AND quote_volume > 0")
        .groupBy("batch_id", "symbol")
        .agg(F.max(struct("close_time", "last_price", "quote_volume")).alias("newest"))
        .join(pairs, "symbol")
        .select(
            "batch_id",
            "base_asset",
            "quote_asset",
            "newest.last_price",
            "newest.quote_volume",
        )
    )
    rate = when(col("quote_asset") == currency, 1).otherwise(col("rate"))
    price = col("last_price") * rate
    volume = col("quote_volume") * rate
    markets = lookup_join(
        latest_tickers,
        prepare_lookup(_get_conversion_rates(latest_tickers, pairs, currency)),
        ["batch_id", "quote_asset"],
        "left",
    )
    aggregates = alias_columns(
        n_markets=count("*"),
        turnover=F.sum(volume),
        composite_price=try_divide(F.sum(price * volume), F.sum(volume)),
        lowest_price=F.min(price),
        highest_price=F.max(price),
    )
    assets = materialize_and_release(
        markets.filter(rate.isNotNull())
        .groupBy("batch_id", "base_asset")
        .agg(*aggregates),
        latest_tickers,
    )
    totals = prepare_lookup(
        assets.groupBy("batch_id").agg(F.sum("turnover").alias("total"))
    )
    turnover_share = try_divide("turnover", "total").alias("turnover_share")
    return lookup_join(assets, totals, "batch_id").select(
        *assets.columns, turnover_share
    )


def _get_conversion_rates(
    markets: DataFrame, pairs: DataFrame, currency: str
) -> DataFrame:
    """Return each quote asset's maximum price in `currency`, falling back to 1 / the inverse pair's maximum price."""
    is_direct = col("quote_asset") == currency
    direct_price, inverse_price = (
        F.max(when(condition, col("last_price")))
        for condition in (is_direct, ~is_direct)
    )
    asset = (
        when(is_direct, col("base_asset")).otherwise(col("quote_asset")).alias("asset")
    )
    return (
        markets.filter(is_direct | (col("base_asset") == currency))
        .groupBy("batch_id", asset)
        .agg(coalesce(direct_price, 1 / inverse_price).alias("rate"))
        .withColumnRenamed("asset", "quote_asset")
        .join(pairs.select("quote_asset").distinct(), "quote_asset", "left_semi")
    )


def asset_composite_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each asset's markets into one price, turnover and market share per snapshot."""
    return compute_composite_prices(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )
