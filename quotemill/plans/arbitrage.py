"""Arbitrage detection: conversion cycles that are profitable at one snapshot's quoted prices.

Assets are ranked by degree (number of pairs), and every edge is directed from its `low` asset to its
`high` one. An asset has at most sqrt(2 * pairs) outgoing edges, so a search along them never
enumerates all pairs of a hub's neighbours (Chiba and Nishizeki, 1985).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lpad,
    substr,
    transform,
    when,
)

from quotemill.functions.numbers import finite_columns
from quotemill.functions.structs import explode_rows
from quotemill.operators.joins import lookup_join
from quotemill.operators.snapshots import filter_snapshots
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.scratch import materialize, materialize_and_release

FEE = 0.001

# Asset names in edges are prefixed with their zero-padded degree, so lexicographic order matches rank order.
_RANK_WIDTH = 12


def build_conversion_edges(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the best rates from `low` to `high` (`up`) and back (`down`) per snapshot and asset pair."""
    quotes = (
        filter_snapshots(tickers)
        .select("batch_id", "symbol", *finite_columns("bid_price", "ask_price"))
        .filter("0 < bid_price AND bid_price <= ask_price")
        .groupBy("batch_id", "symbol")
        .agg(
            F.max("bid_price").alias("bid_price"), F.min("ask_price").alias("ask_price")
        )
    )
    base_is_low = col("base") < col("quote")
    sell_rate = col("bid_price")
    buy_rate = 1 / col("ask_price")
    return materialize(
        quotes.join(_rank_pair_assets(pairs), "symbol")
        .groupBy(
            "batch_id",
            least("base", "quote").alias("low"),
            greatest("base", "quote").alias("high"),
        )
        .agg(
            F.max(when(base_is_low, sell_rate).otherwise(buy_rate)).alias("up"),
            F.max(when(base_is_low, buy_rate).otherwise(sell_rate)).alias("down"),
        )
    )


def find_profitable_triangles(
    tickers: DataFrame, pairs: DataFrame, fee: float = FEE
) -> DataFrame:
    """Find all three-asset cycles whose return exceeds three fees, each starting at its first asset by name."""
    edges = build_conversion_edges(tickers, pairs)
    two_hop_paths = lookup_join(
        edges.toDF("batch_id", "low", "middle", "up_1", "down_1"),
        edges.toDF("batch_id", "middle", "high", "up_2", "down_2"),
        ["batch_id", "middle"],
    )
    both_directions = explode_rows(
        {
            "stops": array("low", "middle", "high"),
            "gross_factor": expr("up_1 * up_2 * down"),
        },
        {
            "stops": array("low", "high", "middle"),
            "gross_factor": expr("up * down_2 * down_1"),
        },
    )
    start_index = array_position("assets", array_min("assets")).cast("int") - 1
    asset_columns = (
        get("assets", (start_index + offset) % 3).alias(f"asset_{letter}")
        for offset, letter in enumerate("abc")
    )
    triangles = (
        two_hop_paths.join(edges, ["batch_id", "low", "high"])
        .select("batch_id", both_directions)
        .filter(col("gross_factor") > 1 + 3 * fee)
        .withColumn("assets", transform("stops", plain_name))
        .select("batch_id", *asset_columns, "gross_factor")
    )
    return materialize_and_release(triangles, edges)


def _rank_pair_assets(pairs: DataFrame) -> DataFrame:
    """Return each symbol with rank-prefixed `base` and `quote` names, excluding pairs of an asset with itself."""
    ranks = (
        pairs.select(explode(array("base_asset", "quote_asset")).alias("asset"))
        .groupBy("asset")
        .agg(concat(lpad(count("*"), _RANK_WIDTH, "0"), "asset"))
    )
    ranked = lookup_join(
        pairs.filter("base_asset != quote_asset"),
        ranks.toDF("base_asset", "base"),
        "base_asset",
    )
    return lookup_join(
        ranked, ranks.toDF("quote_asset", "quote"), "quote_asset"
    ).select("symbol", "base", "quote")


def plain_name(ranked: Column) -> Column:
    """Strip the rank prefix from an asset name."""
    return substr(ranked, lit(_RANK_WIDTH + 1))


def triangular_arbitrage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the profitable three-asset cycles in each snapshot."""
    return find_profitable_triangles(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )
