"""Graph analytics on the market, with assets as nodes and pairs as edges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    lit,
    ln,
)

from quotemill.functions.numbers import finite_columns
from quotemill.functions.structs import explode_rows, make_struct
from quotemill.operators.graph import find_shortest_paths, find_connected_components
from quotemill.operators.joins import lookup_join
from quotemill.operators.laplacian import solve_laplacian
from quotemill.operators.prices import get_latest_prices
from quotemill.schema import COMMON_CURRENCY
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.scratch import materialize, materialize_with_metrics

_EDGE_COLUMN_MAPPING = {"base_asset": "src", "quote_asset": "dst"}


def find_market_components(
    tickers: DataFrame, pairs: DataFrame, currency: str = COMMON_CURRENCY
) -> DataFrame:
    """Group assets into connected components over traded pairs, labelling each component by its first asset."""
    traded_symbols = tickers.filter("trade_count > 0").select("symbol").distinct()
    components = find_connected_components(
        pairs.join(traded_symbols, "symbol").withColumnsRenamed(_EDGE_COLUMN_MAPPING)
    )
    members = materialize(
        _join_to_all_assets(pairs, components).withColumn(
            "component", coalesce("component", "asset")
        )
    )
    component_stats = members.groupBy("component").agg(
        count("*").alias("n_assets"),
        bool_or(col("asset") == currency).alias("reaches_common"),
    )
    return lookup_join(members, component_stats, "component").select(
        "asset", *component_stats.columns
    )


def compute_valuations(
    tickers: DataFrame, pairs: DataFrame, currency: str = COMMON_CURRENCY
) -> DataFrame:
    """Value each asset in `currency` at the latest prices, using the path with the fewest conversions."""
    # The search starts at `currency`, so an edge's rate converts its `dst` into its `src`.
    bidirectional_edges = explode_rows(
        {"src": "quote_asset", "dst": "base_asset", "rate": "price"},
        {"src": "base_asset", "dst": "quote_asset", "rate": 1 / col("price")},
    )
    src_label = col("label")
    paths = find_shortest_paths(
        pairs.join(get_latest_prices(tickers), "symbol").select(
            "symbol", bidirectional_edges
        ),
        currency,
        first_label=make_struct(
            hops=lit(0), via_symbol=lit(None).cast("string"), unit_value=lit(1.0)
        ),
        next_label=make_struct(
            hops=src_label.hops + 1,
            via_symbol="symbol",
            unit_value=col("rate") * src_label.unit_value,
        ),
    )
    return _join_to_all_assets(pairs, paths).select("asset", "label.*")


def find_cheapest_routes(
    tickers: DataFrame, pairs: DataFrame, currency: str = COMMON_CURRENCY
) -> DataFrame:
    """Find each asset's shortest path to `currency`, weighting each pair by its mean half-spread."""
    bid = col("bid_price")
    ask = col("ask_price")
    src_label = col("label")
    costs = (
        tickers.select("symbol", *finite_columns("bid_price", "ask_price"))
        .filter((bid > 0) & (bid < ask))
        .groupBy("symbol")
        .agg(avg((ask - bid) / (ask + bid)).alias("cost"))
    )
    bidirectional_edges = explode_rows(
        {"src": "base_asset", "dst": "quote_asset"},
        {"src": "quote_asset", "dst": "base_asset"},
    )
    paths = find_shortest_paths(
        pairs.join(costs, "symbol").select("symbol", "cost", bidirectional_edges),
        currency,
        first_label=make_struct(
            total_cost=lit(0.0), hops=lit(0), route=array().cast("array<string>")
        ),
        next_label=make_struct(
            total_cost=src_label.total_cost + col("cost"),
            hops=src_label.hops + 1,
            route=concat(array("symbol"), src_label.route),
        ),
    )
    return _join_to_all_assets(pairs, paths).select(
        "asset", "label.total_cost", "label.route"
    )


def compute_pagerank(
    tickers: DataFrame, pairs: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each non-isolated asset, weighting each edge by its pair's peak trade count.

    The graph is undirected, so the scores divided by weighted degree satisfy a symmetric linear
    system. Solving it gives the converged scores rather than a truncated power iteration.
    """
    weights = tickers.groupBy("symbol").agg(
        F.max("trade_count").cast("double").alias("weight")
    )
    edges = materialize(
        pairs.join(weights, "symbol")
        .withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .filter("weight > 0 AND src != dst")
    )
    assets, metrics = materialize_with_metrics(
        edges.select(
            explode_rows(
                {"node": "src", "other": "dst"}, {"node": "dst", "other": "src"}
            ),
            "weight",
        )
        .groupBy("node")
        .agg(count_distinct("other").alias("n_links"), F.sum("weight").alias("total")),
        n_assets=count("*"),
    )
    solution = solve_laplacian(
        edges.withColumn("weight", damping * col("weight")),
        assets.withColumns(
            {"leak": (1 - damping) * col("total"), "load": lit(1 - damping)}
        ),
    )
    score = col("x") * col("total") / metrics["n_assets"]
    return assets.join(solution, "node").select(
        col("node").alias("asset"), "n_links", score.alias("score")
    )


def fit_cross_rates(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compare each pair's latest price with the price implied by a least-squares fit of one log value per asset."""
    edges = materialize(
        pairs.withColumnsRenamed(_EDGE_COLUMN_MAPPING)
        .filter("src != dst")
        .join(get_latest_prices(tickers), "symbol")
    )
    rhs_terms = explode_rows(
        {"node": "src", "load": ln("price")}, {"node": "dst", "load": -ln("price")}
    )
    log_values = solve_laplacian(
        edges.withColumn("weight", lit(1.0)),
        edges.select(rhs_terms, lit(0.0).alias("leak")),
    )

    edges_with_base = lookup_join(edges, log_values.toDF("src", "base_x"), "src")
    log_implied_price = col("base_x") - col("quote_x")
    return lookup_join(
        edges_with_base, log_values.toDF("dst", "quote_x"), "dst"
    ).select(
        "symbol",
        col("price").alias("last_price"),
        exp(log_implied_price).alias("implied_price"),
        exp(ln("price") - log_implied_price).alias("price_ratio"),
    )


def _join_to_all_assets(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    assets = pairs.select(
        explode(array("base_asset", "quote_asset")).alias("asset")
    ).distinct()
    return assets.join(nodes.withColumnRenamed("node", "asset"), "asset", "left")


def asset_market_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group assets that can be exchanged for one another, to identify disconnected markets."""
    return find_market_components(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def asset_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value every asset in the common currency."""
    return compute_valuations(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def cheapest_conversion_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the route with the lowest spread cost from each asset to the common currency."""
    return find_cheapest_routes(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def asset_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each asset's PageRank centrality in the trading graph."""
    return compute_pagerank(read_tickers(spark, data_dir), read_pairs(spark, data_dir))


def consistent_cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far each pair's latest price deviates from its implied cross rate."""
    return fit_cross_rates(read_tickers(spark, data_dir), read_pairs(spark, data_dir))
