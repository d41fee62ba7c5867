"""Market-wide metrics: price level, breadth, trading activity and liquidity."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lag,
    pmod,
    try_divide,
    when,
)

from quotemill.functions.clock import HOUR_MS, epoch_day, hour_start, trade_date
from quotemill.functions.numbers import finite, finite_columns
from quotemill.functions.structs import alias_columns
from quotemill.functions.windows import (
    batch_window,
    symbol_window,
    preceding_window,
    cumulative_window,
    lag_contiguous,
)
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.operators.prices import (
    IS_READING,
    compute_hourly_returns,
    compute_hourly_trades,
    get_priced_readings,
)
from quotemill.operators.quantiles import compute_exact_percentiles
from quotemill.operators.snapshots import build_snapshot_calendar, get_snapshot_prices
from quotemill.operators.timeline import asof_join
from quotemill.schema import COMMON_CURRENCY
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.scratch import materialize, materialize_and_release


def compute_price_quartiles(tickers: DataFrame) -> DataFrame:
    """Compute exact price percentiles per batch, and the median relative to the previous batch of the same kind."""
    prices = tickers.select("batch_id", finite("last_price").alias("price")).filter(
        "price > 0"
    )
    percentiles = {"p25": 25, "p50": 50, "p75": 75, "p99": 99}
    return compute_exact_percentiles(prices, ["batch_id"], "price", percentiles).select(
        "batch_id",
        col("n_values").alias("n_prices"),
        *percentiles,
        (col("p50") / lag("p50").over(batch_window())).alias("median_ratio"),
    )


def compute_market_breadth(tickers: DataFrame) -> DataFrame:
    """Count rising, falling and flat pairs and new highs and lows per snapshot, and add the advance-decline line."""
    price = col("price")
    prev_price = lag_contiguous("price", "snapshot_no")
    prior_window = preceding_window(symbol_window("snapshot_no"))
    conditions = {
        "n_up": price > prev_price,
        "n_down": price < prev_price,
        "n_flat": price == prev_price,
        "n_new_highs": price > F.max(price).over(prior_window),
        "n_new_lows": price < F.min(price).over(prior_window),
    }
    calendar = build_snapshot_calendar(tickers)
    return (
        lookup_join(get_snapshot_prices(tickers), calendar, "batch_id")
        .select("batch_id", *alias_columns(**conditions))
        .unionByName(calendar.select("batch_id"), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(*(count_if(name).alias(name) for name in conditions))
        .withColumn(
            "advance_decline",
            F.sum(col("n_up") - col("n_down")).over(cumulative_window(batch_window())),
        )
    )


def build_median_index(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Build an hourly base-100 index per quote asset by compounding the median return of its pairs."""
    returns = materialize(
        compute_hourly_returns(tickers)
        .join(pairs, "symbol")
        .select("quote_asset", "hour", "log_return")
    )
    running_window = cumulative_window(
        Window.partitionBy("quote_asset").orderBy("hour")
    )
    index_levels = compute_exact_percentiles(
        returns, ["quote_asset", "hour"], "log_return", {"typical": 50}
    ).select(
        "quote_asset",
        hour_start(),
        col("n_values").alias("n_pairs"),
        (100 * exp(F.sum("typical").over(running_window))).alias("index_level"),
    )
    return materialize_and_release(index_levels, returns)


def aggregate_trades_by_hour(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Sum trades per quote asset and UTC hour of day, with each hour's share of the asset's total."""
    return (
        compute_hourly_trades(tickers)
        .join(pairs, "symbol")
        .groupBy("quote_asset", pmod("hour", 24).cast("int").alias("hour_of_day"))
        .agg(count("*").alias("n_pair_hours"), F.sum("trades").alias("n_trades"))
        .withColumn(
            "trade_share",
            try_divide(
                "n_trades", F.sum("n_trades").over(Window.partitionBy("quote_asset"))
            ),
        )
    )


def compute_daily_liquidity(tickers: DataFrame) -> DataFrame:
    """Compute bid-ask spreads (in basis points) and notional depth per symbol and day, over distinct quotes."""
    book_columns = ("bid_price", "ask_price", "bid_qty", "ask_qty")
    bid, ask, bid_qty, ask_qty = map(col, book_columns)
    quotes = materialize(
        tickers.filter(IS_READING)
        .select("symbol", "close_time", *book_columns)
        .distinct()
        .select("symbol", epoch_day(), *finite_columns(*book_columns))
        .filter((bid > 0) & (bid <= ask))
        .select(
            "symbol",
            "day",
            (20_000 * (ask - bid) / (ask + bid)).alias("spread"),
            when((bid_qty >= 0) & (ask_qty >= 0), bid * bid_qty + ask * ask_qty).alias(
                "depth"
            ),
        )
    )
    aggregates = alias_columns(
        avg_spread_bps=avg("spread"),
        max_spread_bps=F.max("spread"),
        avg_depth=avg("depth"),
    )
    daily_stats = compute_exact_percentiles(
        quotes, ["symbol", "day"], "spread", {"median_spread_bps": 50}, aggregates
    ).select(
        "symbol",
        trade_date(),
        col("n_values").alias("n_quotes"),
        "avg_spread_bps",
        "median_spread_bps",
        "max_spread_bps",
        "avg_depth",
    )
    return materialize_and_release(daily_stats, quotes)


def convert_turnover(
    tickers: DataFrame,
    pairs: DataFrame,
    currency: str = COMMON_CURRENCY,
    max_age_ms: int = 2 * HOUR_MS,
) -> DataFrame:
    """Convert each reading's volume to `currency` using the latest rate as of its close time.

    Readings are heavily skewed towards a few quote assets, so rates are looked up once per distinct
    quote asset and close time, then joined back on both keys.
    """
    volumes = (
        tickers.filter(IS_READING)
        .select("symbol", "close_time", *finite_columns("quote_volume"))
        .filter("quote_volume >= 0")
        .groupBy("symbol", "close_time")
        .agg(F.max("quote_volume").alias("quote_volume"))
    )
    readings = materialize(
        lookup_join(volumes, pairs.select("symbol", "quote_asset"), "symbol")
    )

    is_target_currency = col("quote_asset") == currency
    lookup_keys = (
        readings.filter(~is_target_currency)
        .select("quote_asset", "close_time")
        .distinct()
    )
    asof_rates = asof_join(
        lookup_keys,
        _get_quote_asset_rates(tickers, pairs, currency),
        "quote_asset",
        max_age_ms,
    )
    return (
        lookup_join(
            readings,
            prepare_lookup(asof_rates.dropna()),
            ["quote_asset", "close_time"],
            "left",
        )
        .select(
            "symbol",
            "close_time",
            "quote_asset",
            "quote_volume",
            when(is_target_currency, 1.0).otherwise(col("match.rate")).alias("rate"),
            when(is_target_currency, col("close_time"))
            .otherwise(col("match.close_time"))
            .alias("rate_time"),
        )
        .withColumn("common_volume", col("quote_volume") * col("rate"))
    )


def _get_quote_asset_rates(
    tickers: DataFrame, pairs: DataFrame, currency: str
) -> DataFrame:
    """Return each quote asset's price in `currency` at each close time, as `rate`."""
    rate_pairs = (
        pairs.filter(col("quote_asset") == currency)
        .select("symbol", col("base_asset").alias("quote_asset"))
        .join(pairs.select("quote_asset").distinct(), "quote_asset", "left_semi")
    )
    return (
        lookup_join(get_priced_readings(tickers), prepare_lookup(rate_pairs), "symbol")
        .groupBy("quote_asset", "close_time")
        .agg(F.max("price").alias("rate"))
    )


def price_distribution_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the price quartiles of each batch, which are robust to high-priced outliers."""
    return compute_price_quartiles(read_tickers(spark, data_dir))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rising and falling pairs in each snapshot."""
    return compute_market_breadth(read_tickers(spark, data_dir))


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly median-return price index for each quote asset."""
    return build_median_index(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def trade_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate historical trade counts by quote asset and hour of day."""
    return aggregate_trades_by_hour(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def spread_and_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pair's daily liquidity."""
    return compute_daily_liquidity(read_tickers(spark, data_dir))


def common_currency_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every reading's volume to the common currency, so that pairs can be compared."""
    return convert_turnover(read_tickers(spark, data_dir), read_pairs(spark, data_dir))
