"""Risk metrics per pair: volatility, drawdown, tail risk and correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    covar_pop,
    explode,
    isnotnull,
    least,
    lit,
    ln,
    pmod,
    regr_slope,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from quotemill.functions.clock import epoch_day, epoch_hour, trade_date
from quotemill.functions.structs import alias_columns, make_struct
from quotemill.functions.windows import (
    symbol_window,
    preceding_window,
    cumulative_window,
)
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.operators.prices import (
    compute_hourly_returns,
    get_price_points,
    get_priced_readings,
)
from quotemill.operators.timeline import with_lag_lead
from quotemill.schema import LEAD_PAIR
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.scratch import materialize, materialize_and_release

MARKETS_PER_TILE = 32


def compute_daily_volatility(tickers: DataFrame) -> DataFrame:
    """Compute realized volatility (the square root of the sum of squared log returns) per symbol and day."""
    lag_specs = {"price_before": ("price", -1), "time_before": ("close_time", -1)}
    log_return = ln(col("price") / col("price_before"))
    return (
        with_lag_lead(get_price_points(tickers), lag_specs)
        .filter("price_before IS NOT NULL")
        .select("*", epoch_day())
        .groupBy("symbol", trade_date())
        .agg(
            count("*").alias("n_returns"),
            sqrt(F.sum(log_return * log_return)).alias("realized_vol"),
            F.max(F.abs(log_return)).alias("max_abs_return"),
            F.max(col("close_time") - col("time_before")).alias("max_gap_ms"),
        )
    )


def compute_max_drawdowns(tickers: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery times."""
    drawdowns = materialize(_find_drawdown_troughs(get_price_points(tickers)))
    has_drawdown = col("ratio") < 1
    recoveries = (
        lookup_join(
            get_priced_readings(tickers), drawdowns.filter(has_drawdown), "symbol"
        )
        .filter("close_time > trough_time AND price >= peak_price")
        .groupBy("symbol")
        .agg(F.min("close_time").alias("recovery_time"))
    )
    return drawdowns.join(recoveries, "symbol", "left").select(
        "symbol",
        (1 - col("ratio")).alias("drawdown"),
        when(has_drawdown, col("peak_time")).alias("peak_time"),
        when(has_drawdown, col("trough_time")).alias("trough_time"),
        "recovery_time",
    )


def _find_drawdown_troughs(price_points: DataFrame) -> DataFrame:
    """Find each symbol's minimum `ratio` of price to running peak, breaking ties by earliest time.

    A drawdown either occurs within one hour or runs from the peak of all earlier hours to an hour's
    low, so only hourly aggregates need to be sorted per symbol.
    """

    def make_drawdown(trough: Column, peak: Column) -> Column:
        time_fields = {"trough_time": trough.close_time, "peak_time": -peak.earliness}
        return make_struct(
            ratio=trough.price / peak.price, **time_fields, peak_price=peak.price
        )

    # Negate the time so that max() picks the earliest peak when prices tie.
    trough_key = struct("price", "close_time")
    peak_key = make_struct(price="price", earliness=-col("close_time"))
    hourly_stats = (
        price_points.select("*", epoch_hour())
        .withColumn(
            "peak",
            F.max(peak_key).over(
                cumulative_window(
                    Window.partitionBy("symbol", "hour").orderBy("close_time")
                )
            ),
        )
        .groupBy("symbol", "hour")
        .agg(
            *alias_columns(
                high=F.max("peak"),
                low=F.min(trough_key),
                within=F.min(make_drawdown(trough_key, col("peak"))),
            )
        )
    )
    cross_hour_drawdown = when(
        isnotnull("carried"), make_drawdown(col("low"), col("carried"))
    )
    return (
        hourly_stats.withColumn(
            "carried", F.max("high").over(preceding_window(symbol_window("hour")))
        )
        .groupBy("symbol")
        .agg(F.min(least("within", cross_hour_drawdown)).alias("deepest"))
        .select("symbol", "deepest.*")
    )


def compute_risk_metrics(
    tickers: DataFrame, benchmark: str = LEAD_PAIR, min_returns: int = 20
) -> DataFrame:
    """Compute each symbol's 95% value at risk, expected shortfall and beta to `benchmark` from hourly returns."""
    benchmark_returns = compute_hourly_returns(
        tickers.filter(col("symbol") == benchmark)
    )
    benchmark_returns = prepare_lookup(
        benchmark_returns.select("hour", col("log_return").alias("lead_return"))
    )
    tail_size = ceil(count("*").over(Window.partitionBy("symbol")) / 20)
    tail_loss = when(
        row_number().over(symbol_window("log_return")) <= tail_size,
        0 - col("log_return"),
    )
    has_beta = (count("lead_return") >= min_returns) & _is_non_constant("lead_return")
    return (
        lookup_join(
            compute_hourly_returns(tickers).withColumn("tail_loss", tail_loss),
            benchmark_returns,
            "hour",
            "left",
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("n_returns"),
            F.min("tail_loss").alias("var_95"),
            avg("tail_loss").alias("shortfall_95"),
            count("lead_return").alias("n_common"),
            when(has_beta, regr_slope("log_return", "lead_return")).alias("beta"),
        )
        .filter(col("n_returns") >= min_returns)
    )


def compute_same_base_correlations(
    tickers: DataFrame,
    pairs: DataFrame,
    lags: Sequence[int] = (-1, 0, 1),
    min_hours: int = 24,
    markets_per_tile: int = MARKETS_PER_TILE,
) -> DataFrame:
    """Compute pairwise hourly return correlations between markets with the same base asset, at each lag in hours.

    The output has one row per market pair and lag, so the cost scales with the output size. Markets
    are hashed into tiles and self-joined by tile pair and hour, which avoids join skew even for an
    asset with many quote assets.
    """
    returns = materialize(
        compute_hourly_returns(tickers)
        .withColumn("n_returns", count("*").over(Window.partitionBy("symbol")))
        .filter(col("n_returns") >= min_hours)
        .join(_assign_market_tiles(pairs, markets_per_tile), "symbol")
    )
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    left = returns.select(
        "base_asset",
        "hour",
        *alias_columns(
            tile_a="tile", tile_b=all_tiles, symbol_a="symbol", a="log_return"
        ),
    )
    right = returns.withColumn("lag_hours", explode(lit(list(lags)))).select(
        "base_asset",
        "lag_hours",
        (col("hour") - col("lag_hours")).alias("hour"),
        *alias_columns(
            tile_a=all_tiles, tile_b="tile", symbol_b="symbol", b="log_return"
        ),
    )
    correlation = try_divide(covar_pop("a", "b"), stddev_pop("a") * stddev_pop("b"))
    # Force a sort-merge join: Spark's size estimate ignores the exploded rows, so broadcasting is unsafe.
    correlations = (
        left.join(right.hint("merge"), ["base_asset", "hour", "tile_a", "tile_b"])
        .filter("symbol_a < symbol_b")
        .groupBy("base_asset", "symbol_a", "symbol_b", "lag_hours")
        .agg(
            count("*").alias("n_hours"),
            when(_is_non_constant("a") & _is_non_constant("b"), correlation).alias(
                "correlation"
            ),
        )
        .filter(col("n_hours") >= min_hours)
    )
    return materialize_and_release(correlations, returns)


def _assign_market_tiles(pairs: DataFrame, markets_per_tile: int) -> DataFrame:
    """Hash each symbol to a `tile` out of its base asset's `n_tiles`, skipping assets with a single market."""
    tile_counts = (
        pairs.groupBy("base_asset")
        .count()
        .filter("count > 1")
        .select("base_asset", ceil(col("count") / markets_per_tile).alias("n_tiles"))
    )
    markets = lookup_join(
        pairs.select("symbol", "base_asset"), tile_counts, "base_asset"
    )
    return markets.withColumn("tile", pmod(xxhash64("symbol"), "n_tiles"))


def _is_non_constant(column: str) -> Column:
    """Return an aggregate that is true if the values differ. A variance check would be prone to floating-point noise."""
    return F.min(column) < F.max(column)


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each pair's daily volatility from the returns between its readings."""
    return compute_daily_volatility(read_tickers(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's maximum historical drawdown and its recovery time."""
    return compute_max_drawdowns(read_tickers(spark, data_dir))


def pair_risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pair's tail risk and its beta to the benchmark pair."""
    return compute_risk_metrics(read_tickers(spark, data_dir))


def same_base_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure return correlations and lead-lag effects between markets with the same base asset."""
    return compute_same_base_correlations(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )
