"""Price time series per pair: OHLC candles, hourly resampling, rolling statistics and TWAP."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    sqrt,
    try_divide,
    when,
)

from quotemill.functions.clock import (
    DAY_MS,
    HOUR_MS,
    epoch_day,
    epoch_hour,
    hour_start,
    trade_date,
)
from quotemill.functions.numbers import finite
from quotemill.functions.structs import explode_rows
from quotemill.functions.windows import symbol_window
from quotemill.operators.prices import (
    compute_hourly_closes,
    get_price_points,
    get_priced_readings,
)
from quotemill.operators.timeline import (
    asof_join,
    split_by_series_length,
    compute_rolling_stats,
    with_lag_lead,
)
from quotemill.sources.tables import read_tickers


def build_candles(
    tickers: DataFrame, intervals: Sequence[int] = (1, 4, 24)
) -> DataFrame:
    """Build OHLC candles per symbol for each interval length, given in hours."""
    return (
        get_price_points(tickers)
        .select(
            "*", epoch_hour(), explode(lit(list(intervals))).alias("interval_hours")
        )
        .withColumn("hour", col("hour") - pmod("hour", "interval_hours"))
        .groupBy("symbol", "interval_hours", hour_start().alias("interval_start"))
        .agg(
            min_by("price", "close_time").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "close_time").alias("close_price"),
            count("*").alias("n_points"),
        )
    )


def forward_fill_hourly_closes(
    tickers: DataFrame, max_age_hours: int = 24
) -> DataFrame:
    """Return hourly close prices, forward-filling missing hours for at most `max_age_hours`."""
    gap_hours = coalesce(
        lead("hour").over(symbol_window("hour")) - col("hour") - 1, lit(0)
    )
    return (
        compute_hourly_closes(tickers)
        .withColumn("n_filled", least(gap_hours, lit(max_age_hours)).cast("int"))
        .withColumn("age_hours", explode(sequence(lit(0), "n_filled")))
        .withColumn("hour", col("hour") + col("age_hours"))
        .select("symbol", hour_start(), "close_price", "age_hours")
    )


def compute_price_bands(tickers: DataFrame, window_hours: int = 24) -> DataFrame:
    """Compute the mean, standard deviation, min and max over the trailing `window_hours` at each price point."""
    short_series, long_series = split_by_series_length(tickers)
    short_stats = compute_rolling_stats(
        get_price_points(short_series), "price", window_hours, clustered=True
    )
    long_stats = compute_rolling_stats(
        get_price_points(long_series), "price", window_hours
    )
    is_constant = col("low") == col("high")
    variance = try_divide(when(is_constant, 0.0).otherwise(col("m2")), col("n") - 1)
    return short_stats.union(long_stats).select(
        "symbol",
        "close_time",
        col("price").alias("last_price"),
        col("n").alias("n_points"),
        when(is_constant, col("price")).otherwise(col("mean")).alias("avg_price"),
        sqrt(variance).alias("stddev_price"),
        col("low").alias("min_price"),
        col("high").alias("max_price"),
    )


def audit_opening_prices(
    tickers: DataFrame, tolerance_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """Compare each point's last price and reported open price with the price as of 24 hours earlier."""
    open_price = finite("open_price")
    past_price = col("match.last_price")
    price_points = (
        get_priced_readings(tickers, "open_price")
        .groupBy("symbol", "close_time")
        .agg(
            F.max("price").alias("last_price"),
            F.max(when(open_price > 0, open_price)).alias("reported_open"),
        )
    )
    return asof_join(
        price_points, price_points, "symbol", tolerance_ms, delay_ms=DAY_MS
    ).select(
        *price_points.columns,
        col("match.close_time").alias("past_time"),
        past_price.alias("past_price"),
        (col("last_price") / past_price).alias("day_ratio"),
        (col("reported_open") / past_price).alias("open_ratio"),
    )


def compute_daily_twap(
    tickers: DataFrame, max_duration_ms: int = 2 * HOUR_MS
) -> DataFrame:
    """Compute the daily time-weighted average price (TWAP) per symbol.

    Each price is weighted by the time to the next point, capped at `max_duration_ms` (must not exceed one day).
    """
    duration_ms = least(col("next_time") - col("close_time"), lit(max_duration_ms))
    ms_to_midnight = DAY_MS - pmod("close_time", DAY_MS)
    day_segments = explode_rows(
        {"day": "day", "held": least(duration_ms, ms_to_midnight)},
        {"day": col("day") + 1, "held": duration_ms - ms_to_midnight},
    )
    return (
        with_lag_lead(get_price_points(tickers), {"next_time": ("close_time", 1)})
        .filter("next_time IS NOT NULL")
        .select("*", epoch_day())
        .select("symbol", "price", day_segments)
        .filter("held > 0")
        .groupBy("symbol", trade_date())
        .agg(
            F.sum("held").alias("covered_ms"),
            (F.sum(col("price") * col("held")) / F.sum("held")).alias("twap"),
        )
    )


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build 1-, 4- and 24-hour OHLC candles for each pair."""
    return build_candles(read_tickers(spark, data_dir))


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each pair to hourly close prices, forward-filling gaps left by missed runs."""
    return forward_fill_hourly_closes(read_tickers(spark, data_dir))


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour price statistics per pair at each reading."""
    return compute_price_bands(read_tickers(spark, data_dir))


def day_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the feed's 24-hour open prices against the ticker history."""
    return audit_opening_prices(read_tickers(spark, data_dir))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's daily average price, time-weighted to avoid bias from bursts of readings."""
    return compute_daily_twap(read_tickers(spark, data_dir))
