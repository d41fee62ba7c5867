"""Base price series used by most analyses.

Each is an aggregation, so duplicate rows are combined before the shuffle. Hourly series have one row
per symbol and hour, so windows partitioned by symbol are safe even when the feed is heavily skewed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, ln, struct

from quotemill.functions.clock import epoch_hour
from quotemill.functions.numbers import finite
from quotemill.functions.windows import lag_contiguous

IS_READING = "symbol IS NOT NULL AND close_time IS NOT NULL"


def latest_value(column: str) -> Column:
    """Aggregate `column` to its value at the latest close time, taking the maximum on ties."""
    return F.max(struct("close_time", column))[column]


def get_priced_readings(tickers: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Return rows with a symbol, a close time and a finite positive last price, aliased as `price`."""
    readings = tickers.filter(IS_READING).select(
        "symbol", "close_time", finite("last_price").alias("price"), *extra_cols
    )
    return readings.filter("price > 0")


def get_price_points(tickers: DataFrame) -> DataFrame:
    """Deduplicate readings by symbol and close time, keeping the maximum `price`."""
    return (
        get_priced_readings(tickers)
        .groupBy("symbol", "close_time")
        .agg(F.max("price").alias("price"))
    )


def get_latest_prices(tickers: DataFrame) -> DataFrame:
    """Return the latest `price` for each symbol."""
    return (
        get_priced_readings(tickers)
        .groupBy("symbol")
        .agg(latest_value("price").alias("price"))
    )


def compute_hourly_closes(tickers: DataFrame) -> DataFrame:
    """Return the last price per symbol and `hour` as `close_price`."""
    return (
        get_priced_readings(tickers)
        .groupBy("symbol", epoch_hour())
        .agg(latest_value("price").alias("close_price"))
    )


def compute_hourly_returns(tickers: DataFrame) -> DataFrame:
    """Compute `log_return` per symbol and `hour` where both that hour and the previous one have a close."""
    log_return = ln(col("close_price") / lag_contiguous("close_price", "hour"))
    return (
        compute_hourly_closes(tickers)
        .select("symbol", "hour", log_return.alias("log_return"))
        .filter("log_return IS NOT NULL")
    )


def compute_hourly_trades(tickers: DataFrame) -> DataFrame:
    """Compute `trades` per symbol and `hour` as the increase in the trade counter since the previous hour.

    The feed only reports rolling 24-hour counts, but its trade ids are sequential per pair. Hours
    in which the counter decreased are dropped.
    """
    return (
        tickers.filter(IS_READING)
        .filter("last_id >= 0")
        .groupBy("symbol", epoch_hour())
        .agg(F.max("last_id").alias("counter"))
        .select(
            "symbol",
            "hour",
            (col("counter") - lag_contiguous("counter", "hour")).alias("trades"),
        )
        .filter("trades >= 0")
    )
