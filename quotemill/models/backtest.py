"""Per-pair backtest of a momentum strategy against a buy-and-hold baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    element_at,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    size,
    when,
)

from quotemill.functions.structs import make_struct
from quotemill.models.arrays import collect_hourly_series
from quotemill.operators.prices import compute_hourly_closes
from quotemill.sources.tables import read_tickers

LOOKBACKS = range(1, 25)
TRADE_COST = 0.001


def backtest_momentum_strategy(
    tickers: DataFrame, lookbacks: Sequence[int] = LOOKBACKS, cost: float = TRADE_COST
) -> DataFrame:
    """Backtest each symbol and lookback on hourly closes, skipping gaps and starting with an equity of 1.

    A close above the one `lookback` closes earlier is a signal to be long. Trades execute one close
    later to avoid look-ahead bias, and each pays the fraction `cost` of its value.
    """
    closes = col("values")
    lookback = col("lookback")

    def update_account(account: Column, i: Column) -> Column:
        is_long = (i > lookback) & (get(closes, i - 1) > get(closes, i - 1 - lookback))
        position_changed = is_long != account["holds"]
        growth = when(account["holds"], closes[i] / get(closes, i - 1)).otherwise(1)
        equity = (
            account["final_equity"]
            * growth
            * when(position_changed, 1 - cost).otherwise(1)
        )
        n_trades = account["n_trades"] + position_changed.cast("int")
        min_equity = least(account["lowest_equity"], equity)
        return make_struct(
            holds=is_long,
            n_trades=n_trades,
            final_equity=equity,
            lowest_equity=min_equity,
        )

    initial_account = make_struct(
        holds=lit(False),
        n_trades=expr("0L"),
        final_equity=lit(1.0),
        lowest_equity=lit(1.0),
    )
    return (
        collect_hourly_series(compute_hourly_closes(tickers), "close_price")
        .withColumn("lookback", explode(lit(list(lookbacks))))
        .withColumn(
            "account",
            aggregate(
                sequence(lit(0), size(closes) - 1), initial_account, update_account
            ),
        )
        .select(
            "symbol",
            "lookback",
            "account.*",
            (element_at(closes, -1) / closes[0]).alias("hold_equity"),
        )
        .drop("holds")
    )


def momentum_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the momentum strategy on every pair's history for lookbacks of 1 to 24 closes."""
    return backtest_momentum_strategy(read_tickers(spark, data_dir))
