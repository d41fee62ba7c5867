"""Multivariate anomaly scores for readings, based on price, volume, trade count and spread."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    ln,
    percentile_approx,
    sqrt,
    when,
    zeroifnull,
)

from quotemill.functions.clock import HOUR_MS, MINUTE_MS
from quotemill.functions.numbers import clip, finite_columns
from quotemill.functions.structs import make_struct
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.operators.prices import get_priced_readings
from quotemill.operators.timeline import with_lag_lead
from quotemill.sources.tables import read_tickers
from quotemill.storage.scratch import materialize, materialize_with_metrics, release

SIGNALS = ("price", "volume", "trades", "spread")
Z_SCORES = tuple(f"{signal}_z" for signal in SIGNALS)

# Square root of the 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 4.3

# Lower bound on a signal's scale, so an inactive pair's first tick does not get an extreme z-score.
_MIN_SCALE = 1e-3

# Distance between the 5th and 95th percentiles of a normal distribution, in standard deviations.
_NORMAL_SPAN = 3.29


def score_readings(tickers: DataFrame) -> DataFrame:
    """Compute an anomaly `score` and `pattern` for every reading after a symbol's first.

    The four signals are changes from the previous reading, standardised per symbol (`*_z`).
    `score` is their Mahalanobis distance under the market-wide correlation matrix, so a volume
    change without trades can be flagged even when neither signal is an outlier alone. Anomalies are
    labelled `pump`, `dump`, `wash`, `price_spike`, `thin_book` or `other`; the rest are `normal`.
    """
    signals = materialize(_compute_signals(tickers))
    # Clip the z-scores so outliers do not distort the correlation estimates.
    mean_products = (
        zeroifnull(avg(clip(left, 3.0) * clip(right, 3.0)))
        for left in Z_SCORES
        for right in Z_SCORES
    )
    standardised, metrics = materialize_with_metrics(
        _standardise_signals(signals), products=array(*mean_products)
    )
    release(signals)
    return standardised.withColumn(
        "score", _mahalanobis(metrics["products"])
    ).withColumn("pattern", _classify_pattern())


def _compute_signals(tickers: DataFrame) -> DataFrame:
    """Compute each signal's log change between readings, scaling all but the spread to one hour."""
    readings = get_priced_readings(
        tickers,
        "trade_count",
        *finite_columns("quote_volume", "bid_price", "ask_price"),
    )
    log_levels = make_struct(
        price=ln("price"),
        volume=ln("quote_volume"),
        trades=ln("trade_count"),
        spread=ln(ln("ask_price") - ln("bid_price")),
    )
    deduplicated = readings.groupBy("symbol", "close_time").agg(
        F.max(log_levels).alias("now")
    )
    time_scale = sqrt(
        HOUR_MS / greatest(col("close_time") - col("time_before"), lit(MINUTE_MS))
    )
    changes = (
        (
            (col("now")[signal] - col("before")[signal])
            * (1 if signal == "spread" else time_scale)
        ).alias(signal)
        for signal in SIGNALS
    )
    return (
        with_lag_lead(
            deduplicated, {"before": ("now", -1), "time_before": ("close_time", -1)}
        )
        .filter("before IS NOT NULL")
        .select("symbol", "close_time", *changes)
    )


def _standardise_signals(signals: DataFrame) -> DataFrame:
    """Convert signals to robust z-scores using each symbol's median and 5th-95th percentile range."""

    def z_score(signal: str) -> Column:
        low, median, high = (col("usual")[signal][i] for i in range(3))
        scale = greatest((high - low) / _NORMAL_SPAN, lit(_MIN_SCALE))
        return zeroifnull((col(signal) - median) / scale).alias(f"{signal}_z")

    percentiles = make_struct(
        **{
            signal: percentile_approx(signal, [0.05, 0.5, 0.95], 1_000)
            for signal in SIGNALS
        }
    )
    symbol_stats = prepare_lookup(
        signals.groupBy("symbol").agg(percentiles.alias("usual"))
    )
    return lookup_join(signals, symbol_stats, "symbol").select(
        "symbol", "close_time", *map(z_score, SIGNALS)
    )


def _mahalanobis(mean_products: list[float]) -> Column:
    """Compute the Mahalanobis distance using correlations from `mean_products`, with shrinkage for invertibility."""
    moments = np.reshape(mean_products, (len(SIGNALS), len(SIGNALS)))
    stddevs = np.sqrt(np.maximum(moments.diagonal(), 1e-12))
    correlation = 0.9 * moments / np.outer(stddevs, stddevs)
    np.fill_diagonal(correlation, 1)
    whitening = np.linalg.inv(np.linalg.cholesky(correlation)).tolist()
    whitened = (
        sum(weight * col(name) for weight, name in zip(row, Z_SCORES))
        for row in whitening
    )
    return sqrt(sum(value**2 for value in whitened))


def _classify_pattern() -> Column:
    price_z = col("price_z")
    activity_z = greatest("volume_z", "trades_z")
    return (
        when(col("score") < ANOMALY_THRESHOLD, "normal")
        .when((price_z >= 3) & (activity_z >= 2), "pump")
        .when((price_z <= -3) & (activity_z >= 2), "dump")
        .when(F.abs(price_z) >= 3, "price_spike")
        .when((F.abs(price_z) < 1) & (activity_z >= 3), "wash")
        .when(col("spread_z") >= 3, "thin_book")
        .otherwise("other")
    )


def unusual_trading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical readings for pumps, wash trading and other multivariate anomalies."""
    return score_readings(read_tickers(spark, data_dir))
