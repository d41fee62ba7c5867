"""Exponential moving averages (EMA) and the relative strength index (RSI) on hourly closes."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, arrow_udf, inline

from quotemill.functions.clock import hour_start
from quotemill.models.arrays import RaggedArray, collect_hourly_series
from quotemill.operators.prices import compute_hourly_closes
from quotemill.sources.tables import read_tickers

_INDICATOR_COLUMNS = ("close_price", "ema_12", "ema_26", "rsi_14")


def compute_indicators(tickers: DataFrame) -> DataFrame:
    """Return each symbol's hourly closes with their 12- and 26-hour EMA and Wilder's 14-hour RSI.

    Gaps are skipped. `rsi_14` is null until the first price change.
    """
    struct_fields = ", ".join(f"{name}: double" for name in _INDICATOR_COLUMNS)
    indicators_udf = arrow_udf(
        _compute_indicator_arrays, f"array<struct<{struct_fields}>>"
    )
    return (
        collect_hourly_series(compute_hourly_closes(tickers), "close_price")
        .select("symbol", "hours", indicators_udf("values").alias("figures"))
        .select(
            "symbol", inline(arrays_zip("hours", "figures")).alias("hour", "figures")
        )
        .select("symbol", hour_start(), "figures.*")
    )


def _compute_indicator_arrays(series: pa.Array) -> pa.Array:
    closes = RaggedArray(series)
    changes = np.diff(closes.values, prepend=0.0)
    changes[closes.starts] = 0
    avg_gain = _compute_ema(closes, np.maximum(changes, 0), 1 / 14, seed_at=1)
    avg_loss = _compute_ema(closes, np.maximum(-changes, 0), 1 / 14, seed_at=1)
    is_flat = avg_gain + avg_loss == 0
    columns = [
        closes.values,
        _compute_ema(closes, closes.values, 2 / 13),
        _compute_ema(closes, closes.values, 2 / 27),
        pa.array(
            100 * avg_gain / np.where(is_flat, 1, avg_gain + avg_loss), mask=is_flat
        ),
    ]
    return closes.regroup(pa.StructArray.from_arrays(columns, _INDICATOR_COLUMNS))


def _compute_ema(
    series: RaggedArray, values: np.ndarray, alpha: float, seed_at: int = 0
) -> np.ndarray:
    """Compute each series' EMA with smoothing factor `alpha`, seeded with its value at index `seed_at`."""
    ema = values.copy()
    for _, indices in series.steps(seed_at + 1):
        ema[indices] = ema[indices - 1] + alpha * (values[indices] - ema[indices - 1])
    return ema


def trend_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trend indicators for every pair in the ticker history."""
    return compute_indicators(read_tickers(spark, data_dir))
