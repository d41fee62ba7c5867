"""Per-pair GARCH(1,1) models for forecasting next-hour volatility."""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, arrow_udf, col, size

from quotemill.models.arrays import RaggedArray, collect_hourly_series
from quotemill.operators.prices import compute_hourly_returns
from quotemill.sources.tables import read_tickers

MAX_PERSISTENCE = 0.99

_COARSE_GRID = (
    np.array([(alpha, beta) for alpha in range(10) for beta in range(10 - alpha)]) / 10
)
_REFINEMENT_STEP_SIZES = (0.05, 0.025, 0.0125)
_SEARCH_DIRECTIONS = np.array(list(itertools.product((0, -1, 1), repeat=2)))


def fit_garch_models(tickers: DataFrame, min_returns: int = 48) -> DataFrame:
    """Fit `alpha` and `beta` per symbol by Gaussian maximum likelihood and forecast `next_vol`.

    The long-run variance is fixed at the mean squared return. Each task fits thousands of symbols at
    once, using a grid search with step 0.1 followed by finer searches around each symbol's best point.
    """
    fit_udf = arrow_udf(_fit_garch_batch, "alpha double, beta double, next_vol double")
    return (
        collect_hourly_series(compute_hourly_returns(tickers), col("log_return") ** 2)
        .filter((size("values") >= min_returns) & (array_max("values") > 0))
        .select(
            "symbol",
            size("values").cast("bigint").alias("n_returns"),
            fit_udf("values").alias("model"),
        )
        .select("symbol", "n_returns", "model.*")
    )


def _fit_garch_batch(squared_returns: pa.Array) -> pa.Array:
    series = RaggedArray(squared_returns)
    best_params, variance = _select_best_params(
        series, np.tile(_COARSE_GRID, (len(squared_returns), 1, 1))
    )
    for step_size in _REFINEMENT_STEP_SIZES:
        candidates = best_params[:, None] + step_size * _SEARCH_DIRECTIONS
        is_feasible = (candidates.min(axis=2) >= 0) & (
            candidates.sum(axis=2) <= MAX_PERSISTENCE
        )
        best_params, variance = _select_best_params(
            series, np.where(is_feasible[..., None], candidates, best_params[:, None])
        )
    return pa.StructArray.from_arrays(
        [*best_params.T, np.sqrt(variance)], ["alpha", "beta", "next_vol"]
    )


def _select_best_params(
    squared_returns: RaggedArray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's lowest-loss (alpha, beta) candidate and its final variance."""
    alpha = candidates[..., 0]
    beta = candidates[..., 1]
    long_run_variance = (
        np.add.reduceat(squared_returns.values, squared_returns.starts)
        / squared_returns.lengths
    )[:, None]
    omega = long_run_variance * (1 - alpha - beta)
    variance = long_run_variance * np.ones_like(alpha)
    loss = np.zeros_like(alpha)
    for active, indices in squared_returns.steps():
        squared_return = squared_returns.values[indices, None]
        current_variance = variance[active]
        loss[active] += np.log(current_variance) + squared_return / current_variance
        variance[active] = (
            omega[active]
            + alpha[active] * squared_return
            + beta[active] * current_variance
        )
    best_indices = np.arange(len(loss)), loss.argmin(axis=1)
    return candidates[best_indices], variance[best_indices]


def pair_volatility_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a volatility model for each pair with at least two days of returns."""
    return fit_garch_models(read_tickers(spark, data_dir))
