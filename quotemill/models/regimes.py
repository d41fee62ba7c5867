"""Detection of calm and stressed market regimes with a two-state hidden Markov model.

Spark aggregates all pairs into three features per hour. The model is fitted to that series, whose
length depends only on the number of hours, not the number of pairs. Trading has daily seasonality,
so a regime is modelled as an offset from the hour-of-day baseline, and both are fitted jointly.
A stressed regime is reported only if it improves on the seasonality-only model.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, ln, try_divide, when, zeroifnull

from quotemill.functions.clock import hour_start
from quotemill.functions.numbers import clip
from quotemill.operators.prices import compute_hourly_returns, compute_hourly_trades
from quotemill.sources.tables import read_tickers

FEATURES = ("market_move", "volatility", "activity")

_MAX_RETURN = 0.1
_MIN_VOLATILITY = 0.01
# Variance floors for log volatility and log activity; smaller differences are mostly noise. Trade
# counts fluctuate with the sampling interval alone.
_MIN_VARIANCE = np.array([0.03, 0.25]) ** 2
# A stressed regime must raise volatility by at least 25%, and by clearly more than the residual noise.
_MIN_LOG_RISE = np.log(1.25)
# Penalise curvature in the daily seasonal profile to avoid overfitting a few days of noise.
_SECOND_DIFFERENCES = (
    np.roll(np.eye(24), 1, axis=0) - 2 * np.eye(24) + np.roll(np.eye(24), -1, axis=0)
)
_ROUGHNESS_PENALTY = 10 * _SECOND_DIFFERENCES.T @ _SECOND_DIFFERENCES
# Transition pseudocounts encoding the prior that regimes tend to persist.
_PRIOR_TRANSITIONS = np.array([[10.0, 1.0], [1.0, 10.0]])


def compute_hourly_conditions(tickers: DataFrame) -> DataFrame:
    """Compute mean return, absolute return and activity for each hour with returns, normalising per symbol first."""
    clipped_return = clip("log_return", _MAX_RETURN)
    log_trades = ln("trades")
    by_symbol = Window.partitionBy("symbol")
    return (
        compute_hourly_returns(tickers)
        .join(compute_hourly_trades(tickers), ["symbol", "hour"], "left")
        .select(
            "hour",
            try_divide(
                clipped_return, avg(F.abs(clipped_return)).over(by_symbol)
            ).alias("move"),
            (log_trades - avg(log_trades).over(by_symbol)).alias("trading"),
        )
        .groupBy("hour")
        .agg(
            count("*").alias("n_pairs"),
            zeroifnull(avg("move")).alias("market_move"),
            zeroifnull(avg(F.abs("move"))).alias("volatility"),
            zeroifnull(avg("trading")).alias("activity"),
        )
    )


def label_regimes(tickers: DataFrame) -> DataFrame:
    """Return hourly market conditions with a `stress_probability` and a `regime` label (calm or stressed)."""
    conditions = compute_hourly_conditions(tickers).toArrow().sort_by("hour")
    series = (
        conditions[name].to_numpy()
        for name in ("hour", "volatility", "activity", "n_pairs")
    )
    stress_probs = estimate_stress_probabilities(*series)
    labelled = tickers.sparkSession.createDataFrame(
        conditions.append_column("stress_probability", pa.array(stress_probs))
    )
    regime = when(col("stress_probability") > 0.5, "stressed").otherwise("calm")
    return labelled.select(
        hour_start(), regime.alias("regime"), "stress_probability", "n_pairs", *FEATURES
    )


def estimate_stress_probabilities(
    hours: np.ndarray, volatility: np.ndarray, activity: np.ndarray, n_pairs: np.ndarray
) -> np.ndarray:
    """Run Baum-Welch until the log likelihood stops improving and return each hour's stress probability.

    Hours with few pairs are down-weighted, so they mostly follow adjacent hours. All probabilities
    are 0 unless the Bayesian information criterion favours a second state with clearly higher volatility.
    """
    stress_probs = np.zeros(len(hours))
    if not len(hours):
        return stress_probs
    # Floor the volatility so the least volatile hours do not form a separate state.
    volatility_floor = max(np.quantile(volatility, 0.05), _MIN_VOLATILITY)
    observations = np.column_stack(
        [np.log(np.maximum(volatility, volatility_floor)), activity]
    )
    sample_weights = np.minimum(1, n_pairs / np.median(n_pairs))
    excess_volatility, log_emissions, _ = _fit_states(
        observations, hours, sample_weights, stress_probs
    )
    baseline_log_likelihood = log_emissions[:, 0].sum()

    stress_probs = np.where(
        excess_volatility > np.quantile(excess_volatility, 0.9), 0.9, 0.01
    )
    transitions = np.zeros((2, 2))
    log_likelihood = -np.inf
    improvement = np.inf
    while improvement > 1e-6:
        excess_volatility, log_emissions, stress_effect = _fit_states(
            observations, hours, sample_weights, stress_probs
        )
        counts = transitions + _PRIOR_TRANSITIONS
        stress_probs, transitions, new_log_likelihood = _forward_backward(
            log_emissions, counts / counts.sum(axis=1, keepdims=True)
        )
        log_likelihood, improvement = (
            new_log_likelihood,
            new_log_likelihood - log_likelihood,
        )
    n_extra_params = observations.shape[1] + 2
    improves_bic = (
        log_likelihood - baseline_log_likelihood
        > n_extra_params / 2 * np.log(len(hours))
    )
    residual_stddev = np.sqrt(
        np.average(
            (excess_volatility - stress_probs * stress_effect) ** 2,
            weights=sample_weights,
        )
    )
    if not improves_bic or abs(stress_effect) < max(_MIN_LOG_RISE, 2 * residual_stddev):
        return np.zeros(len(hours))
    return stress_probs if stress_effect > 0 else 1 - stress_probs


def _fit_states(
    observations: np.ndarray,
    hours: np.ndarray,
    sample_weights: np.ndarray,
    stress_probs: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Regress the observations on hour of day and state, weighting each hour by its state probabilities.

    Return each hour's log volatility in excess of the calm baseline, its emission log likelihood
    for each state, and the second state's effect on log volatility.
    """
    hour_one_hot = np.eye(24)[hours % 24]
    design = np.stack(
        [
            np.column_stack(
                [np.full(len(hours), state), np.ones(len(hours)), hour_one_hot]
            )
            for state in (0, 1)
        ]
    )
    weights = np.stack([1 - stress_probs, stress_probs]) * sample_weights
    penalty = np.pad(_ROUGHNESS_PENALTY, (2, 0)) + 1e-6 * np.eye(design.shape[2])
    coefficients = np.linalg.solve(
        np.einsum("sh,shi,shj->ij", weights, design, design) + penalty,
        np.einsum("sh,shi,hf->if", weights, design, observations),
    )
    residuals = observations - design @ coefficients
    variance = (
        np.einsum("sh,shf->f", weights, residuals**2) / sample_weights.sum()
        + _MIN_VARIANCE
    )
    log_emissions = (
        -0.5 * sample_weights * (residuals**2 / variance + np.log(variance)).sum(axis=2)
    )
    return residuals[0, :, 0], log_emissions.T, coefficients[0, 0]


def _forward_backward(
    log_emissions: np.ndarray, transition_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the second state's posterior probabilities, the expected transition counts and the log likelihood."""
    emissions = np.exp(log_emissions - log_emissions.max(axis=1, keepdims=True))
    forward = emissions / 2
    backward = np.ones_like(emissions)
    scales = np.ones(len(emissions))
    for step in range(1, len(emissions)):
        alpha = forward[step - 1] @ transition_matrix * emissions[step]
        beta = transition_matrix @ (backward[-step] * emissions[-step])
        forward[step], backward[-step - 1], scales[step] = (
            alpha / alpha.sum(),
            beta / beta.sum(),
            alpha.sum(),
        )
    joint = (
        forward[:-1, :, None] * transition_matrix * (emissions * backward)[1:, None, :]
    )
    posterior = forward * backward
    transitions = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    return (
        posterior[:, 1] / posterior.sum(axis=1),
        transitions,
        np.log(scales).sum() + log_emissions.max(axis=1).sum(),
    )


def market_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each hour of the ticker history as calm or stressed."""
    return label_regimes(read_tickers(spark, data_dir))
