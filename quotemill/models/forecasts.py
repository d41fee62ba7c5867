"""One-hour-ahead forecasts of price direction and trade count, evaluated on the last day of data.

Features use only trailing windows over each symbol's hourly series, and the train/test split is
chronological, so test data cannot leak into a model or an earlier prediction.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    cos,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    signum,
    sin,
    sort_array,
    tanh,
    try_divide,
    when,
)

from quotemill.functions.clock import hour_start
from quotemill.functions.windows import (
    symbol_window,
    cumulative_window,
    lead_contiguous,
    lag_contiguous,
)
from quotemill.operators.prices import compute_hourly_returns, compute_hourly_trades
from quotemill.sources.tables import read_tickers
from quotemill.storage.scratch import materialize_with_metrics, scratch_path

log = logging.getLogger(__name__)

TEST_HOURS = 24

# Saturation scale for hourly returns; larger values add little information.
_LARGE_RETURN = 0.03

# A return this large is nearly always a bad tick or its reversal.
_OUTLIER_RETURN_THRESHOLD = 0.5

# Upper bound on the natural log of a 64-bit count.
_MAX_LOG_TRADES = 44.0


@dataclass(frozen=True)
class BacktestResult:
    """Test set predictions, with evaluation metrics for the model and a naive baseline.

    Both metrics are None when there is no training data.
    """

    predictions: DataFrame
    quality: float | None = None
    baseline_quality: float | None = None


def backtest_direction(tickers: DataFrame, model_path: str) -> BacktestResult:
    """Train and save a logistic regression that predicts whether the next hour's return is positive.

    The test set is scored with the reloaded model. The metric is ROC AUC, and the baseline ranks
    by the current return.
    """
    train, test = _split_by_time(_build_direction_features(tickers))
    columns = ("symbol", hour_start(), (col("label") == 1).alias("went_up"), "prob_up")
    if train is None:
        return BacktestResult(test.withColumn("prob_up", lit(0.5)).select(*columns))

    LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial").fit(train).save(
        model_path
    )
    scored = LogisticRegressionModel.load(model_path).transform(test)
    scored = scored.withColumn("prob_up", vector_to_array("probability")[1])
    evaluators = (
        BinaryClassificationEvaluator(rawPredictionCol=score_col)
        for score_col in ("prob_up", "log_return")
    )
    auc_scores = [evaluator.evaluate(scored) for evaluator in evaluators]
    log.info("direction model: test AUC %.4f, baseline %.4f", *auc_scores)
    return BacktestResult(scored.select(*columns), *auc_scores)


def backtest_trade_counts(tickers: DataFrame) -> BacktestResult:
    """Train a linear regression that predicts the hour-over-hour change in ln(1 + trades).

    The metric is mean squared error on ln(1 + trades), and the baseline repeats the previous hour's count.
    """
    train, test = _split_by_time(_build_trade_count_features(tickers))
    columns = (
        "symbol",
        hour_start(),
        col("trades").alias("actual_trades"),
        "prev_trades",
        "predicted_trades",
    )
    if train is None:
        return BacktestResult(
            test.withColumn(
                "predicted_trades", col("prev_trades").cast("double")
            ).select(*columns)
        )

    model = LinearRegression(regParam=1e-4, solver="normal").fit(train)
    log_trades = greatest(
        lit(0.0), least(log1p("prev_trades") + col("prediction"), lit(_MAX_LOG_TRADES))
    )
    scored = model.transform(test).withColumn("predicted_trades", expm1(log_trades))
    mse_exprs = (
        avg((log1p(forecast_col) - log1p("trades")) ** 2)
        for forecast_col in ("predicted_trades", "prev_trades")
    )
    errors = scored.agg(*mse_exprs).first()
    log.info("trade count model: test error %.4f, baseline %.4f", *errors)
    return BacktestResult(scored.select(*columns), *errors)


def _build_direction_features(tickers: DataFrame) -> DataFrame:
    """Build one labelled example per hourly return that is followed by a non-zero return.

    Features are the return, the return relative to the symbol's running mean absolute return, and
    the sign of any outlier jump that is likely to revert.
    """
    is_inlier = F.abs("log_return") < _OUTLIER_RETURN_THRESHOLD
    cleaned_return = col("move")
    mean_abs_return = avg(F.abs(cleaned_return)).over(
        cumulative_window(symbol_window("hour"))
    )
    features = array(
        tanh(cleaned_return / _LARGE_RETURN),
        coalesce(tanh(try_divide(cleaned_return, 3 * mean_abs_return)), lit(0.0)),
        col("jump") + coalesce(lag_contiguous("jump", "hour"), lit(0.0)),
    )
    return (
        compute_hourly_returns(tickers)
        .withColumn("move", when(is_inlier, col("log_return")).otherwise(0.0))
        .withColumn("jump", when(is_inlier, 0.0).otherwise(signum("log_return")))
        .withColumn("next_return", lead_contiguous("log_return", "hour"))
        .withColumns(
            {"inputs": features, "label": (col("next_return") > 0).cast("double")}
        )
        .filter("next_return != 0")
        .select("symbol", "hour", "log_return", "inputs", "label")
    )


def _build_trade_count_features(tickers: DataFrame) -> DataFrame:
    """Build one labelled example per hourly trade count whose previous hour also has a count.

    Features are the time of day and the differences between several trailing means and the previous
    hour's log count. All are 0 after an hour without trades, since a halted pair usually stays halted.
    """

    def diff_from_mean(start_offset: int, end_offset: int) -> Column:
        mean_log_trades = avg(log1p("trades")).over(
            symbol_window("hour").rangeBetween(start_offset, end_offset)
        )
        return coalesce(mean_log_trades - log1p("prev_trades"), lit(0.0))

    diffs = [
        diff_from_mean(*bounds)
        for bounds in ((Window.unboundedPreceding, -1), (-24, -1), (-3, -1), (-24, -24))
    ]
    phase = pmod("hour", 24) * math.tau / 24
    was_trading = (col("prev_trades") > 0).cast("double")
    features = array(
        *(was_trading * value for value in (1, *diffs, sin(phase), cos(phase)))
    )
    return (
        compute_hourly_trades(tickers)
        .withColumn("prev_trades", lag_contiguous("trades", "hour"))
        .withColumns(
            {"inputs": features, "label": log1p("trades") - log1p("prev_trades")}
        )
        .filter("prev_trades IS NOT NULL")
    )


def _split_by_time(examples: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """Return (train, test), holding out the last `TEST_HOURS` distinct hours. Train is None if no rows remain."""
    examples, metrics = materialize_with_metrics(
        examples, hours=sort_array(collect_set("hour"))
    )
    examples = examples.withColumn("features", array_to_vector("inputs"))
    if len(metrics["hours"]) <= TEST_HOURS:
        return None, examples
    is_test = col("hour") >= metrics["hours"][-TEST_HOURS]
    return examples.filter(~is_test), examples.filter(is_test)


def next_hour_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pair's probability of a next-hour price increase over the last day of data."""
    return backtest_direction(
        read_tickers(spark, data_dir), scratch_path(spark, "direction-model")
    ).predictions


def trade_count_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's hourly trade count over the last day of data."""
    return backtest_trade_counts(read_tickers(spark, data_dir)).predictions
