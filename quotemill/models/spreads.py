"""Regression of the bid-ask spread on trading activity and price range."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    least,
    ln,
    try_divide,
    var_pop,
    when,
)

from quotemill.functions.numbers import finite_columns
from quotemill.functions.structs import alias_columns
from quotemill.operators.joins import lookup_join
from quotemill.sources.tables import read_pairs, read_tickers

# Floating-point tolerances for detecting zero variance and collinear regressors.
_MIN_VARIANCE = 1e-24
_MIN_INDEPENDENCE = 1e-12


def fit_spreads(tickers: DataFrame, pairs: DataFrame, min_rows: int = 100) -> DataFrame:
    """Fit a least-squares regression of log spread on log trade count and log price range per quote asset.

    With two regressors the fit has a closed form in means and covariances, so one aggregation fits all
    quote assets. Coefficients and R-squared are null if the fit is not unique or the spread is constant.
    """
    var_activity, var_range, var_spread = (
        var_pop(name) for name in ("activity", "range", "spread")
    )
    cov_regressors = covar_pop("activity", "range")
    cov_spread_activity = covar_pop("spread", "activity")
    cov_spread_range = covar_pop("spread", "range")

    determinant = var_activity * var_range - cov_regressors * cov_regressors
    has_variance = least(var_activity, var_range, var_spread) > _MIN_VARIANCE
    divisor = when(
        has_variance & (determinant > _MIN_INDEPENDENCE * var_activity * var_range),
        determinant,
    )
    activity_coef = (
        cov_spread_activity * var_range - cov_spread_range * cov_regressors
    ) / divisor
    range_coef = (
        cov_spread_range * var_activity - cov_spread_activity * cov_regressors
    ) / divisor
    return (
        lookup_join(
            _build_regression_features(tickers),
            pairs.select("symbol", "quote_asset"),
            "symbol",
        )
        .groupBy("quote_asset")
        .agg(
            count("*").alias("n_rows"),
            (
                avg("spread")
                - activity_coef * avg("activity")
                - range_coef * avg("range")
            ).alias("intercept"),
            activity_coef.alias("activity_coef"),
            range_coef.alias("range_coef"),
            try_divide(
                activity_coef * cov_spread_activity + range_coef * cov_spread_range,
                var_spread,
            ).alias("r_squared"),
        )
        .filter(col("n_rows") >= min_rows)
    )


def _build_regression_features(tickers: DataFrame) -> DataFrame:
    price_columns = ("bid_price", "ask_price", "low_price", "high_price")
    bid, ask, low, high = map(col, price_columns)
    return (
        tickers.filter("trade_count > 0")
        .select("symbol", "trade_count", *finite_columns(*price_columns))
        .filter((bid > 0) & (bid < ask) & (low > 0) & (low <= high))
        .select(
            "symbol",
            *alias_columns(
                activity=ln("trade_count"),
                range=ln(high / low),
                spread=ln((ask - bid) / ask),
            )
        )
    )


def spread_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the spread model for each quote asset on the full ticker history."""
    return fit_spreads(read_tickers(spark, data_dir), read_pairs(spark, data_dir))
