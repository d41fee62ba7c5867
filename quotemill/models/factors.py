"""Market factors extracted from all pairs' hourly returns using PCA."""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.clock import hour_start
from quotemill.functions.numbers import clip
from quotemill.models.arrays import build_hourly_vectors
from quotemill.operators.prices import compute_hourly_returns
from quotemill.sources.tables import read_tickers
from quotemill.storage.scratch import release

_MIN_VARIANCE_RATIO = 1e-12


def compute_principal_components(
    tickers: DataFrame, n_factors: int = 3, max_return: float = 0.1
) -> DataFrame:
    """Return hourly loadings for the leading principal components of the symbol-by-hour return matrix.

    Returns are clipped so that a bad tick cannot become a factor. The hour-by-hour covariance matrix
    is aggregated across the cluster, so the size of the decomposition depends only on the number of hours.
    """
    vectors, hours = build_hourly_vectors(
        compute_hourly_returns(tickers), clip("log_return", max_return)
    )
    loadings, variance_ratios = np.zeros((0, len(hours))), np.zeros(0)
    if vectors.count() > 1:
        pca = PCA(k=min(n_factors, len(hours)), inputCol="returns")
        model = pca.fit(vectors.select(array_to_vector("vector").alias("returns")))
        variance_ratios = model.explainedVariance.toArray()
        loadings, variance_ratios = (
            array[variance_ratios > _MIN_VARIANCE_RATIO]
            for array in (model.pc.toArray().T, variance_ratios)
        )
    release(vectors)

    factors = pa.table(
        {
            "factor_no": np.repeat(
                np.arange(1, len(variance_ratios) + 1, dtype=np.int32), len(hours)
            ),
            "hour": np.tile(np.array(hours, np.int64), len(variance_ratios)),
            "loading": np.array(
                [row * np.sign(max(row, key=abs)) for row in loadings]
            ).ravel(),
            "variance_share": np.repeat(variance_ratios, len(hours)),
        }
    )
    return tickers.sparkSession.createDataFrame(factors).select(
        "factor_no", hour_start(), "loading", "variance_share"
    )


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three market factors from the ticker history."""
    return compute_principal_components(read_tickers(spark, data_dir))
