"""K-means clustering of pairs by activity, spread and price movement, for dashboard filters."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_if,
    floor,
    from_json,
    isnotnull,
    lit,
    ln,
    stddev_pop,
    transform,
    when,
    zeroifnull,
)

from quotemill.errors import ConvergenceError
from quotemill.functions.numbers import finite_columns
from quotemill.functions.structs import make_struct
from quotemill.operators.ranking import with_row_number
from quotemill.sources.tables import read_tickers
from quotemill.storage.folders import Folder
from quotemill.storage.scratch import materialize, scratch_path

FEATURES = ("activity", "spread", "movement")
CONVERGENCE_THRESHOLD = 0.01
MAX_ITERATIONS = 200


def build_liquidity_features(tickers: DataFrame) -> DataFrame:
    """Compute per-symbol means of log trade count, log relative spread and absolute 24-hour change."""
    bid, ask = col("bid_price"), col("ask_price")
    return (
        tickers.filter("symbol IS NOT NULL AND trade_count > 0")
        .select(
            "symbol",
            "trade_count",
            *finite_columns("bid_price", "ask_price", "price_change_percent"),
        )
        .filter((bid > 0) & (bid < ask) & isnotnull("price_change_percent"))
        .groupBy("symbol")
        .agg(
            avg(ln("trade_count")).alias("activity"),
            avg(ln((ask - bid) / ask)).alias("spread"),
            avg(F.abs("price_change_percent")).alias("movement"),
        )
    )


@dataclass(frozen=True)
class ClusterModel:
    """A k-means model holding feature scaling parameters and centroids in standardised units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    def point(self) -> Column:
        """Return the standardised features as an array column."""
        return array(
            *(
                (col(name) - mean) * scale
                for name, mean, scale in zip(FEATURES, self.means, self.scales)
            )
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the `cluster_id` of the nearest centroid."""
        return features.withColumn(
            "cluster_id", _nearest_centroid(self.point(), _matrix_literal(self.centres))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as JSON in a new directory."""
        Folder(spark, path).write_text("segments.json", json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ClusterModel:
        """Load a model written by `save`."""
        return cls(**json.loads(Folder(spark, path).read_text("segments.json")))


def fit_clusters(features: DataFrame, k: int = 6) -> ClusterModel:
    """Run k-means from `k` equal-sized activity tiers until at most 1% of symbols would be reassigned.

    MLlib's k-means does not accept initial centroids. Initialising from the tiers makes the result
    reproducible and never worse than the tiers, since no iteration increases the sum of squares.
    """
    n_symbols, model = _fit_single_cluster(features)
    if n_symbols == 0:
        return model
    point = col("point")
    points = with_row_number(features, [], ["activity", "symbol"], "place").select(
        "place", model.point().alias("point")
    )
    tier = floor((col("place") - 1) * k / n_symbols)
    centroids, _ = _compute_centroids(
        points.withColumns({"group": tier, "group_before": tier})
    )

    # `centroids` are the means of the clusters `model` assigns. One pass checks convergence and updates them.
    assignments = {
        "group": _nearest_centroid(point, col("centres")),
        "group_before": _nearest_centroid(point, col("centres_before")),
    }
    for iteration in range(MAX_ITERATIONS):
        centroid_columns = {
            "centres": _matrix_literal(centroids),
            "centres_before": _matrix_literal(model.centres),
        }
        next_centroids, n_reassigned = _compute_centroids(
            points.withColumns(centroid_columns).withColumns(assignments)
        )
        if iteration > 0 and n_reassigned <= CONVERGENCE_THRESHOLD * n_symbols:
            return model
        model = replace(model, centres=centroids)
        centroids = next_centroids
    raise ConvergenceError(f"k-means did not settle in {MAX_ITERATIONS} iterations")


def _fit_single_cluster(features: DataFrame) -> tuple[int, ClusterModel]:
    """Return the symbol count and a model with fitted feature scaling and one centroid at the mean."""

    def scale_factor(name: str) -> Column:
        # Means of equal values can differ by floating-point error, which must not count as variance.
        stddev = stddev_pop(name)
        return when(stddev > 1e-12 * F.abs(avg(name)), 1 / stddev).otherwise(0.0)

    means = array(*(zeroifnull(avg(name)) for name in FEATURES))
    n_symbols, *scaling = features.agg(
        count("*"), means, array(*map(scale_factor, FEATURES))
    ).first()
    return n_symbols, ClusterModel(*scaling, centres=[[0.0] * len(FEATURES)])


def _compute_centroids(points: DataFrame) -> tuple[list[list[float]], int]:
    """Return the centroid of each `group` and the number of points reassigned from `group_before`."""
    centroid = array(*(avg(col("point")[axis]) for axis in range(len(FEATURES)))).alias(
        "centre"
    )
    n_reassigned = count_if(col("group") != col("group_before")).alias("n_moved")
    clusters = sorted(points.groupBy("group").agg(centroid, n_reassigned).collect())
    return [cluster.centre for cluster in clusters], sum(
        cluster.n_moved for cluster in clusters
    )


def _nearest_centroid(point: Column, centroids: Column) -> Column:
    """Return the index of the nearest centroid, breaking ties by lowest index."""

    def squared_distance(centroid: Column, index: Column) -> Column:
        return make_struct(
            squared=sum(
                (point[axis] - centroid[axis]) ** 2 for axis in range(len(FEATURES))
            ),
            number=index,
        )

    return array_min(transform(centroids, squared_distance)).number


def _matrix_literal(rows: list[list[float]]) -> Column:
    return from_json(lit(json.dumps(rows)), "array<array<double>>")


def pair_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a six-cluster model, then assign every pair using the reloaded model."""
    features = materialize(build_liquidity_features(read_tickers(spark, data_dir)))
    path = scratch_path(spark, "segments")
    fit_clusters(features).save(spark, path)
    return ClusterModel.load(spark, path).assign(features)
