"""Alerts for pairs whose price has moved at least five percent since their last alert.

Each alert depends on the previous one, so a symbol's prices must be scanned sequentially. To limit
skew from hot symbols, each symbol-hour is first filtered independently, dropping points that cannot
trigger an alert for any anchor price. Such points never update the anchor, so the result is
unchanged. Only the few remaining candidates are scanned per symbol.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lag, lit, ln, max_by, when

from quotemill.functions.clock import epoch_hour
from quotemill.functions.windows import (
    symbol_window,
    preceding_window,
    cumulative_window,
)
from quotemill.operators.prices import get_priced_readings
from quotemill.sources.tables import read_tickers
from quotemill.storage.partitioned import PartitionedTable
from quotemill.storage.scratch import materialize, release
from quotemill.storage.versioned import VersionedTable
from quotemill.streaming.runtime import StreamJob, assign_deliveries_by_batch, replay

RISE, FALL = 1.05, 0.95

_ALERT_SCHEMA = (
    "symbol string, close_time bigint, batch_id string, direction string, "
    "anchor_price double, last_price double, epoch bigint"
)
_POINT_SCHEMA = (
    "symbol string, hour bigint, close_time bigint, batch_id string, price double"
)

# Log-price bands slightly narrower than the alert threshold, on two grids offset by half a band.
_BAND_WIDTH = 0.048
_GRID_SHIFTS = (0, 0.5)


class PriceAlerts(StreamJob):
    """Appends each alert exactly once and persists each symbol's anchor price across batches.

    Batches must arrive complete and in order. Points at or before the symbol's latest event time in
    earlier batches are skipped, so stale dumps do not trigger alerts.
    """

    columns = ("batch_id", "symbol", "close_time", "last_price")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._anchors = VersionedTable(
            spark, f"{path}/anchors", "symbol string, close_time bigint, price double"
        )
        self._alerts = PartitionedTable(
            spark, f"{path}/alerts", _ALERT_SCHEMA, ["epoch"]
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        if self._anchors.has_merged(epoch):
            return
        anchors = self._anchors.read()
        readings = get_priced_readings(batch_df, "batch_id", epoch_hour())
        updates = materialize(
            find_anchor_updates(_select_new_points(readings, anchors), anchors)
        )
        direction = when(col("price") > col("anchor_price"), "up").otherwise("down")
        alerts = updates.filter("anchor_price IS NOT NULL").withColumns(
            {"direction": direction, "epoch": lit(epoch)}
        )
        self._alerts.write(
            alerts.withColumnRenamed("price", "last_price"), clustered=True
        )
        self._anchors.commit(_get_latest_anchors(updates, readings), epoch)
        release(updates)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("epoch")


def find_anchor_updates(points: DataFrame, anchors: DataFrame) -> DataFrame:
    """Return the points that become their symbol's anchor, each with the previous `anchor_price`.

    A stored anchor has the timestamp of its symbol's last processed point, so it is scanned first.
    """
    candidates = filter_alert_candidates(
        points.select("symbol", "hour", "close_time", "batch_id", "price")
    )
    return (
        candidates.unionByName(anchors, allowMissingColumns=True)
        .repartition("symbol")
        .sortWithinPartitions("symbol", "close_time")
        .mapInArrow(_scan_anchor_updates, f"{_POINT_SCHEMA}, anchor_price double")
    )


def filter_alert_candidates(points: DataFrame) -> DataFrame:
    """Keep only new highs and lows in each run of consecutive same-band prices, per symbol and hour.

    A price between two earlier prices in its run cannot trigger an alert: either the anchor predates
    the run and both prices were within the threshold, or the anchor is in the same band. Prices that
    oscillate around a band boundary on one grid fall in the middle of a band on the other.
    """
    price = col("price")
    hour_window = Window.partitionBy("symbol", "hour").orderBy("close_time")
    candidates = points
    for shift in _GRID_SHIFTS:
        band = floor(ln(price) / _BAND_WIDTH + shift)
        preceding = preceding_window(
            Window.partitionBy("symbol", "hour", "stay").orderBy("close_time")
        )
        candidates = (
            candidates.withColumn("has_left_band", band != lag(band).over(hour_window))
            .withColumn(
                "stay", count_if("has_left_band").over(cumulative_window(hour_window))
            )
            .withColumn(
                "is_between",
                price.between(
                    F.min(price).over(preceding), F.max(price).over(preceding)
                ),
            )
            .filter("is_between IS NOT TRUE")
        )
    return candidates.select(*points.columns)


def _select_new_points(readings: DataFrame, anchors: DataFrame) -> DataFrame:
    """Deduplicate by symbol and time, keeping points past the symbol's high-water mark from earlier batches."""
    group_keys = ["symbol", "batch_id", "hour"]
    points = readings.groupBy(*group_keys, "close_time").agg(
        F.max("price").alias("price")
    )
    high_water_marks = (
        readings.groupBy(*group_keys)
        .agg(F.max("close_time").alias("close_time"))
        .unionByName(anchors.drop("price"), allowMissingColumns=True)
        .select(
            *group_keys,
            F.max("close_time")
            .over(preceding_window(symbol_window("batch_id", "hour")))
            .alias("horizon"),
        )
    )
    return points.join(high_water_marks, group_keys).filter(
        "horizon IS NULL OR close_time > horizon"
    )


def _get_latest_anchors(updates: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each symbol's latest anchor price with the timestamp of its latest reading."""
    return (
        updates.select(
            "symbol", "close_time", col("close_time").alias("moved_at"), "price"
        )
        .unionByName(readings.select("symbol", "close_time"), allowMissingColumns=True)
        .groupBy("symbol")
        .agg(
            F.max("close_time").alias("close_time"),
            max_by("price", "moved_at").alias("price"),
        )
    )


def _scan_anchor_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit each symbol's first point and every point at least five percent away from the previous anchor."""
    current_symbol, anchor = None, None
    for batch in batches:
        indices, previous_anchors = [], []
        points = zip(
            batch["symbol"].to_numpy(zero_copy_only=False),
            batch["price"].to_numpy().tolist(),
        )
        for index, (symbol, price) in enumerate(points):
            if symbol != current_symbol:
                current_symbol, anchor = symbol, None
            if anchor is None or not FALL < price / anchor < RISE:
                indices.append(index)
                previous_anchors.append(anchor)
                anchor = price
        updates = batch.take(pa.array(indices, pa.int64()))
        yield updates.append_column(
            "anchor_price", pa.array(previous_anchors, pa.float64())
        )


def stream_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history in batch order and return all alerts."""
    tickers = read_tickers(spark, data_dir)
    return replay(PriceAlerts, tickers, assign_deliveries_by_batch(tickers))
