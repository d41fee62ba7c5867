"""Streaming jobs that deduplicate readings and route late data to a side output."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from quotemill.frames import collect_calendar_values
from quotemill.functions.clock import HOUR_MS, epoch_day
from quotemill.functions.structs import alias_columns
from quotemill.functions.windows import preceding_window
from quotemill.operators.joins import lookup_join
from quotemill.operators.prices import IS_READING
from quotemill.schema import TABLE_SCHEMAS
from quotemill.sources.tables import read_tickers
from quotemill.storage.partitioned import PARTITION_COUNT_THRESHOLD, PartitionedTable
from quotemill.storage.versioned import VersionedTable
from quotemill.streaming.runtime import (
    StreamJob,
    assign_deliveries_by_hash,
    assign_deliveries_by_batch,
    replay,
)

ALLOWED_LATENESS_MS = 2 * HOUR_MS

_READING_SCHEMA = "symbol string, close_time bigint, last_id bigint, last_price string, quote_volume string, day bigint, epoch bigint"
_CUTOFF_SCHEMA = "batch_id string, newest_time bigint, cutoff_time bigint"
_ROUTED_SCHEMA = (
    f"{TABLE_SCHEMAS['tickers']}, reason string, route string, epoch bigint"
)


class UniqueReadings(StreamJob):
    """Appends each distinct reading exactly once, no matter how late its duplicates arrive.

    The output table serves as the deduplication state. `dropDuplicates` would keep a second copy in
    executor state indefinitely and would shuffle all duplicates of a reading to one task.
    """

    columns = ("symbol", "close_time", "last_id", "last_price", "quote_volume")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._readings = PartitionedTable(
            spark, f"{path}/readings", _READING_SCHEMA, ["day", "epoch"]
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        incoming = batch_df.filter(IS_READING).select(*self.columns, epoch_day())
        days = collect_calendar_values(incoming, "day")
        existing = self._readings.read(days).filter(col("epoch") < epoch)
        is_duplicate = [
            incoming[column].eqNullSafe(existing[column]) for column in self.columns
        ]
        new_readings = incoming.distinct().join(existing, is_duplicate, "left_anti")
        self._readings.write(
            new_readings.withColumn("epoch", lit(epoch)),
            clustered=len(days) <= PARTITION_COUNT_THRESHOLD,
        )

    def result(self) -> DataFrame:
        return self._readings.read().select(*self.columns)


class LateRouting(StreamJob):
    """Routes on-time rows to `route=main`, and rows that are late or have no event time to `route=side`.

    A batch's cutoff is two hours before the maximum event time of all earlier batches. Unlike Spark's
    watermark, it is computed per batch, so it does not depend on micro-batch boundaries.
    Batches must arrive complete and in order.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._cutoffs = VersionedTable(spark, f"{path}/cutoffs", _CUTOFF_SCHEMA)
        self._routed = PartitionedTable(
            spark, f"{path}/tickers", _ROUTED_SCHEMA, ["route", "epoch"]
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        event_times = batch_df.select(
            "batch_id", *alias_columns(newest_time="close_time", cutoff_time=lit(None))
        )
        self._cutoffs.merge(event_times, _with_cutoffs, epoch)
        reason = when(isnull("close_time"), "untimed").when(
            col("close_time") < col("cutoff_time"), "late"
        )
        routing = {
            "reason": reason,
            "route": when(reason.isNull(), "main").otherwise("side"),
            "epoch": lit(epoch),
        }
        self._routed.write(
            lookup_join(batch_df, self._cutoffs.read(), "batch_id").withColumns(
                routing
            ),
            clustered=True,
        )

    def main_table(self) -> DataFrame:
        """Return the rows that arrived on time."""
        return (
            self._routed.read()
            .filter("route = 'main'")
            .drop("reason", "route", "epoch")
        )

    def side_table(self) -> DataFrame:
        """Return the side output, with `reason` set to `late` or `untimed`."""
        return self._routed.read().filter("route = 'side'").drop("route", "epoch")

    def result(self) -> DataFrame:
        """Return each batch's cutoff and its counts of on-time, late and untimed rows."""
        counts = (
            self._routed.read()
            .groupBy("batch_id")
            .agg(
                count_if(col("route") == "main").alias("n_on_time"),
                count_if(col("reason") == "late").alias("n_late"),
                count_if(col("reason") == "untimed").alias("n_untimed"),
            )
        )
        return self._cutoffs.read().drop("newest_time").join(counts, "batch_id")


def _with_cutoffs(times: DataFrame) -> DataFrame:
    """Compute each batch's lateness cutoff. The unpartitioned window holds only one row per batch."""
    previous_max_time = F.max("newest_time").over(
        preceding_window(Window.orderBy("batch_id"))
    )
    batches = times.groupBy("batch_id").agg(F.max("newest_time").alias("newest_time"))
    return batches.withColumn("cutoff_time", previous_max_time - ALLOWED_LATENESS_MS)


def stream_unique_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history out of order and return the deduplicated readings."""
    return replay(
        UniqueReadings,
        read_tickers(spark, data_dir),
        assign_deliveries_by_hash("batch_id", "close_time"),
    )


def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history in batch order and count each batch's on-time, late and untimed rows."""
    tickers = read_tickers(spark, data_dir)
    return replay(LateRouting, tickers, assign_deliveries_by_batch(tickers))
