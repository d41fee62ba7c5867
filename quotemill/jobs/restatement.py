"""Hourly price bars that are restated when dumps contain late-arriving readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    isnull,
    least,
    struct,
    when,
)

from quotemill.functions.clock import epoch_day, epoch_hour, hour_start
from quotemill.operators.prices import latest_value, get_priced_readings
from quotemill.operators.records import parse_ticker_records
from quotemill.sources.inbox import validate_dumps
from quotemill.sources.tables import read_table, read_tickers
from quotemill.storage.scratch import materialize_with_metrics, release, scratch_path
from quotemill.storage.versioned import VersionedTable

_SCHEMA = "symbol string, hour bigint, high_price double, low_price double, close_time bigint, close_price double, day bigint"
_PRICE_COLUMNS = ("high_price", "low_price", "close_price")


class HourlyBars:
    """High, low and close prices per symbol and hour, partitioned by day.

    Each bar stores its close time, so late-arriving readings can be merged idempotently
    without rereading the history.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(spark, path, _SCHEMA, by="day")

    def load(self, tickers: DataFrame) -> None:
        """Merge readings into the bars without returning the changes."""
        self.table.merge(_readings_to_bars(tickers), _merge_bars)

    def restate(self, late_tickers: DataFrame) -> DataFrame:
        """Upsert bars from late-arriving readings, and return those that are new or whose prices changed.

        Only day partitions with late readings are read, and only those that change are rewritten.
        """
        distinct_days = collect_set("day")
        late_bars, late_stats = materialize_with_metrics(
            _merge_bars(_readings_to_bars(late_tickers)), days=distinct_days
        )
        changed_bars, change_stats = materialize_with_metrics(
            _get_changed_bars(late_bars, self.table.read(late_stats["days"])),
            days=distinct_days,
        )
        release(late_bars)
        if change_stats["days"]:
            unchanged_bars = self.table.read(change_stats["days"]).join(
                changed_bars, ["symbol", "hour"], "left_anti"
            )
            self.table.commit(
                unchanged_bars.unionByName(changed_bars.drop("old")),
                partitions=change_stats["days"],
            )
        return changed_bars.filter(_has_changed(*_PRICE_COLUMNS)).select(
            "symbol",
            hour_start(),
            when(isnull("old"), "insert").otherwise("update").alias("change_kind"),
            *_PRICE_COLUMNS,
            col("old.close_price").alias("old_close"),
        )


def _readings_to_bars(tickers: DataFrame) -> DataFrame:
    """Convert each reading to a bar whose high, low and close all equal its price."""
    readings = get_priced_readings(tickers, epoch_day(), epoch_hour())
    return readings.withColumns(dict.fromkeys(_PRICE_COLUMNS, col("price"))).drop(
        "price"
    )


def _merge_bars(bars: DataFrame) -> DataFrame:
    return bars.groupBy("symbol", "hour", "day").agg(
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.max("close_time").alias("close_time"),
        latest_value("close_price").alias("close_price"),
    )


def _get_changed_bars(late_bars: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Merge late and stored bars and return the new or changed ones, with the previous values in `old`."""
    old_bars = stored_bars.select(
        "symbol", "hour", struct("close_time", *_PRICE_COLUMNS).alias("old")
    )
    latest_close = greatest(
        struct("close_time", "close_price"), struct("old.close_time", "old.close_price")
    )
    merged_columns = {
        "high_price": greatest("high_price", "old.high_price"),
        "low_price": least("low_price", "old.low_price"),
        "close_time": latest_close.close_time,
        "close_price": latest_close.close_price,
    }
    return (
        late_bars.join(old_bars, ["symbol", "hour"], "left")
        .withColumns(merged_columns)
        .filter(_has_changed("close_time", *_PRICE_COLUMNS))
    )


def _has_changed(*columns: str) -> Column:
    return struct(*columns) != struct(*(f"old.{column}" for column in columns))


def late_dump_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load hourly bars from the history, merge the recorded dumps, and return the bars that changed."""
    bars = HourlyBars(spark, scratch_path(spark, "hourly-bars"))
    bars.load(read_tickers(spark, data_dir))
    return bars.restate(
        parse_ticker_records(validate_dumps(read_table(spark, data_dir, "json_dumps")))
    )
