"""Tumbling, sliding and session windows that accept late data indefinitely.

Each micro-batch stores partial aggregates for only its own rows, so its cost depends on its size,
not on how late the rows are. Partial aggregates are merged on read and periodically compacted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    timestamp_millis,
)

from quotemill.functions.clock import (
    MINUTE_MS,
    epoch_day,
    epoch_hour,
    hour_start,
    epoch_period,
)
from quotemill.functions.numbers import finite
from quotemill.functions.structs import alias_columns, make_struct
from quotemill.functions.windows import (
    symbol_window,
    preceding_window,
    cumulative_window,
)
from quotemill.operators.joins import lookup_join
from quotemill.operators.prices import IS_READING, get_priced_readings
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.versioned import AccumulatingTable
from quotemill.streaming.runtime import StreamJob, assign_deliveries_by_hash, replay

CANDLE_MS = 15 * MINUTE_MS
SENTIMENT_WINDOW_HOURS = 6
SESSION_GAP_MS = 90 * MINUTE_MS

_CANDLE_SCHEMA = (
    "day bigint, symbol string, start_ms bigint, high_price double, low_price double, n_rows bigint, "
    "open struct<earliness: bigint, price: double>, close struct<close_time: bigint, price: double>"
)
_SENTIMENT_SCHEMA = (
    "hour bigint, quote_asset string, n_rows bigint, n_rising bigint, n_falling bigint, "
    "min_change double, max_change double, day bigint"
)
_SESSION_SCHEMA = (
    "symbol string, start_time bigint, end_time bigint, n_rows bigint, day bigint"
)


class LiveCandles(StreamJob):
    """Maintains 15-minute OHLC candles per symbol.

    Each candle stores the timestamps of its open and close so that late readings can be merged into it.
    """

    columns = ("symbol", "close_time", "last_price")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._candles = AccumulatingTable(
            spark, f"{path}/candles", _CANDLE_SCHEMA, _merge_candles, by="day"
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        partials = get_priced_readings(batch_df).select(
            epoch_day(),
            "symbol",
            (epoch_period("close_time", CANDLE_MS) * CANDLE_MS).alias("start_ms"),
            *alias_columns(high_price="price", low_price="price", n_rows=lit(1)),
            make_struct(earliness=-col("close_time"), price="price").alias("open"),
            struct("close_time", "price").alias("close"),
        )
        self._candles.add(_merge_candles(partials), epoch)

    def result(self) -> DataFrame:
        return self._candles.combined().select(
            "symbol",
            timestamp_millis("start_ms").alias("window_start"),
            col("open.price").alias("open_price"),
            "high_price",
            "low_price",
            col("close.price").alias("close_price"),
            "n_rows",
        )


def _merge_candles(candles: DataFrame) -> DataFrame:
    return candles.groupBy("symbol", "start_ms", "day").agg(
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("n_rows").alias("n_rows"),
        F.max("open").alias("open"),
        F.max("close").alias("close"),
    )


class MarketMood(StreamJob):
    """Counts rising and falling readings per quote asset in six-hour windows that slide hourly.

    Readings are pre-aggregated by hour, so only the hourly aggregates are exploded into six windows.
    """

    columns = ("symbol", "close_time", "price_change_percent")

    def __init__(self, spark: SparkSession, path: str, pairs: DataFrame):
        super().__init__(spark, path)
        self._pairs = pairs.select("symbol", "quote_asset")
        self._windows = AccumulatingTable(
            spark,
            f"{path}/windows",
            _SENTIMENT_SCHEMA,
            _merge_sentiment_aggregates,
            by="day",
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        change = col("change")
        hour = col("hour")
        timestamped = batch_df.filter("close_time IS NOT NULL")
        changes = timestamped.select(
            "symbol", epoch_hour(), finite("price_change_percent").alias("change")
        )
        sentiment = lookup_join(
            changes.filter(change.isNotNull()), self._pairs, "symbol", "left"
        ).select(
            "hour",
            "quote_asset",
            *alias_columns(
                n_rows=lit(1),
                n_rising=(change > 0).cast("int"),
                n_falling=(change < 0).cast("int"),
            ),
            *alias_columns(min_change=change, max_change=change),
        )
        partials = _merge_sentiment_aggregates(sentiment).withColumn(
            "hour", explode(sequence(hour - (SENTIMENT_WINDOW_HOURS - 1), hour))
        )
        self._windows.add(_merge_sentiment_aggregates(partials), epoch)

    def result(self) -> DataFrame:
        return (
            self._windows.combined()
            .select(hour_start().alias("window_start"), "*")
            .drop("hour", "day")
        )


def _merge_sentiment_aggregates(moods: DataFrame) -> DataFrame:
    return moods.groupBy("hour", "quote_asset").agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "n_rising", "n_falling")),
        F.min("min_change").alias("min_change"),
        F.max("max_change").alias("max_change"),
        epoch_period("hour", 24).alias("day"),
    )


class FeedSessions(StreamJob):
    """Sessionizes each symbol's readings, starting a new session after a gap of more than 90 minutes.

    Partial sessions are partitioned by end day, so one session may span several partitions.
    """

    columns = ("symbol", "close_time")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._sessions = AccumulatingTable(
            spark, f"{path}/sessions", _SESSION_SCHEMA, _merge_sessions, by="day"
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        # Pre-aggregate into buckets as wide as the session gap; readings in one bucket always share a session.
        partials = (
            batch_df.filter(IS_READING)
            .groupBy("symbol", epoch_period("close_time", SESSION_GAP_MS))
            .agg(
                F.min("close_time").alias("start_time"),
                F.max("close_time").alias("end_time"),
                count("*").alias("n_rows"),
            )
        )
        self._sessions.add(_merge_sessions(partials), epoch)

    def result(self) -> DataFrame:
        return self._sessions.combined().drop("session", "day")


def _merge_sessions(stretches: DataFrame) -> DataFrame:
    window = symbol_window("start_time")
    gap = col("start_time") - F.max("end_time").over(preceding_window(window))
    return (
        stretches.withColumn("follows_gap", gap > SESSION_GAP_MS)
        .withColumn("session", count_if("follows_gap").over(cumulative_window(window)))
        .groupBy("symbol", "session")
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select("*", epoch_day("end_time"))
    )


def stream_live_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history out of order and return the final 15-minute candles."""
    return replay(
        LiveCandles,
        read_tickers(spark, data_dir),
        assign_deliveries_by_hash("batch_id", "close_time"),
    )


def stream_market_mood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history out of order and return each quote asset's six-hour sentiment windows."""
    tickers = read_tickers(spark, data_dir)
    pairs = read_pairs(spark, data_dir)
    return replay(
        MarketMood,
        tickers,
        assign_deliveries_by_hash("batch_id", "close_time"),
        pairs=pairs,
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the history out of order and return each pair's sessions."""
    return replay(
        FeedSessions,
        read_tickers(spark, data_dir),
        assign_deliveries_by_hash("batch_id", "close_time"),
    )
