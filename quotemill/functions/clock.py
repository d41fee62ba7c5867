"""UTC date and time helpers. All use epoch arithmetic, so they are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    lpad,
    pmod,
    timestamp_millis,
    try_divide,
    unix_micros,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_period(epoch_time: Column | str, period_length: int) -> Column:
    """Return the number of whole periods from the epoch to `epoch_time` (negative before 1970)."""
    return floor(try_divide(epoch_time, lit(period_length)))


def epoch_hour(epoch_ms: Column | str = "close_time") -> Column:
    """Convert epoch milliseconds to whole hours since the epoch, aliased as `hour`."""
    return epoch_period(epoch_ms, HOUR_MS).alias("hour")


def epoch_day(epoch_ms: Column | str = "close_time") -> Column:
    """Convert epoch milliseconds to whole days since the epoch, aliased as `day`."""
    return epoch_period(epoch_ms, DAY_MS).alias("day")


def hour_start() -> Column:
    """Convert the epoch hour in `hour` to its start timestamp, aliased as `hour_start`."""
    return timestamp_millis(col("hour") * HOUR_MS).alias("hour_start")


def trade_date() -> Column:
    """Convert the epoch day in `day` to a date, aliased as `trade_date`."""
    return date_from_unix_date(col("day").cast("int")).alias("trade_date")


def format_utc_timestamp(timestamp_col: str) -> Column:
    """Format a timestamp as `yyyy-MM-dd HH:mm:ss` in UTC. `date_format` would use the session time zone."""
    return expr(
        f"string(TIMESTAMP_NTZ '1970-01-01' + unix_seconds(`{timestamp_col}`) * INTERVAL 1 SECOND)"
    )


def format_microseconds(timestamp_col: str) -> Column:
    """Format a timestamp's microsecond component as six zero-padded digits."""
    return lpad(pmod(unix_micros(timestamp_col), 1_000_000), 6, "0")
