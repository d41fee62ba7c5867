"""Batch id helpers. Ids are `yyyyMMdd_HHmmss` in UTC for full snapshots, with a suffix for dump batches."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, endswith, lit, rlike, substring, translate

from quotemill.functions.clock import format_utc_timestamp
from quotemill.schema import DUMP_SUFFIX

_BATCH_ID_PATTERN = f"[0-9]{{8}}_[0-9]{{6}}(?:{DUMP_SUFFIX})?"


def is_batch_name(name: str) -> bool:
    """Check whether a folder name is a valid batch id."""
    return re.fullmatch(_BATCH_ID_PATTERN, name) is not None


def is_batch_id(column: str) -> Column:
    """Check whether the column value is a valid batch id."""
    return rlike(column, lit(rf"\A{_BATCH_ID_PATTERN}\z"))


def is_dump_batch(column: str = "batch_id") -> Column:
    """Check whether the batch id has the dump suffix."""
    return endswith(column, lit(DUMP_SUFFIX))


def batch_day() -> Column:
    """Extract the `yyyyMMdd` prefix of `batch_id`, aliased as `batch_day`."""
    return substring("batch_id", 1, 8).alias("batch_day")


def batch_id_at(timestamp_col: str, suffix: str = "") -> Column:
    """Build a `batch_id` column from a timestamp, truncating fractional seconds."""
    return concat(
        translate(format_utc_timestamp(timestamp_col), " -:", "_"), lit(suffix)
    ).alias("batch_id")


def batch_date_at(timestamp_col: str) -> Column:
    """Format a timestamp's UTC date as `yyyy-MM-dd`."""
    return substring(format_utc_timestamp(timestamp_col), 1, 10)
