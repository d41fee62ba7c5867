"""Shared DataFrame utilities."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from quotemill.errors import JobError

# More than a century of hourly batches.
MAX_CALENDAR_VALUES = 1_000_000


def collect_calendar_values(rows: DataFrame, key: Column | str) -> list:
    """Collect the sorted distinct values of a time-based key, such as batch, run or day.

    The cardinality of these keys is independent of market size, so they are safe to collect to the driver.
    Raises `JobError` above `MAX_CALENDAR_VALUES` distinct values to avoid running out of memory.
    """
    distinct_rows = rows.select(key).distinct().take(MAX_CALENDAR_VALUES + 1)
    if len(distinct_rows) > MAX_CALENDAR_VALUES:
        raise JobError(f"{key} has more than {MAX_CALENDAR_VALUES} different values")
    return sorted(row[0] for row in distinct_rows)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def session_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply Spark settings for the duration of a `with` block, skipping any already set on the session."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)


def to_struct_type(schema: str | StructType) -> StructType:
    """Parse a DDL string into a StructType, or return an existing StructType unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in to_struct_type(schema)
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)
