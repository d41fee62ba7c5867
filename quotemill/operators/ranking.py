"""Ranks and running totals within groups that may be far too large for one task.

Each group is split into consecutive ranges, numbered in the `_range` column. Each range is processed
independently and then offset by the totals of its group's preceding ranges. Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from quotemill.functions.windows import preceding_window, cumulative_window
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.storage.scratch import materialize


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in `list_rank`.

    Spark applies the limit in every task before the shuffle, so at most `k` rows per task and group
    are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("list_rank", row_number).filter(col("list_rank") <= k)


def partition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort rows into evenly sized range partitions, adding `_range` and a `_serial` that increments within each.

    Range bounds are sampled, so the result is materialized to keep them stable for downstream steps.
    Rows should be unique on `order_by`, because ties go to the same partition.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    return materialize(partitioned.withColumns(position_cols))


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like `row_number`, without requiring a group to fit in one task."""
    partitioned = partition_by_range(df, [*keys, *order_by])
    range_keys = [*keys, "_range"]
    offsets = (
        partitioned.groupBy(*range_keys)
        .agg(count("*").alias("n_rows"), F.min("_serial").alias("first_serial"))
        .select(
            *range_keys,
            (_sum_preceding_ranges("n_rows", keys) - col("first_serial")).alias(
                "_shift"
            ),
        )
    )
    row_number = col("_serial") + col("_shift") + 1
    return lookup_join(partitioned, prepare_lookup(offsets), range_keys).select(
        *df.columns, row_number.alias(output_col)
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **totals: str
) -> DataFrame:
    """Add running sums per group, ordered by `order_by`. `totals` maps output columns to input columns.

    `df` must have a `_range` column, as added by `partition_by_range`. It takes precedence over `order_by`.
    """
    range_keys = [*keys, "_range"]
    offsets = (
        df.groupBy(*range_keys)
        .agg(*(F.sum(input_col).alias(name) for name, input_col in totals.items()))
        .select(
            *range_keys,
            *(_sum_preceding_ranges(name, keys).alias(name) for name in totals),
        )
    )
    window = cumulative_window(Window.partitionBy(*range_keys).orderBy(*order_by))
    running_sums = {
        name: col(name) + F.sum(input_col).over(window)
        for name, input_col in totals.items()
    }
    return (
        df.join(offsets, range_keys).withColumns(running_sums).drop("_range", "_serial")
    )


def _sum_preceding_ranges(column: str, keys: Sequence[str]) -> Column:
    """Sum `column` over the group's preceding ranges. Expects one row per group and range."""
    return coalesce(
        F.sum(column).over(
            preceding_window(Window.partitionBy(*keys).orderBy("_range"))
        ),
        lit(0),
    )
