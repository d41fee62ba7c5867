"""Time-series operations for skewed data, where one key may be too large for a single task.

All operations take *points*: rows unique by key and `close_time` (epoch milliseconds). An hourly
bucket therefore holds at most 3.6 million points per key, however hot the key is. Work is partitioned
by key and hour, and only a few rows per hour are shuffled to the task that combines a key's buckets.
`split_by_series_length` determines up front, from raw rows, which series are long enough to need this.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.functions.clock import HOUR_MS, epoch_period
from quotemill.functions.structs import explode_rows, make_struct
from quotemill.functions.windows import preceding_window, cumulative_window

# A key is hot if its row count exceeds both this fraction of an average shuffle partition and this minimum.
HOT_KEY_FRACTION = 0.05
HOT_KEY_MIN_ROWS = 10_000


def split_by_series_length(
    df: DataFrame, key: str = "symbol"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into short series, repartitioned by `key`, and long series (hot keys), left unshuffled.

    Triggers a Spark job to count rows per key. There are at most 1 / `HOT_KEY_FRACTION` hot keys per
    shuffle partition, and only their hashes are collected to the driver.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(key)
    key_counts = df.groupBy(key_hash.alias("key_hash")).count()
    threshold = key_counts.select(
        greatest(
            F.sum("count") / n_partitions * HOT_KEY_FRACTION, lit(HOT_KEY_MIN_ROWS)
        )
    ).scalar()
    flagged_keys = key_counts.withColumn(
        "long_key", when(col("count") > threshold, col("key_hash"))
    )
    n_rows, hot_key_hashes = flagged_keys.select(
        zeroifnull(F.sum("count")), collect_list("long_key")
    ).first()

    # Partitioning by key is more skewed than by hour, so double the partition count unless the input is small.
    n_tasks = min(2 * n_partitions, n_rows // HOT_KEY_MIN_ROWS + 1)
    is_hot_key = key_hash.isin(hot_key_hashes)
    return df.filter(~is_hot_key).repartition(n_tasks, key), df.filter(is_hot_key)


def with_lag_lead(
    points: DataFrame, offset_specs: Mapping[str, tuple[str, int]], key: str = "symbol"
) -> DataFrame:
    """Add `lag` and `lead` columns per key, regardless of the time gap between points.

    `offset_specs` maps each new column to a non-null source column and a row offset: -1 for the
    previous point, 1 for the next. The new column is null where no such point exists.
    """

    def build_offset_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(source, offset).over(window)
            for name, (source, offset) in offset_specs.items()
        }

    max_offset = max(abs(offset) for _, offset in offset_specs.values())
    hour_window = Window.partitionBy(key, "_hour").orderBy("close_time")
    is_interior = lag("_hour", max_offset).over(hour_window) == lead(
        "_hour", max_offset
    ).over(hour_window)
    # Points near an hour boundary share one window partition per key. Interior points are already resolved.
    boundary_window = Window.partitionBy(key, "_interior_of").orderBy("close_time")
    return (
        points.withColumn("_hour", _hour_bucket("close_time"))
        .withColumns(
            {
                **build_offset_columns(hour_window),
                "_interior_of": when(is_interior, col("_hour")),
            }
        )
        .withColumns(
            {
                name: coalesce(name, value)
                for name, value in build_offset_columns(boundary_window).items()
            }
        )
        .drop("_hour", "_interior_of")
    )


def asof_join(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    tolerance_ms: int,
    delay_ms: int = 0,
) -> DataFrame:
    """As-of join each probe to the latest history row with the same key that is at least `delay_ms` older.

    Adds `match`, a struct of the history's non-key columns. It is null if no row falls within
    `tolerance_ms` before the delayed probe time. Both inputs must be unique by key and `close_time`.
    """
    candidates = history.select(
        key,
        col("close_time").alias("_at"),
        struct(*history.drop(key).columns).alias("match"),
    )
    candidates = candidates.withColumn("_hour", _hour_bucket("_at"))
    fill_hours = sequence(
        col("_hour") + 1, col("_hour") + max(1, math.ceil(tolerance_ms / HOUR_MS))
    )
    forward_filled = (
        candidates.groupBy(key, "_hour")
        .agg(F.max("_at").alias("_at"), max_by("match", "_at").alias("match"))
        .withColumn("_hour", explode(fill_hours))
    )
    lookup_time = col("close_time") - delay_ms
    tagged_probes = probes.withColumns(
        {"_at": lookup_time, "_hour": _hour_bucket(lookup_time), "_asks": lit(True)}
    )
    hour_window = Window.partitionBy(key, "_hour").orderBy(
        "_at", asc_nulls_first("_asks")
    )
    is_within_tolerance = col("_at") - col("match.close_time") <= tolerance_ms
    return (
        tagged_probes.unionByName(
            candidates.unionByName(forward_filled), allowMissingColumns=True
        )
        .withColumn(
            "match",
            last("match", ignorenulls=True).over(cumulative_window(hour_window)),
        )
        .filter("_asks")
        .select(*probes.columns, when(is_within_tolerance, col("match")).alias("match"))
    )


def compute_rolling_stats(
    points: DataFrame,
    value_col: str,
    hours: int,
    key: str = "symbol",
    clustered: bool = False,
) -> DataFrame:
    """Compute per-key rolling statistics over the `hours` ending at each point, excluding the window start.

    Returns the key, time and value with `n`, `mean`, `m2` (the sum of squared deviations), `low` and
    `high`. A sliding frame would rescan the whole window for every point. Instead, time is bucketed
    into periods of the window's length, and each point gets a copy (`_echo`) shifted one period later.
    A point's window then consists of the originals up to it and the shifted copies after it in its
    period. Both are cumulative aggregates, computed within the point's hour and over the period's
    other hours.

    Set `clustered` when the points are already partitioned by `key` to get the same result without a shuffle.
    """
    original_and_shifted = explode_rows(
        {"close_time": "close_time", "_own": value_col, "_echo": lit(None)},
        {
            "close_time": col("close_time") + hours * HOUR_MS,
            "_own": lit(None),
            "_echo": value_col,
        },
    )
    expanded = points.select(key, original_and_shifted).withColumn(
        "_hour", _hour_bucket("close_time")
    )
    partials = (
        _aggregate_window_parts_by_period(expanded, key, hours)
        if clustered
        else _aggregate_window_parts_by_hour(expanded, key, hours)
    )
    return (
        partials.withColumn("ends", _merge_moments(col("head"), col("tail")))
        .withColumn("window", _merge_moments(col("ends"), col("body")))
        .select(key, "close_time", col("_own").alias(value_col), "window.*")
    )


def _hour_bucket(epoch_ms: Column | str) -> Column:
    """Return a non-nullable epoch hour, so joins on it add no null filter to one branch and prevent scan reuse."""
    return coalesce(epoch_period(epoch_ms, HOUR_MS), lit(0))


def _aggregate_window_parts_by_hour(
    expanded: DataFrame, key: str, hours: int
) -> DataFrame:
    """Add each point's `head`, `tail` and `body` partial aggregates, distributing a key's hours across tasks."""
    hour_window = cumulative_window(Window.partitionBy(key, "_hour"))
    return (
        expanded.join(_aggregate_window_body(expanded, key, hours), [key, "_hour"])
        .withColumn(
            "tail", _moments("_echo", hour_window.orderBy(*_reverse_time_order()))
        )
        .filter("_own IS NOT NULL")
        .withColumn("head", _moments("_own", hour_window.orderBy("close_time")))
    )


def _aggregate_window_parts_by_period(
    expanded: DataFrame, key: str, hours: int
) -> DataFrame:
    """Add the `head`, `tail` and `body` partial aggregates in one backward and one forward pass per period.

    An hour's totals are the cumulative aggregates at its last row. `_countdown` numbers the hours in
    reverse, so that both windows of the backward pass share one sort.
    """
    period_window = preceding_window(Window.partitionBy(key, "_period"))
    backward_window = Window.partitionBy(key, "_period", "_countdown").orderBy(
        *_reverse_time_order()
    )
    forward_window = Window.partitionBy(key, "_period", "_hour").orderBy("close_time")
    return (
        expanded.filter(isnotnull(key))
        .withColumns(
            {"_period": epoch_period("_hour", hours), "_countdown": -col("_hour")}
        )
        .withColumns(
            {
                "tail": _moments("_echo", cumulative_window(backward_window)),
                "_next": lead("_hour").over(backward_window),
            }
        )
        .withColumn("echo", when(isnull("_next"), col("tail")))
        .withColumn(
            "later",
            _merge_moments_over_window(
                col("echo"), period_window.orderBy("_countdown", *_reverse_time_order())
            ),
        )
        .filter("_own IS NOT NULL")
        .withColumns(
            {
                "head": _moments("_own", cumulative_window(forward_window)),
                "_next": lead("_hour").over(forward_window),
            }
        )
        .withColumn("own", when(isnull("_next"), col("head")))
        .withColumn(
            "sooner",
            _merge_moments_over_window(
                col("own"), period_window.orderBy("_hour", "close_time")
            ),
        )
        .withColumn("body", _merge_moments(col("sooner"), col("later")))
    )


def _reverse_time_order() -> list[Column]:
    """Sort by time descending. On ties the original comes first, as the shifted copy is just outside its window."""
    return [desc("close_time"), asc_nulls_first("_echo")]


def _aggregate_window_body(expanded: DataFrame, key: str, hours: int) -> DataFrame:
    """For each hour with points, aggregate its period's earlier originals and later shifted copies into `body`."""
    period_window = preceding_window(Window.partitionBy(key, "_period"))
    return (
        expanded.groupBy(key, "_hour")
        .agg(_moments("_own").alias("own"), _moments("_echo").alias("echo"))
        .withColumn("_period", epoch_period("_hour", hours))
        .withColumn(
            "later",
            _merge_moments_over_window(
                col("echo"), period_window.orderBy(desc("_hour"))
            ),
        )
        .filter("own.n > 0")
        .withColumn(
            "sooner",
            _merge_moments_over_window(col("own"), period_window.orderBy("_hour")),
        )
        .select(key, "_hour", _merge_moments(col("sooner"), col("later")).alias("body"))
    )


def _moments(value_col: str, window: WindowSpec | None = None) -> Column:
    aggregates = [
        agg_func(value_col) for agg_func in (count, avg, var_pop, F.min, F.max)
    ]
    n, mean, variance, low, high = (
        (aggregate.over(window) for aggregate in aggregates) if window else aggregates
    )
    return make_struct(n=n, mean=mean, m2=variance * n, low=low, high=high)


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge the moments of two sets, avoiding the catastrophic cancellation of a sum of squares."""
    n = left.n + right.n
    delta = right.mean - left.mean
    merged = make_struct(
        n=n,
        mean=left.mean + delta * right.n / n,
        m2=left.m2 + right.m2 + delta * delta * left.n * right.n / n,
        low=least(left.low, right.low),
        high=greatest(left.high, right.high),
    )
    return (
        when((left.n > 0) & (right.n > 0), merged)
        .when(left.n > 0, left)
        .otherwise(right)
    )


def _merge_moments_over_window(moments: Column, window: WindowSpec) -> Column:
    """Merge all partial moments in a window frame."""

    def window_agg(agg_func: Callable[..., Column], *columns: Column) -> Column:
        return agg_func(*columns).over(window)

    n = window_agg(F.sum, moments.n)
    mean = try_divide(window_agg(F.sum, moments.n * moments.mean), n)
    # Spark has no weighted variance. Derive it for the partial means from two covariances, which is equally stable.
    between_group_term = window_agg(
        covar_pop, moments.n * moments.mean, moments.mean
    ) - mean * window_agg(covar_pop, moments.n, moments.mean)
    m2 = window_agg(F.sum, moments.m2) + window_agg(count, moments.mean) * greatest(
        between_group_term, lit(0.0)
    )
    return make_struct(
        n=n,
        mean=mean,
        m2=m2,
        low=window_agg(F.min, moments.low),
        high=window_agg(F.max, moments.high),
    )
