"""Exact quantiles for groups of any size.

Spark's built-in `percentile` holds a group's distinct values in one task's memory. Here, a first pass
uses a quantile sketch to find narrow brackets guaranteed to contain each large group's requested
percentiles. A second pass clamps values outside the brackets to their bounds. This preserves the
ordering and the percentiles while reducing the group to a small histogram before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    greatest,
    percentile_approx,
    when,
    zeroifnull,
)

from quotemill.functions.windows import cumulative_window
from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.operators.ranking import partition_by_range, with_running_totals
from quotemill.storage.scratch import materialize_with_metrics

ACCURACY = 2_000
MAX_VALUES_PER_TASK = 1_000_000

# The sketch's relative rank error is at most 1/accuracy. In a group of more than `accuracy` values,
# two more units of 1/accuracy cover the adjacent values used for interpolation.
_MARGIN_UNITS = 3


def compute_exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    percentiles: Mapping[str, int],
    aggregates: Sequence[Column] = (),
    interpolate: bool = True,
    accuracy: int = ACCURACY,
    max_values_per_task: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Return one row per group with the keys, `n_values`, any `aggregates` and a column for each of `percentiles`.

    With `interpolate`, percentile p is linearly interpolated at zero-based position p/100 * (n - 1).
    Otherwise it is the smallest value with at least p% of values at or below it (nearest rank).

    `df` is scanned twice. Keys must not be null; null values are ignored. `accuracy` controls the
    bracket width for large groups, and a group that still has more than `max_values_per_task` values
    is split across tasks. Neither setting affects the result.
    """
    margin = _MARGIN_UNITS / accuracy
    target_percents = sorted(set(percentiles.values()))
    bound_quantiles = [
        min(1.0, max(0.0, percent / 100 + sign * margin))
        for percent in target_percents
        for sign in (-1, 1)
    ]
    sketch = percentile_approx(value, bound_quantiles, accuracy).alias("edges")
    group_stats, metrics = materialize_with_metrics(
        df.groupBy(*keys).agg(count(value).alias("n_values"), *aggregates, sketch),
        largest=zeroifnull(F.max("n_values")),
    )

    brackets = prepare_lookup(
        group_stats.filter(col("n_values") > accuracy).select(*keys, "edges")
    )
    histogram = (
        lookup_join(df.select(*keys, value).dropna(), brackets, keys, "left")
        .groupBy(
            *keys, _clamp_to_brackets(col(value), len(target_percents)).alias("value")
        )
        .count()
    )
    if metrics["largest"] * 2 * margin * len(target_percents) <= max_values_per_task:
        window = cumulative_window(Window.partitionBy(*keys).orderBy("value"))
        cumulative = histogram.withColumn("n_up_to", F.sum("count").over(window))
        cumulative = cumulative.withColumn(
            "n_values", F.sum("count").over(Window.partitionBy(*keys))
        )
    else:
        cumulative = with_running_totals(
            partition_by_range(histogram, [*keys, "value"]),
            keys,
            ["value"],
            n_up_to="count",
        )
        cumulative = lookup_join(
            cumulative, group_stats.select(*keys, "n_values"), keys
        )

    percentile_fn = (
        _interpolated_percentile if interpolate else _nearest_rank_percentile
    )
    group_percentiles = cumulative.groupBy(*keys).agg(
        *(percentile_fn(percent).alias(name) for name, percent in percentiles.items())
    )
    return group_stats.drop("edges").join(group_percentiles, list(keys), "left")


def _clamp_to_brackets(value: Column, n_brackets: int) -> Column:
    """Clamp values outside all brackets to a bracket bound. Groups without brackets are unchanged."""
    bounds = col("edges")
    clamped = when(bounds.isNull(), value)
    for lower_index in range(0, 2 * n_brackets, 2):
        clamped = clamped.when(
            value <= bounds[lower_index + 1], greatest(value, bounds[lower_index])
        )
    return clamped.otherwise(bounds[2 * n_brackets - 1])


def _value_at(position: Column) -> Column:
    """Return an aggregate that selects the value at a zero-based position in a cumulative histogram."""
    return F.min(when(col("n_up_to") > position, col("value")))


def _nearest_rank_percentile(percent: int) -> Column:
    return _value_at(ceil(percent * col("n_values") / 100) - 1)


def _interpolated_percentile(percent: int) -> Column:
    scaled_position = percent * (col("n_values") - 1)
    lower = _value_at(floor(scaled_position / 100))
    upper = _value_at(ceil(scaled_position / 100))
    return lower + (upper - lower) * F.max(scaled_position % 100 / 100)
