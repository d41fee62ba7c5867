"""Split a history into consecutive ranges for incremental loading or replay."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame

from quotemill.frames import collect_calendar_values

NUM_INCREMENTS = 3


def build_range_predicates(
    df: DataFrame, key: Column, count: int = NUM_INCREMENTS
) -> list[Column]:
    """Return up to `count` ordered range predicates covering the values of `key`, a batch id or a day."""
    values = collect_calendar_values(df, key)
    boundaries = sorted({len(values) * i // count for i in range(count + 1)})
    return [
        key.between(values[start], values[end - 1])
        for start, end in pairwise(boundaries)
    ]
