"""Helpers for storing hourly series as array columns and processing them with NumPy on executors.

A series has one value per hour, so its length is bounded by the time range, not a symbol's row count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, collect_list, collect_set, sort_array

from quotemill.functions.structs import alias_columns, make_struct
from quotemill.storage.scratch import materialize, materialize_with_metrics, release


def collect_hourly_series(hourly: DataFrame, value: Column | str) -> DataFrame:
    """Return one row per symbol with `hours` and `values` arrays, sorted by hour."""
    series = sort_array(collect_list(make_struct(hour="hour", value=value))).alias(
        "series"
    )
    return (
        hourly.groupBy("symbol")
        .agg(series)
        .select("symbol", *alias_columns(hours="series.hour", values="series.value"))
    )


def build_hourly_vectors(
    hourly: DataFrame, value: Column | str
) -> tuple[DataFrame, list[int]]:
    """Return a dense `vector` per symbol over all observed hours (0 where missing), and the sorted hours."""
    materialized, metrics = materialize_with_metrics(
        hourly, hours=sort_array(collect_set("hour"))
    )
    all_hours = np.array(metrics["hours"], np.int64)

    @arrow_udf("array<double>")
    def densify(hours: pa.Array, values: pa.Array) -> pa.Array:
        matrix = np.zeros((len(hours), len(all_hours)))
        rows = np.repeat(np.arange(len(hours)), hours.value_lengths())
        matrix[rows, np.searchsorted(all_hours, hours.flatten())] = values.flatten()
        return matrix_to_lists(matrix)

    vectors = materialize(
        collect_hourly_series(materialized, value).select(
            "symbol", densify("hours", "values").alias("vector")
        )
    )
    release(materialized)
    return vectors, metrics["hours"]


class RaggedArray:
    """Variable-length series in one flat array, for recurrences vectorised across series."""

    def __init__(self, lists: pa.ListArray):
        self.values = lists.flatten().to_numpy()
        self.lengths = lists.value_lengths().to_numpy()
        self.starts = np.cumsum(self.lengths) - self.lengths

    def steps(self, start: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each position from `start`, yield the indices of the series that reach it and its offsets in `values`."""
        for position in range(start, self.lengths.max(initial=0)):
            series_indices = np.flatnonzero(self.lengths > position)
            yield series_indices, self.starts[series_indices] + position

    def regroup(self, values: pa.Array) -> pa.ListArray:
        """Split a flat array into lists matching the original series lengths."""
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(values)).astype(np.int32), values
        )


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to a NumPy matrix with one row per list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a NumPy matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())
