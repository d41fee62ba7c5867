"""Window specs whose partition sizes are bounded by the number of time periods.

Use these on tables with one row per batch, or per symbol and hour or snapshot. Raw readings are
unbounded per symbol, so order them with `quotemill.operators.timeline` instead.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import col, lead, when

from quotemill.functions.batches import is_dump_batch


def symbol_window(*order_by: Column | str) -> WindowSpec:
    """Return a window partitioned by symbol and ordered by the given columns."""
    return Window.partitionBy("symbol").orderBy(*order_by)


def batch_window() -> WindowSpec:
    """Return a window ordered by batch id, with separate partitions for snapshot and dump batches."""
    return Window.partitionBy(is_dump_batch()).orderBy("batch_id")


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def lag_contiguous(column: str, period_col: str) -> Column:
    """Return the symbol's value in the previous period (hour or snapshot number), or null if there is a gap."""
    return _shift_contiguous(column, period_col, -1)


def lead_contiguous(column: str, period_col: str) -> Column:
    """Return the symbol's value in the next period, or null if there is a gap."""
    return _shift_contiguous(column, period_col, 1)


def _shift_contiguous(column: str, period_col: str, offset: int) -> Column:
    window = symbol_window(period_col)
    return when(
        lead(period_col, offset).over(window) == col(period_col) + offset,
        lead(column, offset).over(window),
    )
