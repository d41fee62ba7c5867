"""Helpers for building structs and rows from named values. As in Spark, strings are treated as column names."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, stack, struct


def alias_columns(**values: Column | str) -> list[Column]:
    """Return each value as a column aliased to its keyword name."""
    return [
        (col(value) if isinstance(value, str) else value).alias(name)
        for name, value in values.items()
    ]


def make_struct(**fields: Column | str) -> Column:
    """Build a struct from the given fields. Structs are compared field by field, with nulls ordered first."""
    return struct(*alias_columns(**fields))


def explode_rows(*rows: Mapping[str, Column | str]) -> Column:
    """Expand each input row into one row per mapping of column names to values."""
    column_names = list(rows[0])
    return stack(
        lit(len(rows)), *(row[name] for row in rows for name in column_names)
    ).alias(*column_names)
