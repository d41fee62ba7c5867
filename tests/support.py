"""Test data builders and assertion helpers."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quotemill.schema import TABLE_SCHEMAS

HOUR_MS = 3_600_000
MIDNIGHT_MS = 1_709_251_200_000
FIRST_BATCH = "20240301_000000"
SECOND_BATCH = "20240301_010000"
THIRD_BATCH = "20240301_020000"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Build a DataFrame. `schema` is a DDL string or a table name in `TABLE_SCHEMAS`."""
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ticker(
    symbol: str | None, price, volume="1", batch_id: str = FIRST_BATCH, **extra_columns
) -> dict:
    """Build a `tickers` row. Price and volume are converted to strings, and omitted columns are null."""
    price, volume = (
        value if value is None else str(value) for value in (price, volume)
    )
    return {
        "batch_id": batch_id,
        "symbol": symbol,
        "last_price": price,
        "quote_volume": volume,
        **extra_columns,
    }


def make_payload(*symbols: str, price: str = "2") -> str:
    """Build a JSON array with one ticker per symbol."""
    return json.dumps(
        [
            {"symbol": symbol, "lastPrice": price, "quoteVolume": "7"}
            for symbol in symbols
        ]
    )


@contextmanager
def stopping_at(owner, method: str) -> Iterator[None]:
    """Patch a method to raise an error, and assert that the block fails with that error."""
    injected_error = RuntimeError("stopped by the test")
    with mock.patch.object(owner, method, side_effect=injected_error), pytest.raises(
        Exception, match=str(injected_error)
    ):
        yield


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as sorted tuples, with timestamps as naive UTC datetimes."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    columns = [
        column.cast("timestamp[us]") if pa.types.is_timestamp(column.type) else column
        for column in table
    ]
    return sorted(zip(*(column.to_pylist() for column in columns)), key=_sort_key)


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that two tables or lists of tuples match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        (
            sorted(rows, key=_sort_key)
            if isinstance(rows, list)
            else collect_sorted_rows(rows)
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"\n{actual_row}\n!=\n{expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    actual = actual_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _column_types(actual) == _column_types(expected)
    assert_same_rows(actual, expected)


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of each non-hidden file under a directory, for detecting rewrites."""
    files = (path for path in directory.rglob("[!._]*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def _column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, (float, int)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-13
        )
    return False


def _sort_key(row: tuple) -> tuple:
    """Sort by exactly compared columns first, so that floating-point error does not change the row order."""
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return (
        exact_values,
        [f"{value + 0:.6e}" for value in row if isinstance(value, float)],
        repr(row),
    )
