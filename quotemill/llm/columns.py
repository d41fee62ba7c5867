"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    sha2,
    substring,
    transform,
    unhex,
)


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def digest(value: Column | str) -> Column:
    """Return the SHA-256 hash of a string or binary column, truncated to 128 bits."""
    return unhex(substring(sha2(value, 256), 1, 32))


def document_key() -> Column:
    """Return a join key hashed from `doc_id` and `text`. Identical texts with different ids get different keys."""
    return digest(concat_ws("", "doc_id", lit(":"), "text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    Spark would otherwise re-evaluate it for every element processed by a lambda inside `body`.
    """
    return transform(array(value), lambda x: body(x))[0]


def pack_row() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Expand the `row` struct into columns and append `result_cols`, replacing fields of the same name."""
    result_names = {name.lower() for name in result_cols}
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_names
    ]
    return df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing existing columns of the same name."""
    packed_df = df.select(pack_row(), struct.alias("added"))
    return unpack_row(
        packed_df.select("row", "added.*"), *packed_df.schema["added"].dataType.names
    )
