"""Numeric parsing helpers. Invalid strings yield null regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit


def number(column: str) -> Column:
    """Parse a string as a double, ignoring padding, preserving NaN and infinities, and normalizing -0 to 0."""
    return expr(f"try_cast(`{column}` AS double) + 0D")


def finite(column: str) -> Column:
    """Parse a string like `number`, but return null for NaN and infinities.

    Modulo infinity leaves finite values unchanged and maps the rest to NaN. This parses the string
    only once, unlike a separate check and cast.
    """
    return expr(
        f"nanvl(try_cast(`{column}` AS double) % double('Infinity'), NULL) + 0D"
    )


def finite_columns(*columns: str) -> list[Column]:
    """Parse each column as a finite double, preserving its name."""
    return [finite(column).alias(column) for column in columns]


def is_finite(column: str) -> Column:
    """Check whether a double is neither NaN nor infinite. Relies on Spark ordering NaN above infinity."""
    return expr(f"abs(`{column}`) < double('Infinity')")


def clip(value: Column | str, bound: float) -> Column:
    """Clip a non-null value to the range `[-bound, bound]`."""
    return greatest(lit(-bound), least(value, lit(bound)))
