"""Deterministic sampling with exact sample sizes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from quotemill.operators.joins import lookup_join, prepare_lookup
from quotemill.operators.ranking import with_running_totals

RANGES_PER_STRATUM = 1_024
COPIES_PER_TASK = 100_000


def draw_stratified_sample(
    df: DataFrame, stratum_col: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Sample k = ceil(n / `one_in`) rows from each stratum of n rows and add their sampling `weight`.

    Uses systematic sampling: rows are ordered by content hash and every (n/k)-th is selected, starting
    at a hashed offset. Each row is equally likely, duplicates are separate candidates, and input order
    does not matter. Duplicates are collapsed into one row with a count until the final step.
    """
    row_hash = xxhash64(*df.columns, lit(seed))
    deduplicated = (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .withColumns({"_range": pmod(row_hash, RANGES_PER_STRATUM), "_lot": row_hash})
    )
    cumulative = with_running_totals(
        deduplicated, [stratum_col], ["_lot", *df.columns], _up_to="_copies"
    )
    stratum_sizes = df.groupBy(stratum_col).agg(count("*").alias("_size"))

    stratum_size = col("_size")
    running_count = col("_up_to")
    sample_size = ceil(stratum_size / one_in)
    offset = pmod(xxhash64(stratum_col, lit(seed)), stratum_size)

    def count_sampled(prefix_length: Column) -> Column:
        # Cast to decimal because the product can overflow a 64-bit integer.
        return call_function(
            "div",
            prefix_length.cast("decimal(18)") * sample_size.cast("decimal(18)")
            + offset,
            stratum_size,
        )

    sample_counts = lookup_join(
        cumulative, prepare_lookup(stratum_sizes), stratum_col
    ).select(
        *df.columns,
        (stratum_size / sample_size).alias("weight"),
        (
            count_sampled(running_count) - count_sampled(running_count - col("_copies"))
        ).alias("_times"),
    )
    return _replicate_rows(sample_counts.filter("_times > 0"))


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Emit `_times` copies of each row, splitting large counts across tasks."""
    n_copies = col("_times")
    chunk_size = lit(COPIES_PER_TASK)
    return (
        df.withColumn("_done", explode(sequence(lit(0), n_copies - 1, chunk_size)))
        .repartition(*df.columns, "_done")
        .withColumn(
            "_copy",
            explode(sequence(lit(1), least(n_copies - col("_done"), chunk_size))),
        )
        .drop("_times", "_done", "_copy")
    )
