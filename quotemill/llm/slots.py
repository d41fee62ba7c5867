"""Random row numbering within very large groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod

from quotemill.operators.ranking import with_running_totals


def with_random_slots(
    df: DataFrame, group_col: str, random_key: Column, ranges_per_partition: int = 1
) -> DataFrame:
    """Add `slot`, a zero-based row number within each group, ordered by a 64-bit `random_key` per row.

    The key also salts each group into `ranges_per_partition` ranges per shuffle partition, so no single task
    processes a whole group. `df` is read twice, once only for counts, so it should be materialized.
    """
    n_ranges = ranges_per_partition * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted_df = df.withColumns(
        {"_draw": random_key, "_range": pmod(random_key, lit(n_ranges)), "slot": lit(1)}
    )
    numbered_df = with_running_totals(
        salted_df, [group_col], ["_draw"], n_so_far="slot"
    )
    return numbered_df.withColumn("slot", col("n_so_far") - 1).drop("_draw", "n_so_far")
