"""Uniform random shuffling into exactly sized shards, using a hypergeometric communication matrix.

Implements Gustedt's method ("Randomized permutations in a coarse grained parallel environment", 2003).
Under a uniform permutation, the row counts that each partition sends to each shard follow a
multivariate hypergeometric distribution. Sampling those counts first lets each partition assign its rows
independently, so the data is shuffled once and no global sort is needed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    size,
    spark_partition_id,
    xxhash64,
)

from quotemill.llm.columns import text_or_empty, unpack_row, pack_row
from quotemill.llm.slots import with_random_slots
from quotemill.llm.tables import read_documents, store

N_SHARDS = 24

# The matrix is broadcast, so input partitions are coalesced as needed to keep it within this size.
MAX_MATRIX_CELLS = 2**21

# Storage size of a record, excluding its text.
RECORD_OVERHEAD_BYTES = 8


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a zero-based `shard` and a contiguous, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with the larger shards first, and every arrangement with
    those sizes is equally likely. The result is deterministic for a given seed and input partitions.

    Assignment does not depend on column values, so nulls, long texts and duplicates are treated like any
    other row, and duplicates cannot cause skew. Empty input produces empty output.
    """
    if not 1 <= n_shards <= MAX_MATRIX_CELLS:
        raise ValueError(f"n_shards must be from 1 to {MAX_MATRIX_CELLS}")
    permuted_df = store(
        _permute_locally(df.coalesce(MAX_MATRIX_CELLS // n_shards), seed)
    )
    shard = size(F.filter("shard_ends", lambda end: end <= col("position")))
    assigned_df = permuted_df.join(
        broadcast(_compute_shard_boundaries(permuted_df, n_shards, seed)), "sender"
    ).select(
        "row",
        shard.alias("shard"),
        xxhash64(lit(seed), "sender", "position").alias("second_draw"),
    )
    # Ranges are hash-partitioned. With few shards, each needs many ranges to keep partitions balanced.
    slotted_df = with_random_slots(
        assigned_df, "shard", col("second_draw"), ranges_per_partition=16
    )
    return unpack_row(slotted_df, "shard", "slot")


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_part: int = 100_000
) -> None:
    """Write shuffled rows to a new folder as `shard=S/part=P`. Reading a shard's parts in order gives slot order."""
    partitioned_df = sharded_df.withColumn(
        "part", expr(f"slot div {rows_per_part:d}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def sample_communication_matrix(
    sender_sizes: Sequence[int], n_shards: int, seed: int
) -> np.ndarray:
    """Sample the number of rows each source partition sends to each shard under a uniform permutation."""
    rng = np.random.default_rng(seed)
    n_unassigned = sum(sender_sizes)
    capacities = [
        n_unassigned // n_shards + (shard < n_unassigned % n_shards)
        for shard in range(n_shards)
    ]
    matrix = np.zeros((len(sender_sizes), n_shards), np.int64)
    for sender, n_rows in enumerate(sender_sizes):
        remaining_capacity, n_unassigned = n_unassigned, n_unassigned - n_rows
        for shard in range(n_shards):
            remaining_capacity -= capacities[shard]
            matrix[sender, shard] = n_assigned = _sample_hypergeometric(
                rng, capacities[shard], remaining_capacity, n_rows
            )
            capacities[shard] -= n_assigned
            n_rows -= n_assigned
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, n_good: int, n_bad: int, n_draws: int
) -> int:
    """Draw one value by inverse transform sampling. NumPy's sampler rejects populations of a billion or more.

    Counts more than `max_deviation` from the mean are omitted, as their probability is below double precision.
    """
    mean = n_draws * n_good // max(n_good + n_bad, 1)
    max_deviation = 10 * math.isqrt(mean) + 40
    lower = max(0, n_draws - n_bad, mean - max_deviation)
    upper = min(n_good, n_draws, mean + max_deviation)
    k = np.arange(lower, upper, dtype=np.float64)
    log_ratios = np.log(
        (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
    )
    log_weights = np.concatenate(([0], np.cumsum(log_ratios)))
    cumulative_weights = np.cumsum(np.exp(log_weights - log_weights.max()))
    return lower + int(
        np.searchsorted(cumulative_weights, rng.random() * cumulative_weights[-1])
    )


def _permute_locally(df: DataFrame, seed: int) -> DataFrame:
    """Return each `row` with its partition ID as `sender` and a random `position` within that partition."""
    keyed_df = df.select(
        pack_row(),
        xxhash64(lit(seed), monotonically_increasing_id()).alias("first_draw"),
    )
    # The low 33 bits of monotonically_increasing_id are the row index within the partition.
    position = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    return keyed_df.sortWithinPartitions("first_draw").select(
        "row", spark_partition_id().alias("sender"), position.alias("position")
    )


def _compute_shard_boundaries(
    permuted_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Return the exclusive end position of each shard's rows within each `sender` partition."""
    sender_sizes = dict(sorted(permuted_df.groupBy("sender").count().collect()))
    shard_ends = (
        sample_communication_matrix(list(sender_sizes.values()), n_shards, seed)
        .cumsum(axis=1)
        .tolist()
    )
    records_json = json.dumps(
        [
            {"sender": sender, "shard_ends": row}
            for sender, row in zip(sender_sizes, shard_ends)
        ]
    )
    matrix = from_json(
        lit(records_json), "array<struct<sender: int, shard_ends: array<bigint>>>"
    )
    return permuted_df.sparkSession.range(1, numPartitions=1).select(inline(matrix))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot across 24 shards balanced by row count, with its size and checksum."""
    sharded_df = shuffle_into_shards(
        read_documents(spark, data_dir).select("doc_id", "text"), N_SHARDS
    )
    return sharded_df.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
