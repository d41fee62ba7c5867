"""Skew-tolerant joins between a fact table and a lookup table with few rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from quotemill.storage.scratch import materialize

HOT_KEY_FRACTION = 0.002
MIN_SALT_BUCKETS = 64


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `facts` to `lookup` without shuffling all rows of a hot key to one task.

    `how` is `inner`, `left`, `left_semi` or `left_anti`. The lookup is broadcast only if its size
    is within the session's broadcast threshold. Otherwise, keys holding more than `HOT_KEY_FRACTION`
    of the fact rows are salted, and only their lookup rows are replicated across salt buckets.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), join_keys, how)
    return _salted_join(facts, lookup, join_keys, how)


def prepare_lookup(summary: DataFrame) -> DataFrame:
    """Prepare a small summary of a large table for `lookup_join`.

    Spark estimates the size of an aggregate or a filter from its input. If that estimate rules out
    a broadcast, the summary is materialized so that its actual size determines the join strategy.
    """
    return summary if fits_broadcast(summary) else materialize(summary)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def _salted_join(
    facts: DataFrame, lookup: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*join_keys)
    hot_key_hashes = facts.select(key_hash.alias("key_hash")).freqItems(
        ["key_hash"], HOT_KEY_FRACTION
    )
    is_hot_key = key_hash.isin(hot_key_hashes.first()[0])

    n_salt_buckets = max(
        MIN_SALT_BUCKETS,
        int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    # Salting by partition id spreads even identical rows and is deterministic across task retries.
    fact_salt = when(is_hot_key, spark_partition_id() % n_salt_buckets).otherwise(0)
    lookup_salt = explode(
        sequence(lit(0), when(is_hot_key, n_salt_buckets - 1).otherwise(0))
    )
    joined = facts.withColumn("_salt", fact_salt).join(
        lookup.withColumn("_salt", lookup_salt), [*join_keys, "_salt"], how
    )
    return joined.drop("_salt")
