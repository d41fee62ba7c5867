"""Sketch-based approximations and sampling for queries that do not need exact results."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from quotemill.functions.batches import batch_day
from quotemill.functions.numbers import finite
from quotemill.functions.structs import explode_rows
from quotemill.operators.joins import lookup_join
from quotemill.operators.membership import ReadingBloomFilter
from quotemill.operators.prices import IS_READING
from quotemill.operators.records import parse_ticker_records
from quotemill.operators.sampling import draw_stratified_sample
from quotemill.sources.inbox import validate_dumps
from quotemill.sources.tables import read_pairs, read_table, read_tickers
from quotemill.storage.scratch import scratch_path
from quotemill.storage.versioned import VersionedTable

# 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
_LOG2_REGISTERS = 14


class DistinctSketches:
    """A table of HyperLogLog sketches of distinct symbols and readings, with one row per batch."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark,
            path,
            "batch_id string, n_rows bigint, symbols binary, readings binary",
        )

    def add(self, tickers: DataFrame) -> None:
        """Build sketches and upsert them by `batch_id`. `tickers` must contain complete batches."""
        new_sketches = tickers.groupBy("batch_id").agg(
            count("*").alias("n_rows"),
            _distinct_sketch(isnotnull("symbol"), "symbol").alias("symbols"),
            _distinct_sketch(expr(IS_READING), "symbol", "close_time").alias(
                "readings"
            ),
        )
        self._table.commit(
            new_sketches.union(
                self._table.read().join(new_sketches, "batch_id", "left_anti")
            )
        )

    def rollup(self) -> DataFrame:
        """Estimate distinct counts at each `grain` (batch, day, all) using only the stored sketches."""
        periods = explode_rows(
            {"grain": lit("batch"), "period_id": "batch_id"},
            {"grain": lit("day"), "period_id": batch_day()},
            {"grain": lit("all"), "period_id": lit("all")},
        )
        return (
            self._table.read()
            .select("*", periods)
            .groupBy("grain", "period_id")
            .agg(
                F.sum("n_rows").alias("n_rows"),
                hll_sketch_estimate(hll_union_agg("symbols")).alias("approx_symbols"),
                hll_sketch_estimate(hll_union_agg("readings")).alias("approx_readings"),
            )
        )


def _distinct_sketch(condition: Column, *columns: str) -> Column:
    """Build an HLL sketch of `columns` where `condition` holds, hashing first because HLL ignores empty strings."""
    return hll_sketch_agg(when(condition, xxhash64(*columns)), _LOG2_REGISTERS)


def estimate_volume_quantiles(
    tickers: DataFrame,
    pairs: DataFrame,
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate volume percentiles per quote asset, with a relative rank error of at most 1/`accuracy`."""
    volumes = tickers.select("symbol", finite("quote_volume").alias("volume"))
    estimates = percentile_approx(
        "volume", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        lookup_join(volumes, pairs.select("symbol", "quote_asset"), "symbol")
        .groupBy("quote_asset")
        .agg(count("volume").alias("n_values"), estimates.alias("approx_volume"))
        .withColumn("pct", lit(list(percentiles)))
        .select("quote_asset", "n_values", inline(arrays_zip("pct", "approx_volume")))
        .select("quote_asset", "pct", "n_values", "approx_volume")
    )


def find_heavy_hitter_symbols(tickers: DataFrame, support: float = 0.01) -> DataFrame:
    """Return all symbols whose share of a day's rows exceeds `support`, and none below half of `support`.

    A frequent-items sketch with 100/`support` counters has an error below 4% of `support`, so a
    cutoff of 0.75 * `support` leaves a margin for both guarantees.
    """
    most_frequent = expr(
        f"approx_top_k(symbol, {math.ceil(2 / support)}, {math.ceil(100 / support)})"
    )
    return (
        tickers.filter("symbol IS NOT NULL")
        .groupBy(batch_day())
        .agg(count("*").alias("n_day_rows"), most_frequent.alias("top"))
        .select("batch_day", inline("top").alias("symbol", "approx_rows"), "n_day_rows")
        .filter(col("approx_rows") >= 0.75 * support * col("n_day_rows"))
    )


def estimate_dump_overlap(
    dumps: DataFrame, bloom_filter: ReadingBloomFilter
) -> DataFrame:
    """Count each valid dump's records with a complete reading key, and how many may already be in the history."""
    records = parse_ticker_records(validate_dumps(dumps), "dump_id").select(
        "dump_id", "symbol", "close_time"
    )
    return (
        bloom_filter.probe(records)
        .groupBy("dump_id")
        .agg(
            count_if(expr(IS_READING)).alias("n_keyed"),
            count_if("maybe_known").alias("n_maybe_known"),
        )
    )


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pair and reading counts in the ticker history per batch, per day and overall."""
    sketches = DistinctSketches(spark, scratch_path(spark, "distinct-sketches"))
    sketches.add(read_tickers(spark, data_dir))
    return sketches.rollup()


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate volume quantiles per quote asset for setting liquidity thresholds."""
    return estimate_volume_quantiles(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )


def approx_flooding_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter symbols that account for more than 1% of a day's rows."""
    return find_heavy_hitter_symbols(read_tickers(spark, data_dir))


def approx_dump_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored dump's overlap with the ticker history using a Bloom filter."""
    bloom_filter = ReadingBloomFilter.build(
        read_tickers(spark, data_dir), scratch_path(spark, "readings")
    )
    return estimate_dump_overlap(
        read_table(spark, data_dir, "json_dumps"), bloom_filter
    )


def dashboard_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, weighted 5% sample, stratified by batch."""
    tickers = read_tickers(spark, data_dir).select(
        "batch_id",
        "symbol",
        "close_time",
        "last_price",
        "quote_volume",
        "price_change_percent",
    )
    return draw_stratified_sample(tickers, "batch_id", one_in=20)
