"""Tests that the operators for large or skewed groups match their naive single-task equivalents."""

import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, lit, nullif, rank, spark_partition_id

from quotemill.operators.joins import lookup_join
from quotemill.operators.quantiles import compute_exact_percentiles
from quotemill.operators.ranking import (
    partition_by_range,
    with_row_number,
    with_running_totals,
)
from quotemill.operators.sampling import draw_stratified_sample
from quotemill.operators.timeline import (
    HOT_KEY_MIN_ROWS,
    asof_join,
    split_by_series_length,
    compute_rolling_stats,
    with_lag_lead,
)
from quotemill.plans import sql
from quotemill.storage.partitioned import repartition_for_write
from tests.support import HOUR_MS, assert_same_rows, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

POINT_SCHEMA = "symbol string, close_time bigint, price double"


@pytest.fixture
def skewed(spark):
    """Return a 16-partition DataFrame in which one hot key holds 75% of the rows."""
    return spark.range(0, 4_000, 1, 16).selectExpr(
        "IF(id % 4 > 0, -1, id % 50) AS key", "id"
    )


@pytest.fixture
def points():
    """Return dense, sparse and single-point series, with timestamps on both sides of the epoch and hour boundaries."""
    rng = random.Random(1)
    timestamps = {
        "crowded": {rng.randrange(-3 * HOUR_MS, 5 * HOUR_MS) for _ in range(150)}
        | {-HOUR_MS, 0, HOUR_MS - 1, HOUR_MS, 3 * HOUR_MS},
        "sparse": {rng.randrange(-20, 40) * HOUR_MS // 2 for _ in range(20)},
        "lone": {7},
    }
    return [
        (symbol, ts, 1e6 + rng.random())
        for symbol in timestamps
        for ts in sorted(timestamps[symbol])
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    facts_df = skewed.withColumn("key", nullif("key", lit(0)))
    lookup_df = make_df(
        spark,
        "key bigint, label string",
        [(-1, "hot"), (-1, "twice"), (2, "cold"), (None, "none")],
    )
    assert_same_rows(
        lookup_join(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_distributed_across_partitions(spark, skewed, settings):
    settings({"spark.sql.shuffle.partitions": 16})
    joined_df = lookup_join(skewed, spark.range(-1, 50).toDF("key"), "key").select(
        spark_partition_id()
    )
    ranges_df = partition_by_range(skewed, ["key", "id"]).select("_range")
    for partition_ids_df in (joined_df, ranges_df):
        assert max(Counter(collect_sorted_rows(partition_ids_df)).values()) < 1_000


def test_hot_partition_is_written_by_multiple_tasks(skewed):
    key_task_pairs = set(
        collect_sorted_rows(
            repartition_for_write(skewed, ["key"]).select("key", spark_partition_id())
        )
    )
    assert sum(key == -1 for key, _ in key_task_pairs) > 1


def test_row_numbers_and_running_totals_match_window_functions(skewed):
    window = Window.partitionBy("key").orderBy(desc("id"))
    assert_same_rows(
        with_row_number(skewed, ["key"], [desc("id")], "n"),
        skewed.withColumn("n", rank().over(window)),
    )
    totals_df = with_running_totals(
        partition_by_range(skewed, ["key", desc("id")]),
        ["key"],
        [desc("id")],
        total="id",
    )
    assert_same_rows(totals_df, skewed.withColumn("total", F.sum("id").over(window)))


@pytest.mark.parametrize("interpolate", [True, False])
@pytest.mark.parametrize("max_values_per_task", [10, 10_000])
def test_percentiles_are_exact_regardless_of_per_task_limit(
    spark, interpolate, max_values_per_task
):
    rng = np.random.default_rng(2)
    groups = {
        "wide": rng.lognormal(0, 4, 3_001),
        "tied": rng.integers(-3, 4, 2_000) / 2,
        "one": np.array([5.0]),
    }
    rows = [
        ("void", None),
        *((name, value) for name, values in groups.items() for value in values),
    ]
    percents = {f"p{percent}": percent for percent in (1, 49, 50, 99, 100)}

    def compute_expected_percentiles(values: np.ndarray) -> list[float]:
        if interpolate:
            return np.percentile(values, list(percents.values())).tolist()
        return [
            sorted(values.tolist())[math.ceil(percent * len(values) / 100) - 1]
            for percent in percents.values()
        ]

    values_df = make_df(spark, "name string, value double", rows).repartition(5)
    options = {
        "interpolate": interpolate,
        "accuracy": 100,
        "max_values_per_task": max_values_per_task,
    }
    assert_same_rows(
        compute_exact_percentiles(values_df, ["name"], "value", percents, **options),
        [
            ("void", 0, *[None] * 5),
            *(
                (name, len(values), *compute_expected_percentiles(values))
                for name, values in groups.items()
            ),
        ],
    )


def test_lag_lead_matches_window_functions_across_hours_and_gaps(spark, points):
    offset_specs = {
        "before": ("price", -1),
        "third_before": ("close_time", -3),
        "second_after": ("price", 2),
    }
    series_df = make_df(spark, POINT_SCHEMA, points)
    window = Window.partitionBy("symbol").orderBy("close_time")
    expected_columns = {
        name: lead(*spec).over(window) for name, spec in offset_specs.items()
    }
    assert_same_rows(
        with_lag_lead(series_df, offset_specs), series_df.withColumns(expected_columns)
    )


@pytest.mark.parametrize(
    ("within_ms", "delay_ms"),
    [(0, HOUR_MS), (HOUR_MS // 3, 1), (2 * HOUR_MS, HOUR_MS // 2)],
)
def test_asof_join_matches_latest_row_within_tolerance(
    spark, points, within_ms, delay_ms
):
    def find_expected_match(symbol: str, ts: int) -> int | None:
        candidates = (
            right_ts
            for right_symbol, right_ts, _ in points
            if right_symbol == symbol and 0 <= ts - delay_ms - right_ts <= within_ms
        )
        return max(candidates, default=None)

    series_df = make_df(spark, POINT_SCHEMA, points)
    matched_df = asof_join(series_df, series_df, "symbol", within_ms, delay_ms)
    assert_same_rows(
        matched_df.select(
            "symbol", "close_time", col("match.close_time").alias("found")
        ),
        [(symbol, ts, find_expected_match(symbol, ts)) for symbol, ts, _ in points],
    )


def test_rolling_stats_are_numerically_stable_for_large_values(spark, points):
    def compute_expected_stats(symbol: str, end_ts: int) -> tuple:
        prices = [
            price
            for row_symbol, ts, price in points
            if row_symbol == symbol and end_ts - 4 * HOUR_MS < ts <= end_ts
        ]
        sum_squared_deviations = statistics.pvariance(prices) * len(prices)
        return (
            len(prices),
            statistics.mean(prices),
            sum_squared_deviations,
            min(prices),
            max(prices),
        )

    stats_df = compute_rolling_stats(
        make_df(spark, POINT_SCHEMA, points), "price", hours=4
    )
    assert_same_rows(
        stats_df,
        [(*point, *compute_expected_stats(*point[:2])) for point in points],
        tolerance=1e-7,
    )


@pytest.mark.parametrize("hours", [1, 4])
def test_rolling_stats_match_for_clustered_and_unclustered_input(spark, points, hours):
    edge_case_rows = [
        (None, 0, 1.0),
        ("", -1, 2.0),
        ("", None, 3.0),
        ("", 0, None),
        ("", 1, 4.0),
        ("", hours * HOUR_MS - 1, 5.0),
    ]
    series_df = make_df(spark, POINT_SCHEMA, [*points, *edge_case_rows])
    clustered_stats_df = compute_rolling_stats(
        series_df.repartition("symbol"), "price", hours, clustered=True
    )
    assert_same_rows(
        clustered_stats_df,
        compute_rolling_stats(series_df, "price", hours),
        tolerance=1e-7,
    )


def test_series_is_classified_as_long_only_if_it_skews_a_partition(spark):
    uniform_df = spark.range(100 * (HOT_KEY_MIN_ROWS + 1)).selectExpr(
        "string(id % 100) AS symbol"
    )
    hot_keys_df = spark.range(20 * HOT_KEY_MIN_ROWS).selectExpr(
        "IF(id % 2 = 0, 'FLOOD', NULL) AS symbol"
    )
    short_df, long_df = split_by_series_length(uniform_df.union(hot_keys_df))
    assert_same_rows(
        short_df.groupBy("symbol").count(), uniform_df.groupBy("symbol").count()
    )
    assert_same_rows(
        long_df.groupBy("symbol").count(), hot_keys_df.groupBy("symbol").count()
    )


@pytest.mark.parametrize(
    ("n_partitions", "n_rows", "n_tasks"),
    [(3, 10**6, 6), (20, 10**6, 40), (200, 100, 1)],
)
def test_short_series_parallelism_scales_with_shuffle_partitions_and_input_size(
    spark, settings, n_partitions, n_rows, n_tasks
):
    settings({"spark.sql.shuffle.partitions": n_partitions})
    short_df, _ = split_by_series_length(
        spark.range(n_rows).selectExpr("string(id % 1000) AS symbol")
    )
    assert short_df.rdd.getNumPartitions() == n_tasks


def test_stratified_sample_has_exact_size_keeps_duplicate_ratio_and_ignores_row_order(
    spark,
):
    rows = (
        [("big", None)] * 1_000
        + [("big", value) for value in range(2_001)]
        + [("tiny", 1)]
    )
    sample = collect_sorted_rows(
        draw_stratified_sample(
            make_df(spark, "batch string, value bigint", rows), "batch", one_in=20
        )
    )

    assert Counter((batch, weight) for batch, _, weight in sample) == {
        ("big", 3_001 / 151): 151,
        ("tiny", 1.0): 1,
    }
    sample_counts = Counter(row[:2] for row in sample)
    assert sample_counts <= Counter(rows)
    assert sample_counts["big", None] in (50, 51)
    reordered_df = make_df(spark, "batch string, value bigint", rows[::-1]).repartition(
        7
    )
    assert (
        collect_sorted_rows(draw_stratified_sample(reordered_df, "batch", one_in=20))
        == sample
    )
