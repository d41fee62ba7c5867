"""Tests that sketch and Bloom filter estimates stay within their error bounds."""

import math

from quotemill.operators import sql
from quotemill.operators.membership import ReadingBloomFilter
from quotemill.plans import sketches
from tests.support import (
    FIRST_BATCH,
    SECOND_BATCH,
    assert_same_rows,
    make_df,
    make_ticker,
)


def test_adding_existing_batch_overwrites_its_sketch(spark, tmp_path):
    sketch_store = sketches.DistinctSketches(spark, str(tmp_path))
    sketch_store.add(
        make_df(
            spark,
            "tickers",
            [
                make_ticker("A", 1),
                make_ticker("B", 1),
                make_ticker("", 1, batch_id=SECOND_BATCH),
            ],
        )
    )
    sketch_store.add(make_df(spark, "tickers", [make_ticker("A", 1, close_time=1)]))
    assert_same_rows(
        sketch_store.rollup().filter("grain = 'all'"), [("all", "all", 2, 2, 1)]
    )


def test_finds_heavy_hitters_when_symbols_outnumber_counters(spark):
    skew_clauses = "WHEN id % 3 = 0 THEN 'HOT' WHEN id % 99 = 1 THEN '' WHEN id % 201 = 2 THEN 'MILD'"
    symbol_expr = f"CASE {skew_clauses} ELSE string(id) END AS symbol"
    skewed_df = spark.range(199_000).selectExpr(
        f"'{FIRST_BATCH}' AS batch_id", symbol_expr
    )
    heavy_hitters_df = sketches.find_heavy_hitter_symbols(
        skewed_df.union(
            make_df(spark, "batch_id string, symbol string", [(FIRST_BATCH, None)])
        )
    )
    exact_counts = {"HOT": 66_334, "": 2_011}
    assert {(row.symbol, row.n_day_rows) for row in heavy_hitters_df.collect()} == {
        (symbol, 199_000) for symbol in exact_counts
    }
    assert all(
        abs(row.approx_rows - exact_counts[row.symbol]) <= 0.0025 * 199_000
        for row in heavy_hitters_df.collect()
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tmp_path):
    readings_df = spark.range(100_000).selectExpr(
        "string(id % 100) AS symbol", "id AS close_time"
    )
    bloom_filter = ReadingBloomFilter.build(
        readings_df.filter("close_time < 50000"), f"{tmp_path}/filter"
    )
    hit_counts = (
        bloom_filter.probe(readings_df)
        .filter("maybe_known")
        .selectExpr("count_if(close_time < 50000)", "count(*)")
        .first()
    )
    assert hit_counts[0] == 50_000
    assert hit_counts[1] < 50_050
