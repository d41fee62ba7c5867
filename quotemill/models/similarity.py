"""Approximate nearest neighbour search on hourly returns, avoiding an all-pairs comparison.

Symbols are sorted by their nearest randomly sampled pivots and split into blocks of bounded size.
Only symbols in the same block are compared. Each set of pivots gives a different ordering, and
orderings are added until the results for a validation sample are close enough to its exact
neighbours. Sampled symbols are never pivots, since pivots get the best matches and would bias the check.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, floor, lit, sqrt, xxhash64

from quotemill.frames import create_empty_df
from quotemill.models.arrays import lists_to_matrix, build_hourly_vectors
from quotemill.operators.prices import compute_hourly_returns
from quotemill.operators.ranking import with_row_number, top_k
from quotemill.sources.tables import read_tickers
from quotemill.storage.scratch import materialize, release

log = logging.getLogger(__name__)

MAX_BLOCK_SIZE = 2_048
SAMPLE_SIZE = 512
MAX_PIVOTS = 1_024
MAX_ORDERINGS_PER_PASS = 32

_CODE_LENGTH = 6
_MATCH_SCHEMA = "symbol string, neighbour string, similarity double"


def find_similar_pairs(
    tickers: DataFrame, k: int = 5, min_returns: int = 24, tolerance: float = 0.03
) -> DataFrame:
    """Find each symbol's `k` nearest neighbours by cosine similarity of hourly returns.

    Similarities are exact but neighbours are approximate: the search continues until the validation
    sample's mean similarity is within `tolerance` of the exact result.
    """
    log_return = col("log_return")
    by_symbol = Window.partitionBy("symbol")
    returns = (
        compute_hourly_returns(tickers)
        .withColumns(
            {
                "n_returns": count("*").over(by_symbol),
                "norm": sqrt(F.sum(log_return**2).over(by_symbol)),
            }
        )
        .filter((col("n_returns") >= min_returns) & (col("norm") > 0))
    )
    vectors, _ = build_hourly_vectors(returns, log_return / col("norm"))
    neighbours = find_nearest_neighbours(vectors, k, tolerance)
    release(vectors)
    return neighbours.select("symbol", "list_rank", "neighbour", "similarity")


def find_nearest_neighbours(vectors: DataFrame, k: int, tolerance: float) -> DataFrame:
    """Find the `k` approximate nearest neighbours of each `symbol`. Each `vector` must have unit length."""
    neighbours = create_empty_df(
        vectors.sparkSession, f"{_MATCH_SCHEMA}, list_rank int"
    )
    n_vectors = vectors.count()
    if n_vectors < 2:
        return neighbours
    sample = (
        vectors.orderBy(xxhash64("symbol"), "symbol")
        .limit(min(SAMPLE_SIZE, n_vectors // 2))
        .toArrow()
    )
    in_sample = col("symbol").isin(sample["symbol"].to_pylist())
    exact_similarity = _mean_similarity(
        _select_top_neighbours(_find_exact_sample_matches(vectors, sample, k), k)
    )

    block_size = min(MAX_BLOCK_SIZE, max(8 * math.isqrt(n_vectors), 4 * (k + 1)))
    n_blocks = math.ceil(n_vectors / block_size)
    for seed in itertools.count():
        n_orderings = min(4 << seed // 2, MAX_ORDERINGS_PER_PASS)
        pivots = _sample_pivots(
            vectors.filter(~in_sample),
            n_orderings,
            min(max(4, n_blocks), MAX_PIVOTS),
            seed,
        )
        sort_keys = ["code", xxhash64("symbol", "ordering", lit(seed)), "symbol"]
        ranked = with_row_number(
            _compute_pivot_codes(vectors, pivots), ["ordering"], sort_keys, "place"
        )
        matches = (
            ranked.select(
                "symbol",
                "ordering",
                floor((col("place") - 1) * n_blocks / n_vectors).alias("block"),
            )
            .join(vectors, "symbol")
            .groupBy("ordering", "block")
            .applyInArrow(
                lambda block: _find_top_matches(block, block, k), _MATCH_SCHEMA
            )
        )
        previous = neighbours
        neighbours = materialize(
            _select_top_neighbours(matches.union(neighbours.drop("list_rank")), k)
        )
        release(previous)
        similarity_gap = exact_similarity - _mean_similarity(
            neighbours.filter(in_sample)
        )
        log.info(
            "neighbours are %.4f less similar than the exact ones, by the sample",
            similarity_gap,
        )
        if similarity_gap <= tolerance:
            return neighbours


def _sample_pivots(
    vectors: DataFrame, n_orderings: int, n_pivots: int, seed: int
) -> list[np.ndarray]:
    """Sample pivots for each ordering, and append an ordering with a single pivot.

    That ordering is purely random, so any two symbols eventually share a block and the search terminates.
    """
    sampled = vectors.orderBy(xxhash64(lit(seed), "symbol")).limit(
        n_orderings * n_pivots
    )
    pool = lists_to_matrix(sampled.toArrow()["vector"])
    rng = np.random.default_rng(seed)
    return [
        *(
            rng.choice(pool, min(n_pivots, len(pool)), replace=False)
            for _ in range(n_orderings)
        ),
        pool[:1],
    ]


def _compute_pivot_codes(vectors: DataFrame, pivots: list[np.ndarray]) -> DataFrame:
    """Compute a sort key per symbol and ordering whose digits are the indices of the nearest pivots."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = lists_to_matrix(batch["vector"])
            for ordering, pivot_matrix in enumerate(pivots):
                nearest = np.argsort(-matrix @ pivot_matrix.T, axis=1)[:, :_CODE_LENGTH]
                code = nearest @ len(pivot_matrix) ** np.arange(nearest.shape[1])[::-1]
                orderings = np.full(len(code), ordering)
                yield pa.record_batch(
                    {"symbol": batch["symbol"], "ordering": orderings, "code": code}
                )

    return vectors.mapInArrow(encode, "symbol string, ordering bigint, code bigint")


def _find_exact_sample_matches(
    vectors: DataFrame, sample: pa.Table, k: int
) -> DataFrame:
    """Find the sample's exact nearest neighbours within each Arrow batch of `vectors`."""

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_top_matches(sample, pa.table(batch), k).to_batches()

    return vectors.mapInArrow(match_batches, _MATCH_SCHEMA)


def _find_top_matches(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` + 1 candidates for each query vector, since one may be a self-match."""
    similarities = (
        lists_to_matrix(queries["vector"]) @ lists_to_matrix(candidates["vector"]).T
    )
    n_matches = min(k + 1, len(candidates))
    rows = np.repeat(np.arange(len(queries)), n_matches)
    columns = np.argpartition(similarities, -n_matches, axis=1)[:, -n_matches:].ravel()
    return pa.table(
        {
            "symbol": queries["symbol"].take(rows),
            "neighbour": candidates["symbol"].take(columns),
            "similarity": similarities[rows, columns].clip(-1, 1),
        }
    )


def _select_top_neighbours(matches: DataFrame, k: int) -> DataFrame:
    non_self_matches = matches.filter("symbol != neighbour")
    deduplicated = non_self_matches.groupBy("symbol", "neighbour").agg(
        F.max("similarity").alias("similarity")
    )
    return top_k(deduplicated, ["symbol"], [desc("similarity"), "neighbour"], k)


def _mean_similarity(matches: DataFrame) -> float:
    return matches.agg(avg("similarity")).first()[0]


def approx_similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each pair's five approximate nearest neighbours by similarity of hourly returns."""
    return find_similar_pairs(read_tickers(spark, data_dir))
