import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from quotemill.llm.neighbours import (
    CollisionSettings,
    embedding_neighbours,
    nearest_neighbours,
)
from tests.llm.support import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(neighbours: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return recall@k over every twentieth vector, asserting that the reported ranks and scores are exact."""
    n_hits, query_ids = 0, range(0, len(vectors), 20)
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -math.inf
        ranks, ids, reported_scores = zip(
            *sorted(row[1:] for row in neighbours if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1))
        assert (
            list(reported_scores)
            == sorted(reported_scores, reverse=True)
            == pytest.approx(scores[list(ids)], abs=1e-12)
        )
        n_hits += len(set(ids) & set(np.argsort(-scores)[:k]))
    return n_hits / (k * len(query_ids))


def test_recall_against_brute_force_on_stored_embeddings(spark, data_dir):
    vectors = np.stack(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_numpy()
    )
    assert (
        compute_recall(
            collect_sorted_rows(embedding_neighbours(spark, data_dir)),
            vectors.astype(float),
            20,
        )
        >= 0.95
    )


def test_recall_across_shards_with_widely_varying_norms(spark, as_on_a_cluster):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((3000, 24)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors_df = make_df(spark, VECTOR_SCHEMA, list(enumerate(vectors.tolist())))
    settings = CollisionSettings(shard_size=700, query_block=60)
    assert (
        compute_recall(
            collect_sorted_rows(
                nearest_neighbours(
                    vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, settings
                )
            ),
            vectors,
            10,
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [-3.0, 0.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [0.5, 0.0]),
        (4, [9.0]),
    ]
    rows += [(None, [5.0, 5.0]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        make_df(spark, VECTOR_SCHEMA, rows), "shard", "score"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3) OR vec_id IS NULL")
    )
    assert collect_sorted_rows(neighbours_df) == [(1, 1, 3, 2.0), (1, 2, 2, -3.0)]


def test_breaks_ties_by_smallest_id_among_many_identical_vectors(spark):
    vectors_df = make_df(
        spark, VECTOR_SCHEMA, [(i, [0.3, -0.7, 0.1]) for i in range(500)]
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 1"),
        3,
        CollisionSettings(shard_size=100),
    )
    assert [row[:3] for row in collect_sorted_rows(neighbours_df)] == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
    ]


def test_returns_no_rows_when_either_input_is_empty(spark):
    vectors_df = make_df(spark, VECTOR_SCHEMA, [(1, [1.0]), (2, [2.0])])
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).isEmpty()
    assert nearest_neighbours(vectors_df, vectors_df.limit(0)).isEmpty()
