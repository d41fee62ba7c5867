"""Approximate maximum inner product search with collision-counting LSH (Gan et al., 2012; Huang et al., 2015).

The index stores one sorted array per random projection. Virtual rehashing widens a query-centred
window in each array as the search radius grows, so no per-radius hash table is needed.
Vectors that reach the collision threshold become candidates and are scored by exact inner product.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    size,
)

from quotemill.llm.tables import read_embeddings, store_and_count
from quotemill.operators.ranking import top_k

N_NEIGHBOURS = 20
QUERY_EVERY = 20

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_N_PAGES = 128
_RADIUS_GROWTH = 2
_MIN_RADIUS = 1 / 16

# Vectors sampled per shard to estimate the typical k-NN radius. Searches start one growth step below
# that estimate. Sampling only reduces the number of iterations; every vector is still indexed.
RADIUS_SAMPLE = 16


@dataclass(frozen=True)
class CollisionSettings:
    """Configuration for the LSH index.

    At radius r, each window extends `window` * r on both sides of the query. A vector at exactly
    distance r misses the collision threshold with probability `miss_rate`; closer vectors miss less often.
    Each task indexes about `shard_size` vectors and runs about `query_block` queries against them.
    """

    n_projections: int = 192
    window: float = 1.7
    miss_rate: float = 0.04
    shard_size: int = 16_384
    query_block: int = 1024
    seed: int = 0

    @property
    def threshold(self) -> int:
        """Minimum number of collisions for a vector to become a candidate."""
        p = math.erf(self.window / math.sqrt(2))
        collision_dist = NormalDist(
            self.n_projections * p, math.sqrt(self.n_projections * p * (1 - p))
        )
        return max(1, round(collision_dist.inv_cdf(self.miss_rate)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = N_NEIGHBOURS,
    settings: CollisionSettings = CollisionSettings(),
) -> DataFrame:
    """Return each query's approximate `k` nearest neighbours: `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding` columns; other columns are ignored. The score is the
    double-precision inner product, with ties broken by ascending id. Queries exclude their own id
    and only match vectors of the same dimension. With fewer than `k` candidates, all are returned.

    Rows are dropped if the id is null, or the vector is null, all zeros or has a null or non-finite
    component. Rows are deduplicated, and an id with several vectors gets its highest score.
    Vectors are hash-partitioned by id, so a large group of identical vectors does not cause skew.
    """
    valid_vectors, n_vectors = store_and_count(_filter_valid_vectors(vectors))
    valid_queries, n_queries = store_and_count(_filter_valid_vectors(queries))
    n_shards = n_vectors // settings.shard_size + 1
    n_blocks = n_queries // settings.query_block + 1

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        tile_cols = {
            bucket_col: pmod(F.hash("vec_id"), lit(n_buckets)),
            replica_col: explode(expr(f"sequence(0, {n_replicas - 1})")),
        }
        return df.withColumns(tile_cols).groupBy("dimension", "shard", "block")

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        return (
            _search_shard(shard, block, k, settings)
            if len(shard) and len(block)
            else _HIT_SCHEMA.empty_table()
        )

    shards = group_by_tile(valid_vectors, "shard", n_shards, "block", n_blocks)
    blocks = group_by_tile(valid_queries, "block", n_blocks, "shard", n_shards)
    hits = shards.cogroup(blocks).applyInArrow(
        search_tile, "query_id bigint, vec_id bigint, score double"
    )
    best_scores = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    neighbours = top_k(best_scores, ["query_id"], [desc("score"), "vec_id"], k)
    return neighbours.select(
        "query_id", col("list_rank").alias("rank"), "vec_id", "score"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    return valid_vectors.distinct().withColumn("dimension", size("embedding"))


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, settings: CollisionSettings
) -> pa.Table:
    shard = shard.sort_by("vec_id")
    index = CollisionIndex(
        shard["vec_id"].to_numpy(), np.stack(shard["embedding"].to_numpy()), k, settings
    )
    query_ids = block["vec_id"].to_numpy()
    ids, scores = zip(
        *(
            index.search(query, query_id)
            for query, query_id in zip(block["embedding"].to_numpy(), query_ids)
        )
    )
    hit_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [hit_query_ids, np.concatenate(ids), np.concatenate(scores)], schema=_HIT_SCHEMA
    )


class CollisionIndex:
    """LSH index over the sorted random projections of one shard.

    Vectors are augmented with an extra coordinate that maps them onto the unit sphere, reducing
    maximum inner product search to Euclidean nearest neighbour search (Neyshabur and Srebro, 2015).

    Windows are aligned to pages of the sorted arrays. Each page stores a prefix bitmap of the vectors
    in earlier pages, so the vectors in any window are the XOR of two bitmaps.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, settings: CollisionSettings
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._window = settings.window
        self._threshold = settings.threshold
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self._longest = norms.max()
        augmented = np.column_stack(
            (vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2))
        )
        rng = np.random.default_rng(settings.seed)
        self._directions = rng.standard_normal(
            (settings.n_projections, augmented.shape[1])
        )
        cosines = np.sort(
            vectors[:RADIUS_SAMPLE] / norms[:RADIUS_SAMPLE, None] @ augmented[:, :-1].T
        )[:, -k - 1 :]
        self._first_radius = max(
            _cosine_to_euclidean(np.median(cosines[:, 0])) / _RADIUS_GROWTH, _MIN_RADIUS
        )

        # Shift each projection into a disjoint value range so one searchsorted call covers all of them.
        self._extent = np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = 3 * self._extent * np.arange(settings.n_projections)
        projections = self._directions @ augmented.T + self._shifts[:, None]
        order = projections.argsort(axis=1)
        page_size = -(-len(ids) // _N_PAGES)
        self._page_starts = np.take_along_axis(
            projections, order[:, ::page_size], axis=1
        )
        pages = np.empty(order.shape, np.uint8)
        page_numbers = np.arange(_N_PAGES + 1, dtype=np.uint8)
        np.put_along_axis(pages, order, np.arange(len(ids)) // page_size, axis=1)
        self._before_page = np.stack(
            [np.packbits(page < page_numbers[:, None], axis=1) for page in pages]
        )

    def search(self, query: np.ndarray, query_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the approximate top `k` ids and scores, stopping once `k` candidates are within the radius."""
        norm = math.hypot(*query)
        centres = self._directions[:, :-1] @ (query / norm)
        ids = self._ids[:0]
        scores = np.zeros(0)
        radius = self._first_radius
        unverified = self._ids != query_id
        while unverified.any():
            n_collisions = self._count_collisions(centres, self._window * radius)
            candidates = np.flatnonzero(unverified & (n_collisions >= self._threshold))
            unverified[candidates] = False
            exact_scores = np.einsum("ij,j->i", self._vectors[candidates], query)
            ids, scores = _select_top_k(
                np.append(ids, self._ids[candidates]),
                np.append(scores, exact_scores),
                self._k,
            )
            kth_distance = (
                _cosine_to_euclidean(scores[-1] / norm / self._longest)
                if len(ids) == self._k
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * _RADIUS_GROWTH, kth_distance)
        return ids, scores

    def _count_collisions(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Count, for each vector, the windows around `centres` that contain it."""
        proj_idx = np.arange(len(centres))
        bounds = np.clip(
            centres + [[-half_width], [half_width]], -self._extent, self._extent
        )
        flat_page_idx = np.searchsorted(
            self._page_starts.ravel(), bounds + self._shifts, "right"
        )
        lower_idx, upper_idx = flat_page_idx - proj_idx * self._page_starts.shape[1]
        bitmaps = (
            self._before_page[proj_idx, upper_idx]
            ^ self._before_page[proj_idx, np.maximum(lower_idx - 1, 0)]
        )
        return np.unpackbits(bitmaps, axis=1).sum(
            axis=0, dtype=np.min_scalar_type(len(proj_idx))
        )[: len(self._ids)]


def _cosine_to_euclidean(cosine: float) -> float:
    return math.sqrt(max(0, 2 - 2 * cosine))


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    top_idx = np.lexsort((ids, -scores))[:k]
    return ids[top_idx], scores[top_idx]


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % QUERY_EVERY == 0))
