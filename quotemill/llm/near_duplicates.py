"""Near-duplicate clustering by LSH over min-max signatures, with every edge verified on full shingle sets.

Identical sets are first deduplicated into one *node*. Nodes that share a bucket are candidates, but
candidate pairs are never materialized. Each bucket is split into blocks of bounded weight. A task
compares the sets in one or two blocks (a *tile*) and emits at most one edge per node. There are three passes:

1. Each node is compared within a single initial (`home`) group, which resolves most clusters and
   shuffles each set once.
2. In buckets that are still skewed (`crowded` with different clusters), one block probes all the others.
3. Unresolved buckets are compared exhaustively. Those that remain skewed, for example due to shared
   boilerplate, are first replaced by exact prefix filtering, which discounts that boilerplate.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from quotemill.llm.buffers import iter_slices
from quotemill.llm.columns import document_key, unpack_row, pack_row
from quotemill.llm.shingles import (
    SimilaritySettings,
    band_buckets,
    min_max_signature,
    iter_shingle_sets,
    find_similar_pairs,
)
from quotemill.llm.tables import (
    limit_arrow_batches,
    read_documents,
    store,
    store_and_count,
)
from quotemill.operators.graph import find_connected_components
from quotemill.storage.scratch import release

# Node weight is shingle count plus a fixed overhead, limiting a block to about 4 MB of sets and 256 nodes.
BLOCK_WEIGHT = 2**19
_NODE_WEIGHT = 2**11

# A bucket is skewed (`crowded`) if the nodes outside its largest cluster need more blocks than this.
_MAX_OPEN_BLOCKS = 4

# Smaller blocks add no probing cost and distribute a large cluster across more tasks.
_PROBES_PER_BLOCK = 8

_SLICE_BYTES = 2**22


def cluster_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = SimilaritySettings(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id`, `kept` and `document_key` for each document.

    `component_id` is the smallest `doc_id` in the connected component, and that document is marked `kept`.
    Texts that are null or have no words never match. Duplicate rows get identical results. Rows with
    a null id are clustered normally, but are kept only if no row in their cluster has an id.
    `block_weight` limits memory per task and does not affect the clusters.
    """
    limit_arrow_batches(docs.sparkSession)
    sketches = store(_compute_sketches(docs, settings))
    nodes = store(
        sketches.filter("n_shingles > 0")
        .groupBy("set_key", "n_shingles", "buckets")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.min("document_key").alias("document_key"),
        )
        .withColumns(
            {
                "node": monotonically_increasing_id(),
                "weight": _capped_node_weight("n_shingles", block_weight),
            }
        )
    )
    members = _get_bucket_members(nodes)
    initial_groups = store(
        members.groupBy("node", "weight").agg(F.min("first_node").alias("bucket"))
    )
    shingle_sets = store(
        _recompute_shingle_sets(
            docs, nodes.join(initial_groups, "node", "left_semi"), settings
        )
    )
    labels = _SimilarityLinker(
        shingle_sets, settings.min_percent, block_weight
    ).classes(initial_groups, members)

    labelled_df = nodes.join(labels, "node", "left").select(
        "set_key", "first_id", coalesce("label", "node").alias("label")
    )
    min_ids = store(
        labelled_df.groupBy("label").agg(F.min("first_id").alias("smallest_id"))
    )
    clusters = store(
        labelled_df.join(min_ids, "label").select("set_key", "smallest_id")
    )
    release(nodes, members, initial_groups, shingle_sets, labels, min_ids)
    component_id = coalesce("smallest_id", "doc_id")
    return sketches.join(clusters, "set_key", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
        "document_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the `kept` document of each cluster with all its columns. Repeated rows are deduplicated."""
    kept_keys = store(
        cluster_near_duplicates(docs, settings)
        .filter("kept")
        .select("document_key")
        .distinct()
    )
    keyed_df = docs.select(
        pack_row(), document_key().alias("document_key")
    ).dropDuplicates(["document_key"])
    return unpack_row(keyed_df.join(kept_keys, "document_key", "left_semi"))


def _compute_sketches(docs: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Compute each document's shingle count, shingle set hash and LSH bucket for each band."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        permutations = settings.permutations()
        for batch in batches:
            sizes, set_keys, signatures = [], [], []
            for shingles in iter_shingle_sets(batch["text"], settings.shingle_words):
                sizes.append(len(shingles))
                set_keys.append(hashlib.sha256(shingles).digest()[:16])
                signatures.append(min_max_signature(shingles, permutations))
            buckets = list(band_buckets(np.stack(signatures), settings.n_bands))
            id_cols = {"doc_id": batch["doc_id"], "document_key": batch["document_key"]}
            yield pa.record_batch(
                {
                    **id_cols,
                    "n_shingles": sizes,
                    "set_key": set_keys,
                    "buckets": buckets,
                }
            )

    texts = docs.select(
        col("doc_id").cast("long"), document_key().alias("document_key"), "text"
    )
    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, document_key binary, n_shingles bigint, set_key binary, buckets array<bigint>",
    )


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of each `bucket` with multiple nodes, with the minimum node id as `first_node`."""
    members = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("first_node"), F.max("node").alias("last_node")
    )
    shared_buckets = store(
        node_ranges.filter("first_node < last_node").drop("last_node")
    )
    members = store(members.join(shared_buckets.hint("shuffle_hash"), "bucket"))
    release(shared_buckets)
    return members


def _recompute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Recompute `shingles` for the given nodes, which is cheaper than persisting them for all nodes."""

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_slices(batch["text"], _SLICE_BYTES):
                shingle_sets = list(
                    iter_shingle_sets(batch["text"][rows], settings.shingle_words)
                )
                yield pa.record_batch(
                    {"node": batch["node"][rows], "shingles": shingle_sets}
                )

    texts = docs.select(document_key().alias("document_key"), "text").dropDuplicates(
        ["document_key"]
    )
    node_texts = texts.join(
        nodes.select("document_key", "node"), "document_key"
    ).select("node", "text")
    return node_texts.mapInArrow(
        compute_shingles, "node bigint, shingles array<bigint>"
    )


class _SimilarityLinker:
    """Compares shingle sets in tiles. Nodes with the same `label` are connected, directly or transitively."""

    def __init__(self, shingle_sets: DataFrame, min_percent: int, block_weight: int):
        self._sets = shingle_sets
        self._min_percent = min_percent
        self._block_weight = block_weight

    def classes(self, initial_groups: DataFrame, members: DataFrame) -> DataFrame:
        """Return the final cluster `label` of each `node` that shares a bucket with another node."""
        initial_tiles = store(
            self._probing_tiles(initial_groups.withColumn("label", col("node")))
        )
        labels = self._merge(
            initial_tiles.select("node", "label", col("tiles")[0].alias("home")),
            initial_tiles,
        )
        buckets, n_skewed = self._open_buckets(members, labels)
        if n_skewed:
            labels = self._merge(
                labels,
                self._probing_tiles(
                    _filter_to_skewed_buckets(members, buckets).join(labels, "node")
                ),
            )
            buckets, n_skewed = self._open_buckets(members, labels)
        tiles = self._all_tiles(members, labels, buckets.filter("NOT crowded"))
        if n_skewed:
            prefixes = self._prefix_members(
                labels.join(
                    _filter_to_skewed_buckets(members, buckets), "node", "left_semi"
                )
            )
            tiles = tiles.union(
                self._all_tiles(
                    prefixes, labels, self._open_buckets(prefixes, labels)[0]
                )
            )
        return self._merge(labels, tiles)

    def _n_blocks(self, weight: Column) -> Column:
        return ceil(weight / self._block_weight)

    def _probing_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair each bucket's first block with each of its other blocks."""
        n_blocks = self._n_blocks(F.sum("weight") * _PROBES_PER_BLOCK)
        block_counts = store(
            members.groupBy("bucket").agg(
                least(n_blocks, ceil(count("*") / 2)).alias("n_blocks")
            )
        )
        return _assign_tiles(
            members.join(block_counts, "bucket"),
            _assign_block("n_blocks"),
            n_probing=lit(1),
        )

    def _all_tiles(
        self, members: DataFrame, labels: DataFrame, buckets: DataFrame
    ) -> DataFrame:
        """Build tiles that compare each node outside a bucket's largest cluster with every other node in the bucket."""
        largest_cluster_block = col("n_open_blocks") + _assign_block(
            col("n_blocks") - col("n_open_blocks")
        )
        block = when(
            col("label") == col("largest_class"), largest_cluster_block
        ).otherwise(_assign_block("n_open_blocks"))
        return _assign_tiles(
            members.join(buckets, "bucket").join(labels, "node"),
            block,
            n_probing=col("n_open_blocks"),
        )

    def _open_buckets(
        self, members: DataFrame, labels: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the buckets that may still yield a new edge, and how many of them are skewed (`crowded`).

        A bucket is resolved if its nodes all belong to one cluster or were all compared in the same
        initial (`home`) tile. Buckets with identical members are deduplicated.
        """
        cluster_stats = (
            members.join(labels, "node")
            .groupBy("bucket", "label")
            .agg(
                F.sum("weight").alias("weight"),
                F.min("home").alias("first_home"),
                F.max("home").alias("last_home"),
                bit_xor(xxhash64("node")).alias("membership"),
            )
        )
        n_unresolved_blocks = self._n_blocks(F.sum("weight") - F.max("weight"))
        buckets = cluster_stats.groupBy("bucket").agg(
            max_by("label", "weight").alias("largest_class"),
            n_unresolved_blocks.alias("n_open_blocks"),
            (n_unresolved_blocks + self._n_blocks(F.max("weight"))).alias("n_blocks"),
            (n_unresolved_blocks > _MAX_OPEN_BLOCKS).alias("crowded"),
            (F.min("first_home") == F.max("last_home")).alias("all_met"),
            bit_xor("membership").alias("membership"),
        )
        unresolved_buckets = buckets.filter("n_open_blocks > 0 AND NOT all_met")
        return store_and_count(
            unresolved_buckets.dropDuplicates(["membership", "largest_class"]),
            "crowded",
        )

    def _prefix_members(self, labels: DataFrame) -> DataFrame:
        """Apply exact prefix filtering, assigning each given node to one bucket for each of its rarest shingles.

        Similar sets overlap enough that their rarest shared shingle is in both prefixes (Bayardo
        et al., 2007). A shingle found in only one cluster cannot connect two clusters. It is ranked
        rarest and gets no bucket, so nodes with enough unique text are pruned.
        """
        postings = self._sets.join(labels, "node").select(
            "node",
            "label",
            size("shingles").cast("long").alias("size"),
            explode("shingles").alias("bucket"),
        )
        frequency_aggs = count("*").alias("n_owners"), (
            F.min("label") < F.max("label")
        ).alias("shared")
        shared_shingles = store(
            postings.groupBy("bucket").agg(*frequency_aggs).filter("shared")
        )
        shingles_by_frequency = sort_array(collect_list(struct("n_owners", "bucket")))[
            "bucket"
        ].alias("ranked")
        ranked_df = (
            postings.join(shared_shingles, "bucket")
            .groupBy("node", "size")
            .agg(shingles_by_frequency)
        )
        max_mismatches = size("ranked") - expr(
            f"({self._min_percent} * size + 99) div 100"
        )
        prefix = F.slice("ranked", 1, greatest(max_mismatches + 1, lit(0)))
        weight = _capped_node_weight("size", self._block_weight).alias("weight")
        return store(ranked_df.select("node", weight, explode(prefix).alias("bucket")))

    def _merge(self, labels: DataFrame, tiles: DataFrame) -> DataFrame:
        """Compare the shingle sets in each tile and merge connected clusters under their minimum label."""
        min_percent = self._min_percent
        node_tiles = tiles.groupBy("node", "label").agg(
            flatten(collect_list("tiles")).alias("tiles")
        )
        shingle_sets = self._sets.join(node_tiles.hint("shuffle_hash"), "node")
        by_tile = shingle_sets.select(
            "label", "shingles", explode("tiles").alias("tile")
        ).groupBy("tile")
        edges = by_tile.applyInArrow(
            lambda tile: _find_spanning_edges(tile, min_percent),
            "src bigint, dst bigint",
        )
        components = find_connected_components(edges).withColumnRenamed("node", "label")
        relabelled_df = labels.join(components, "label", "left")
        return store(
            relabelled_df.select(
                "node", coalesce("component", "label").alias("label"), "home"
            )
        )


def _capped_node_weight(shingle_count_col: str, block_weight: int) -> Column:
    """Return the node weight, capped at one block because a node cannot be split."""
    return least(col(shingle_count_col) + _NODE_WEIGHT, lit(block_weight))


def _filter_to_skewed_buckets(members: DataFrame, buckets: DataFrame) -> DataFrame:
    return members.join(buckets.filter("crowded"), "bucket", "left_semi")


def _assign_block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("bucket", "node"), n_blocks)


def _assign_tiles(members: DataFrame, block: Column, n_probing: Column) -> DataFrame:
    """Assign `tiles` to each member, pairing the first `n_probing` of its bucket's `n_blocks` with all other blocks."""

    def get_tile_id(other_block: Column) -> Column:
        return xxhash64(
            "bucket", least("block", other_block), greatest("block", other_block)
        )

    n_paired_blocks = when(col("block") < n_probing, col("n_blocks")).otherwise(
        n_probing
    )
    paired_blocks = F.filter(
        sequence(lit(0), n_paired_blocks - 1),
        lambda x: (x != col("block")) | (col("n_blocks") == 1),
    )
    return members.withColumn("block", block).select(
        "node", "label", transform(paired_blocks, get_tile_id).alias("tiles")
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return edges from each label to the root label of its connected component within the tile."""
    adjacency = find_similar_pairs(tile["shingles"].to_numpy(), min_percent)
    roots = np.arange(len(tile))
    while not np.array_equal(
        roots, next_roots := np.where(adjacency, roots, len(tile)).min(axis=1)
    ):
        roots = next_roots[next_roots]
    labels = tile["label"].to_numpy()
    is_non_root = labels != labels[roots]
    return pa.table({"src": labels[is_non_root], "dst": labels[roots][is_non_root]})


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and an 80% similarity threshold."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), SimilaritySettings(shingle_words=4)
    ).drop("document_key")
