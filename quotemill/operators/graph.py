"""Graph algorithms implemented as iterative joins. Each iteration is materialized to truncate lineage."""

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
)

from quotemill.operators.joins import lookup_join
from quotemill.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    materialize_and_release,
)


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` of an undirected `src`-`dst` graph with its minimum reachable node, as `component`.

    The minimum node of each component is omitted. Alternates large-star and small-star steps
    (Kiveris et al., 2014), so the iteration count grows logarithmically with path length.
    """
    endpoints = greatest("src", "dst").alias("high"), least("src", "dst").alias("low")
    edges = materialize(input_edges.filter("src != dst").select(*endpoints).distinct())
    steps = cycle((_large_star, _small_star))
    n_unchanged_steps = 0
    while n_unchanged_steps < 2:
        previous_edges = edges
        updated_edges = (
            next(steps)(previous_edges)
            .groupBy("high", "low")
            .agg(bool_or("moved").alias("moved"))
        )
        edges, metrics = materialize_with_metrics(
            updated_edges, n_moved=count_if("moved")
        )
        release(previous_edges)
        n_unchanged_steps = 0 if metrics["n_moved"] else n_unchanged_steps + 1
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("least", "low").alias("low"), isnotnull("least").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_moved = col("low") != col("least")
    return lookup_join(edges, min_neighbours, "high").select(
        when(is_moved, col("low")).otherwise(col("high")).alias("high"),
        col("least").alias("low"),
        is_moved.alias("moved"),
    )


def prune_leaf_nodes(edges: DataFrame) -> DataFrame:
    """Return the 2-core of distinct `low`-`high` edges by repeatedly removing nodes of degree 1."""
    materialized = edges = materialize(edges)
    while True:
        endpoints = edges.select(
            explode(array("low", "high")).alias("node"),
            struct("low", "high").alias("link"),
        )
        degrees = endpoints.groupBy("node").agg(
            count("*").alias("n_links"), first("link").alias("link")
        )
        leaf_edges = (
            degrees.filter("n_links = 1")
            .select("link.*", lit(True).alias("is_dead"))
            .distinct()
        )
        flagged_edges, metrics = materialize_with_metrics(
            edges.join(leaf_edges, ["low", "high"], "left"), n_dead=count("is_dead")
        )
        release(materialized)
        materialized = flagged_edges
        edges = flagged_edges.filter("is_dead IS NULL").drop("is_dead")
        if not metrics["n_dead"]:
            return materialize_and_release(edges, materialized)


def find_shortest_paths(
    edges: DataFrame, source: str, first_label: Column, next_label: Column
) -> DataFrame:
    """Return each `node` reachable from `source` over directed `src`-`dst` edges, with its minimum `label`.

    Labels are structs. `first_label` is the source's label; `next_label` must derive a greater one
    from the `label` at an edge's `src` and the edge's columns. Each iteration relaxes only the
    outgoing edges of nodes that just improved. There is no iteration limit.
    """
    edges = materialize(edges)
    labels = edges.sparkSession.range(1).select(
        lit(source).alias("node"),
        first_label.alias("label"),
        lit(True).alias("improved"),
    )
    frontier_edges = edges.filter(col("src") == source).withColumn("label", first_label)
    while True:
        previous_labels = labels
        # Ties keep the existing label, since false sorts before true.
        best_labels = (
            previous_labels.withColumn("improved", lit(False))
            .union(frontier_edges.select("dst", next_label, lit(True)))
            .groupBy("node")
            .agg(F.min(struct("label", "improved")).alias("best"))
        )
        labels, metrics = materialize_with_metrics(
            best_labels.select("node", "best.*"), n_improved=count_if("improved")
        )
        release(previous_labels)
        if metrics["n_improved"] == 0:
            release(edges)
            return labels.drop("improved")
        frontier_edges = lookup_join(
            edges,
            labels.filter("improved").select(col("node").alias("src"), "label"),
            "src",
        )
