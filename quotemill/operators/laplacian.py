"""Solver for the Laplacian system of a weighted graph, used by both least squares and PageRank.

For every node i:  leak_i * x_i + sum over edges of weight_ij * (x_i - x_j) = load_i

A market graph has a few hubs and many low-degree assets, so a plain iterative solver would scan
all edges hundreds of times. Instead, low-degree nodes are eliminated exactly in batches, leaving
mostly hubs after a few passes. The reduced system is solved directly if it is small and by conjugate
gradient otherwise. The eliminated nodes are then recovered by back substitution.

A system is one table of `node`, `other`, `weight` and `load`, with a row per edge direction. Each node
also has a row with a null `other`, its leak (extra diagonal term) in `weight` and its right-hand side in `load`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from quotemill.errors import ConvergenceError
from quotemill.functions.structs import explode_rows, make_struct
from quotemill.operators.joins import lookup_join
from quotemill.storage.scratch import materialize, materialize_with_metrics, release

MAX_ELIMINATION_DEGREE = 8
MAX_DIRECT_NODES = 256
MIN_PROGRESS = 0.05
TOLERANCE = 1e-11
MAX_ITERATIONS = 2_000


def solve_laplacian(
    edges: DataFrame,
    nodes: DataFrame,
    max_direct_nodes: int = MAX_DIRECT_NODES,
    max_eliminated_links: int = MAX_ELIMINATION_DEGREE,
) -> DataFrame:
    """Solve for `x` at each `node`, given undirected edges and the nodes' `leak` and `load`.

    Edges must have a `src`, a different `dst` and a positive `weight`. Duplicate edges and nodes are summed.
    In a component with no leak, loads must sum to 0, and `x` is determined only up to a constant.
    """
    both_directions = explode_rows(
        {"node": "src", "other": "dst"}, {"node": "dst", "other": "src"}
    )
    node_entries = nodes.select("node", col("leak").alias("weight"), "load")
    system, n_nodes = _materialize_system(
        edges.select(both_directions, "weight").unionByName(
            node_entries, allowMissingColumns=True
        )
    )

    eliminated_sets = []
    while True:
        previous_system = system
        n_previous_nodes = n_nodes
        eliminated_sets.append(
            materialize(
                _select_independent_set(
                    previous_system, max_eliminated_links, seed=len(eliminated_sets)
                )
            )
        )
        system, n_nodes = _materialize_system(
            _eliminate_nodes(previous_system, eliminated_sets[-1])
        )
        release(previous_system)
        if (
            n_nodes <= max_direct_nodes
            or n_nodes > (1 - MIN_PROGRESS) * n_previous_nodes
        ):
            break

    solution = (
        _solve_directly(system)
        if n_nodes <= max_direct_nodes
        else _solve_conjugate_gradient(system)
    )
    for pivots in reversed(eliminated_sets):
        partial_solution = solution
        solution = materialize(
            partial_solution.union(_back_substitute(pivots, partial_solution))
        )
        release(partial_solution, pivots)
    release(system)
    return solution


def _materialize_system(entries: DataFrame) -> tuple[DataFrame, int]:
    """Sum duplicate entries and return the materialized system and its node count."""
    summed = entries.groupBy("node", "other").agg(
        F.sum("weight").alias("weight"), F.sum("load").alias("load")
    )
    system, metrics = materialize_with_metrics(
        summed, n_nodes=count_if(isnull("other"))
    )
    return system, metrics["n_nodes"]


def _select_independent_set(system: DataFrame, max_degree: int, seed: int) -> DataFrame:
    """Select an independent set of low-degree nodes, each with its adjacency list in `arms`."""

    def hash_priority(node_col: str) -> Column:
        return make_struct(drawn=xxhash64(node_col, lit(seed)), name=node_col)

    high_degree_nodes = (
        system.groupBy("node")
        .agg(count("other").alias("n_links"))
        .filter(col("n_links") > max_degree)
    )
    candidates = (
        lookup_join(system, high_degree_nodes, "node", "left_anti")
        .groupBy("node")
        .agg(
            collect_list(when(isnotnull("other"), struct("other", "weight"))).alias(
                "arms"
            ),
            F.sum(when(isnull("other"), col("weight"))).alias("leak"),
            F.sum("weight").alias("total"),
            F.sum("load").alias("load"),
        )
    )
    conflicts = candidates.select("node", inline("arms")).filter(
        hash_priority("node") < hash_priority("other")
    )
    return candidates.join(
        conflicts.select(col("other").alias("node")).distinct(), "node", "left_anti"
    )


def _eliminate_nodes(system: DataFrame, pivots: DataFrame) -> DataFrame:
    """Eliminate the pivot nodes, distributing their leak and load to neighbours and adding fill-in edges."""
    remaining = lookup_join(system, pivots.select("node"), "node", "left_anti")
    remaining = lookup_join(
        remaining, pivots.select(col("node").alias("other")), "other", "left_anti"
    )

    pivot_edges = pivots.withColumn("heir", explode("arms"))
    weight_fraction = col("heir.weight") / col("total")
    neighbour = col("heir.other").alias("node")
    node_updates = pivot_edges.select(
        neighbour,
        (weight_fraction * col("leak")).alias("weight"),
        (weight_fraction * col("load")).alias("load"),
    )
    fill_in_edges = (
        pivot_edges.select("heir", "total", inline("arms"))
        .filter("heir.other != other")
        .select(neighbour, "other", (weight_fraction * col("weight")).alias("weight"))
    )
    return remaining.unionByName(node_updates, allowMissingColumns=True).unionByName(
        fill_in_edges, allowMissingColumns=True
    )


def _back_substitute(pivots: DataFrame, solution: DataFrame) -> DataFrame:
    """Compute `x` for the eliminated nodes from their neighbours' solved values."""
    pivot_edges = pivots.select("node", "total", "load", inline_outer("arms"))
    x = try_divide(col("load") + zeroifnull(F.sum(col("weight") * col("x"))), "total")
    return (
        lookup_join(
            pivot_edges, solution.withColumnRenamed("node", "other"), "other", "left"
        )
        .groupBy("node", "total", "load")
        .agg(zeroifnull(x).alias("x"))
        .select("node", "x")
    )


def _solve_directly(system: DataFrame) -> DataFrame:
    """Solve a system of at most `max_direct_nodes` nodes as a dense matrix on the driver."""
    entries = system.collect()
    node_index = {
        name: i for i, name in enumerate(sorted({entry.node for entry in entries}))
    }
    matrix = np.zeros((len(node_index), len(node_index)))
    rhs = np.zeros(len(node_index))
    for node, other, weight, load in entries:
        matrix[node_index[node], node_index[node]] += weight
        if other is None:
            rhs[node_index[node]] = load
        else:
            matrix[node_index[node], node_index[other]] -= weight
    # Weights span many orders of magnitude; scaling to a unit diagonal keeps the small ones significant.
    scale = 1 / np.sqrt(np.where(matrix.diagonal() > 0, matrix.diagonal(), 1))
    x = (
        scale
        * np.linalg.lstsq(matrix * np.outer(scale, scale), rhs * scale, rcond=1e-12)[0]
    )
    return system.sparkSession.createDataFrame(
        pa.table({"node": pa.array(node_index, pa.string()), "x": x})
    )


def _solve_conjugate_gradient(system: DataFrame) -> DataFrame:
    """Solve by Jacobi-preconditioned CG. The Chronopoulos-Gear variant needs only one write per iteration."""
    edges = system.filter("other IS NOT NULL")
    residual = col("residual")
    matvec = col("response")
    preconditioned_residual = zeroifnull(try_divide(residual, "diagonal"))
    state = materialized = materialize(
        system.groupBy("node")
        .agg(F.sum("weight").alias("diagonal"), F.sum("load").alias("residual"))
        .withColumns(dict.fromkeys(("x", "direction", "effect"), lit(0.0)))
    )
    squared_norms, alpha = [], None
    for _ in range(MAX_ITERATIONS):
        neighbour_values = state.select(
            col("node").alias("other"), preconditioned_residual.alias("trial")
        )
        neighbour_sums = (
            lookup_join(edges, neighbour_values, "other")
            .groupBy("node")
            .agg(F.sum(col("weight") * col("trial")).alias("pull"))
        )
        previous_state = materialized
        materialized, metrics = materialize_with_metrics(
            state.join(neighbour_sums, "node", "left")
            .withColumn("response", residual - zeroifnull("pull"))
            .drop("pull"),
            error=F.sum(residual * preconditioned_residual),
            curvature=F.sum(matvec * preconditioned_residual),
        )
        release(previous_state)
        squared_norms.append(metrics["error"])
        if squared_norms[-1] <= TOLERANCE**2 * squared_norms[0]:
            return materialized.select("node", "x")

        beta = squared_norms[-1] / squared_norms[-2] if alpha else 0.0
        alpha = squared_norms[-1] / (
            metrics["curvature"] - (beta * squared_norms[-1] / alpha if alpha else 0.0)
        )
        direction = preconditioned_residual + beta * col("direction")
        direction_matvec = matvec + beta * col("effect")
        updates = {
            "x": col("x") + alpha * direction,
            "residual": residual - alpha * direction_matvec,
        }
        state = materialized.withColumns(
            {**updates, "direction": direction, "effect": direction_matvec}
        )
    raise ConvergenceError(
        f"conjugate gradients did not settle in {MAX_ITERATIONS} iterations"
    )
