"""Arbitrage cycles through four or more assets, with no upper limit on length.

After leaf nodes are pruned, an asset is a *hub* if it outranks one of its neighbours. All other assets
are adjacent only to hubs, so in a cycle each is just an intermediate between two hubs. The search
therefore enumerates simple paths among hubs and assigns the intermediates last. Its cost is linear in
the number of non-hub assets, which can be arbitrarily large. As with any exact search, it also grows
with the number of simple paths among hubs, but a market has only a few hubs.
"""

from __future__ import annotations

import heapq
import math
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    expr,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from quotemill.functions.structs import explode_rows, alias_columns
from quotemill.operators.graph import prune_leaf_nodes
from quotemill.operators.ranking import top_k
from quotemill.plans.arbitrage import FEE, build_conversion_edges, plain_name
from quotemill.sources.tables import read_pairs, read_tickers
from quotemill.storage.scratch import (
    materialize,
    materialize_with_metrics,
    release,
    materialize_and_release,
)

_CYCLE_KEYS = ["batch_id", "n_assets", "hub_set"]


def find_profitable_long_cycles(
    tickers: DataFrame, pairs: DataFrame, fee: float = FEE
) -> DataFrame:
    """Find the most profitable cycle per snapshot, cycle length and set of hubs visited.

    A single stale quote can make a very large number of cycles profitable, so only the best in each
    group is reported. Each cycle starts at its highest-ranked asset and pays one `fee` per asset. The
    search is exact: no profitable group is missed and every reported cycle is optimal.
    """
    edges = build_conversion_edges(tickers, pairs)
    legs = _build_hub_legs(edges)
    release(edges)
    candidates = _find_candidate_cycles(legs, fee)
    cycles = _assign_intermediate_assets(
        _prune_dominated_cycles(candidates), legs
    ).withColumn("net_profit", _net_return("gross_factor", fee))
    best_cycle_agg = F.max(struct("gross_factor", "net_profit", "stops")).alias("best")
    best_cycles = (
        cycles.filter("net_profit > 0").groupBy(*_CYCLE_KEYS).agg(best_cycle_agg)
    )
    assets = transform("best.stops", plain_name).alias("assets")
    return materialize_and_release(
        best_cycles.select(
            "batch_id", "n_assets", assets, "best.gross_factor", "best.net_profit"
        ),
        legs,
        candidates,
    )


def _net_return(gross_col: str, fee: float) -> Column:
    return col(gross_col) - 1 - fee * col("n_assets")


def _build_hub_legs(edges: DataFrame) -> DataFrame:
    """Build direct and `bridged` legs from hub `src` to hub `dst`, with (`rate`, `via`) `options` sorted best first.

    A cycle has no more intermediates than there are hubs adjacent to a non-hub asset, so keeping
    that many options per leg is always sufficient.
    """
    core_edges = prune_leaf_nodes(edges.select("low", "high").distinct())
    hubs = core_edges.select(
        col("high").alias("low"), lit(True).alias("joins_hubs")
    ).distinct()
    classified_edges = materialize(core_edges.join(hubs, "low", "left"))
    n_options = (
        classified_edges.filter("joins_hubs IS NULL").select("high").distinct().count()
    )

    quoted_edges = edges.join(classified_edges, ["low", "high"])
    both_directions = explode_rows(
        {"src": "low", "dst": "high", "rate": "up"},
        {"src": "high", "dst": "low", "rate": "down"},
    )
    direct_legs = quoted_edges.filter("joins_hubs").select("batch_id", both_directions)
    spokes = quoted_edges.filter("joins_hubs IS NULL").withColumnRenamed("low", "via")
    bridged_legs = (
        spokes.select("batch_id", "via", col("high").alias("src"), "down")
        .join(
            spokes.select("batch_id", "via", col("high").alias("dst"), "up"),
            ["batch_id", "via"],
        )
        .filter("src != dst")
        .selectExpr("batch_id", "src", "dst", "down * up AS rate", "via")
    )
    all_legs = bridged_legs.unionByName(
        direct_legs, allowMissingColumns=True
    ).withColumn("bridged", isnotnull("via"))
    leg_keys = ["batch_id", "src", "dst", "bridged"]
    options = sort_array(collect_list(struct("rate", "via")), asc=False).alias(
        "options"
    )
    top_legs = top_k(all_legs, leg_keys, [desc("rate"), "via"], max(n_options, 1))
    return materialize_and_release(
        top_legs.groupBy(*leg_keys).agg(options), core_edges, classified_edges
    )


def _find_candidate_cycles(legs: DataFrame, fee: float) -> DataFrame:
    """Find every closed `route` that is profitable using each leg's best option, allowing repeated intermediates.

    Paths start at their highest-ranked hub and are extended by one leg per iteration until none remain open.
    """
    best_legs = legs.withColumn("first", get("options", 0)).select(
        "batch_id", "src", "dst", "bridged", "first.*"
    )
    frontier = best_legs.filter("dst < src").withColumns(
        {"route": array(), "at_best": lit(1.0), "start": col("src")}
    )
    materialized_paths = []
    while True:
        paths = frontier.select(
            "batch_id",
            "start",
            concat("route", array(struct("src", "dst", "bridged", "via"))).alias(
                "route"
            ),
            *alias_columns(at_best=col("at_best") * col("rate"), end="dst"),
        )
        paths, metrics = materialize_with_metrics(
            paths, n_open=expr("count_if(end != start)")
        )
        materialized_paths.append(paths)
        if not metrics["n_open"]:
            break
        frontier = (
            paths.filter("end != start")
            .withColumnRenamed("end", "src")
            .join(best_legs, ["batch_id", "src"])
        )
        frontier = frontier.filter(
            "dst <= start AND NOT array_contains(route.dst, dst)"
        )

    closed_paths = (
        reduce(DataFrame.union, materialized_paths)
        .filter("end = start")
        .withColumn("vias", array_compact("route.via"))
    )
    candidates = closed_paths.select(
        "batch_id",
        "route",
        "at_best",
        *alias_columns(
            n_assets=size("route") + size("vias"), hub_set=sort_array("route.src")
        ),
        (size(array_distinct("vias")) == size("vias")).alias("is_simple"),
    )
    return materialize_and_release(
        candidates.filter((col("n_assets") >= 4) & (_net_return("at_best", fee) > 0)),
        *materialized_paths,
    )


def _prune_dominated_cycles(candidates: DataFrame) -> DataFrame:
    """Drop candidates whose upper bound is below the best cycle in their group with no repeated intermediate."""
    lower_bounds = (
        candidates.filter("is_simple")
        .groupBy(*_CYCLE_KEYS)
        .agg(F.max("at_best").alias("assured"))
    )
    return candidates.join(lower_bounds, _CYCLE_KEYS, "left").filter(
        "assured IS NULL OR at_best >= assured"
    )


def _assign_intermediate_assets(candidates: DataFrame, legs: DataFrame) -> DataFrame:
    """Compute each candidate's `stops` and `gross_factor` under the optimal assignment of distinct intermediates."""

    @arrow_udf("array<int>")
    def assign_options(rates: pa.Array, vias: pa.Array) -> pa.Array:
        return pa.array(
            map(_find_best_assignment, rates.to_pylist(), vias.to_pylist()),
            pa.list_(pa.int32()),
        )

    def get_option_field(field: str) -> Column:
        return transform("legs.options", lambda options: options[field])

    route_legs = candidates.select(*_CYCLE_KEYS, "route", posexplode("route")).select(
        *_CYCLE_KEYS, "route", "pos", "col.*"
    )
    return (
        route_legs.join(legs, ["batch_id", "src", "dst", "bridged"])
        .groupBy(*_CYCLE_KEYS, "route")
        .agg(sort_array(collect_list(struct("pos", "options"))).alias("legs"))
        .withColumn(
            "choice",
            assign_options.asNondeterministic()(
                get_option_field("rate"), get_option_field("via")
            ),
        )
        .withColumn(
            "chosen", expr("zip_with(legs.options, choice, (options, i) -> options[i])")
        )
        .select(
            *_CYCLE_KEYS,
            expr(
                "array_compact(flatten(zip_with(route.src, chosen.via, (hub, via) -> array(hub, via)))) AS stops"
            ),
            expr(
                "aggregate(chosen.rate, 1D, (product, rate) -> product * rate) AS gross_factor"
            ),
        )
    )


def _find_best_assignment(
    rates: list[list[float]], vias: list[list[str | None]]
) -> tuple[int, ...] | None:
    """Return the option index per leg that maximizes the rate product with distinct intermediates, or None.

    Uses best-first search. When two legs share an intermediate, it branches by advancing either leg
    to its next option.
    """
    queue, seen = [(0.0, (0,) * len(rates))], set()
    while queue:
        _, assignment = heapq.heappop(queue)
        leg_by_via = {}
        for leg, option in enumerate(assignment):
            conflicting_leg = leg_by_via.setdefault(vias[leg][option] or leg, leg)
            if conflicting_leg != leg:
                break
        else:
            return assignment
        for branch_leg in conflicting_leg, leg:
            option = assignment[branch_leg] + 1
            successor = (
                *assignment[:branch_leg],
                option,
                *assignment[branch_leg + 1 :],
            )
            if option < len(rates[branch_leg]) and successor not in seen:
                seen.add(successor)
                heapq.heappush(
                    queue,
                    (
                        -math.prod(
                            leg_rates[i] for leg_rates, i in zip(rates, successor)
                        ),
                        successor,
                    ),
                )
    return None


def long_arbitrage_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most profitable cycles through four or more assets in each snapshot."""
    return find_profitable_long_cycles(
        read_tickers(spark, data_dir), read_pairs(spark, data_dir)
    )
