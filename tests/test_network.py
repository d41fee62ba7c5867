"""Tests for graph algorithms against reference searches and dense solvers in plain Python."""

import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from quotemill.operators import sql
from quotemill.operators.graph import find_connected_components
from quotemill.operators.laplacian import solve_laplacian
from quotemill.plans import long_cycles
from tests.support import (
    FIRST_BATCH,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_ticker,
)

LATEST_PRICES = f"""
WITH {sql.POINTS}
SELECT symbol, base_asset, quote_asset, arg_max(price, close_time) FROM points JOIN pairs USING (symbol) GROUP BY ALL"""


def read_assets(data_dir: str) -> set[str]:
    return set(
        itertools.chain(
            *collect_sorted_rows(
                run_sql("SELECT base_asset, quote_asset FROM pairs", data_dir)
            )
        )
    )


def test_connected_components_handle_long_path_graph(spark):
    path_nodes = [f"n{i:02d}" for i in random.Random(3).sample(range(40), 40)]
    edges = [*itertools.pairwise(path_nodes), ("x", "y"), ("y", "x"), ("z", "z")]
    assert_same_rows(
        find_connected_components(make_df(spark, "src string, dst string", edges)),
        [("y", "x"), *((node, "n00") for node in path_nodes if node != "n00")],
    )


@pytest.mark.parametrize(
    "limits",
    [{}, {"max_direct_nodes": 2}, {"max_direct_nodes": 0, "max_eliminated_links": 1}],
    ids=["dense core", "elimination", "conjugate gradients"],
)
def test_laplacian_solver_strategies_match_dense_solution(spark, limits):
    rng = random.Random(4)
    endpoints = [
        *itertools.combinations(range(4), 2),
        (0, 1),
        (3, 4),
        (4, 5),
        (1, 6),
        (2, 6),
    ]
    edges = [(src, dst, 10 ** rng.uniform(-1, 3)) for src, dst in endpoints]
    nodes = [(node, rng.random(), rng.uniform(-1, 1)) for node in range(8)]

    matrix = np.diag([diagonal_term for _, diagonal_term, _ in nodes])
    for src, dst, weight in edges:
        matrix[np.ix_([src, dst], [src, dst])] += weight * np.array([[1, -1], [-1, 1]])
    expected = np.linalg.solve(matrix, [rhs for _, _, rhs in nodes]).tolist()
    solution_df = solve_laplacian(
        make_df(
            spark,
            "src string, dst string, weight double",
            [(str(src), str(dst), weight) for src, dst, weight in edges],
        ),
        make_df(
            spark,
            "node string, leak double, load double",
            [(str(node), *rest) for node, *rest in nodes],
        ),
        **limits,
    )
    assert_same_rows(
        solution_df, [(str(node), x) for node, x in enumerate(expected)], tolerance=1e-7
    )


def make_cycle_edges(*assets: str) -> list[tuple[str, str]]:
    return list(itertools.pairwise([*assets, assets[0]]))


MARKETS = {
    "dense": random.Random(5).sample(list(itertools.product("ABCDEFGH", repeat=2)), 35),
    "hubs": [
        *itertools.product("abcdef", "WXYZ"),
        ("W", "X"),
        ("tail", "a"),
        ("tip", "tail"),
    ],
    "rings": [
        *make_cycle_edges(*"ABCDEF"),
        *make_cycle_edges(*"QKMPLONR"),
        *make_cycle_edges("A", *"stuvwxyz"),
        ("tail", "K"),
    ],
}


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    ("market", "lengths"),
    [("dense", range(4, 8)), ("hubs", range(4, 9)), ("rings", (6, 8, 9))],
)
def test_profitable_long_cycles_match_brute_force_search(spark, market, lengths):
    rng = random.Random(5)
    pairs = [(f"{base}/{quote}", base, quote) for base, quote in MARKETS[market]]
    bids = {symbol: rng.uniform(0.99, 1.03) for symbol, _, _ in pairs}
    rates = defaultdict(Counter)
    degrees = Counter(asset for _, *assets in pairs for asset in assets)
    for symbol, base, quote in pairs:
        if base != quote:
            rates[base][quote] = max(rates[base][quote], bids[symbol])
            rates[quote][base] = max(rates[quote][base], 1 / (bids[symbol] + 0.002))

    rank = {asset: (degrees[asset], asset) for asset in rates}
    paths, cycles = [[asset] for asset in rates], []
    while paths:
        cycles += [
            path for path in paths if len(path) > 2 and path[0] in rates[path[-1]]
        ]
        paths = [
            [*p, dst]
            for p in paths
            for dst in rates[p[-1]]
            if rank[dst] < rank[p[0]] and dst not in p
        ]
    hubs = {
        max(edge, key=rank.get) for cycle in cycles for edge in make_cycle_edges(*cycle)
    }
    best_cycles = {}
    for cycle in cycles:
        gross_rate = math.prod(rates[src][dst] for src, dst in make_cycle_edges(*cycle))
        net_return = gross_rate - 1 - 0.001 * len(cycle)
        key = (len(cycle), frozenset(hubs.intersection(cycle)))
        if len(cycle) > 3 and net_return > best_cycles.get(key, [0])[-1]:
            best_cycles[key] = (FIRST_BATCH, len(cycle), cycle, gross_rate, net_return)

    rows = [
        make_ticker(symbol, 1, bid_price=repr(bid), ask_price=repr(bid + 0.002))
        for symbol, bid in bids.items()
    ]
    rows += [
        rows[0],
        make_ticker(None, 1),
        make_ticker(pairs[1][0], 1, bid_price="9", ask_price="1"),
    ]
    cycles_df = long_cycles.find_profitable_long_cycles(
        make_df(spark, "tickers", rows), make_df(spark, "pairs", pairs)
    )
    assert set(lengths) <= {length for length, _ in best_cycles}
    assert_same_rows(cycles_df, list(best_cycles.values()))
