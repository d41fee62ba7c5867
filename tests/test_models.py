"""Tests for models against dense reference computations, holdout hours and injected patterns."""

import itertools
import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, count, desc

from quotemill.models import (
    anomalies,
    clusters,
    factors,
    forecasts,
    regimes,
    similarity,
    spreads,
    volatility,
)
from quotemill.operators import sql
from quotemill.sources.tables import read_tickers
from tests.support import (
    HOUR_MS,
    MIDNIGHT_MS,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    run_sql,
    make_ticker,
)

EDGE_CASE_ROWS = [
    make_ticker(None, 1, close_time=MIDNIGHT_MS),
    make_ticker("S0", "NaN", close_time=MIDNIGHT_MS),
    make_ticker("S0", 1),
]


def returns_by_symbol(data_dir: str) -> dict[str, dict[int, float]]:
    returns = defaultdict(dict)
    for symbol, hour, value in sorted(
        collect_sorted_rows(run_sql(f"WITH {sql.RETURNS} FROM returns", data_dir))
    ):
        returns[symbol][hour] = value
    return returns


def as_matrix(returns: dict[str, dict[int, float]]) -> np.ndarray:
    hours = sorted(set().union(*returns.values()))
    return np.array(
        [[series.get(hour, 0) for hour in hours] for series in returns.values()]
    )


def area_under_curve(scores: np.ndarray, labels: np.ndarray) -> float:
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize(
    ("growths", "n_factors"), [([1.01, 1.02], 1), ([1.03] * 3, 0), ([1.01], 0)]
)
def test_pca_drops_zero_variance_components(spark, growths, n_factors):
    rows = [
        make_ticker(f"S{i}", growth ** (hour * hour / 4), close_time=hour * HOUR_MS)
        for i, growth in enumerate(growths)
        for hour in range(6)
    ]
    assert (
        factors.compute_principal_components(
            make_df(spark, "tickers", rows + EDGE_CASE_ROWS)
        ).count()
        == 5 * n_factors
    )


def test_finds_nearest_neighbours_across_many_blocks_of_random_vectors(spark):
    vectors = np.random.default_rng(6).normal(size=(4_000, 40))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    neighbours_df = similarity.find_nearest_neighbours(
        make_df(spark, "symbol string, vector array<double>", rows), 5, 0.03
    )
    n_neighbours, mean_similarity = neighbours_df.agg(
        count("*"), avg("similarity")
    ).first()
    assert n_neighbours == 20_000
    assert mean_similarity >= np.sort(vectors @ vectors.T)[:, -6:-1].mean() - 0.05


def test_saved_cluster_model_assigns_new_pairs_and_ignores_constant_features(
    spark, tmp_path
):
    schema = "symbol string, activity double, spread double, movement double"
    training_rows = [
        (str(activity), activity, 0.1, 3.0) for activity in (1.0, 2.0, 11.0, 12.0)
    ]
    clusters.fit_clusters(make_df(spark, schema, training_rows), k=2).save(
        spark, str(tmp_path)
    )
    new_pairs_df = make_df(
        spark, schema, [("quiet", 4.0, 99.0, 0.0), ("busy", 9.0, -99.0, 0.0)]
    )
    assigned_df = clusters.ClusterModel.load(spark, str(tmp_path)).assign(new_pairs_df)
    assert_same_rows(
        assigned_df.select("symbol", "cluster_id"), [("quiet", 0), ("busy", 1)]
    )


def test_direction_auc_is_comparable_to_last_return_baseline(spark, data_dir, tmp_path):
    holdout_sql = f"""
        WITH {sql.RETURNS}, examples AS (
            SELECT a.*, b.r > 0 AS went_up FROM returns a JOIN returns b ON (a.symbol, a.hour + 1) = (b.symbol, b.hour)
            WHERE b.r != 0 QUALIFY dense_rank() OVER (ORDER BY a.hour DESC) <= 24)
        SELECT symbol, {sql.HOUR_START}, went_up, r FROM examples"""
    backtest = forecasts.backtest_direction(
        read_tickers(spark, data_dir), f"{tmp_path}/model"
    )
    predictions = collect_sorted_rows(backtest.predictions)
    examples = collect_sorted_rows(run_sql(holdout_sql, data_dir))
    assert [row[:3] for row in predictions] == [row[:3] for row in examples]

    labels = np.array([row[2] for row in predictions])
    auc, baseline_auc = (
        area_under_curve(np.array([row[3] for row in rows]), labels)
        for rows in (predictions, examples)
    )
    assert auc >= baseline_auc - 0.03
    assert (backtest.quality, backtest.baseline_quality) == pytest.approx(
        (auc, baseline_auc), abs=0.005
    )


def test_trade_count_forecast_beats_previous_hour_baseline(spark, data_dir):
    holdout_sql = f"""
        WITH {sql.TRADES}, examples AS (
            SELECT a.*, b.trades AS previous FROM trades a JOIN trades b ON (a.symbol, a.hour) = (b.symbol, b.hour + 1)
            QUALIFY dense_rank() OVER (ORDER BY a.hour DESC) <= 24)
        SELECT symbol, {sql.HOUR_START}, trades, previous FROM examples"""
    backtest = forecasts.backtest_trade_counts(read_tickers(spark, data_dir))
    predictions = collect_sorted_rows(backtest.predictions)
    assert [row[:4] for row in predictions] == collect_sorted_rows(
        run_sql(holdout_sql, data_dir)
    )

    actual, previous, predicted = np.log1p([row[2:] for row in predictions]).T
    errors = [np.mean((forecast - actual) ** 2) for forecast in (predicted, previous)]
    assert errors[0] < errors[1]
    assert [backtest.quality, backtest.baseline_quality] == pytest.approx(errors)


def test_forecasts_have_no_target_leakage(spark, tmp_path):
    rng = np.random.default_rng(7)
    prices = np.exp(rng.normal(0, 0.01, (4, 40)).cumsum(axis=1))
    last_ids = rng.integers(1, 99, (4, 40)).cumsum(axis=1)
    results = []
    for last_hour_factor in (1, 3):
        prices[:, -1] *= last_hour_factor
        last_ids[:, -1] *= last_hour_factor
        rows = [
            make_ticker(
                f"S{i}",
                prices[i, hour],
                close_time=hour * HOUR_MS,
                last_id=last_ids[i, hour],
            )
            for i, hour in np.ndindex(prices.shape)
        ]
        tickers_df = make_df(spark, "tickers", rows + EDGE_CASE_ROWS)
        directions_df = forecasts.backtest_direction(
            tickers_df, f"{tmp_path}/{last_hour_factor}"
        ).predictions
        counts_df = forecasts.backtest_trade_counts(tickers_df).predictions
        results.append(
            collect_sorted_rows(directions_df.drop("went_up"))
            + collect_sorted_rows(counts_df.drop("actual_trades"))
        )
    assert_same_rows(*results, tolerance=1e-6)


def test_forecasts_fall_back_to_baselines_without_training_data(spark, tmp_path):
    rows = [
        make_ticker("A", hour + 1, close_time=hour * HOUR_MS, last_id=7 * hour)
        for hour in range(3)
    ]
    tickers_df = make_df(spark, "tickers", rows + EDGE_CASE_ROWS)
    assert_same_rows(
        forecasts.backtest_direction(tickers_df, str(tmp_path)).predictions.select(
            "prob_up"
        ),
        [(0.5,)],
    )
    assert_same_rows(
        forecasts.backtest_trade_counts(tickers_df).predictions.select(
            "predicted_trades"
        ),
        [(7.0,)],
    )


def test_rank_deficient_spread_regression_returns_nulls(spark):
    fixed_prices = {"bid_price": "1", "low_price": "1"}
    rows = [
        make_ticker(
            "AB",
            1,
            trade_count=n,
            high_price=str(n * n),
            ask_price=str(n),
            **fixed_prices,
        )
        for n in range(2, 102)
    ]
    fits_df = spreads.fit_spreads(
        make_df(spark, "tickers", rows), make_df(spark, "pairs", [("AB", "A", "B")])
    )
    assert_same_rows(fits_df, [("B", 100, None, None, None, None)])


def test_injected_anomalies_score_highest_and_are_labelled_correctly(spark):
    log_changes = np.random.default_rng(8).normal(0, 0.01, (5, 100, 4))
    injected = {
        (0, 30): ("pump", [0.1, 0.1, 0.1, 0]),
        (1, 50): ("wash", [0, 0.15, 0, 0]),
    }
    injected |= {
        (2, 70): ("dump", [-0.1, 0.1, 0.1, 0]),
        (3, 90): ("thin_book", [0, 0, 0, 0.2]),
    }
    for index, (_, log_change) in injected.items():
        log_changes[index] = log_change
    rows = list(EDGE_CASE_ROWS)
    for i, series in enumerate(np.exp(log_changes.cumsum(axis=1)).tolist()):
        for hour, (price, volume, trades, spread) in enumerate(series):
            extra_columns = {
                "bid_price": "1",
                "ask_price": str(1 + spread / 1e3),
                "trade_count": int(1e6 * trades),
            }
            rows.append(
                make_ticker(
                    f"S{i}", price, volume, close_time=hour * HOUR_MS, **extra_columns
                )
            )

    scores = (
        anomalies.score_readings(make_df(spark, "tickers", rows))
        .orderBy(desc("score"))
        .collect()
    )
    assert {(row.symbol, row.close_time, row.pattern) for row in scores[:4]} == {
        (f"S{i}", hour * HOUR_MS, pattern)
        for (i, hour), (pattern, _) in injected.items()
    }
    assert len(scores) == 5 * 99
    assert Counter(row.pattern for row in scores)["normal"] > 0.98 * len(scores)


def test_detects_injected_stress_periods(spark):
    is_stressed = np.array([20 <= hour < 32 or 60 <= hour < 68 for hour in range(90)])
    log_returns = np.random.default_rng(9).normal(size=(25, 90)) * np.where(
        is_stressed, 0.02, 0.008
    )
    prices = np.exp(log_returns.cumsum(axis=1))
    last_ids = np.where(is_stressed, 300, 100).cumsum()
    rows = [
        make_ticker(
            f"S{i}", prices[i, hour], close_time=hour * HOUR_MS, last_id=last_ids[hour]
        )
        for i, hour in np.ndindex(prices.shape)
    ]
    regime_rows = (
        regimes.label_regimes(make_df(spark, "tickers", rows + EDGE_CASE_ROWS))
        .orderBy("hour_start")
        .collect()
    )
    assert [row.regime == "stressed" for row in regime_rows] == is_stressed[1:].tolist()


@pytest.mark.parametrize(
    "spells",
    [[], [range(34, 41), range(94, 100)]],
    ids=["constant", "by_day_and_by_night"],
)
def test_regime_detection_ignores_intraday_seasonality(spark, spells):
    hours = np.arange(120)
    rng = np.random.default_rng(3)
    is_stressed = np.isin(hours, list(itertools.chain(*spells)))
    prices = np.exp(
        (rng.normal(size=(60, 120)) * np.where(is_stressed, 0.016, 0.008)).cumsum(
            axis=1
        )
    )
    last_ids = rng.poisson(200 - 120 * np.cos(hours * np.pi / 12), prices.shape).cumsum(
        axis=1
    )
    rows = [
        make_ticker(
            f"S{i}",
            prices[i, hour],
            close_time=hour * HOUR_MS,
            last_id=last_ids[i, hour],
        )
        for i, hour in np.ndindex(prices.shape)
    ]
    regime_rows = (
        regimes.label_regimes(make_df(spark, "tickers", rows))
        .orderBy("hour_start")
        .collect()
    )
    detected_hours = {
        hour for hour, row in enumerate(regime_rows, 1) if row.regime == "stressed"
    }
    # A volatile hour adjacent to a stress period is indistinguishable from it, so allow one extra hour on each side.
    assert (
        set(hours[is_stressed])
        <= detected_hours
        <= {hour + offset for hour in hours[is_stressed] for offset in (-1, 0, 1)}
    )


def test_stress_in_sample_data_tracks_volatility_not_time_of_day(spark, data_dir):
    regimes_pdf = (
        regimes.market_regimes(spark, str(Path(data_dir).with_name("sf0.1")))
        .toArrow()
        .to_pandas()
    )
    is_stressed = regimes_pdf["regime"] == "stressed"
    assert 0 < is_stressed.mean() < 0.2
    assert regimes_pdf["volatility"][is_stressed].min() > regimes_pdf[
        "volatility"
    ].quantile(0.8)
    assert regimes_pdf["stress_probability"].corr(regimes_pdf["volatility"]) > 0.4
    assert abs(regimes_pdf["stress_probability"].corr(regimes_pdf["activity"])) < 0.25
    assert is_stressed.groupby(regimes_pdf["hour_start"].dt.hour).mean().max() < 0.5


def test_nearest_neighbour_search_meets_tight_tolerance(spark):
    vectors = np.random.default_rng(7).normal(size=(600, 200))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector) for i, vector in enumerate(vectors.tolist())]
    neighbours_df = similarity.find_nearest_neighbours(
        make_df(spark, "symbol string, vector array<double>", rows), 5, 1e-9
    )
    assert (
        neighbours_df.agg(avg("similarity")).first()[0]
        >= np.sort(vectors @ vectors.T)[:, -6:-1].mean() - 1e-4
    )
