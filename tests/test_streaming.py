"""Tests that streaming jobs neither lose nor duplicate data on failure or out-of-order arrival."""

import os
import random
from unittest import mock

import pyarrow.parquet as pq
import pytest

from quotemill.frames import create_empty_df
from quotemill.functions.clock import epoch_hour
from quotemill.schema import TABLE_SCHEMAS
from quotemill.storage.versioned import MAX_INCREMENTS
from quotemill.streaming import arrivals, sql
from quotemill.streaming.alerts import (
    PriceAlerts,
    find_anchor_updates,
    filter_alert_candidates,
)
from quotemill.streaming.arrivals import DumpInbox, RetryRecovery
from quotemill.streaming.dashboards import IncrementalKpis, VolumeLeaders
from quotemill.streaming.readings import LateRouting, UniqueReadings
from quotemill.streaming.runtime import read_parquet_stream
from quotemill.streaming.windows import FeedSessions, LiveCandles, MarketMood
from tests.support import (
    HOUR_MS,
    MIDNIGHT_MS,
    SECOND_BATCH,
    make_arrow_table,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    parse_utc,
    make_payload,
    stopping_at,
    make_ticker,
)

POINT_SCHEMA = "symbol string, close_time bigint, batch_id string, price double"

JOBS = {
    IncrementalKpis: ("tickers", sql.KPI_TABLE),
    VolumeLeaders: ("tickers", sql.VOLUME_LEADERBOARD),
    UniqueReadings: ("tickers", sql.UNIQUE_READINGS),
    LateRouting: ("tickers", sql.ROUTED_COUNTS),
    LiveCandles: ("tickers", sql.QUARTER_HOUR_CANDLES),
    MarketMood: ("tickers", sql.SENTIMENT_WINDOWS),
    FeedSessions: ("tickers", sql.FEED_SESSIONS),
    PriceAlerts: ("tickers", sql.PRICE_ALERTS),
    DumpInbox: ("json_dumps", sql.DUMP_OUTCOMES),
    RetryRecovery: ("api_responses", sql.RETRY_RECOVERIES),
}


def backdate_file(path) -> None:
    os.utime(path, (path.stat().st_mtime - 30 * 24 * 3_600,) * 2)


def test_inbox_processes_any_file_once_and_archives_only_ingested_files(
    spark, tmp_path
):
    def ingest() -> None:
        job.take_from(
            str(inbox), f"{tmp_path}/archive", parse_utc("2024-03-01T00:00:00")
        )

    def list_json_files(folder: str) -> set[str]:
        return {path.name for path in (tmp_path / folder).rglob("*.json")}

    job = DumpInbox(spark, f"{tmp_path}/job")
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    # Synthetic dumps, one truncated and one empty. All must be picked up regardless of name, size or age.
    (inbox / "a.json").write_text(make_payload("A"))
    with stopping_at(arrivals, "archive_dumps"):
        ingest()
    for name, content in {
        "b.json": "[{",
        "_c.json": make_payload("A", "C") + "%",
        "d.json": "",
    }.items():
        (inbox / name).write_text(content)
        backdate_file(inbox / name)
    ingest()
    ingest()

    assert job.area.batches() == ["20240301_000000_test"]
    assert_same_rows(job.area.read().select("symbol"), [("A",), ("A",), ("C",)])
    expected_rejects = [("b.json", "[{", "bad_json"), ("d.json", "", "bad_json")]
    assert_same_rows(
        job.refused().select("file_name", "payload", "outcome"), expected_rejects
    )
    assert (list_json_files("inbox"), list_json_files("archive")) == (
        {"b.json", "d.json"},
        {"a.json", "_c.json"},
    )


@pytest.mark.parametrize("job_type", [LiveCandles, FeedSessions])
def test_late_readings_use_bounded_storage_without_rewriting_partitions(
    spark, tmp_path, job_type
):
    job = job_type(spark, str(tmp_path))
    n_late = 2 * MAX_INCREMENTS + 2
    job.apply(
        make_df(
            spark,
            "tickers",
            [
                make_ticker(f"S{i * i}", i + 1, close_time=MIDNIGHT_MS + i)
                for i in range(9_000)
            ],
        ),
        0,
    )
    mtimes_before = get_file_mtimes(tmp_path)
    for epoch in range(1, n_late + 1):
        job.apply(
            make_df(
                spark, "tickers", [make_ticker("S0", 1, close_time=MIDNIGHT_MS + epoch)]
            ),
            epoch,
        )
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert len(list(tmp_path.glob("*/data/*"))) <= MAX_INCREMENTS + 2
    assert_same_rows(
        job.result().groupBy("n_rows").count(), [(1, 8_999), (n_late + 1, 1)]
    )


def test_leaderboard_rescans_all_symbols_only_when_leader_drops_out(spark, tmp_path):
    job = VolumeLeaders(spark, f"{tmp_path}/job")
    volumes = {}
    rescan_counts = []
    (tmp_path / "feed").mkdir()
    for close_time, updates in enumerate(
        [{f"S{i}": 100 + i for i in range(60)}, {"S30": 999, "S0": 1}, {"S59": 125}]
    ):
        volumes |= updates
        rows = [
            make_ticker(symbol, 1, volume, close_time=close_time)
            for symbol, volume in updates.items()
        ]
        pq.write_table(
            make_arrow_table("tickers", rows), tmp_path / f"feed/{close_time}.parquet"
        )
        with mock.patch.object(
            job, "_all_symbols", wraps=job._all_symbols
        ) as rescan_spy:
            job.start(
                read_parquet_stream(spark, f"{tmp_path}/feed", TABLE_SCHEMAS["tickers"])
            ).awaitTermination()
        rescan_counts.append(rescan_spy.call_count)
        ranked_symbols = sorted(volumes, key=volumes.get)
        expected = [("asc", *entry) for entry in enumerate(ranked_symbols[:20], 1)]
        expected += [
            ("desc", *entry) for entry in enumerate(ranked_symbols[:-21:-1], 1)
        ]
        assert_same_rows(job.result().select("side", "list_rank", "symbol"), expected)
    assert rescan_counts == [0, 0, 1]


def test_late_reading_merges_sessions_across_midnight(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path))
    gap_ms = 3 * HOUR_MS // 2
    for epoch, offsets in enumerate([(-gap_ms, gap_ms, 2 * gap_ms + 1), (0,)]):
        job.apply(
            make_df(
                spark,
                "tickers",
                [
                    make_ticker("A", 1, close_time=MIDNIGHT_MS + offset)
                    for offset in offsets
                ],
            ),
            epoch,
        )
    isolated_time = MIDNIGHT_MS + 2 * gap_ms + 1
    assert_same_rows(
        job.result(),
        [
            ("A", MIDNIGHT_MS - gap_ms, MIDNIGHT_MS + gap_ms, 3),
            ("A", isolated_time, isolated_time, 1),
        ],
    )


def test_compacting_session_into_last_day_does_not_double_count(spark, tmp_path):
    job = FeedSessions(spark, str(tmp_path))
    n_epochs = 2 * MAX_INCREMENTS + 1
    for epoch in range(n_epochs - 1):
        job.apply(
            make_df(
                spark,
                "tickers",
                [make_ticker("A", 1, close_time=MIDNIGHT_MS - epoch % 2)],
            ),
            epoch,
        )
    job.apply(
        make_df(
            spark,
            "tickers",
            [
                make_ticker("A", 1, close_time=MIDNIGHT_MS + offset)
                for offset in (-HOUR_MS, HOUR_MS)
            ],
        ),
        n_epochs,
    )
    assert_same_rows(
        job.result(),
        [("A", MIDNIGHT_MS - HOUR_MS, MIDNIGHT_MS + HOUR_MS, n_epochs + 1)],
    )


def test_routes_late_and_null_time_rows_to_side_table_with_reason(spark, tmp_path):
    job = LateRouting(spark, str(tmp_path))
    close_times = {"JUST_IN": -2 * HOUR_MS, "LATE": -2 * HOUR_MS - 1, "UNTIMED": None}
    job.apply(make_df(spark, "tickers", [make_ticker("FIRST", 1, close_time=0)]), 0)
    job.apply(
        make_df(
            spark,
            "tickers",
            [
                make_ticker(symbol, 1, 1, SECOND_BATCH, close_time=close_times[symbol])
                for symbol in close_times
            ],
        ),
        1,
    )
    assert_same_rows(job.main_table().select("symbol"), [("FIRST",), ("JUST_IN",)])
    assert_same_rows(
        job.side_table().select("symbol", "reason"),
        [("LATE", "late"), ("UNTIMED", "untimed")],
    )


def test_pruning_dense_hours_preserves_all_alerts(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    rng, points, expected = random.Random(10), [], []
    for symbol, volatility in {"calm": 0.002, "lively": 0.01, "wild": 0.06}.items():
        price, anchor_price = 100.0, None
        for close_time in range(0, 6 * HOUR_MS, 10_000):
            price *= 1 + rng.gauss(0, volatility)
            points.append((symbol, close_time, "any", price))
            if (
                anchor_price is None
                or price / anchor_price >= 1.05
                or price / anchor_price <= 0.95
            ):
                expected.append((symbol, close_time, anchor_price))
                anchor_price = price

    points_df = make_df(spark, POINT_SCHEMA, points)
    empty_anchors_df = create_empty_df(
        spark, "symbol string, close_time bigint, price double"
    )
    anchor_updates_df = find_anchor_updates(
        points_df.select("*", epoch_hour()), empty_anchors_df
    )
    assert_same_rows(
        anchor_updates_df.select("symbol", "close_time", "anchor_price"), expected
    )


@pytest.mark.parametrize("ticks", [(100.0,), (100.0, 100.1), (0.9999, 1.0001)])
def test_repeated_prices_yield_one_alert_candidate_per_price_per_hour(spark, ticks):
    price_expr = f"double(element_at(array({', '.join(map(str, ticks))}), int(id % {len(ticks)} + 1))) AS price"
    points_df = spark.range(200_000).selectExpr(
        "'A' AS symbol", "id * 36 AS close_time", price_expr
    )
    assert filter_alert_candidates(
        points_df.select("*", epoch_hour())
    ).count() == 2 * len(ticks)
