"""Tests for computing KPIs and volume rankings and publishing them to the dashboards."""

import math

import pytest
from quotemill.jobs.documents import send_batches
from quotemill.jobs.publish import backfill_kpis, backfill_lists, publish_latest
from quotemill.operators.kpis import rank_volumes_by_batch, compute_kpis, with_metrics
from quotemill.operators.snapshots import newest_batch
from quotemill.storage.documents import DocumentStore
from quotemill.storage.reports import ReportStore
from tests.support import (
    FIRST_BATCH,
    SECOND_BATCH,
    assert_same_rows,
    make_df,
    parse_utc,
    make_ticker,
)


@pytest.fixture
def store(spark, tmp_path):
    return ReportStore(spark, f"{tmp_path}/reports")


@pytest.mark.parametrize(
    ("prices", "finite_only", "lowest_highest_mean"),
    [
        (["1", " 3 ", "0", "", "n/a", None], False, (1.0, 3.0, 2.0)),
        (["0", "0.0"], False, (None, 0.0, None)),
        (["0", "-4"], False, (-4.0, 0.0, -4.0)),
        (["1", "NaN", "Infinity"], False, (1.0, math.nan, math.nan)),
        (["1", "NaN", "Infinity"], True, (1.0, 1.0, 1.0)),
        ([], False, (None, None, None)),
    ],
)
def test_only_max_price_includes_zeros(spark, prices, finite_only, lowest_highest_mean):
    metrics_df = with_metrics(
        make_df(spark, "tickers", [make_ticker("A", price) for price in prices]),
        finite_only,
    )
    kpis_df = compute_kpis(metrics_df, keys=()).select(
        "n_rows", "last_price_min", "last_price_max", "last_price_avg"
    )
    assert_same_rows(kpis_df, [(len(prices), *lowest_highest_mean)])


def test_rankings_keep_zero_volumes_and_break_ties_by_symbol(spark):
    symbols = [None, *(f"S{i:02d}" for i in range(24))]
    rows = [
        make_ticker("UNPRICED", 0, 0),
        *(make_ticker(symbol, 1, 0) for symbol in reversed(symbols)),
    ]
    rankings_df = rank_volumes_by_batch(
        with_metrics(make_df(spark, "tickers", rows))
    ).select("side", "list_rank", "symbol")
    assert_same_rows(
        rankings_df,
        [
            (side, *entry)
            for side in ("asc", "desc")
            for entry in enumerate(symbols[:20], 1)
        ],
    )


def test_backfill_rerun_overwrites_kpis_and_removes_empty_rankings(spark, store):
    for price in (5, 0):
        tickers_df = make_df(
            spark,
            "tickers",
            [make_ticker("A", price), make_ticker("A", 1, batch_id=SECOND_BATCH)],
        )
        backfill_kpis(tickers_df, store)
        backfill_lists(tickers_df, store)
    assert_same_rows(
        store.kpis().select("batch_id", "last_price_max"),
        [(FIRST_BATCH, 0.0), (SECOND_BATCH, 1.0)],
    )
    assert_same_rows(
        store.lists().select("batch_id", "side"),
        [(SECOND_BATCH, "asc"), (SECOND_BATCH, "desc")],
    )


def test_documents_contain_dashboard_fields(spark, store, tmp_path):
    rows = [
        make_ticker(
            "A", 2, 9, timestamp_ingestion=parse_utc("2024-03-01T00:00:07.000120")
        ),
        make_ticker(
            "B",
            0,
            9,
            SECOND_BATCH,
            timestamp_ingestion=parse_utc("2024-03-01T01:00:00"),
        ),
        make_ticker("C", 1, 9, "20240302_000000"),
    ]
    backfill_kpis(make_df(spark, "tickers", rows), store)
    backfill_lists(make_df(spark, "tickers", rows), store)
    document_store = DocumentStore(
        spark, "json", {"path": str(tmp_path / "{collection}")}
    )
    send_batches(store, [FIRST_BATCH, SECOND_BATCH], document_store)

    assert_same_rows(
        document_store.read("stats").select(
            "_id", "last_price_min", "`current_timestamp`"
        ),
        [
            (FIRST_BATCH, 2.0, "2024-03-01 00:00:07.000120"),
            (SECOND_BATCH, None, "2024-03-01 01:00:00"),
        ],
    )
    for collection in ("batch_top_20_asc", "batch_top_20_desc"):
        entries_df = document_store.read(collection).select(
            "_id", "symbol", "lastPrice", "quoteVolume"
        )
        assert_same_rows(entries_df, [(f"{FIRST_BATCH}/1", "A", 2.0, 9.0)])


@pytest.mark.parametrize(
    ("append", "n_records", "n_entries"), [(False, 1, 0), (True, 3, 2)]
)
def test_resending_batch_overwrites_unless_in_append_mode(
    spark, store, tmp_path, append, n_records, n_entries
):
    document_store = DocumentStore(
        spark, "json", {"path": str(tmp_path / "{collection}")}, append
    )
    for price in (1, 1, 0):
        backfill_kpis(make_df(spark, "tickers", [make_ticker("A", price)]), store)
        backfill_lists(make_df(spark, "tickers", [make_ticker("A", price)]), store)
        send_batches(store, [FIRST_BATCH], document_store)
    assert (
        document_store.read("stats").count(),
        document_store.read("batch_top_20_asc").count(),
    ) == (n_records, n_entries)


def test_document_store_requires_collection_placeholder(spark):
    with pytest.raises(ValueError, match="collection"):
        DocumentStore(spark, "json", {"path": "exports"})
