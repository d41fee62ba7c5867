"""Tests that stored tables remain correct after reruns, late-arriving data and interruptions."""

from unittest import mock

import pytest

from quotemill.errors import JobError, RowCountError
from quotemill.jobs import sql
from quotemill.jobs.current_tickers import CurrentTickers
from quotemill.jobs.documents import publish_day_documents
from quotemill.jobs.history import (
    CompactionResult,
    compact,
    history_by_batch,
    history_by_day,
    load_batches,
)
from quotemill.jobs.price_versions import PriceVersions
from quotemill.jobs.restatement import HourlyBars
from quotemill.jobs.star_schema import StarSchema, dashboard_star_load
from quotemill.jobs.validation import validate
from quotemill.storage.folders import Folder
from quotemill.storage.scratch import (
    materialize,
    release,
    scratch_scope,
    get_shared_folder,
)
from quotemill.storage.versioned import VersionedTable
from tests.support import (
    FIRST_BATCH,
    HOUR_MS,
    MIDNIGHT_MS,
    SECOND_BATCH,
    THIRD_BATCH,
    assert_same_rows,
    get_file_mtimes,
    make_df,
    stopping_at,
    make_ticker,
)


def test_materialized_data_stays_in_checkpoint_dir_until_released(spark):
    materialized_df = materialize(spark.range(3))
    paths = materialized_df.inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in paths)
    release(materialized_df, spark.range(3))
    assert not any(Folder(spark, path).exists() for path in paths)


def test_scratch_scope_releases_only_data_materialized_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        paths = materialize(outer_df).inputFiles()
    assert not any(Folder(spark, path).exists() for path in paths)
    assert outer_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    cluster_session = mock.Mock(
        conf={"spark.master": "yarn"},
        **{"sparkContext.getCheckpointDir.return_value": None},
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)


def test_commit_overwrites_only_declared_partitions_with_snapshot_isolation(
    spark, tmp_path
):
    schema = "day bigint, value string"
    table = VersionedTable(spark, str(tmp_path), schema, by="day")
    table.commit(
        make_df(spark, schema, [(1, "kept"), (2, "old"), (3, "gone")]),
        partitions=range(99),
    )
    snapshot_df = table.read()
    table.commit(make_df(spark, schema, [(2, "new")]), partitions=[2, 3])
    assert_same_rows(table.read(), [(1, "kept"), (2, "new")])
    assert_same_rows(snapshot_df, [(1, "kept"), (2, "old"), (3, "gone")])
    assert [path.rpartition("/")[2] for path in table.superseded()] == [
        "part=2",
        "part=3",
    ]


def test_commit_rejects_rows_outside_declared_partitions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "day bigint", by="day")
    with pytest.raises(ValueError, match="not named"):
        table.commit(make_df(spark, "day bigint", [(1,), (2,)]), partitions=[2])
    assert table.read().isEmpty()


def test_load_batches_does_not_rewrite_other_partitions(spark, tmp_path):
    history = history_by_batch(spark, str(tmp_path))
    history.write(
        make_df(
            spark,
            "tickers",
            [make_ticker("A", 1), *[make_ticker("OLD", 1, batch_id=SECOND_BATCH)] * 2],
        )
    )
    mtimes_before = get_file_mtimes(tmp_path / f"batch_id={FIRST_BATCH}")
    incoming_df = make_df(
        spark,
        "tickers",
        [
            make_ticker("NEW", 1, batch_id=batch_id)
            for batch_id in (SECOND_BATCH, THIRD_BATCH)
        ],
    )
    for outcome in ("added", "replaced"):
        assert_same_rows(
            load_batches(history, incoming_df).select("batch_id", "outcome", "n_rows"),
            [
                (FIRST_BATCH, "kept", 1),
                (SECOND_BATCH, "replaced", 1),
                (THIRD_BATCH, outcome, 1),
            ],
        )
    assert get_file_mtimes(tmp_path / f"batch_id={FIRST_BATCH}") == mtimes_before


def test_compaction_is_idempotent(spark, tmp_path):
    batch_ids = [f"2024030{day}_0{hour}0000" for day in (1, 2, 3) for hour in (0, 1)]
    history = history_by_batch(spark, f"{tmp_path}/history")
    rows = [
        make_ticker(symbol, 1, batch_id=batch_id)
        for batch_id in batch_ids
        for symbol in ("", None, None)
    ]
    history.write(make_df(spark, "tickers", rows), max_pieces=1)
    source_mtimes = get_file_mtimes(tmp_path / "history")
    compacted = history_by_day(spark, f"{tmp_path}/once")
    recompacted = history_by_day(spark, f"{tmp_path}/twice")

    assert compact(history, compacted) == CompactionResult(
        rows_before=18, files_before=6, rows_after=14, files_after=3
    )
    compact(compacted, recompacted)
    assert_same_rows(recompacted.read(), compacted.read())
    assert get_file_mtimes(tmp_path / "history") == source_mtimes
    with pytest.raises(ValueError, match="another folder"):
        compact(compacted, compacted)


def test_late_record_and_interrupted_merge_do_not_overwrite_current_ticker(
    spark, tmp_path
):
    current_tickers = CurrentTickers(spark, str(tmp_path))
    current_tickers.merge(
        make_df(spark, "tickers", [make_ticker("A", 2, close_time=20)])
    )
    current_tickers.merge(
        make_df(
            spark,
            "tickers",
            [make_ticker("A", 9, batch_id=SECOND_BATCH, close_time=10)],
        )
    )
    with stopping_at(Folder, "move"):
        current_tickers.merge(
            make_df(
                spark,
                "tickers",
                [make_ticker("A", 5, batch_id=THIRD_BATCH, close_time=30)],
            )
        )
    assert_same_rows(
        current_tickers.read(),
        [("A", FIRST_BATCH, 20, 2.0, 1.0, FIRST_BATCH, SECOND_BATCH)],
    )


def test_replayed_snapshots_do_not_add_price_versions(spark, tmp_path):
    versions = PriceVersions(spark, str(tmp_path))
    for price, batch_id in [
        ("1", FIRST_BATCH),
        ("1.0", SECOND_BATCH),
        ("1.0", SECOND_BATCH),
        ("2", THIRD_BATCH),
    ]:
        versions.load(
            make_df(spark, "tickers", [make_ticker("A", price, batch_id=batch_id)])
        )
    assert_same_rows(
        versions.read(),
        [
            ("A", 1, 1.0, FIRST_BATCH, THIRD_BATCH, 2),
            ("A", 2, 2.0, THIRD_BATCH, None, 1),
        ],
    )


def test_restatement_rewrites_only_changed_partitions_and_is_idempotent(
    spark, tmp_path
):
    existing_rows = [
        make_ticker("A", 5, close_time=MIDNIGHT_MS + 9),
        make_ticker("A", 5, close_time=MIDNIGHT_MS - HOUR_MS),
    ]
    bars = HourlyBars(spark, str(tmp_path))
    bars.load(make_df(spark, "tickers", existing_rows))
    partitions_before = bars.table.partitions()

    updated_df = make_df(
        spark, "tickers", [*existing_rows, make_ticker("A", 8, close_time=MIDNIGHT_MS)]
    )
    assert_same_rows(
        bars.restate(updated_df).drop("hour_start"),
        [("A", "update", 8.0, 5.0, 5.0, 5.0)],
    )
    partitions_after = bars.table.partitions()
    assert [
        day
        for day in partitions_after
        if partitions_after[day] != partitions_before[day]
    ] == [str(MIDNIGHT_MS // (24 * HOUR_MS))]
    assert bars.restate(updated_df).isEmpty()
    assert bars.table.partitions() == partitions_after


def test_late_arriving_dimension_keeps_placeholder_surrogate_key(spark, tmp_path):
    star_schema = StarSchema(spark, str(tmp_path))
    star_schema.load(
        make_df(spark, "tickers", [make_ticker("XY", 1)]), make_df(spark, "pairs", [])
    )
    assert_same_rows(star_schema.dimension.read(), [("XY", 1, None, None, True)])
    pairs_df = make_df(spark, "pairs", [("AB", "A", "B"), ("XY", "X", "Y")])
    star_schema.load(
        make_df(spark, "tickers", [make_ticker("XY", 1, batch_id="20240302_000000")]),
        pairs_df,
    )
    assert_same_rows(
        star_schema.dimension.read(),
        [("XY", 1, "X", "Y", False), ("AB", 2, "A", "B", False)],
    )

    star_schema.verify()
    star_schema.dimension.commit(star_schema.dimension.read().filter("pair_key != 1"))
    with pytest.raises(RowCountError):
        star_schema.verify()


def test_rerun_overwrites_day_documents(spark, tmp_path):
    for price in (0.1, 0.3):
        tickers_df = make_df(
            spark,
            "tickers",
            [make_ticker("A", price, close_time=MIDNIGHT_MS + 23 * HOUR_MS)],
        )
        documents_df = publish_day_documents(
            tickers_df, make_df(spark, "pairs", []), str(tmp_path)
        )
    assert_same_rows(
        documents_df.select("symbol", "close_hours", "closes"), [("A", [23], [0.3])]
    )


def test_validation_routes_each_row_unchanged_to_clean_or_quarantine(spark, tmp_path):
    valid_row = make_ticker("A", 1, source="kept")
    invalid_row = make_ticker(" ", -1, first_id=0, last_id=2**63 - 1, trade_count=1)
    clean_df, quarantined_df = validate(
        make_df(spark, "tickers", [valid_row, invalid_row, invalid_row]),
        f"{tmp_path}/checked",
    )
    assert_same_rows(clean_df, make_df(spark, "tickers", [valid_row]))
    assert_same_rows(
        quarantined_df.drop("broken_rules"),
        make_df(spark, "tickers", [invalid_row, invalid_row]),
    )
    assert quarantined_df.first().broken_rules == "no_symbol,bad_price,count_mismatch"
