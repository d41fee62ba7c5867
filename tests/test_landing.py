"""Tests for landing, reading, processing and exporting CSV batches. Malformed lines are synthetic."""

import csv
from pathlib import Path
from unittest import mock

import pytest

from quotemill.jobs.csv_export import export_batches
from quotemill.storage.folders import Folder
from tests.support import (
    SECOND_BATCH,
    assert_same_rows,
    make_df,
    parse_utc,
    make_ticker,
)

EDGE_CASE_SYMBOLS = [
    " padded ",
    'a,"b"',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "ØRE𝒳",
    "#",
    "symbol",
    "x" * 50_000,
    None,
]


@pytest.fixture
def awkward(spark):
    ingested_at = parse_utc("2024-03-01T23:59:59.999999")
    rows = [
        make_ticker(symbol, " 1.50", timestamp_ingestion=ingested_at, last_id=-1)
        for symbol in EDGE_CASE_SYMBOLS
    ]
    return make_df(
        spark,
        "tickers",
        [*rows, {"batch_id": SECOND_BATCH}, make_ticker('"', 1, batch_id=SECOND_BATCH)],
    )


def test_export_concatenates_within_one_directory_when_filesystem_supports_concat(
    awkward, tmp_path
):
    def fake_concatenate(folder: Folder, target: str, sources: list[str]) -> None:
        target, *sources = (
            Path((folder / path).removeprefix("file:")) for path in (target, *sources)
        )
        assert {source.parent for source in sources} == {target.parent}
        target.write_bytes(b"".join(path.read_bytes() for path in (target, *sources)))

    with mock.patch.multiple(
        Folder, can_concatenate=lambda _: True, concatenate=fake_concatenate
    ):
        assert_same_rows(
            export_batches(awkward, f"{tmp_path}/export", rows_per_part=3), awkward
        )
