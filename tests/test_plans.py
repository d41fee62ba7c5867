"""Tests that physical plans include the optimizations needed for large inputs."""

import re

import pytest
from pyspark.sql import DataFrame

from quotemill.jobs.history import history_by_batch
from quotemill.operators.snapshots import newest_batch
from quotemill.plans import overview, quality
from tests.support import SECOND_BATCH, make_df, make_ticker


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_kpis_use_single_scan_pruned_to_four_columns(spark, data_dir, plan_of):
    (read_schema,) = re.findall(
        "ReadSchema: struct<(.*)>", plan_of(overview.kpis_by_batch(spark, data_dir))
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "batch_id",
        "last_price",
        "symbol",
        "timestamp_ingestion",
    ]


def test_top_n_limits_are_applied_before_shuffle(spark, data_dir, plan_of):
    assert "20, Partial" in plan_of(overview.volume_lists_by_batch(spark, data_dir))
    assert "TakeOrderedAndProject" in plan_of(overview.largest_volumes(spark, data_dir))


def test_newest_batch_uses_partition_pruning(spark, tmp_path, plan_of):
    history = history_by_batch(spark, str(tmp_path))
    history.write(
        make_df(
            spark,
            "tickers",
            [make_ticker("A", 1), make_ticker("A", 1, batch_id=SECOND_BATCH)],
        )
    )
    assert re.search(
        f"PartitionFilters: .*{SECOND_BATCH}", plan_of(newest_batch(history.read()))
    )
