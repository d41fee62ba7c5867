"""Publish KPI records and volume rankings for the latest landed batch, or backfill the full history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit

from quotemill.frames import cached, collect_calendar_values
from quotemill.operators.kpis import (
    KPI_INPUTS,
    rank_volumes_by_batch,
    compute_kpis,
    with_metrics,
)
from quotemill.sources.landing import LandingArea
from quotemill.sources.tables import read_table, read_tickers
from quotemill.storage.reports import ReportStore
from quotemill.storage.scratch import scratch_path

log = logging.getLogger(__name__)


def publish_latest(
    landing_area: LandingArea, store: ReportStore, created_at: str | None = None
) -> str:
    """Publish the latest landed batch and return its ID. Only that batch's files are read, in a single scan.

    A republished batch keeps its `run_id`, and its `created_at` unless one is given.
    """
    batch_id = landing_area.newest_batch()
    observation = Observation()
    with cached(
        with_metrics(landing_area.read([batch_id])).select("batch_id", *KPI_INPUTS)
    ) as metrics:
        store.write_lists(
            store.with_labels(rank_volumes_by_batch(metrics), [batch_id]), [batch_id]
        )
        # A global aggregation produces a KPI record even for an empty batch.
        kpis = store.with_labels(
            compute_kpis(metrics, keys=()).withColumn("batch_id", lit(batch_id)),
            [batch_id],
        )
        kpis = kpis.withColumn("created_at", coalesce(lit(created_at), "created_at"))
        store.write_kpis(kpis.observe(observation, F.max("n_rows").alias("n_rows")))
    log.info(
        "batch %s: %d rows read and published", batch_id, observation.get["n_rows"]
    )
    return batch_id


def backfill_kpis(tickers: DataFrame, store: ReportStore) -> None:
    """Write each batch's KPI record as the hourly runs would, preserving any existing `run_id` and `created_at`."""
    store.write_kpis(store.with_labels(compute_kpis(with_metrics(tickers))))


def backfill_lists(tickers: DataFrame, store: ReportStore) -> None:
    """Write both volume rankings for each batch, reusing its `run_id` if a run has already published it."""
    store.write_lists(
        store.with_labels(rank_volumes_by_batch(with_metrics(tickers))),
        collect_calendar_values(tickers, "batch_id"),
    )


def read_batch_report(store: ReportStore, batch_id: str) -> DataFrame:
    """Return a batch's published rows, labelled by `target` (stats, top_asc, top_desc) and `list_rank`."""
    target = concat(lit("top_"), "side").alias("target")
    rankings = store.lists().select(
        "batch_id", target, "list_rank", "symbol", "last_price", "quote_volume"
    )
    stats = store.kpis().withColumns({"target": lit("stats"), "list_rank": lit(1)})
    published = rankings.unionByName(
        stats.drop("n_rows", "created_at", "run_id"), allowMissingColumns=True
    )
    return published.filter(col("batch_id") == batch_id)


def latest_kpi_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest batch in the recorded landing area and return its report."""
    work_dir = scratch_path(spark, "latest-kpis")
    landing_area = LandingArea(spark, f"{work_dir}/landing")
    store = ReportStore(spark, f"{work_dir}/reports")
    landing_area.restore(read_table(spark, data_dir, "landed_lines"))
    return read_batch_report(store, publish_latest(landing_area, store))


def kpi_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the KPI record for every batch in the history and read the records back."""
    store = ReportStore(spark, scratch_path(spark, "kpi-history"))
    backfill_kpis(read_tickers(spark, data_dir), store)
    return store.kpis().drop("created_at", "run_id")


def top_lists_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both volume rankings for every batch in the history and read them back."""
    store = ReportStore(spark, scratch_path(spark, "top-lists"))
    backfill_lists(read_tickers(spark, data_dir), store)
    return store.lists().drop("run_id")
