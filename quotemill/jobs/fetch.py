"""Fetch tickers from the exchange and log the run and its request attempts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from quotemill.errors import IngestError
from quotemill.schema import TABLE_SCHEMAS
from quotemill.sources.exchange import INITIAL_BACKOFF_S, fetch_responses
from quotemill.sources.tables import table_path

MAX_REQUESTS_PER_RUN = 1_000_000


def fetch_run(
    spark: SparkSession,
    urls: Sequence[str],
    data_dir: str,
    date_arg: str | None = None,
    initial_backoff_s: float = INITIAL_BACKOFF_S,
) -> int:
    """Request each URL, append to `job_runs` and `api_responses`, and return the run ID.

    Together the URLs should cover every ticker once. The ID is the run's start time in epoch
    milliseconds, so it can be generated without reading either table.
    """
    if not 0 < len(urls) <= MAX_REQUESTS_PER_RUN:
        raise IngestError(f"a run needs between 1 and {MAX_REQUESTS_PER_RUN} URLs")
    started_at = datetime.now(timezone.utc)
    run_id = int(started_at.timestamp() * 1_000)
    run = spark.createDataFrame(
        [(run_id, started_at, date_arg)], TABLE_SCHEMAS["job_runs"]
    )
    run.write.parquet(table_path(data_dir, "job_runs"), "append")

    requests = [
        (run_id * MAX_REQUESTS_PER_RUN + index, run_id, url)
        for index, url in enumerate(urls)
    ]
    responses = fetch_responses(
        spark.createDataFrame(requests, "request_id bigint, run_id bigint, url string"),
        first_pause_s=initial_backoff_s,
    )
    responses.write.parquet(table_path(data_dir, "api_responses"), "append")
    return run_id
