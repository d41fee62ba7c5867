"""Parse accepted JSON payloads into ticker rows and add ingestion metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from quotemill.functions.batches import batch_date_at, batch_id_at
from quotemill.functions.payloads import parse_ticker_array
from quotemill.schema import DUMP_SOURCE, DUMP_SUFFIX, TICKER_COLUMNS


def parse_ticker_records(payloads: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode `accepted_json` into one row per object, with `passthrough_cols` and the 21 feed fields."""
    records = payloads.select(
        *passthrough_cols, inline(parse_ticker_array("accepted_json"))
    )
    return records.toDF(*passthrough_cols, *TICKER_COLUMNS)


def with_snapshot_metadata(records: DataFrame, timestamp_col: str) -> DataFrame:
    """Add the batch id, ingestion time and batch date derived from `timestamp_col`.

    All three come from one timestamp, so they are consistent even when a run spans midnight.
    """
    return _with_batch_metadata(records, timestamp_col, suffix="")


def with_dump_metadata(
    records: DataFrame, timestamp_col: str, source: str = DUMP_SOURCE
) -> DataFrame:
    """Add batch metadata like `with_snapshot_metadata` and mark the records as coming from saved dumps."""
    return _with_batch_metadata(records, timestamp_col, DUMP_SUFFIX).withColumn(
        "source", lit(source)
    )


def _with_batch_metadata(
    records: DataFrame, timestamp_col: str, suffix: str
) -> DataFrame:
    return records.withColumns(
        {
            "batch_id": batch_id_at(timestamp_col, suffix),
            "timestamp_ingestion": col(timestamp_col),
            "batch_date": batch_date_at(timestamp_col),
        }
    )
