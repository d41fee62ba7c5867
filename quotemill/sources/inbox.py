"""Ingestion of JSON dump files from the inbox.

A dump is a single UTF-8 file of any name, size and age, delivered to the inbox root. Before it is
read, it is moved to a pickup folder named after the UTC pickup time, such as
`20240301T151802.240665Z`. This keeps its batch assignment stable across job retries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    lit,
    regexp_replace,
    substring_index,
    to_timestamp_ltz,
    translate,
    when,
    xxhash64,
)

from quotemill.errors import IngestError
from quotemill.functions.batches import batch_id_at
from quotemill.functions.clock import format_microseconds
from quotemill.functions.payloads import ACCEPTED, payload_status, strip_trailer
from quotemill.schema import DUMP_SUFFIX
from quotemill.storage.files import list_files, move_files, read_files, write_files
from quotemill.storage.folders import Folder
from quotemill.storage.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

_PICKUP_PATTERN = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d\.\d{6})Z"


def validate_dumps(dumps_df: DataFrame) -> DataFrame:
    """Add each payload's validation `status` and its JSON text as `accepted_json` (null if rejected).

    A dump is accepted if, after stripping trailing whitespace and one final `%`, it is exactly one
    valid, non-empty JSON array of objects.
    """
    return (
        dumps_df.withColumn("accepted_json", strip_trailer("payload"))
        .withColumn("status", payload_status("accepted_json"))
        .withColumn(
            "accepted_json", when(col("status") == ACCEPTED, col("accepted_json"))
        )
    )


def list_pickup_folders(root: Folder) -> list[str]:
    """Return the names of the pickup folders in an inbox or archive."""
    return root.folders(f"{'[0-9]' * 8}T{'[0-9]' * 6}.{'[0-9]' * 6}Z")


def batch_of_pickup(name: str) -> str:
    """Return the batch ID for a pickup folder name."""
    return name.partition(".")[0].replace("T", "_") + DUMP_SUFFIX


def claim_inbox_files(
    spark: SparkSession, inbox_path: str, picked_at: datetime | None = None
) -> DataFrame:
    """Move unclaimed files to the pickup folder for `picked_at` (default: now).

    Returns a materialized DataFrame with the `path` of every dump, including those of earlier pickups.
    Raises IngestError if the inbox is missing or a file cannot be moved.
    """
    root = Folder(spark, inbox_path)
    if not root.exists():
        raise IngestError(f"the inbox {root.uri} is missing")
    pickup_uri = root / (picked_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    ).strftime("%Y%m%dT%H%M%S.%fZ")
    target = when(
        col("folder") == root.uri, concat(lit(f"{pickup_uri}/"), _file_name_column())
    ).otherwise(col("path"))
    files_df = list_files(
        spark, [root.uri, *(root / name for name in list_pickup_folders(root))]
    )
    moves_df = move_files(files_df.withColumn("target", target)).select(
        col("target").alias("path"), "error"
    )
    claimed_df, metrics = materialize_with_metrics(moves_df, error=F.min("error"))
    if metrics["error"]:
        raise IngestError(f"a dump could not be picked up: {metrics['error']}")
    return claimed_df


def with_path_metadata(files_df: DataFrame) -> DataFrame:
    """Derive `pickup`, `file_name`, `picked_at` and `dump_id` from each `path` in a pickup folder."""
    return files_df.select(
        "path", expr("split_part(path, '/', -2) AS pickup"), _file_name_column()
    ).withColumns(
        {
            "picked_at": to_timestamp_ltz(
                regexp_replace("pickup", _PICKUP_PATTERN, "$1-$2-$3T$4:$5:$6Z")
            ),
            "dump_id": xxhash64("pickup", "file_name"),
        }
    )


def with_payloads(dumps_df: DataFrame) -> DataFrame:
    """Read the file at each `path` into `payload`, which is null if the file is not valid UTF-8."""
    return (
        read_files(dumps_df)
        .withColumn("payload", expr("try_validate_utf8(string(content))"))
        .drop("content")
    )


def read_pickups(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Read the dumps in the given pickup folders, with their path metadata and payloads."""
    return with_payloads(with_path_metadata(list_files(spark, folders)))


def archive_dumps(dumps_df: DataFrame, archive: Folder) -> int:
    """Move dumps to matching pickup folders in the archive and return the number of failed moves.

    `dumps_df` must have the columns added by `with_path_metadata`.
    """
    target = concat_ws("/", lit(archive.uri), "pickup", "file_name")
    n_failed, sample_error = (
        move_files(dumps_df.withColumn("target", target))
        .agg(count("error"), F.min("error"))
        .first()
    )
    if n_failed:
        log.warning(
            "%d landed dumps were not archived, such as %s", n_failed, sample_error
        )
    return n_failed


def restore_inbox(dumps_df: DataFrame, inbox_path: str) -> None:
    """Restore the files recorded in a `json_dumps` table to an inbox for re-ingestion.

    Files are named by `dump_id` because the original names are not unique. A dump recorded as
    unreadable is written as a single invalid UTF-8 byte, so it remains unreadable.
    """
    root = Folder(dumps_df.sparkSession, inbox_path)
    root.make()
    timestamp_prefix = translate(batch_id_at("picked_at"), "_", "T")
    path = format_string(
        "%s/%s.%sZ/%d.json",
        lit(root.uri),
        timestamp_prefix,
        format_microseconds("picked_at"),
        "dump_id",
    )
    write_files(
        dumps_df.select(
            path.alias("path"), expr("coalesce(binary(payload), X'FF') AS content")
        )
    )


def _file_name_column() -> Column:
    return substring_index("path", "/", -1).alias("file_name")
