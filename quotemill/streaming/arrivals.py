"""Ingestion jobs that land incoming dumps and track retries of failed API requests."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    json_array_length,
    least,
    lit,
    unix_micros,
    when,
)

from quotemill.frames import collect_calendar_values
from quotemill.functions.clock import DAY_MS, epoch_period
from quotemill.functions.payloads import ACCEPTED
from quotemill.functions.structs import alias_columns, make_struct
from quotemill.operators.records import with_dump_metadata, parse_ticker_records
from quotemill.schema import TABLE_SCHEMAS
from quotemill.sources.inbox import (
    archive_dumps,
    with_path_metadata,
    claim_inbox_files,
    validate_dumps,
    with_payloads,
)
from quotemill.sources.landing import LandingArea
from quotemill.sources.responses import deduplicate_attempts
from quotemill.sources.tables import read_table
from quotemill.storage.files import repartition_by_path
from quotemill.storage.folders import Folder
from quotemill.storage.partitioned import PartitionedTable
from quotemill.storage.scratch import materialize_with_metrics, release
from quotemill.storage.versioned import VersionedTable
from quotemill.streaming.runtime import (
    StreamJob,
    assign_deliveries_by_hash,
    replay,
    read_parquet_stream,
)

RECOVERY_US = 120_000_000

_DAY_US = 1_000 * DAY_MS
_FILE_KEY = ["picked_at", "file_name"]
_ROUTED_DUMP_SCHEMA = f"{TABLE_SCHEMAS['json_dumps']}, outcome string, n_records bigint, shelf string, epoch bigint"
_ATTEMPT_SCHEMA = (
    "request_id bigint, attempt int, run_id bigint, http_status int, is_success boolean, "
    "sent_us bigint, day bigint, recovery struct<recovered_attempt: int, recovery_us: bigint>"
)


class DumpInbox(StreamJob):
    """Ingests each valid dump exactly once, archives it, and quarantines the rest with a rejection reason.

    Each micro-batch writes to its own landing subdirectories, which a retry skips if they already exist.
    """

    def __init__(self, spark: SparkSession, path: str, landing: str | None = None):
        super().__init__(spark, path)
        self.area = LandingArea(spark, landing or f"{path}/landing")
        self._dumps = PartitionedTable(
            spark, f"{path}/dumps", _ROUTED_DUMP_SCHEMA, ["shelf", "epoch"]
        )
        self._journal = Folder(spark, f"{path}/journal")

    def take_from(
        self, inbox: str, archive: str, picked_at: datetime | None = None
    ) -> None:
        """Ingest files added to `inbox` since the last call and move the valid ones to `archive`.

        Spark's file source skips empty and hidden files and would archive rejected ones, so new
        files are appended to a journal that the stream reads instead. Files are archived only after
        their records are committed, and the next call completes any interrupted work.
        """
        files = claim_inbox_files(self.spark, inbox, picked_at)
        self._enter_new(with_path_metadata(files))
        self.start(
            read_parquet_stream(
                self.spark, self._journal / "entry-*", TABLE_SCHEMAS["json_dumps"]
            )
        ).awaitTermination()
        landed = self._dumps.read(["archive"])
        archive_dumps(
            with_path_metadata(files).join(landed, _FILE_KEY, "left_semi"),
            Folder(self.spark, archive),
        )
        release(files)

    def _enter_new(self, dumps: DataFrame) -> None:
        self._journal.make("entry-0")
        journaled = self.spark.read.schema(TABLE_SCHEMAS["json_dumps"]).parquet(
            self._journal / "entry-*"
        )
        new_dumps, metrics = materialize_with_metrics(
            dumps.join(journaled, _FILE_KEY, "left_anti"), n_files=count("*")
        )
        if metrics["n_files"]:
            with self._journal.staging("_entry") as staging:
                with_payloads(repartition_by_path(new_dumps)).select(
                    *journaled.columns
                ).write.parquet(self._journal / staging)
                self._journal.move(staging, staging.removeprefix("_"))
        release(new_dumps)

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        dumps = validate_dumps(batch_df).withColumn("epoch", lit(epoch))
        self.area.land(
            with_dump_metadata(
                parse_ticker_records(dumps, "picked_at", "epoch"), "picked_at"
            ),
            piece="epoch",
        )
        is_accepted = col("status") == ACCEPTED
        outcome_columns = {
            "outcome": when(is_accepted, "landed").otherwise(col("status")),
            "n_records": coalesce(json_array_length("accepted_json"), lit(0)),
            "shelf": when(is_accepted, "archive").otherwise("refused"),
        }
        self._dumps.write(dumps.withColumns(outcome_columns), clustered=True)

    def refused(self) -> DataFrame:
        """Return the rejected dumps in full, with the rejection reason in `outcome`."""
        return (
            self._dumps.read()
            .filter("shelf = 'refused'")
            .drop("n_records", "shelf", "epoch")
        )

    def result(self) -> DataFrame:
        is_archived = col("shelf") == "archive"
        return self._dumps.read().select(
            "dump_id", "outcome", "n_records", is_archived.alias("archived")
        )


class RetryRecovery(StreamJob):
    """Matches each failed attempt to a successful retry of the same request within two minutes.

    Either side may arrive first, with any delay. Without a watermark, Spark's stream-stream join could
    never emit an unmatched failure, so attempts are partitioned by day and affected days are rematched.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._attempts = VersionedTable(
            spark, f"{path}/attempts", _ATTEMPT_SCHEMA, by="day"
        )

    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        sent_us = unix_micros("sent_at")
        affected_days = array(
            *(
                epoch_period(sent_us + offset, _DAY_US)
                for offset in (-RECOVERY_US, RECOVERY_US)
            )
        )
        derived_columns = {
            "sent_us": sent_us,
            "day": epoch_period(sent_us, _DAY_US),
            "recovery": lit(None),
        }
        new_attempts = (
            deduplicate_attempts(batch_df).withColumns(derived_columns).drop("sent_at")
        )
        self._attempts.merge(
            new_attempts,
            _match_recoveries,
            epoch,
            collect_calendar_values(batch_df, explode(affected_days)),
        )

    def result(self) -> DataFrame:
        failures = self._attempts.read().filter("NOT is_success")
        return failures.select(
            "request_id", "attempt", "run_id", "http_status", "recovery.*"
        )


def _match_recoveries(attempts: DataFrame) -> DataFrame:
    """Return one row per attempt, with the earliest recovery among its stored match and any new matches.

    Log rows are already deduplicated and each request has only a few attempts, so the join is not skewed.
    """
    successes = attempts.filter("is_success").select(
        "request_id", *alias_columns(good_attempt="attempt", good_us="sent_us")
    )
    delay = col("good_us") - col("sent_us")
    is_recovery = (
        ~col("is_success")
        & (col("good_attempt") > col("attempt"))
        & delay.between(0, RECOVERY_US)
    )
    candidate = when(
        is_recovery, make_struct(recovered_attempt="good_attempt", recovery_us=delay)
    )
    return (
        attempts.join(successes, "request_id", "left")
        .groupBy(*attempts.drop("recovery").columns)
        .agg(F.min(least("recovery", candidate)).alias("recovery"))
    )


def dump_inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded dumps and return the ingestion outcome of each."""
    return replay(
        DumpInbox,
        read_table(spark, data_dir, "json_dumps"),
        assign_deliveries_by_hash("dump_id"),
    )


def stream_retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fetch log out of order and return every failure with its recovery, if any."""
    return replay(
        RetryRecovery,
        read_table(spark, data_dir, "api_responses"),
        assign_deliveries_by_hash("request_id", "attempt"),
    )
