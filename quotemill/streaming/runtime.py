"""Shared streaming utilities: the job base class, a Parquet source, and replay of stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, lpad, pmod, when, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from quotemill.operators.instalments import NUM_INCREMENTS, build_range_predicates
from quotemill.storage.folders import Folder
from quotemill.storage.options import TICKER_NO_DICTIONARY_OPTIONS
from quotemill.storage.scratch import scratch_path

# By default Spark ignores files over a week older than the newest, and `mv` preserves modification times.
_MAX_FILE_AGE = "100000d"


class StreamJob(ABC):
    """A job that stores its checkpoint and outputs under `path`; a new instance with that path resumes it."""

    # Input columns required by the job, or None for all columns.
    columns: tuple[str, ...] | None = None

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process all available data and stop, or keep running at a `trigger_interval` such as `1 minute`."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.writer(stream)
            .foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.path}/checkpoint")
        )
        return writer.trigger(**trigger).start()

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Build the streaming plan and return its writer. By default the input passes through unchanged."""
        return stream.writeStream

    @abstractmethod
    def apply(self, batch_df: DataFrame, epoch: int) -> None:
        """Process and persist one micro-batch. Must be idempotent, as Spark may retry it after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current stored output."""


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a table's directory or its partitions, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", _MAX_FILE_AGE)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(path)


def replay(
    job_type: type[StreamJob], df: DataFrame, delivery: Column, **options
) -> DataFrame:
    """Replay stored rows through a job in a scratch directory and return its result.

    Rows are delivered unchanged, ordered by their `delivery` number. The job restarts from its
    checkpoint for each delivery, simulating scheduled runs.
    """
    spark = df.sparkSession
    work_dir = Folder(spark, scratch_path(spark, "replay"))
    input_columns = list(job_type.columns or df.columns)
    with work_dir.staging() as staging:
        source_dir = Folder(spark, work_dir / staging)
        deliveries = df.select(*input_columns, lpad(delivery, 6, "0").alias("delivery"))
        deliveries.write.options(**TICKER_NO_DICTIONARY_OPTIONS).partitionBy(
            "delivery"
        ).parquet(source_dir / "due")
        for index, partition_dir in enumerate(source_dir.folders("due/delivery=*")):
            source_dir.move(partition_dir, f"arrived/{index}")
            stream = read_parquet_stream(
                spark, source_dir / "arrived/*", df.select(*input_columns).schema
            )
            job_type(spark, work_dir / "job", **options).start(
                stream
            ).awaitTermination()
    return job_type(spark, work_dir / "job", **options).result()


def assign_deliveries_by_hash(*columns: Column | str) -> Column:
    """Assign each row a delivery number by hashing the given columns."""
    return pmod(xxhash64(*columns), NUM_INCREMENTS)


def assign_deliveries_by_batch(tickers: DataFrame) -> Column:
    """Assign delivery numbers by `batch_id` range, so batches arrive complete and in order."""
    predicates = build_range_predicates(tickers, col("batch_id"))
    return coalesce(
        *(when(predicate, index) for index, predicate in enumerate(predicates)), lit(0)
    )
