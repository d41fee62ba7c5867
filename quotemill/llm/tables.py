"""Helpers for reading the corpus tables and materializing corpus-sized intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from quotemill.frames import session_defaults
from quotemill.sources.tables import table_path
from quotemill.storage.scratch import materialize, materialize_with_metrics

# zstd compresses text to a third of its size, and upstream shuffle files can be deleted once a table is written.
_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Set a small byte limit on Arrow batches unless the session already configures one.

    Spark's default is 64 MB, and a task holds several off-heap copies of a batch. The limit is read at
    execution time, possibly long after an operator has returned, so it is left set on the session.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4000000")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to shared storage and read it back, so that it survives executor loss.

    Spark splits a skewed partition only when both sides of a join are shuffled for that join.
    Aggregates are therefore materialized before being joined back to their source rows.
    """
    with session_defaults(df.sparkSession, _LOW_DISK_USAGE_CONF):
        return materialize(df)


def store_and_count(df: DataFrame, condition: str = "true") -> tuple[DataFrame, int]:
    """Materialize a DataFrame like `store`, and count the rows matching `condition` during the same write."""
    with session_defaults(df.sparkSession, _LOW_DISK_USAGE_CONF):
        materialized_df, metrics = materialize_with_metrics(
            df, n_rows=count_if(expr(condition))
        )
    return materialized_df, metrics["n_rows"]
