"""Export the history to other systems as CSV batches or JSON Lines, and read it back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from quotemill.jobs.history import history_by_batch
from quotemill.operators.snapshots import newest_batch
from quotemill.sources.landing import LandingArea
from quotemill.sources.tables import read_tickers
from quotemill.storage.options import MICROSECOND_TIMESTAMP_OPTIONS
from quotemill.storage.scratch import scratch_path


def reconcile(source: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the source (`n_source`) and stored (`n_stored`) row counts for each batch."""
    combined = source.select("batch_id", lit(True).alias("is_source")).union(
        stored.select("batch_id", lit(False))
    )
    return combined.groupBy("batch_id").agg(
        count_if("is_source").alias("n_source"),
        count_if(~col("is_source")).alias("n_stored"),
    )


def csv_land_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the history as CSV batches and read them back. The only change is that empty strings become null."""
    landing_area = LandingArea(spark, scratch_path(spark, "landing"))
    return landing_area.read(landing_area.land(read_tickers(spark, data_dir)))


def json_land_and_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as JSON Lines partitioned by batch and read it back unchanged."""
    history = history_by_batch(spark, scratch_path(spark, "json-history"), "json")
    history.write(read_tickers(spark, data_dir))
    return history.read()


def json_read_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history as JSON Lines and read it back with schema inference.

    Spark infers the fields from all records and sorts them by name; timestamps are read as strings.
    """
    path = scratch_path(spark, "json-lines")
    read_tickers(spark, data_dir).write.options(**MICROSECOND_TIMESTAMP_OPTIONS).json(
        path, ignoreNullFields=False
    )
    return spark.read.json(path)


def reland_newest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history, rewrite its latest batch without adding duplicates, and read the history back."""
    tickers = read_tickers(spark, data_dir)
    history = history_by_batch(spark, scratch_path(spark, "history"))
    history.write(tickers)
    history.write(newest_batch(tickers), clustered=True)
    return history.read()


def write_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history partitioned by batch and reconcile each batch's source and stored row counts."""
    tickers = read_tickers(spark, data_dir)
    history = history_by_batch(spark, scratch_path(spark, "history"))
    history.write(tickers)
    return reconcile(tickers, history.read())
