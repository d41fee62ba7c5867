"""Readers for the tables at `<data_dir>/<name>.parquet`, each a Parquet file or a folder of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.schema import TABLE_SCHEMAS


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in `TABLE_SCHEMAS`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference from the file footers."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ingested ticker history, with one row per ticker record and batch."""
    return read_table(spark, data_dir, "tickers")


def read_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exchange's trading pairs. The table grows with the market, so do not assume it is small."""
    return read_table(spark, data_dir, "pairs")
