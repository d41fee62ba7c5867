"""Hive-style partitioned tables written with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    input_file_name,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructType

from quotemill.frames import to_struct_type, create_empty_df
from quotemill.storage.folders import Folder
from quotemill.storage.options import (
    MICROSECOND_TIMESTAMP_OPTIONS,
    TICKER_NO_DICTIONARY_OPTIONS,
)

MAX_SALT_BUCKETS = 8

# Up to this many partitions, it is acceptable to skip the shuffle and write one file per task to each.
PARTITION_COUNT_THRESHOLD = 16

# The placeholder Spark uses in folder names for an empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class PartitionedTable:
    """A folder of `column=value` partitions that any Spark, Hive or BI reader can open.

    Writes are idempotent, which makes the jobs safe to rerun.
    The partition columns in `by` must be time-based (batches, days, micro-batches) and non-null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        by: Sequence[str],
        file_format: str = "parquet",
        **options: str,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = to_struct_type(schema)
        self.by = list(by)
        self.file_format = file_format
        self._options = MICROSECOND_TIMESTAMP_OPTIONS | options

    def write(
        self, df: DataFrame, clustered: bool = False, max_pieces: int = MAX_SALT_BUCKETS
    ) -> set[tuple]:
        """Overwrite the partitions present in `df` and return their partition values.

        Rows are first shuffled by `repartition_for_write`. Set `clustered` to skip that shuffle when
        each task already holds rows for only a few partitions.
        """
        df = df.to(self.schema)
        if not clustered:
            df = repartition_for_write(df, self.by, max_pieces)
        observation = Observation()
        (
            df.observe(observation, collect_set(struct(*self.by)).alias("written"))
            .write.format(self.file_format)
            .options(
                partitionOverwriteMode="dynamic",
                **self._options,
                **TICKER_NO_DICTIONARY_OPTIONS,
            )
            .partitionBy(*self.by)
            .save(self.folder.uri, mode="overwrite")
        )
        return {tuple(values) for values in observation.get["written"]}

    def write_small_partitions(self, df: DataFrame) -> set[tuple]:
        """Like `write`, but distribute small partitions across all cores. Spark would otherwise use a single task."""
        n_tasks = self.spark.sparkContext.defaultParallelism
        return self.write(df.repartition(n_tasks, xxhash64(*self.by)), clustered=True)

    def read(self, partition_values: Iterable | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame before the first write.

        If given, `partition_values` prunes the file listing to those values of the first partition column.
        """
        if partition_values is None:
            paths = [self.folder.uri] if self.folder.exists() else []
        else:
            requested_values = {(str(value),) for value in partition_values}
            partition_paths = self.folder.folders(f"{self.by[0]}=*")
            paths = [
                self.folder / path
                for path in partition_paths
                if parse_partition_values(path) in requested_values
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = self.spark.read.load(
            paths,
            self.file_format,
            self.schema,
            basePath=self.folder.uri,
            **self._options,
        )
        # Spark reads an empty partition value as null.
        string_partition_cols = [
            name for name in self.by if self.schema[name].dataType == StringType()
        ]
        return df.select(*self.schema.names).fillna("", string_partition_cols)

    def size(self) -> tuple[int, int]:
        """Return the row count and the number of files that contain rows."""
        counts_per_file_df = self.read().groupBy(input_file_name()).count()
        return tuple(
            counts_per_file_df.agg(zeroifnull(F.sum("count")), count("*")).first()
        )

    def partitions(self) -> dict[tuple[str, ...], str]:
        """Map each existing partition's values, as strings, to its folder."""
        pattern = "/".join(f"{column}=*" for column in self.by)
        return {
            parse_partition_values(path): path for path in self.folder.folders(pattern)
        }

    def withdraw(self, partitions: set[tuple]) -> None:
        """Drop the given partitions if they exist. Their files are archived rather than deleted."""
        partitions_to_drop = {tuple(map(str, values)) for values in partitions}
        if partitions_to_drop:
            for values, path in self.partitions().items():
                if values in partitions_to_drop:
                    self.folder.set_aside(path)


def repartition_for_write(
    df: DataFrame, by: Sequence[str], max_pieces: int = MAX_SALT_BUCKETS
) -> DataFrame:
    """Rebalance rows so that small partitions produce few files and large ones are split across tasks.

    Rows are salted by their Spark partition ID, so only a table partition that already spans several tasks
    is split, into at most `max_pieces` buckets. Adaptive query execution splits buckets that are still large.
    """
    salted_df = df.withColumn("_salt", spark_partition_id() % max_pieces)
    return salted_df.hint("rebalance", *by, "_salt").drop("_salt")


def parse_partition_values(path: str) -> tuple[str, ...]:
    """Parse the partition values from the `column=value` segments of a path."""
    encoded_values = (
        segment.partition("=")[2] for segment in path.split("/") if "=" in segment
    )
    return tuple(
        "" if value == HIVE_DEFAULT_PARTITION else unquote(value)
        for value in encoded_values
    )
