"""Export each batch as a single CSV file, for tools that cannot read a directory of part files."""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    from_csv,
    lit,
    sort_array,
    substring_index,
    zeroifnull,
)
from pyspark.sql.types import StructField, StructType

from quotemill.errors import JobError, RowCountError
from quotemill.frames import to_struct_type
from quotemill.functions.cells import CSV_DIALECT
from quotemill.functions.windows import preceding_window
from quotemill.schema import TABLE_SCHEMAS
from quotemill.sources.landing import HEADER, batch_named, rows_per_batch, write_csv
from quotemill.sources.tables import read_tickers
from quotemill.storage.files import (
    concatenate_files,
    list_files,
    read_files,
    write_files,
)
from quotemill.storage.folders import Folder
from quotemill.storage.options import MICROSECOND_TIMESTAMP_OPTIONS
from quotemill.storage.partitioned import repartition_for_write
from quotemill.storage.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

ROWS_PER_PART = 200_000
FILE_NAME = "tickers.csv"

# This name sorts before Spark's part files.
_HEADER_PART = "header"


def export_batches(
    tickers: DataFrame, destination: str, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Write one CSV file per batch to a new directory, verify row counts, and return the exported rows.

    Part files are written in parallel. File systems such as HDFS then concatenate each batch's parts
    without copying data. On other file systems, one task per batch streams the parts into one file.
    """
    spark = tickers.sparkSession
    folder = Folder(spark, destination)
    if folder.exists():
        raise JobError(f"{folder.uri} exists already")
    with folder.staging() as staging:
        repartitioned_df = repartition_for_write(tickers, ["batch_id"])
        write_result = write_csv(
            repartitioned_df,
            folder / staging,
            ["batch_id"],
            header=False,
            lines_per_file=rows_per_part,
        )
        batches = folder.folders(f"{staging}/batch_id=*")
        parts_df = _write_headers_and_index_parts(
            spark, [folder / batch for batch in batches]
        )
        merged_file = (
            _concat_in_place(folder, batches)
            if folder.can_concatenate()
            else _concat_on_executors(parts_df)
        )
        for batch in batches:
            folder.move(
                f"{batch}/{merged_file}",
                f"{batch.removeprefix(staging + '/')}/{FILE_NAME}",
            )

    exported_df = _read_exported_csv(folder, parts_df, write_result.with_line_breaks)
    count_mismatches = (
        write_result.rows_per_batch.items() ^ rows_per_batch(exported_df).items()
    )
    if count_mismatches:
        raise RowCountError(
            f"rows written and read back differ: {sorted(count_mismatches)}"
        )
    log.info(
        "%d rows exported in %d files",
        sum(write_result.rows_per_batch.values()),
        len(batches),
    )
    return exported_df


def _write_headers_and_index_parts(
    spark: SparkSession, folders: list[str]
) -> DataFrame:
    """Write a header file to each folder and materialize each part's byte offset (`start`) in the merged file."""
    header_paths = lit([f"{folder}/{_HEADER_PART}" for folder in folders]).cast(
        "array<string>"
    )
    header = lit((",".join(HEADER) + "\n").encode())
    write_files(
        spark.range(1).select(
            explode(header_paths).alias("path"), header.alias("content")
        )
    )
    start_offset = zeroifnull(
        F.sum("size").over(
            preceding_window(Window.partitionBy("folder").orderBy("path"))
        )
    )
    return materialize(list_files(spark, folders).withColumn("start", start_offset))


def _concat_in_place(folder: Folder, batches: list[str]) -> str:
    """Append each batch's part files to its header file. HDFS concat requires them to share a directory."""
    for batch in batches:
        folder.concatenate(f"{batch}/{_HEADER_PART}", folder.files(f"{batch}/part-*"))
    return _HEADER_PART


def _concat_on_executors(parts_df: DataFrame) -> str:
    sorted_parts_df = parts_df.groupBy("folder").agg(
        sort_array(collect_list("path")).alias("parts")
    )
    concatenate_files(
        sorted_parts_df.withColumn("path", concat("folder", lit(f"/{FILE_NAME}")))
    )
    return FILE_NAME


def _read_exported_csv(
    folder: Folder, parts_df: DataFrame, multiline_batch_ids: set[str]
) -> DataFrame:
    """Read each exported file in parallel, splitting files with multiline values at their part boundaries."""
    spark = parts_df.sparkSession
    ticker_schema = to_struct_type(TABLE_SCHEMAS["tickers"])
    options = CSV_DIALECT | MICROSECOND_TIMESTAMP_OPTIONS
    csv_schema = StructType(
        [
            StructField(name, field.dataType)
            for name, field in zip(("batch_id", *HEADER), ticker_schema)
        ]
    )
    single_line_df = spark.read.options(header=True, **options).csv(
        folder.uri, csv_schema
    )
    single_line_df = (
        single_line_df.select(*csv_schema.names)
        .toDF(*ticker_schema.names)
        .fillna("", ["batch_id"])
    )
    if not multiline_batch_ids:
        return single_line_df

    batch_dir = substring_index("folder", "/", -1)
    is_multiline = col("batch_id").isin(multiline_batch_ids)
    splits_df = parts_df.filter("start > 0").select(
        batch_named(substring_index(batch_dir, "=", -1)),
        concat_ws("/", lit(folder.uri), batch_dir, lit(FILE_NAME)).alias("path"),
        "start",
        "size",
    )
    splits_df = splits_df.filter(is_multiline).repartition(
        spark.sparkContext.defaultParallelism, "path", "start"
    )
    records_df = read_files(splits_df, ("start", "size")).mapInArrow(
        _records, "batch_id string, record string"
    )
    cells = from_csv("record", StructType(ticker_schema.fields[1:]).toDDL(), options)
    return single_line_df.filter(~is_multiline).union(
        records_df.withColumn("cells", cells).select("batch_id", "cells.*")
    )


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split CSV content into records at unquoted newlines (those preceded by an even number of quotes)."""
    for part in (row for batch in batches for row in batch.to_pylist()):
        data = np.frombuffer(part["content"], np.uint8)
        newline_offsets = np.flatnonzero(data == ord("\n"))
        quote_offsets = np.flatnonzero(data == ord('"'))
        record_ends = newline_offsets[
            np.searchsorted(quote_offsets, newline_offsets) % 2 == 0
        ].tolist()
        records = [
            part["content"][prev_end + 1 : end].decode()
            for prev_end, end in zip([-1, *record_ends], record_ends)
        ]
        yield pa.record_batch(
            {"batch_id": [part["batch_id"]] * len(records), "record": records}
        )


def batch_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the full history and return the rows read back from the CSV files."""
    return export_batches(read_tickers(spark, data_dir), scratch_path(spark, "export"))
