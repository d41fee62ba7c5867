"""Distributed file operations for folders with too many files for a single process.

Paths are fully qualified, as returned by `Folder` and Spark's file sources.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 * 2**20


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """List the `folder`, `path` and `size` of each file directly in `folders`, distributed evenly across tasks.

    Unlike Spark's file sources, this includes empty files and names that start with `_` or `.`.
    Only Hadoop's internal files are excluded: checksums and in-progress copies.
    """

    def is_hadoop_internal_file(name: str) -> bool:
        return (
            name.endswith("._COPYING_")
            or name.startswith(".")
            and name.endswith(".crc")
        )

    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for uri in (
            folders[index] for batch in batches for index in batch["id"].to_pylist()
        ):
            fs, path = fs_cache.locate(uri)
            entries = fs.get_file_info(arrow_fs.FileSelector(path))
            files = [
                entry
                for entry in entries
                if entry.is_file and not is_hadoop_internal_file(entry.base_name)
            ]
            for start in range(0, len(files), _FILES_PER_BATCH):
                chunk = files[start : start + _FILES_PER_BATCH]
                rows = [
                    {
                        "folder": uri,
                        "path": f"{uri}/{file.base_name}",
                        "size": file.size,
                    }
                    for file in chunk
                ]
                yield pa.RecordBatch.from_pylist(rows)

    files_df = spark.range(len(folders)).mapInArrow(
        list_partition, "folder string, path string, size bigint"
    )
    return repartition_by_path(files_df)


def read_files(
    files_df: DataFrame, range_cols: tuple[str, str] | None = None
) -> DataFrame:
    """Add the bytes of each `path` as `content`. `range_cols` names the offset and length columns of a byte range."""

    def read_file(fs_cache: _FileSystemCache, row: dict) -> bytes:
        fs, path = fs_cache.locate(row["path"])
        with fs.open_input_file(path) as stream:
            return (
                stream.read_at(row[range_cols[1]], row[range_cols[0]])
                if range_cols
                else stream.read()
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            contents, n_bytes = [], 0
            for end, row in enumerate(
                batch.select(["path", *(range_cols or ())]).to_pylist(), 1
            ):
                contents.append(read_file(fs_cache, row))
                n_bytes += len(contents[-1])
                if n_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    yield batch[end - len(contents) : end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, n_bytes = [], 0

    return files_df.mapInArrow(
        read_partition, files_df.withColumn("content", lit(None).cast("binary")).schema
    )


def write_files(files_df: DataFrame) -> None:
    """Write each row's `content` to its `path`."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            for uri, content in zip(batch["path"].to_pylist(), batch["content"]):
                fs, path = fs_cache.prepare(uri)
                with fs.open_output_stream(path, compression=None) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["path"])

    _force_evaluation(
        repartition_by_path(files_df.select("path", "content")).mapInArrow(
            write_partition, "path string"
        )
    )


def concatenate_files(files_df: DataFrame) -> None:
    """Concatenate the files in each row's `parts` array into its `path`. Each output file is written atomically."""

    def concatenate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            for row in batch.to_pylist():
                fs, path = fs_cache.locate(row["path"])
                temp_path = f"{path}-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as stream:
                    for part in row["parts"]:
                        with fs.open_input_stream(
                            fs_cache.locate(part)[1], compression=None
                        ) as source:
                            while chunk := source.read_buffer(_BYTES_PER_BATCH):
                                stream.write(chunk)
                fs.move(temp_path, path)
            yield batch.select(["path"])

    _force_evaluation(
        repartition_by_path(files_df.select("path", "parts")).mapInArrow(
            concatenate_partition, "path string"
        )
    )


def move_files(moves_df: DataFrame) -> DataFrame:
    """Move each `path` to its `target` on the same file system when the result is evaluated.

    Returns `target` and `error`, which is null on success. Targets are never overwritten. A file
    that is already at its target, including one moved by an earlier task attempt, counts as a success.
    """

    def move_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs_cache = _FileSystemCache()
        for batch in batches:
            path_pairs = zip(batch["path"].to_pylist(), batch["target"].to_pylist())
            errors = [
                None if source == target else _move_file(fs_cache, source, target)
                for source, target in path_pairs
            ]
            yield pa.record_batch(
                {"target": batch["target"], "error": pa.array(errors, pa.string())}
            )

    return moves_df.select("path", "target").mapInArrow(
        move_partition, "target string, error string"
    )


def _move_file(
    fs_cache: _FileSystemCache, source_uri: str, target_uri: str
) -> str | None:
    try:
        fs, source = fs_cache.locate(source_uri)
        target_fs, target = fs_cache.prepare(target_uri)
        if target_fs is not fs:
            return f"{source_uri}: the target is on another file system"
        if fs.get_file_info(target).is_file:
            return (
                f"{source_uri}: the target exists"
                if fs.get_file_info(source).is_file
                else None
            )
        fs.move(source, target)
    except OSError as error:
        return f"{source_uri}: {error}"
    return None


def repartition_by_path(files_df: DataFrame) -> DataFrame:
    """Hash-partition by `path`. The rows are small, so Spark would otherwise process them in a single task."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, xxhash64("path")
    )


def _force_evaluation(df: DataFrame) -> None:
    df.write.save(format="noop", mode="overwrite")


class _FileSystemCache:
    """Per-task cache of file system connections and created folders."""

    def __init__(self):
        self._connections = {}
        self._folders = set()

    def locate(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve a URI to its file system and the path within it."""
        scheme, authority = urlsplit(uri)[:2]
        if (scheme, authority) not in self._connections:
            root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
            self._connections[scheme, authority] = arrow_fs.FileSystem.from_uri(root)
        fs, prefix = self._connections[scheme, authority]
        path = uri.removeprefix(f"{scheme}:").removeprefix(f"//{authority}")
        return fs, prefix.rstrip("/") + path

    def prepare(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve the URI of an output file and create its parent folder."""
        fs, path = self.locate(uri)
        if posixpath.dirname(uri) not in self._folders:
            fs.create_dir(posixpath.dirname(path))
            self._folders.add(posixpath.dirname(uri))
        return fs, path
