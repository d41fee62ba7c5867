"""Folder-level operations on local file systems, HDFS and object stores.

These run on the driver and are intended for a few folders per batch. Work that
scales with the number of files belongs in `quotemill.storage.files`.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed with the session's Hadoop configuration. Method path arguments are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._to_path(str(path))
        self._fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(root).toString()

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.uri}/{relative_path}"

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(relative_path))

    def folders(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of the folders that match a glob pattern."""
        return self._matches(pattern, directories=True)

    def files(self, pattern: str = "*") -> list[str]:
        """Return the sorted relative paths of the files that match a glob pattern."""
        return self._matches(pattern, directories=False)

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path that matches a glob pattern, or None."""
        statuses = self._fs.globStatus(self._path(pattern))
        return self._relative(statuses[-1]) if statuses else None

    def make(self, relative_path: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._fs.mkdirs(self._path(relative_path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Raises FileExistsError rather than overwriting an existing target."""
        destination = self._path(target)
        if self._fs.exists(destination):
            raise FileExistsError(self / target)
        self._fs.mkdirs(destination.getParent())
        if not self._fs.rename(self._path(source), destination):
            raise OSError(f"could not move {self / source} to {self / target}")

    def set_aside(self, relative_path: str) -> None:
        """Archive a superseded folder under `_replaced`, which Spark's readers ignore."""
        self.move(relative_path, f"_replaced/{uuid.uuid4().hex}/{relative_path}")

    def write_text(self, relative_path: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = posixpath.join(
            posixpath.dirname(relative_path), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def read_text(self, relative_path: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def size(self, relative_path: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(relative_path)).getLength()

    def can_concatenate(self) -> bool:
        """Return whether the file system can concatenate files without copying them, as HDFS does."""
        return self._fs.hasPathCapability(self._path(""), "fs.capability.paths.concat")

    def concatenate(self, target: str, sources: list[str]) -> None:
        """Append `sources` to `target`, which must be in the same folder. The source files are removed."""
        paths = self._spark.sparkContext._gateway.new_array(self._to_path, len(sources))
        for index, source in enumerate(sources):
            paths[index] = self._path(source)
        self._fs.concat(self._path(target), paths)

    def staging(self, prefix: str = "_staging") -> StagingFolder:
        """Return a new staging subfolder for uncommitted or intermediate output."""
        return StagingFolder(self, prefix)

    def _path(self, relative_path: str):
        return self._to_path(self / relative_path)

    def _matches(self, pattern: str, directories: bool) -> list[str]:
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return sorted(
            self._relative(status)
            for status in statuses
            if status.isDirectory() == directories
        )

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.uri) + 1 :]


class StagingFolder:
    """A subfolder with a unique generated name. These are the only folders this package deletes.

    As a context manager, it returns its name on entry and is deleted on exit.
    """

    def __init__(self, parent: Folder, prefix: str):
        self._parent = parent
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.uri = parent / self.name

    def discard(self, subfolder: str = "") -> None:
        """Recursively delete the folder, or only `subfolder` if given."""
        self._parent._fs.delete(self._parent._path(f"{self.name}/{subfolder}"), True)

    def __enter__(self) -> str:
        return self.name

    def __exit__(self, *exc_info) -> None:
        self.discard()
