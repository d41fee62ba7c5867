"""Versioned Parquet tables with atomic commits and merges.

A merge reads the table it updates, so overwriting in place could lose rows if the job failed.
Instead, each change is written to a new folder, and a small JSON manifest then lists the current folders
of each partition. Readers see the previous version until the manifest is renamed into place.

    <path>/data/<random>/part=<value>/*.parquet
    <path>/versions/000000000001.json

A process deletes the folders it wrote once neither of the last two versions references them. This bounds
the storage used by a long-running job, and a reader's snapshot stays valid until the second subsequent commit.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quotemill.frames import to_struct_type, collect_calendar_values, create_empty_df
from quotemill.storage.folders import Folder, StagingFolder
from quotemill.storage.partitioned import (
    PARTITION_COUNT_THRESHOLD,
    repartition_for_write,
    parse_partition_values,
)

# An AccumulatingTable partition is compacted when it has more folders than this.
MAX_INCREMENTS = 8

CombineFn = Callable[[DataFrame], DataFrame]

_DEFAULT_PARTITION = "all"

# For each table, the data folders that this process has written and not yet deleted.
_owned_folders: defaultdict[str, dict[str, StagingFolder]] = defaultdict(dict)


class VersionedTable:
    """A single-writer table, optionally partitioned by a time-based column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, by: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = to_struct_type(schema)
        self.by = by

    def mark(self) -> int | str | None:
        """Return the high-water mark of the merged input, as recorded by the last commit."""
        return self._current()["mark"]

    def has_merged(self, high_water_mark: int | str) -> bool:
        """Return whether the input up to `high_water_mark` has already been merged."""
        committed_mark = self.mark()
        return committed_mark is not None and committed_mark >= high_water_mark

    def partitions(self) -> dict[str, list[str]]:
        """Map each partition value, as a string, to its current data folders, oldest first."""
        return self._current()["folders"]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. It is unaffected by the next commit."""
        folders = self.partitions()
        requested_values = (
            folders if partitions is None else {str(value) for value in partitions}
        )
        return self._read(
            path
            for value, paths in folders.items()
            if value in requested_values
            for path in paths
        )

    def commit(
        self,
        df: DataFrame,
        high_water_mark: int | str | None = None,
        partitions: Collection = (),
    ) -> None:
        """Overwrite the table with `df`, or only the given `partitions` if the table is partitioned."""
        replaced_partitions = {str(value) for value in partitions}
        written_paths = self._write(
            df, clustered=len(replaced_partitions) <= PARTITION_COUNT_THRESHOLD
        )
        if self.by and not replaced_partitions.issuperset(written_paths):
            raise ValueError(
                f"rows fall in partitions that were not named: {sorted(written_paths.keys() - replaced_partitions)}"
            )
        self._publish(
            {value: [] for value in replaced_partitions}
            | {value: [path] for value, path in written_paths.items()},
            high_water_mark,
        )

    def merge(
        self,
        updates_df: DataFrame,
        combine_fn: CombineFn,
        high_water_mark: int | None = None,
        affected_partitions: Collection | None = None,
    ) -> None:
        """Union `updates_df` with the existing rows of the affected partitions, apply `combine_fn` and commit.

        The merge is a no-op if `high_water_mark` has already been reached, so retries are idempotent.
        Passing `affected_partitions` avoids an extra scan of `updates_df`.
        """
        if high_water_mark is not None and self.has_merged(high_water_mark):
            return
        if affected_partitions is None:
            affected_partitions = (
                collect_calendar_values(updates_df, self.by)
                if self.by
                else [_DEFAULT_PARTITION]
            )
        self.commit(
            combine_fn(updates_df.unionByName(self.read(affected_partitions))),
            high_water_mark,
            affected_partitions,
        )

    def superseded(self) -> list[str]:
        """List the data folders that the current version does not reference, such as those left by earlier processes.

        A retention policy may delete them as long as no merge is running.
        """
        referenced_paths = set(chain(*self.partitions().values()))
        all_paths = self.folder.folders("data/*/part=*" if self.by else "data/*")
        return [
            self.folder / path for path in all_paths if path not in referenced_paths
        ]

    def _read(self, folders: Iterable[str]) -> DataFrame:
        paths = [self.folder / path for path in folders]
        return (
            self.spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_empty_df(self.spark, self.schema)
        )

    def _write(self, df: DataFrame, clustered: bool) -> dict[str, str]:
        df = df.to(self.schema)
        target = self.folder.staging("data/write")
        if self.by is None:
            df.write.parquet(target.uri)
            written_paths = {_DEFAULT_PARTITION: target.name}
        else:
            clustered_df = df if clustered else repartition_for_write(df, [self.by])
            clustered_df.withColumn("part", col(self.by)).write.partitionBy(
                "part"
            ).parquet(target.uri)
            written_paths = {
                parse_partition_values(path)[0]: path
                for path in self.folder.folders(f"{target.name}/part=*")
            }
        _owned_folders[self.folder.uri].update(
            dict.fromkeys(written_paths.values() or [target.name], target)
        )
        return written_paths

    def _publish(
        self, changes: dict[str, list[str]], high_water_mark: int | str | None
    ) -> None:
        manifest = self._current()
        next_manifest = {
            "version": manifest["version"] + 1,
            "mark": manifest["mark"] if high_water_mark is None else high_water_mark,
            "folders": {
                value: paths
                for value, paths in (manifest["folders"] | changes).items()
                if paths
            },
        }
        self.folder.write_text(
            f"versions/{next_manifest['version']:012d}.json", json.dumps(next_manifest)
        )

        owned_folders = _owned_folders[self.folder.uri]
        for path in owned_folders.keys() - chain(
            *manifest["folders"].values(), *next_manifest["folders"].values()
        ):
            staging_folder = owned_folders.pop(path)
            staging_folder.discard(
                path.removeprefix(staging_folder.name)
                if staging_folder in owned_folders.values()
                else ""
            )

    def _current(self) -> dict:
        manifest_path = self.folder.last_match("versions/*.json")
        return (
            json.loads(self.folder.read_text(manifest_path))
            if manifest_path
            else {"version": 0, "mark": None, "folders": {}}
        )


class AccumulatingTable(VersionedTable):
    """A table of partial aggregates, where each increment is appended without rewriting existing rows.

    `combine_fn` merges partial aggregates and must be associative: the result cannot depend on how they are grouped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine_fn: CombineFn,
        by: str | None = None,
    ):
        super().__init__(spark, path, schema, by)
        self._combine = combine_fn

    def add(self, increment_df: DataFrame, high_water_mark: int) -> None:
        """Append partial aggregates, unless `high_water_mark` has already been reached."""
        if self.has_merged(high_water_mark):
            return
        written_paths = self._write(increment_df, clustered=False)
        folders = self.partitions()
        updated_folders = {
            value: [*folders.get(value, []), path]
            for value, path in written_paths.items()
        }
        self._publish(updated_folders, high_water_mark)
        self._fold(
            {
                value: paths
                for value, paths in updated_folders.items()
                if len(paths) > MAX_INCREMENTS
            }
        )

    def combined(self) -> DataFrame:
        """Merge the partial aggregates and return the final results."""
        return self._combine(self.read())

    def _fold(self, partitions_to_compact: dict[str, list[str]]) -> None:
        if partitions_to_compact:
            retained_paths = {
                value: self._left_alone(paths)
                for value, paths in partitions_to_compact.items()
            }
            increments_df = self._read(
                path
                for value, paths in partitions_to_compact.items()
                for path in paths[len(retained_paths[value]) :]
            )
            written_paths = self._write(
                self._combine(increments_df),
                clustered=len(partitions_to_compact) <= PARTITION_COUNT_THRESHOLD,
            )
            self._publish(
                retained_paths
                | {
                    value: [*retained_paths[value], path]
                    for value, path in written_paths.items()
                },
                None,
            )

    def _left_alone(self, paths: list[str]) -> list[str]:
        """Return the folders to exclude from compaction: the oldest ones, each larger than all newer ones combined.

        This limits write amplification, since a row is rewritten only when its folder doubles in size.
        """
        sizes = [self.folder.size(path) for path in paths]
        n_retained = 0
        while n_retained < len(paths) - 2 and sizes[n_retained] > sum(
            sizes[n_retained + 1 :]
        ):
            n_retained += 1
        return paths[:n_retained]
