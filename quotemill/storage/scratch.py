"""Intermediate tables in the cluster's shared folder, `spark.checkpoint.dir`.

Lineage is cut by writing Parquet there, so the loss of an executor loses no intermediate result.
Each process works in a subfolder of its own making, and removes it when it exits.
"""

from __future__ import annotations

import atexit
import tempfile
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from quotemill.errors import JobError
from quotemill.storage.folders import Folder, StagingFolder
from quotemill.storage.options import NO_DICTIONARY_OPTIONS

_workspaces: dict[str, Folder] = {}
_materialized_folders: weakref.WeakKeyDictionary[DataFrame, StagingFolder] = (
    weakref.WeakKeyDictionary()
)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return _get_workspace(spark) / f"{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to Parquet and read it back, so it is computed once and Spark has accurate size statistics."""
    folder = _get_workspace(df.sparkSession).staging("table")
    df.write.options(**NO_DICTIONARY_OPTIONS).parquet(folder.uri)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.uri)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `df` and return it with the aggregate metrics observed during the same write."""
    observation = Observation()
    aggregates = (metric.alias(name) for name, metric in metrics.items())
    return materialize(df.observe(observation, *aggregates)), observation.get


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. Other DataFrames are ignored."""
    for df in dfs:
        if df in _materialized_folders:
            _materialized_folders.pop(df).discard()


def materialize_and_release(
    result_df: DataFrame, *upstream_dfs: DataFrame
) -> DataFrame:
    """Materialize a result, then release the larger intermediate tables it was computed from."""
    materialized_df = materialize(result_df)
    release(*upstream_dfs)
    return materialized_df


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all scratch data created in the `with` block on exit. Results must be written inside the block.

    Sessions that run many reports need this, since a lazy result retains its intermediate tables until then.
    """
    parent_workspace = _get_workspace(spark)
    shared_dir = get_shared_folder(spark)
    with parent_workspace.staging("scope") as name:
        _workspaces[shared_dir] = Folder(spark, parent_workspace / name)
        try:
            yield
        finally:
            _workspaces[shared_dir] = parent_workspace


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to the system temp directory."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.conf.get("spark.master").startswith("local"):
        raise JobError("set spark.checkpoint.dir to a folder that all executors share")
    return f"file:{tempfile.gettempdir()}"


def _get_workspace(spark: SparkSession) -> Folder:
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _workspaces:
        process_folder = Folder(spark, shared_dir).staging("quotemill")
        atexit.register(_discard_if_reachable, process_folder)
        _workspaces[shared_dir] = Folder(spark, process_folder.uri)
    return _workspaces[shared_dir]


def _discard_if_reachable(folder: StagingFolder) -> None:
    with suppress(Py4JError, ConnectionError):
        folder.discard()
