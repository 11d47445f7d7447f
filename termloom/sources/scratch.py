"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Results that are reused by several branches or have a long lineage are written as Parquet under
``spark.checkpoint.dir``. Unlike cached blocks, they survive executor loss, and their readers get
column pruning and filter pushdown. Each application uses its own subfolder, which is
deleted when the application exits.
"""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from termloom.session import is_local
from termloom.sources.filesystem import Location, PathLike, escape_glob

OBSERVATION_WAIT_SECONDS = 10

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode falls back to the temp directory."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if is_local(spark):
        return Path(tempfile.gettempdir()).as_uri()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_scratch_path(
    spark: SparkSession, label: str, outlive_scope: bool = False
) -> str:
    """Return a unique scratch path. Set ``outlive_scope`` to exclude it from ``scratch_scope`` cleanup."""
    scope_folder = None if outlive_scope else _scope_folder.get()
    return (
        f"{scope_folder or _get_application_folder(spark)}/{label}-{uuid.uuid4().hex}"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the block when it exits.

    Long-running applications should wrap each unit of work in a scope. DataFrames built inside
    the block cannot be used after it exits.
    """
    with Location(spark, _get_application_folder(spark)).temporary_folder(
        "scope"
    ) as folder:
        token = _scope_folder.set(str(folder))
        try:
            yield
        finally:
            _scope_folder.reset(token)


def store(df: DataFrame, path: PathLike) -> DataFrame:
    """Write ``df`` to a new Parquet table and return a DataFrame that reads from it."""
    df.write.mode("errorifexists").parquet(str(path))
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly compute ``df`` once and store it as an intermediate table."""
    return store(df, new_scratch_path(df.sparkSession, label))


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    stored_df = materialize(df.observe(observation, *aggregates), label)
    return stored_df, (
        observation.get
        if _wait_for_observation(observation)
        else stored_df.agg(*aggregates).first().asDict()
    )


def _wait_for_observation(observation: Observation) -> bool:
    """Poll for observed metrics with a timeout, since Spark's listener bus drops events when its queue is full."""
    deadline = time.monotonic() + OBSERVATION_WAIT_SECONDS
    while time.monotonic() < deadline:
        if observation._jo.future().isCompleted():
            return True
        time.sleep(0.002)
    return False


def _get_application_folder(spark: SparkSession) -> str:
    root = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, root)
    if key not in _application_folders:
        _application_folders[key] = str(
            Location(spark, root).new_folder_until_exit("termloom")
        )
    return _application_folders[key]
