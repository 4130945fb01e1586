"""Intermediate results, kept in the cluster's shared checkpoint folder to survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from duebook.sources.folders import Folder
from duebook.sources.parquet import write_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the configured checkpoint folder. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    local_folder = Folder(spark, f"file:{tempfile.gettempdir()}")
    sc.setCheckpointDir(local_folder.create_temporary_folder("duebook"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path, deleted when the enclosing ``scratch_scope`` or application exits."""
    return f"{_get_current_folder(spark)}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's intermediate results on exit, so that they do not accumulate in loops."""
    with Folder(spark, _get_current_folder(spark)).temporary_folder("scope") as folder:
        token = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to scratch storage and reading them back.

    This truncates the lineage, and downstream steps can prune columns and plan joins using the
    actual data size.
    """
    path = new_scratch_path(rows.sparkSession)
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_current_folder(spark: SparkSession) -> str:
    return _SCOPE.get() or _get_run_folder(spark, get_checkpoint_root(spark))


@cache
def _get_run_folder(spark: SparkSession, root: str) -> str:
    return Folder(spark, root).create_temporary_folder("duebook")
