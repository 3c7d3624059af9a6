"""Materialize intermediate results in shared storage so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from graftwork.sources.storage import StoragePath, escape_glob, strict_reader

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_setup_lock = threading.Lock()
_staged_in_scope: ContextVar[list[StoragePath]] = ContextVar("staged_in_scope")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    The setting is optional only in local mode, where executors share one disk. In that case it
    defaults to a temporary directory that is removed when the application exits.
    """
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"set {CHECKPOINT_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="graftwork-")
            StoragePath(spark, shared_dir).remove_at_exit()
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def stage(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame by writing it to Parquet and reading it back.

    Unlike a checkpoint, the staged table supports column pruning and has a known size, so later
    joins are planned from actual statistics rather than estimates that inflate with every step.
    Each call creates a new directory, which is removed when the enclosing ``staging_scope``
    exits, or otherwise when the application exits.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "stage")
    rows.write.parquet(path, mode="errorifexists")
    staged_dir = StoragePath(spark, path)
    staged_dir.remove_at_exit()
    _staged_in_scope.get([]).append(staged_dir)
    return strict_reader(spark).schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def staging_scope() -> Iterator[None]:
    """Remove tables staged in this block on exit, so streaming jobs do not accumulate them."""
    staged_dirs: list[StoragePath] = []
    token = _staged_in_scope.set(staged_dirs)
    try:
        yield
    finally:
        _staged_in_scope.reset(token)
        for staged_dir in staged_dirs:
            staged_dir.remove()


def stage_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Stage independent DataFrames concurrently."""
    return run_concurrently(dfs[0].sparkSession, *(partial(stage, df) for df in dfs))


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, preserving partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        inherit_properties = inheritable_thread_target(spark)
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
