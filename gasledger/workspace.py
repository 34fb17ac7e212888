"""Helpers for materializing intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from gasledger.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_SIZE_ESTIMATE = 2**256
_folders_to_release: ContextVar[list[Folder]] = ContextVar("to_release")
_setting_ref_counts: Counter[tuple[str, str]] = Counter()
_settings_lock = Lock()


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="gasledger-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> Folder:
    """Return the cluster's checkpoint directory.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if path is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = _temporary_folder().name
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


def unique_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the checkpoint directory."""
    return shared_folder(spark) / f"{prefix}-{uuid.uuid4().hex}"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def eager_checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. Best for small or iterative results.

    A checkpoint inherits its plan's size estimate, which every join multiplies. In a loop the
    estimate soon reaches millions of digits and stalls the planner, so above a threshold the
    DataFrame is written to Parquet instead, which resets the estimate to the actual size.
    """
    if estimated_bytes(rows) > _MAX_SIZE_ESTIMATE:
        return written(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet, by default under the checkpoint directory, and read it back."""
    spark = rows.sparkSession
    if not path:
        temp_folder = unique_folder(spark, "table")
        _folders_to_release.get([]).append(temp_folder)
        path = temp_folder.path
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_tables() -> Iterator[None]:
    """On exit, delete the intermediate tables created by ``written`` inside the block.

    Results must therefore be saved or consumed within the block. Tables written to an explicit path
    are kept, as are those from other threads, unless they come from ``run_concurrently`` tasks.
    """
    temp_folders: list[Folder] = []
    token = _folders_to_release.set(temp_folders)
    try:
        yield
    finally:
        _folders_to_release.reset(token)
        for folder in temp_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark config if it is unset, and unset it when the last context using it exits."""
    ref_key = spark._jsparkSession.sessionUUID(), name
    with _settings_lock:
        if (
            is_managed := ref_key in _setting_ref_counts
            or spark.conf.get(name, None) is None
        ):
            spark.conf.set(name, value)
            _setting_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if is_managed:
            with _settings_lock:
                _setting_ref_counts[ref_key] -= 1
                if not _setting_ref_counts[ref_key]:
                    del _setting_ref_counts[ref_key]
                    spark.conf.unset(name)


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of otherwise idle cores."""
    spark = SparkSession.active()
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
