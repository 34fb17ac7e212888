"""Distribute this library to executors for the few operators that run Python on them."""

from __future__ import annotations

import io
import os
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from importlib.resources import files
from importlib.resources.abc import Traversable
from weakref import WeakKeyDictionary

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from gasledger.workspace import shared_folder

_PACKAGE = __name__.partition(".")[0]
_shipped_contexts: WeakKeyDictionary = WeakKeyDictionary()


def _iter_module_sources(
    directory: Traversable, path: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_module_sources(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on current and future executors without installing it."""
    sc = spark.sparkContext
    if sc in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, source in _iter_module_sources(files(_PACKAGE), _PACKAGE):
            archive.writestr(name, source)
    shared_dir = shared_folder(spark)
    name = f"{_PACKAGE}-{uuid.uuid4().hex}.zip"
    shared_dir.add_bytes(name, buffer.getvalue())
    sc.addPyFile((shared_dir / name).path)
    _shipped_contexts[sc] = name


@contextmanager
def on_python_path(spark: SparkSession) -> Iterator[None]:
    """Add the shipped library to ``PYTHONPATH`` for anything registered inside the block.

    Spark plans a Python streaming source in a separate driver-side process, which does not see
    files added with ``addPyFile``.
    """
    ship_library(spark)
    sc = spark.sparkContext
    original_env = sc.environment
    paths = filter(
        None, (SparkFiles.get(_shipped_contexts[sc]), original_env.get("PYTHONPATH"))
    )
    sc.environment = original_env | {"PYTHONPATH": os.pathsep.join(paths)}
    try:
        yield
    finally:
        sc.environment = original_env
