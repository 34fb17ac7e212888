"""Predefined queries over a directory of input tables or a store.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write data run the
production job against a new store in the shared checkpoint directory and read the result back,
so their input is never modified.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from gasledger.store import Store
from gasledger.workspace import unique_folder


def create_store(spark: SparkSession) -> Store:
    return Store(spark, unique_folder(spark, "store").path)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in this package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, f"{__name__}.")
    return {
        name: query
        for module in (
            import_module(info.name) for info in module_infos if not info.ispkg
        )
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
