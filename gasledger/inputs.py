"""Read query input tables from a folder of Parquet tables or from a store."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from gasledger import defaults
from gasledger.functions.columns import fingerprint
from gasledger.jobs.refresh import read_landed_responses
from gasledger.sources.schemas import SCHEMAS
from gasledger.store import Store, TableSpec, specs


def _read_with_row_id(store: Store, spec: TableSpec, id_col: str) -> DataFrame:
    """Read a stored table and add a row ID. Keys are unique, so a hash of the key is sufficient."""
    return store.table(spec).stored().withColumn(id_col, fingerprint(spec.key))


def _read_stored_readings(store: Store) -> DataFrame:
    readings = _read_with_row_id(store, specs.GENERATION, "reading_id")
    return readings.withColumnRenamed("updated_at", "fetched_at")


_STORE_READERS: dict[str, Callable[[Store], DataFrame]] = {
    "gas_revisions": lambda store: _read_with_row_id(store, specs.GAS_LOG, "row_id"),
    "gas_catalogue": lambda store: store.table(specs.CATALOGUE).stored(),
    "generation_readings": _read_stored_readings,
    "gas_responses": lambda store: read_landed_responses(store, "gas"),
    "generation_responses": lambda store: read_landed_responses(store, "generation"),
    "balance_models": lambda store: defaults.default_model(store.spark),
    "site_lists": lambda store: defaults.default_site_lists(store.spark),
}


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a directory, with its declared schema.

    If it does not exist and the folder is a store, fall back to the store's table, or to the
    defaults for models and site lists.
    """
    store = Store(spark, folder)
    location = store.folder / f"{name}.parquet"
    if location.exists() or name not in _STORE_READERS or not store.exists():
        return spark.read.schema(SCHEMAS[name]).parquet(location.path)
    columns = (field_ddl.split()[0] for field_ddl in SCHEMAS[name].split(","))
    return _STORE_READERS[name](store).select(*columns)


def _table_property(name: str) -> property:
    return property(lambda inputs: read_input(inputs.spark, inputs.folder, name))


@dataclass(frozen=True)
class Inputs:
    """Lazy access to a folder's input tables. Only the tables that are accessed need to exist."""

    spark: SparkSession
    folder: str

    log = _table_property("gas_revisions")
    catalogue = _table_property("gas_catalogue")
    sheet = _table_property("catalogue_sheet")
    value_type_rules = _table_property("value_type_rules")
    gas_responses = _table_property("gas_responses")
    backfill_responses = _table_property("backfill_responses")
    readings = _table_property("generation_readings")
    generation_responses = _table_property("generation_responses")
    archive = _table_property("archive_files")
    models = _table_property("balance_models")
    site_lists = _table_property("site_lists")
    links = _table_property("series_links")
