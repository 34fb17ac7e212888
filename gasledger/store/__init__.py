"""Keyed Parquet tables with idempotent writes."""

from gasledger.store.specs import TableSpec
from gasledger.store.stores import SettingsConflict, Store
from gasledger.store.tables import Table, WriteSummary

__all__ = ["SettingsConflict", "Store", "Table", "TableSpec", "WriteSummary"]
