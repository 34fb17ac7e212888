"""A folder of tables and the settings shared by all of them."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import asdict

from pyspark.sql import SparkSession

from gasledger import staging
from gasledger.folders import Folder
from gasledger.settings import Settings
from gasledger.store.specs import CORE_TABLES, TableSpec
from gasledger.store.tables import Table

_SETTINGS_FOLDER = "_settings"
_SETTINGS_FILE = "settings.json"


class SettingsConflict(ValueError):
    """A job would mix different conversion factors or status bands in one store."""


class Store:
    """A folder of tables defined by specs. Opening and reading it have no side effects."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)

    def exists(self) -> bool:
        return any(self.table(spec).exists() for spec in CORE_TABLES)

    def table(self, spec: TableSpec) -> Table:
        return Table(self.folder / spec.name, spec)

    def create_tables(
        self, specs: Iterable[TableSpec] = CORE_TABLES
    ) -> dict[str, bool]:
        """Create the folder and any missing tables. Return whether each was created, by name."""
        return {spec.name: self.table(spec).create() for spec in specs}

    def recover(self, *specs: TableSpec) -> None:
        """Finish interrupted commits on the given tables, or on all tables by default.

        Only the tables' writer may call this. Every write already recovers its own table, but a job
        that reads a table before writing it must recover first, or its write would move the files
        it is reading.
        """
        for name in [spec.name for spec in specs] or staging.staged_names(self.folder):
            staging.finish_pending_commit(self.folder / name)

    def settings(self) -> Settings | None:
        """Return the stored settings, or ``None`` if no job has saved any."""
        return self._recorded()[0]

    def has_settled_on(self, settings: Settings) -> bool:
        return self._recorded() == (settings, False)

    def settle(self, requested: Settings | None = None) -> Settings:
        """Return the stored settings for a write job, initializing them on first use.

        Raises ``SettingsConflict`` if ``requested`` differs or a settings change is unfinished.
        """
        stored, changing = self._recorded()
        if changing:
            raise SettingsConflict(
                f"the change to {stored} was not finished; run it again"
            )
        if stored is None:
            stored = requested or Settings()
            self._record(stored, changing=False)
        if requested not in (None, stored):
            raise SettingsConflict(
                f"the store has {stored}, not {requested}; restate it to change them"
            )
        return stored

    @contextmanager
    def changing_settings(self, settings: Settings) -> Iterator[None]:
        """Change the store's settings. The enclosed block must restate the data to match."""
        self._record(settings, changing=True)
        yield
        self._record(settings, changing=False)

    def _recorded(self) -> tuple[Settings | None, bool]:
        folder = self.folder / _SETTINGS_FOLDER
        text = staging.read_consistently(
            folder, lambda snapshot: (snapshot.home / _SETTINGS_FILE).text()
        )
        if text is None:
            return None, False
        record = json.loads(text)
        return Settings(**record["settings"]), record["changing"]

    def _record(self, settings: Settings, changing: bool) -> None:
        record = json.dumps(
            {"settings": asdict(settings), "changing": changing}, indent=2
        )
        with staging.staged(self.folder / _SETTINGS_FOLDER) as change:
            change.files.write_bytes(_SETTINGS_FILE, record.encode())
