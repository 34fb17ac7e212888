"""Tests for store maintenance: per-store settings, audits, merges and migrations."""

from __future__ import annotations

import json
from dataclasses import replace

import pytest

from gasledger import cli
from gasledger.jobs.migration import MigrationSummary, migrate_table
from gasledger.settings import Settings
from tests.building import Stopped, day, disk_state, figure, values
from tests.test_store import FIRST, LATEST_NOTES, NOTES, SECOND, notes
from tests.test_table_files import assert_opens_empty

CUSTOM_SETTINGS = Settings(10.0, 5.0, -3.0)


def gwh_figure(item, day_offset, gwh, **overrides):
    return figure(item, day_offset, gwh, unit_raw="GWh", **overrides)


@pytest.mark.parametrize(
    ("old", "arrival", "kept"),
    [
        (NOTES, (), (5, FIRST)),
        (LATEST_NOTES, (), (2, FIRST)),
        (NOTES, ("n",), (2, SECOND)),
    ],
)
def test_migration_deduplicates_on_new_key_by_write_mode(
    store, make, old, arrival, kept
):
    store.table(old).write(notes(make, (day(0), "a", 5), (None, "a", 9)), now=FIRST)
    store.table(old).write(notes(make, (day(0), None, 2)), now=SECOND)
    columns = {"day": "DATE", "n": "LONG", "site": "STRING"}
    new_spec = replace(old, columns=columns, key=("day",), period=None, arrival=arrival)
    with pytest.raises(ValueError, match="migrated first"):
        store.table(new_spec).write(notes(make))

    assert migrate_table(store, new_spec) == MigrationSummary(
        ("site",), ("name",), ("n",), 2, 1
    )
    parquet_df = store.spark.read.parquet(store.table(new_spec).folder.path)
    assert parquet_df.columns == [*new_spec.all_columns]
    assert values(parquet_df, "site", "n", "ingested_at") == [
        (None, *kept),
        (None, 9, FIRST),
    ]
    before = disk_state(store.folder.path)
    assert migrate_table(store, new_spec) == MigrationSummary(rows_kept=2)
    assert disk_state(store.folder.path) == before
    assert (
        store.table(new_spec)
        .write(notes(make, (day(0), "z", 1), (day(1), "z", 1)))
        .written
        == 1
    )
    with pytest.raises(ValueError, match="key columns"):
        store.table(old).write(notes(make))


@pytest.mark.parametrize("after_moves", [0, 2])
def test_interrupted_migration_preserves_rows_and_completes_on_rerun(
    store, make, tmp_path, stop_at, after_moves
):
    table = store.table(NOTES)
    table.write(notes(make, (day(0), "a", 1), (day(40), "b", 2)))
    declaration = json.loads((tmp_path / "store/notes/_declaration.json").read_text())
    declaration["columns"]["site"], declaration["key"] = "STRING", [
        "day",
        "name",
        "site",
    ]
    (tmp_path / "new.json").write_text(json.dumps(declaration))
    command = ["migrate", str(tmp_path / "new.json"), "--store", store.folder.path]
    stop_at(NOTES.name, after_moves)
    with pytest.raises(Stopped):
        cli.main(command)
    assert values(table.read(), "n") == [(1,), (2,)]
    cli.main(command)
    parquet_df = store.spark.read.parquet(table.folder.path)
    assert values(parquet_df, "n", "site") == [(1, None), (2, None)]


def test_old_spec_reads_by_day_after_partition_column_changes(store, make):
    old_spec = replace(NOTES, columns=NOTES.columns | {"due": "DATE"})
    store.table(old_spec).write(notes(make, (day(0), "a", 1)))
    migrate_table(store, replace(old_spec, key=("due", "name"), day="due"))
    assert values(store.table(old_spec).read([day(0)]), "n") == [(1,)]


def test_missing_or_empty_table_migrates_to_new_schema(store):
    new_spec = replace(NOTES, columns=NOTES.columns | {"tags": "ARRAY<STRING>"})
    assert migrate_table(store, NOTES) == MigrationSummary()
    assert migrate_table(store, new_spec) == MigrationSummary(added=("tags",))
    assert_opens_empty(store.table(new_spec))
