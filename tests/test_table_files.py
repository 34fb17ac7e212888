"""Tests for file-level writes, external reader compatibility and shuffle-free bucketed reads."""

from __future__ import annotations

import re
from dataclasses import replace

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from gasledger.store import WriteSummary, specs
from tests.building import day, disk_state, values
from tests.test_store import FIRST, LATEST_NOTES, NOTES, SECOND, each_layout, notes


def assert_opens_empty(table):
    parquet_df = table.folder.spark.read.parquet(table.folder.path)
    assert parquet_df.dtypes == table.stored().dtypes
    assert parquet_df.isEmpty()
    duckdb_result = duckdb.sql(f"FROM '{table.folder.path}/**/*.parquet'")
    assert (duckdb_result.columns, duckdb_result.shape[0]) == (parquet_df.columns, 0)


def test_external_readers_can_open_all_new_tables(store):
    store.create_tables()
    before = disk_state(store.folder.path)
    for spec in specs.CORE_TABLES:
        assert_opens_empty(store.table(spec))
    store.create_tables()
    assert disk_state(store.folder.path) == before


@each_layout
def test_empty_table_preserves_schema(store, make, period):
    table = store.table(replace(LATEST_NOTES, period=period))
    table.write(notes(make))
    assert_opens_empty(table)
    empty_snapshot_df = table.read()
    table.write(notes(make, (day(0), "a", 1)))
    assert values(store.spark.read.parquet(table.folder.path), "n") == [(1,)]
    assert empty_snapshot_df.isEmpty()
    table.replace_days(notes(make), [day(0)])
    assert_opens_empty(table)


@each_layout
def test_upsert_rewrites_only_files_with_matching_keys(store, make, period):
    table = store.table(replace(LATEST_NOTES, period=period))
    table.write(notes(make, (day(0), "a", 1), (None, "a", 2)), now=FIRST)
    initial_files = table.files()
    insert_summary = table.write(
        notes(make, (day(0), "b", 3), (day(0), None, 4)), now=FIRST
    )
    update_summary = table.write(notes(make, (day(0), None, 5)), now=SECOND)
    assert (insert_summary.files_replaced, update_summary.files_replaced) == (0, 1)
    assert initial_files < table.files()
    assert values(table.read(), "n", "ingested_at", "updated_at") == [
        *((n, FIRST, FIRST) for n in (1, 2, 3)),
        (5, FIRST, SECOND),
    ]


@pytest.mark.parametrize("write", ["write", "replace_days"])
def test_repeatedly_updated_day_is_split_from_monthly_file(store, make, write):
    table = store.table(LATEST_NOTES)
    table.write(notes(make, *((day(n), "a", n) for n in range(20))))
    write_fn = getattr(table, write)
    assert [write_fn(notes(make, (day(9), "a", n))).rows.count() for n in range(3)] == [
        20,
        1,
        1,
    ]
    assert table.stored().count() == 20


def test_rewrite_replaces_only_files_matching_predicate(store, make):
    table = store.table(NOTES)
    table.write(notes(make, (day(0), "a", -1), (day(1), "a", 2), (day(40), "a", 3)))

    def fix_negative_values():
        return table.rewrite(lambda df: df.withColumn("n", F.abs("n")), col("n") < 0)

    assert fix_negative_values().written == 2
    files = table.files()
    assert (fix_negative_values().written, table.files()) == (0, files)
    assert values(table.read(), "n") == [(1,), (2,), (3,)]


def test_daily_table_reads_and_merges_external_monthly_partitions(store, make):
    table = store.table(replace(LATEST_NOTES, period="day"))
    external_df = (
        notes(make, (day(0), "a", 1), (day(1), "a", 2)).drop("turn").coalesce(1)
    )
    external_df.write.parquet(f"{table.folder.path}/stored_period=2026-01")
    assert table.write(notes(make, (day(1), "a", 3))) == WriteSummary(
        "upsert", updated=1
    )
    assert [values(table.read([day(n)]), "n") for n in (0, 1)] == [[(1,)], [(3,)]]


def operators_above_scan(plan):
    """Return the operators on the path from the first file scan to the plan root."""
    lines = plan[: plan.index("FileScan") + 1].splitlines()[::-1]
    depth, operators = len(lines[0]), []
    for line in lines:
        if (operator := re.search(r"[A-Z]\w*", line)).start() < depth:
            depth = operator.start()
            operators.append(operator[0])
    return operators


@each_layout
def test_bucketed_table_finds_new_keys_without_shuffling_stored_keys(
    store, make, configure, plan_of, period
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (day(n % 50) if n % 7 else None, f"{n}" if n % 90 else None, n)
        for n in range(300)
    ]
    table = store.table(replace(NOTES, period=period, buckets=3))
    table.replace_all(notes(make, *rows[:200], *[rows[0]] * 50))
    batch_df = notes(make, *rows[::10])

    plan = plan_of(table.unseen(batch_df))
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1
    assert "Exchange" not in operators_above_scan(plan)
    assert "Exchange" not in plan_of(table.keys())
    assert table.write(batch_df) == WriteSummary("append", 10, duplicates_skipped=20)
    assert table.write(notes(make, *rows[::5])) == WriteSummary(
        "append", 10, duplicates_skipped=50
    )
    assert set(values(table.keys())) == {row[:2] for row in rows[:200] + rows[::5]}
    assert not store.spark.catalog.listTables()


def test_unbucketed_table_shuffles_stored_keys(store, make, configure, plan_of):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = store.table(NOTES)
    batch_df = notes(make, (day(0), "a", 1))
    table.write(batch_df)
    assert "Exchange" in operators_above_scan(plan_of(table.unseen(batch_df)))


def test_monthly_partitions_are_written_without_sorting(spark, store, make):
    table = store.table(NOTES)
    table.replace_all(
        notes(make, *((day(n), "a", n) for n in (9, 40, 1, 30, 5))).coalesce(1)
    )
    files = (f"{table.folder.path}/{name}" for name in sorted(table.files()))
    rows_by_file = [duckdb.sql(f"SELECT n FROM '{file}'").fetchall() for file in files]
    assert rows_by_file == [[(9,), (1,), (5,)], [(40,), (30,)]]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_task_can_write_more_monthly_partitions_than_concurrent_writers(store, make):
    table = store.table(NOTES)
    rows = [(day(31 * (n % 20)), "a", n) for n in range(40)]
    table.replace_all(notes(make, *rows).coalesce(1))
    assert values(table.read(), "day", "name", "n") == sorted(rows)


def test_daily_partitions_are_written_without_sorting(
    spark, store, make, plan_of, monkeypatch
):
    writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path):
        is_sorted = "Sort" in plan_of(writer._df)
        writes.append(
            (is_sorted, spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        )
        original_parquet(writer, path)

    table = store.table(replace(NOTES, period="day"))
    rows = [(day(n % 3), "a", n) for n in range(9)]
    batch_df = notes(make, *rows)
    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    table.replace_all(batch_df)
    assert writes == [(False, "32")]
    assert len(table.files()) == 3
    assert values(table.read(), "day", "name", "n") == sorted(rows)


def test_task_can_write_more_daily_partitions_than_concurrent_writers(
    store, make, configure
):
    configure("spark.sql.maxConcurrentOutputFileWriters", "2")
    table = store.table(replace(NOTES, period="day"))
    rows = [(day(n % 40), "a", n) for n in range(80)]
    assert table.replace_all(notes(make, *rows)).written == 80
    assert values(table.read(), "day", "name", "n") == sorted(rows)
