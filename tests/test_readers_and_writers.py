"""Tests that reads are consistent and side-effect free during concurrent or interrupted writes."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import replace
from itertools import count

import pyarrow.dataset as ds
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from gasledger import cli, staging
from gasledger.folders import Folder
from gasledger.store import specs
from tests.building import Stopped, day, disk_state, values
from tests.test_store import LATEST_NOTES, NOTES, notes

OLD = [1, 2, 3]
NEW = {
    "append": [1, 2, 3, 7, 8],
    "upsert": [2, 5, 6, 7, 8],
    "replace_days": [2, 5, 6, 7, 8],
    "replace_all": [5, 6, 7, 8],
}


def numbers(df):
    return [n for (n,) in values(df, "n")]


def prepare_table_and_write(store, make, operation, **layout):
    """Return a table seeded with the ``OLD`` rows and a callable that applies ``operation``."""
    table = store.table(
        replace(NOTES if operation == "append" else LATEST_NOTES, **layout)
    )
    table.write(notes(make, (day(0), "a", 1), (day(1), "a", 2), (day(40), "a", 3)))
    batch = notes(
        make, (day(0), "a", 5), (day(40), "a", 6), (day(40), "b", 7), (day(70), "a", 8)
    )
    return table, lambda: getattr(table, operation, table.write)(batch)


@pytest.mark.parametrize(
    ("change", "layout"),
    [
        *((change, {}) for change in NEW),
        ("upsert", {"period": None}),
        ("append", {"buckets": 2}),
    ],
)
def test_reads_are_consistent_and_side_effect_free_at_each_commit_step(
    store, make, monkeypatch, change, layout
):
    table, write = prepare_table_and_write(store, make, change, **layout)
    original_move_to, snapshots = Folder.move_to, []

    def read_and_move(source, target):
        state_before = disk_state(store.folder.path)
        reader = store.table(table.spec)
        snapshots.append(numbers(reader.read()))
        assert reader.exists() and reader.declaration() == table.spec
        assert reader.keys().count() == len(snapshots[-1])
        assert disk_state(store.folder.path) == state_before
        if table.folder.exists():
            arrow_values = set(
                ds.dataset(table.folder.path).to_table()["n"].to_pylist()
            )
            assert arrow_values >= set(OLD) or arrow_values >= set(NEW[change])
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", read_and_move)
    write()
    assert len(snapshots) >= 5
    assert snapshots == [OLD, *[NEW[change]] * (len(snapshots) - 1)]
    assert numbers(store.spark.read.parquet(table.folder.path)) == NEW[change]


def texts(target):
    def read(snapshot):
        return sorted(
            Folder(target.spark, path).text() for path in snapshot.files().values()
        )

    return staging.read_consistently(target, read)


def commit_files(target, replaced_files, *names):
    with staging.staged(target) as txn:
        txn.displaced = replaced_files
        for name in names:
            txn.files.write_bytes(name, name[-1].encode())


@pytest.mark.parametrize(
    ("displaced", "new"), [(None, "def"), (["p=1/a", "p=2/c"], "bdef")]
)
def test_commit_and_recovery_tolerate_interruption_at_any_step(
    spark, tmp_path, stop_at, displaced, new
):
    for num_moves in count():
        target = Folder(spark, str(tmp_path / f"folder{num_moves}"))
        commit_files(target, None, "p=1/a", "p=1/b", "p=2/c")
        stop_at(target.name, num_moves)
        try:
            commit_files(target, displaced, "p=1/d", "p=1/e", "p=3/f")
            break
        except Stopped:
            expected = [*(new if num_moves else "abc")]
        for _ in range(8):
            state_before = disk_state(tmp_path)
            assert texts(target) == expected
            assert disk_state(tmp_path) == state_before
            stop_at(target.name, 1)
            try:
                staging.finish_pending_commit(target)
            except Stopped:
                continue
        assert sorted(name[-1] for name in target.files()) == expected
    assert num_moves >= 5


@pytest.mark.parametrize("displaced", [None, ["p=1/a"]])
def test_read_retries_after_concurrent_commit(spark, tmp_path, displaced):
    target = Folder(spark, str(tmp_path / "folder"))
    listings = []
    commit_files(target, None, "p=1/a")

    def read(snapshot):
        listings.append([*snapshot.files()])
        if len(listings) == 1:
            commit_files(target, displaced, "p=1/b")
        return listings[-1]

    assert staging.read_consistently(target, read) == ["p=1/b"]
    assert len(listings) == 2


def test_read_times_out_under_continuous_writes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(staging, "PATIENCE_SECONDS", 0)
    target = Folder(spark, str(tmp_path / "folder"))
    with pytest.raises(staging.ConcurrentWriteError):
        staging.read_consistently(target, lambda _: commit_files(target, None, "a"))


def test_conflicting_commit_is_rejected_and_cleaned_up(spark, tmp_path):
    target = Folder(spark, str(tmp_path / "folder"))
    with pytest.raises(staging.ConcurrentWriteError), staging.staged(target) as txn:
        txn.files.write_bytes("slow", b"")
        commit_files(target, None, "a")
    assert texts(target) == ["a"]
    assert not [*tmp_path.rglob("slow")]


@pytest.fixture
def cut_in(monkeypatch):
    """Inject a concurrent write once, just before the move that follows ``after_moves`` moves."""
    original_move_to, pending = Folder.move_to, []

    def patched_move_to(source, target):
        if pending and (callback := pending.pop()):
            callback()
        original_move_to(source, target)

    monkeypatch.setattr(Folder, "move_to", patched_move_to)
    return lambda callback, after_moves=0: pending.extend(
        [callback, *[None] * after_moves]
    )


def test_concurrent_appends_of_same_key_do_not_create_duplicates(store, make, cut_in):
    table = store.table(NOTES)
    table.write(notes(make, (day(0), "a", 1)))
    cut_in(lambda: table.write(notes(make, (day(0), "b", 2))))
    with pytest.raises(staging.ConcurrentWriteError):
        table.write(notes(make, (day(0), "b", 3)))
    assert numbers(table.read()) == [1, 2]


@pytest.mark.parametrize("moves", range(1, 5))
@pytest.mark.parametrize(("displaced", "both"), [(None, "cde"), (["p=1/a"], "bcde")])
def test_write_started_during_another_commit_preserves_both_changes(
    spark, tmp_path, cut_in, displaced, both, moves
):
    target = Folder(spark, str(tmp_path / "folder"))
    commit_files(target, None, "p=1/a", "p=1/b")
    cut_in(lambda: commit_files(target, [], "p=2/e"), moves)
    commit_files(target, displaced, "p=1/c", "p=2/d")
    assert texts(target) == [*both] == sorted(name[-1] for name in target.files())
    assert [marker.suffix for marker in tmp_path.glob("_staging/folder/*.*")] == [
        ".done"
    ]


def test_crash_before_commit_marker_does_not_block_other_writers(
    spark, tmp_path, stop_at, monkeypatch
):
    target = Folder(spark, str(tmp_path / "folder"))
    monkeypatch.setattr(Folder, "remove", lambda _: None)
    stop_at(target.name)
    with pytest.raises(Stopped):
        commit_files(target, None, "a")
    commit_files(target, None, "b")
    assert texts(target) == ["b"]
    assert [path.relative_to(tmp_path).parts[0] for path in tmp_path.rglob("a")] == [
        "_retired"
    ]


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
def test_move_fails_instead_of_nesting_when_destination_is_created_concurrently(
    spark, tmp_path, monkeypatch, scheme
):
    mount_key = "fs.viewfs.mounttable.moves.link./data"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    root = Folder(
        spark, {"file": str(tmp_path), "viewfs": "viewfs://moves/data"}[scheme]
    )
    source, target = root / "100% é?", root / "aside #1"
    source.write_bytes("old", b"")
    source.move_to(target)
    source.write_bytes("new", b"")
    monkeypatch.setattr(Folder, "exists", lambda _: False)
    with pytest.raises((OSError, Py4JJavaError)):
        source.move_to(target)
    assert (source.names(), target.names()) == (["new"], ["old"])


@pytest.mark.parametrize("replaces_all", [False, True])
def test_concurrent_increments_have_no_lost_updates(spark, tmp_path, replaces_all):
    target = Folder(spark, str(tmp_path / "folder"))
    commit_files(target, None, "0-0")

    def increment(task_id):
        while True:
            with suppress(staging.ConcurrentWriteError):
                with staging.staged(target) as txn:
                    existing_files = target.files()
                    counter = max(
                        (int(name.split("-")[0]) for name in existing_files), default=0
                    )
                    txn.displaced = None if replaces_all else existing_files
                    txn.files.write_bytes(f"{counter + 1}-{task_id}", b"")
                return

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(increment, range(16)))
    assert [name.split("-")[0] for name in target.files()] == ["16"]


def test_stale_read_after_upsert_fails_instead_of_returning_partial_data(
    store, make, configure
):
    configure("spark.sql.files.ignoreMissingFiles", "true")
    table, write = prepare_table_and_write(store, make, "upsert")
    stale_df = table.read()
    write()
    with pytest.raises((Py4JJavaError, PySparkException), match="FILE_NOT_EXIST"):
        stale_df.collect()


def test_concurrent_reader_always_sees_complete_snapshot(store, make):
    table = store.table(replace(LATEST_NOTES, period="day"))

    def write_version(n):
        df = notes(make, *((day(offset), "a", n) for offset in range(12)))
        (table.write if n % 3 else table.replace_all)(df)
        return sorted(table.files())

    committed, observed = [write_version(0)], []
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(
            lambda: committed.extend(map(write_version, range(1, 5)))
        )
        while not write_future.done():
            paths = table.stored().inputFiles()
            observed.append(sorted("/".join(path.split("/")[-2:]) for path in paths))
    write_future.result()
    assert all(files in committed for files in observed)
    assert len({files[0] for files in observed}) > 2


def test_show_is_read_only_and_recover_completes_interrupted_commit(
    store, make, stop_at, capsys
):
    table = store.table(specs.CATALOGUE)
    store_args = ("--store", store.folder.path)
    table.replace_all(make.catalogue("OLD"))
    stop_at(table.spec.name, after_moves=2)
    with pytest.raises(Stopped):
        table.replace_all(make.catalogue("NEW"))
    state_before = disk_state(store.folder.path)
    cli.main(["show", "catalogue", *store_args])
    assert "NEW" in capsys.readouterr().out
    assert disk_state(store.folder.path) == state_before and not table.folder.exists()
    cli.main(["recover", *store_args])
    assert values(store.spark.read.parquet(table.folder.path), "pubob_id") == [("NEW",)]
