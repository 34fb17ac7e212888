from __future__ import annotations

from dataclasses import replace

import pytest

from gasledger.operators import merges
from gasledger.store import TableSpec, WriteSummary, specs
from tests.building import Stopped, day, utc_timestamp, values

NOTES = TableSpec(
    "notes",
    {"day": "DATE", "name": "STRING", "n": "INT"},
    key=("day", "name"),
    mode="append",
    day="day",
    period="month",
)
LATEST_NOTES = replace(NOTES, mode="upsert")
FIRST = utc_timestamp("2026-06-01")
SECOND = utc_timestamp("2026-06-02")

each_layout = pytest.mark.parametrize("period", [None, "month", "day"])


def notes(make, *rows):
    indexed_rows = [(*row, index) for index, row in enumerate(rows)]
    return make.rows("day DATE, name STRING, n INT, turn INT", indexed_rows)


def test_new_tables_are_empty_with_declared_schema(store):
    assert all(store.create_tables().values())
    assert not any(store.create_tables().values())
    for spec in specs.CORE_TABLES:
        df = store.table(spec).read()
        assert [(name, dtype.upper()) for name, dtype in df.dtypes] == [
            *spec.all_columns.items()
        ]
        assert df.isEmpty()


@each_layout
def test_append_keeps_first_row_per_key(store, make, period):
    table = store.table(replace(NOTES, period=period))
    assert table.keys().isEmpty()
    batch_df = notes(make, (day(0), "a", 9), (day(0), "a", 2), (None, None, 3))
    assert table.write(batch_df, ["turn"], FIRST) == WriteSummary(
        "append", 2, duplicates_skipped=1
    )
    assert table.write(batch_df, ["turn"]) == WriteSummary(
        "append", 0, duplicates_skipped=3
    )
    next_df = notes(make, (None, None, 4), (day(40), "a", 5))
    assert table.write(next_df, ["turn"], SECOND) == WriteSummary(
        "append", 1, duplicates_skipped=1
    )
    assert values(table.read()) == [
        (None, None, 3, FIRST, FIRST),
        (day(0), "a", 9, FIRST, FIRST),
        (day(40), "a", 5, SECOND, SECOND),
    ]
    assert values(table.keys()) == [(None, None), (day(0), "a"), (day(40), "a")]


@each_layout
def test_upsert_replaces_row_and_preserves_ingested_at(store, make, period):
    table = store.table(replace(LATEST_NOTES, period=period))
    table.write(
        notes(make, (day(0), "a", 1), (day(1), "b", 2), (None, None, 3)), now=FIRST
    )
    batch_df = notes(
        make, (day(0), "a", None), (day(0), "c", 9), (day(0), "c", 5), (None, None, 3)
    )
    assert table.write(batch_df, ["turn"], SECOND) == WriteSummary(
        "upsert", written=2, updated=2
    )
    assert values(table.read()) == [
        (None, None, 3, FIRST, SECOND),
        (day(0), "a", None, FIRST, SECOND),
        (day(0), "c", 5, SECOND, SECOND),
        (day(1), "b", 2, FIRST, FIRST),
    ]


@pytest.mark.parametrize("broadcast_limit", ["-1", "16", "512"])
def test_append_deduplicates_regardless_of_broadcast_threshold(
    store, make, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rows = [
        (None, None, 0),
        *((day(n % 3) if n % 5 else None, f"{n}", n) for n in range(1, 300)),
    ]
    table = store.table(NOTES)
    table.replace_all(notes(make, *rows[:200], *[rows[0]] * 100))
    summary = table.write(notes(make, *rows[::2]))
    assert summary == WriteSummary("append", 50, duplicates_skipped=100)
    assert values(summary.rows, "n") == [(n,) for n in range(200, 300, 2)]


def test_versioned_upsert_ignores_late_arriving_older_version(store, make):
    table = store.table(replace(LATEST_NOTES, version=("n",)))
    table.write(notes(make, (day(0), "a", 2)), now=SECOND)
    table.write(notes(make, (day(0), "a", 1)), now=FIRST)
    assert values(table.read()) == [(day(0), "a", 2, FIRST, SECOND)]


@each_layout
def test_replace_days_removes_stale_keys_and_preserves_other_days(store, make, period):
    table = store.table(replace(LATEST_NOTES, period=period))
    initial_rows = [
        (day(0), "a", 1),
        (day(0), "b", 2),
        (day(1), "a", 3),
        (day(2), "a", 4),
    ]
    table.replace_days(notes(make, *initial_rows, (None, "a", 5)), now=FIRST)
    table.replace_days(notes(make, (day(0), "a", 6)), now=SECOND)
    table.replace_days(notes(make))
    table.replace_days(notes(make), days=[day(2)])
    assert values(table.read(), "day", "name", "n", "ingested_at") == [
        (None, "a", 5, FIRST),
        (day(0), "a", 6, SECOND),
        (day(1), "a", 3, FIRST),
    ]


def test_write_does_not_read_or_rewrite_other_partitions(store, make, tmp_path):
    table = store.table(LATEST_NOTES)
    table.write(notes(make, (day(0), "a", 1), (day(40), "a", 2)))
    january_files = table.stored([day(0)]).inputFiles()
    # Corrupt the January partition so that any attempt to read it fails.
    for path in tmp_path.rglob("*=2026-01/*.parquet"):
        path.write_text("not parquet")
    table.write(notes(make, (day(40), "a", 3)))
    assert table.stored([day(0)]).inputFiles() == january_files
    assert values(table.read([day(40)]), "n") == [(3,)]


@pytest.mark.parametrize(
    ("period", "partitions"),
    [("month", ["2026-01", "2026-01"]), ("day", ["2026-01-05", "2026-01-06"])],
)
def test_plain_parquet_reader_sees_declared_partition_layout(
    store, make, period, partitions
):
    table = store.table(replace(LATEST_NOTES, period=period))
    table.write(notes(make, (day(0), "a", 1), (day(1), "a", 0)))
    table.write(notes(make, (day(1), "a", 2), (None, "a", 3)))
    parquet_df = store.spark.read.parquet(table.folder.path)
    assert values(parquet_df, "n", "stored_period") == list(
        enumerate([*partitions, "undated"], 1)
    )


@pytest.mark.parametrize("after_moves", [0, 1, 2])
@pytest.mark.parametrize(
    ("change", "changed"),
    [("append", [1, 2, 3, 4]), ("upsert", [2, 4]), ("rewrite", [2, 4])],
)
def test_interrupted_write_is_atomic(
    store, make, stop_at, change, changed, after_moves
):
    table = store.table(NOTES if change == "append" else LATEST_NOTES)
    table.write(notes(make, (day(0), "a", 1), (day(40), "a", 2)))
    writes = {
        "append": lambda: table.write(notes(make, (day(0), "b", 3), (day(40), "b", 4))),
        "upsert": lambda: table.write(notes(make, (day(0), "a", 2), (day(40), "a", 4))),
        "rewrite": lambda: table.rewrite(lambda df: df.withColumn("n", df.n * 2)),
    }
    stop_at(NOTES.name, after_moves)
    with pytest.raises(Stopped):
        writes[change]()
    actual = [n for (n,) in values(store.table(NOTES).read(), "n")]
    assert actual == (changed if after_moves else [1, 2])


def test_compaction_preserves_all_rows(store, make):
    table = store.table(NOTES)
    for n in range(3):
        table.write(notes(make, (day(n), "a", n), (None, str(n), n)))
    before = values(table.read())
    assert table.merge_files().written == 6
    assert values(table.read()) == before
    assert len(table.stored().inputFiles()) == 2


def test_batch_stats_prune_stored_keys_below_batch_minimum(make):
    def get_candidate_ids(*batch):
        schema = "day DATE, id BIGINT, at TIMESTAMP_NTZ"
        stored_rows = [
            (day(0), 1, None),
            (day(0), 2, "2026-02-01"),
            (day(0), 3, "2026-03-01"),
        ]
        predicate = merges.compute_batch_stats(
            make.rows(schema, batch), ["day", "id", "at"], "day"
        ).covers
        return [
            n for (n,) in values(make.rows(schema, stored_rows).where(predicate), "id")
        ]

    assert get_candidate_ids((day(0), 3, "2026-01-01"), (day(1), 2, "2026-02-01")) == [
        2,
        3,
    ]
    assert get_candidate_ids((day(0), 0, "2026-02-01 00:00:00.000001")) == [3]
    assert get_candidate_ids((day(0), None, "2026-04-01"), (day(0), 9, None)) == [
        1,
        2,
        3,
    ]
    assert get_candidate_ids() == []


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"columns": NOTES.columns | {"n": "STRING"}}, "stored as INT"),
        ({"columns": {"day": "DATE", "name": "STRING"}}, "stored as INT"),
        (
            {"columns": NOTES.columns | {"site": "STRING"}, "key": ("day", "site")},
            "key column",
        ),
    ],
)
def test_write_rejects_spec_incompatible_with_stored_table(store, make, fault, message):
    store.table(NOTES).write(notes(make, (day(0), "a", 1)))
    with pytest.raises(ValueError, match=message):
        store.table(replace(LATEST_NOTES, **fault)).write(notes(make))


@pytest.mark.parametrize(
    "fault",
    [{"mode": "merge"}, {"key": ("nothing",)}, {"key": ("name",)}, {"period": "week"}],
)
def test_invalid_table_spec_is_rejected(fault):
    with pytest.raises(ValueError):
        replace(NOTES, **fault)
