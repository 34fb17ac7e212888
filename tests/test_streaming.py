from __future__ import annotations

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from gasledger import cli
from gasledger.folders import Folder
from gasledger.sources import csv_bodies, gas_feed
from gasledger.store import specs
from gasledger.streaming import alerts, balance, health, landing, power
from tests.building import day, figure, gas_body, member, values


def test_feed_health_chunks_long_bodies_and_joins_at_full_parallelism(
    store, make, tmp_path, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(csv_bodies, "LONG_BODY_BYTES", 0)
    monkeypatch.setattr(csv_bodies, "PIECE_RECORDS", 2)
    chunk_counts, join_partition_counts = [], []

    def spy_on(module, name, on_result):
        original = getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda *args: on_result(df := original(*args)) or df
        )

    spy_on(gas_feed, "in_pieces", lambda df: chunk_counts.append(df.count()))
    spy_on(
        health,
        "lookup",
        lambda df: join_partition_counts.append(df.rdd.getNumPartitions()),
    )
    for response_id in (1, 2):
        response = {"response_id": response_id, "body": gas_body(*["5/1/2026,,,1"] * 5)}
        make.table("gas_responses", [response]).write.parquet(
            f"{tmp_path}/gas_responses/{response_id}"
        )
    stream_df = landing.read_landing_stream(
        Folder(store.spark, str(tmp_path)), "gas_responses", 1
    )
    health.watch_feed(stream_df, store, make.catalogue("A")).awaitTermination()

    assert (chunk_counts, join_partition_counts) == ([3, 3], [8, 8])
    health_df = store.table(health.FEED_HEALTH).read()
    assert values(health_df, "responses", "loaded", "records") == [(2, 2, 10)]


def test_reprocessed_batch_does_not_duplicate_alerts(store, make):
    batch_df = make.log(
        *(figure("A", 0, None, value_mcm=mcm) for mcm in (1.0, 2.0, 2.01))
    )
    for _ in range(2):
        alerts.raise_alerts(
            store, 0.05, batch_df.select(*alerts.WATCHED_FIGURES.columns), "only"
        )
        assert values(store.table(alerts.REVISION_ALERTS).read(), "row_id") == [(2,)]


def test_late_revisions_restate_stored_days(store, make):
    members_df = make.models(
        member("a", "TOTAL"), member("a", "SITE", tier=1), member("b", "B")
    )

    def process_batch(batch_id, *rows):
        rows_with_ids = (
            row | {"row_id": 10 * batch_id + index} for index, row in enumerate(rows)
        )
        balance.apply_revisions(store, members_df, make.log(*rows_with_ids))
        return values(
            store.table(specs.DAILY_BALANCE).read(),
            "gas_day",
            "balance_mcm",
            "complete",
        )

    assert process_batch(0, figure("SITE", 0, 7.0)) == [(day(0), 7.0, True)]
    assert process_batch(1, figure("TOTAL", 0, 5.0, applicable_at="2026-03-01")) == [
        (day(0), 5.0, True)
    ]
    assert process_batch(
        2, figure("TOTAL", 0, 6.0, applicable_at="2026-02-01"), figure("B", 60, 1.0)
    ) == [
        (day(0), 5.0, False),
        (day(60), 1.0, False),
    ]


def test_restated_start_time_moves_reading_to_another_gas_day(store, make):
    members_df = make.models(member("Power generation", "P", "demand"))
    gas_df = make.log(figure("P", 0, 7.0), figure("P", 1, 8.0))

    def process_batch(reading_id, revisions_df, start_time):
        reading = {
            "reading_id": reading_id,
            "generation_mw": 4000.0,
            "start_time": start_time,
        }
        readings_df = make.table("generation_readings", [reading])
        power.apply_batch(store, members_df, revisions_df, readings_df)
        return values(power.read_combined_days(store))

    assert process_batch(0, gas_df, "2026-01-06 05:30") == [(day(0), 7.0, 2.0, 1)]
    assert process_batch(1, make.log(), "2026-01-06 06:30") == [(day(1), 8.0, 2.0, 1)]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        ("ingest", "gas_log"),
        ("append", "gas_log"),
        ("generation", "generation"),
        ("balance", "daily_balance"),
        ("alerts", "revision_alerts"),
        ("health", "feed_health"),
        ("power", "gas_power_days"),
    ],
)
def test_cli_stream_resumes_from_landing_folder_after_failure(
    store, make, tmp_path, capsys, stop_at, job, table
):
    def run_and_count_rows():
        store_args = ("--store", store.folder.path)
        cli.main(
            [
                "stream",
                job,
                str(tmp_path / "landing"),
                "--config",
                config_dir,
                *store_args,
            ]
        )
        cli.main(["show", table, *store_args])
        return store.table(cli.TABLES[table]).read().count()

    config_dir = make.folder(
        tmp_path, balance_models=[member("Power generation", "A", "demand")]
    )
    store.table(specs.CATALOGUE).write(make.catalogue("A"))
    assert run_and_count_rows() == 0
    for name, rows in {
        "gas_revisions": [figure("A", 0, 1.0), figure("A", 0, 2.0)],
        "gas_responses": [{"body": gas_body("5/1/2026,,,1")}],
        "generation_readings": [
            {"generation_mw": 1.0, "start_time": "2026-01-05 12:00"}
        ],
    }.items():
        make.table(name, rows).write.parquet(str(tmp_path / "landing" / name / "first"))
    stop_at(table)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_and_count_rows()
    assert run_and_count_rows() == run_and_count_rows() == 1
    assert "|2026-" in capsys.readouterr().out


@pytest.mark.parametrize("provider", ["HDFSBacked", "RocksDB"])
def test_keyed_state_survives_restarts_without_rereading_history(
    store, make, tmp_path, configure, provider
):
    provider_class = (
        f"org.apache.spark.sql.execution.streaming.state.{provider}StateStoreProvider"
    )
    configure("spark.sql.streaming.stateStore.providerClass", provider_class)
    configure("spark.sql.shuffle.partitions", "2")
    model_df = make.models(member("a", "A"), member("a", "B"))
    row_ids = count()

    def run_stream(*rows, members_df=model_df):
        rows_with_ids = [row | {"row_id": next(row_ids)} for row in rows]
        make.log(*rows_with_ids).write.parquet(
            f"{tmp_path}/gas_revisions/{next(row_ids)}"
        )
        stream_df = landing.read_landing_stream(
            Folder(store.spark, str(tmp_path)), "gas_revisions"
        )
        balance.keep_balance(stream_df, store, members_df).awaitTermination()
        return [
            mcm
            for (mcm,) in values(store.table(specs.DAILY_BALANCE).read(), "balance_mcm")
        ]

    def make_revision(item, value, month):
        return figure(item, 0, value, applicable_at=f"2026-0{month}-01")

    assert run_stream(
        make_revision("A", 1.0, 2),
        make_revision("A", 2.0, 4),
        make_revision("B", 10.0, 2),
    ) == [12]
    latest_table, history_table = map(
        store.table, (balance.LATEST_FIGURES, balance.RECEIVED_REVISIONS)
    )
    assert values(latest_table.read(), "value_raw") == [(2,), (10,)]

    files_before = latest_table.files(), store.table(specs.DAILY_BALANCE).files()
    assert run_stream(
        make_revision("A", 3.0, 3), make_revision("NO MEMBER", 5.0, 5)
    ) == [12]
    assert (
        latest_table.files(),
        store.table(specs.DAILY_BALANCE).files(),
    ) == files_before
    assert history_table.stored().count() == 5

    history_table.rewrite(lambda df: df.limit(0))
    assert run_stream(make_revision("A", 4.0, 5)) == [14]
    with pytest.raises(ValueError, match="another model"):
        run_stream(members_df=make.models(member("a", "A")))
