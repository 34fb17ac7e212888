from __future__ import annotations

import json
import logging

import pytest
from pyspark.errors import AnalysisException

from gasledger import cli
from gasledger.inputs import Inputs, read_input
from gasledger.jobs import maintenance, publish, refresh
from gasledger.plans import balances, feeds
from gasledger.settings import Settings
from gasledger.sources import csv_bodies
from gasledger.sources.fetching import HistorySource
from gasledger.sources.schemas import SCHEMAS
from gasledger.store import Store, specs
from tests.building import (
    day,
    figure,
    gas_body,
    generation_body,
    utc_timestamp,
    member,
    values,
)

NOW = utc_timestamp("2026-04-15")


@pytest.fixture(scope="module")
def inputs(spark, make, tmp_path_factory):
    input_dir = make.folder(
        tmp_path_factory.mktemp("inputs"),
        gas_catalogue=[{"pubob_id": item} for item in ("S", "D", "BAD", "QUIET")],
        gas_revisions=[figure("S", 0, 9.0), figure("D", 0, 4.0)],
        gas_responses=[
            {
                "pubob_id": "S",
                "body": gas_body("5/1/2026,,,99", "5/1/2026,9/1/2026,,5"),
            },
            {"pubob_id": "D", "body": gas_body("6/1/2026,,,3")},
            {"pubob_id": "BAD", "body": gas_body("6/1/2026,,,3", "32/1/2026,,,3")},
        ],
        generation_responses=[{"body": generation_body({}, {})}, {"body": "["}],
        balance_models=[
            member("LNG", "S"),
            member("Homes", "D", "demand"),
            member("Odd", "S", model_name="broken", agg_mode="mean"),
        ],
        site_lists=[("LNG", "S", "Site", True)],
        catalogue_sheet=[
            {"pubob_id": "NEW", "description": "New item"},
            {"pubob_id": " "},
        ],
    )
    return Inputs(spark, input_dir)


def read_json_records(directory):
    lines = (
        line
        for path in directory.glob("*.json")
        for line in path.read_text().splitlines()
    )
    return sorted(map(json.loads, lines), key=str)


def test_invalid_date_in_last_chunk_rejects_entire_response(store, make, monkeypatch):
    monkeypatch.setattr(csv_bodies, "LONG_BODY_BYTES", 0)
    monkeypatch.setattr(csv_bodies, "PIECE_RECORDS", 3)
    lines = [f"{n}/1/2026,,,{n}" for n in range(1, 11)]
    bodies = {
        "GOOD": gas_body(*lines),
        "BAD": gas_body(*lines, "32/1/2026,,,1"),
        "BLANK": " \n",
    }
    rows = [{"pubob_id": item, "body": body} for item, body in bodies.items()]
    responses_df = make.table("gas_responses", rows)
    assert csv_bodies.has_large_bodies(responses_df)
    assert csv_bodies.in_pieces(responses_df).count() == 4 + 4 + 1

    inserted_df = refresh.refresh_gas_log(
        store, responses_df, make.catalogue(*bodies)
    ).rows
    assert values(inserted_df, "pubob_id", "value_raw") == [
        ("GOOD", n) for n in range(1, 11)
    ]
    failed_df = store.table(specs.FAILED_GAS_RESPONSES).read()
    assert values(failed_df, "outcome", "body") == [("bad_date", bodies["BAD"])]


@pytest.mark.parametrize("fault", [{"gwh_per_mcm": 0}, {"deficit_below": 3}])
def test_invalid_settings_are_rejected(fault):
    with pytest.raises(ValueError):
        Settings(**fault)


def test_repair_units_returns_zero_counts_for_empty_log(store):
    store.create_tables()
    assert maintenance.repair_units(store) == maintenance.RepairSummary(0, 0)


def test_repair_units_fills_and_clears_values_idempotently(store, make):
    store.table(specs.GAS_LOG).write(
        make.log(
            figure("A", 0, 2.0, unit_raw="MSCM"),
            figure("B", 0, 22.32, unit_raw="GWh"),
            figure("C", 0, 2.0, unit_raw="p/kWh", value_mcm=2.0),
        )
    )
    assert maintenance.repair_units(store) == maintenance.RepairSummary(2, 1)
    assert maintenance.repair_units(store).repaired == 0
    assert values(store.table(specs.GAS_LOG).read(), "value_mcm", "updated_at") == [
        (value, utc_timestamp("2026-02-01")) for value in (None, 2.0, 2.0)
    ]


def test_store_tables_are_readable_as_inputs(store, make):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_input(store.spark, store.folder.path, "balance_models")
    store.create_tables()
    excluded = {"catalogue_sheet", "value_type_rules", "archive_files", "series_links"}
    for name in SCHEMAS.keys() - excluded - {"backfill_responses"}:
        input_df = read_input(store.spark, store.folder.path, name)
        assert input_df.dtypes == make.table(name, []).dtypes


def test_rejected_models_are_persisted_and_logged(spark, store, inputs, caplog):
    with caplog.at_level(logging.WARNING, "gasledger"):
        balances.custom_model_balances(spark, inputs.folder, store.folder.path)
    assert "1 unknown modes" in caplog.text
    assert values(store.table(specs.REJECTED_MODELS).keys()) == [("broken", "mean")]


def test_cli_end_to_end(store, inputs, tmp_path, capsys):
    def run_cli(*args, target=store):
        cli.main([*args, "--store", target.folder.path])
        return capsys.readouterr().out

    config_args = ("--config", inputs.folder)
    feed_args = ("--replay", inputs.folder, "--run-day", "2026-04-14")
    assert "created" in run_cli("create-tables")
    run_cli("import-history", inputs.folder)
    assert "written=1" in run_cli("import-items", inputs.folder)
    assert "gas_total" in run_cli("refresh", *feed_args)
    assert "deficit" in run_cli("balance", *config_args)
    assert "exports/daily_balance" in run_cli("persist", *config_args)
    run_cli("report", "--out", str(tmp_path / "report"), *config_args)
    first_day = read_json_records(tmp_path / "report/days")[0]
    assert first_day["drilldown"] == [
        {"group_name": "LNG", "sites": [{"label": "Site", "volume_mcm": 5.0}]}
    ]

    assert "default" in run_cli("query", "model_validation")
    run_cli("query", "revision_history", "--save", str(tmp_path / "history"))
    history = store.spark.read.parquet(str(tmp_path / "history"))
    assert values(history.where("pubob_id = 'S'"), "revision_no", "value_mcm") == [
        (1, 9),
        (2, 5),
    ]

    replica = Store(store.spark, str(tmp_path / "copy"))
    export_path = run_cli("export", "gas_log").strip()
    assert "written=4" in run_cli("import-csv", "gas_log", export_path, target=replica)
    assert "written=0" in run_cli("import-archive", export_path, target=replica)
    run_cli("snapshot", "--snapshot", str(tmp_path / "snapshot"))
    assert "daily_balance" in run_cli(
        "restore", str(tmp_path / "snapshot"), target=replica
    )
    run_cli("merge-files", "gas_log", target=replica)
    assert values(replica.table(specs.GAS_LOG).read()) == values(
        store.table(specs.GAS_LOG).read()
    )
