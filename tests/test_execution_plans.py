"""Tests for physical plan properties that affect query scalability."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from gasledger import workspace
from gasledger.inputs import Inputs
from gasledger.plans import (
    balances,
    electricity,
    feeds,
    figures,
    reconciliation,
    reports,
)
from gasledger.sources import gas_feed, generation_feed


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [
        balances.daily_balance,
        balances.balance_vintages,
        balances.missing_components,
        electricity.align_generation,
        feeds.backfill_request_plan,
        feeds.generation_feed_scan,
        feeds.refresh_dry_run,
        figures.cadence_check,
        figures.calorific_conversion,
        figures.value_spikes,
        reconciliation.reconcile_totals,
        reports.ranked_drilldown,
    ],
)
def test_plan_has_no_python_udfs_or_nested_loop_joins(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, data_dir))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_daily_balance_scans_log_once_with_column_pruning(spark, data_dir, plan_of):
    plan = plan_of(balances.daily_balance(spark, data_dir))
    (scan,) = re.findall(r"FileScan.*gas_revisions.*", plan)
    assert "IsNotNull(gas_day)" in scan
    assert not re.search("quality_indicator|ingested_at|value_mcm", scan)
    assert plan.index("partial_max(struct") < plan.index("LeftSemi") < plan.index(scan)


def test_does_not_force_broadcast_of_unbounded_tables(
    spark, data_dir, plan_of, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    for query in (
        balances.daily_balance,
        figures.approx_publication_lag,
        feeds.refresh_dry_run,
    ):
        assert "Broadcast" not in plan_of(query(spark, data_dir))


def test_outcome_filter_does_not_reparse_response_body(spark, data_dir, plan_of):
    inputs = Inputs(spark, data_dir)
    for parsed, marker in (
        (gas_feed.parse_responses(inputs.gas_responses), "regexp_extract_all"),
        (generation_feed.parse_responses(inputs.generation_responses), "from_json"),
    ):
        filtered = parsed.where("outcome = 'loaded' AND size(records) > 0")
        assert plan_of(filtered).count(marker) == plan_of(parsed).count(marker) <= 3


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = workspace.written(spark.range(1)).inputFiles()
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_cleanup_removes_only_intermediate_tables_created_in_scope(spark, tmp_path):
    def list_tables():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("table-*"))

    existing_df = workspace.written(spark.range(1))
    initial_tables = list_tables()
    with workspace.releasing_tables():
        (intermediate_df,) = workspace.run_concurrently(
            lambda: workspace.written(existing_df)
        )
        with pytest.raises(KeyError), workspace.releasing_tables():
            workspace.written(intermediate_df)
            raise KeyError
        assert len(list_tables() - initial_tables) == 1
        output_df = workspace.written(intermediate_df, str(tmp_path / "kept"))
    assert list_tables() == initial_tables
    assert output_df.count() == existing_df.count() == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
