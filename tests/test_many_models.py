"""Tests that partition counts scale with the number of model members to bound per-task load."""

from __future__ import annotations

import re

import pytest

from gasledger.operators import balance, skew
from gasledger.plans import balances, sql
from gasledger.store import layout
from tests.building import figure, member
from tests.comparing import assert_matches_sql

PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


@pytest.fixture
def data_dir(make, tmp_path, monkeypatch):
    monkeypatch.setattr(balance, "MEMBERS_PER_TASK", 2)
    late_row = figure("A", 1, 5.0, applicable_at="2026-04-01", ingested_at="2026-04-01")
    return make.folder(
        tmp_path,
        gas_revisions=[
            figure("A", 0, 1.0),
            figure("B", 0, 2.0),
            figure("A", 1, 3.0),
            late_row,
        ],
        balance_models=[
            member(item, item, model_name=f"m{n}") for n in range(13) for item in "AB"
        ],
    )


def test_aggregation_and_window_partitions_scale_with_member_count(
    spark, data_dir, plan_of
):
    df = balances.custom_model_balances(spark, data_dir)
    partition_counts = re.findall(
        r"hashpartitioning\(model_name.* (\d+)\), REPARTITION_BY_NUM", plan_of(df)
    )
    assert partition_counts == [str(max(13, spark.sparkContext.defaultParallelism))] * 3
    assert_matches_sql(df, sql.build_statement("custom_model_balances"), data_dir)


def test_restated_days_are_repartitioned_before_aggregation(
    spark, data_dir, plan_of, monkeypatch
):
    plans, original_tier_sums = [], balance.tier_sums

    def spy_tier_sums(*args):
        plans.append(plan_of(sums_df := original_tier_sums(*args)))
        return sums_df

    monkeypatch.setattr(balance, "tier_sums", spy_tier_sums)
    df = balances.replace_touched_days(spark, data_dir)
    assert len(plans) == 2
    assert all(
        plan.index("partial_sum") < plan.index("REPARTITION_BY_NUM") for plan in plans
    )
    assert_matches_sql(df, sql.build_statement("replace_touched_days"), data_dir)


@pytest.mark.parametrize(("own_size", "size"), [(None, "16m"), ("3m", "3m")])
def test_current_figures_for_restated_days_use_small_partitions(
    spark, data_dir, plan_of, configure, monkeypatch, own_size, size
):
    observed, original_write = [], layout.write

    def spy_write(df, *args, **kwargs):
        partition_counts = re.findall(
            r"hashpartitioning\(gas_day#\d+, pubob_id#\d+, (\d+)\)", plan_of(df)
        )
        observed.append(
            (partition_counts, spark.conf.get(PARTITION_SIZE_SETTING, None))
        )
        return original_write(df, *args, **kwargs)

    monkeypatch.setattr(layout, "write", spy_write)
    if own_size:
        configure(PARTITION_SIZE_SETTING, own_size)
    df = balances.replace_touched_days(spark, data_dir)
    assert (
        observed == [([str(max(13, spark.sparkContext.defaultParallelism))], size)] * 2
    )
    assert [
        spark.conf.get(key, None)
        for key in (PARTITION_SIZE_SETTING, INITIAL_PARTITIONS_SETTING)
    ] == [own_size, None]
    assert_matches_sql(df, sql.build_statement("replace_touched_days"), data_dir)


@pytest.mark.parametrize("uses_per_split", [2, 100], ids=["salted", "plain"])
def test_shuffle_join_partitions_scale_with_member_count(
    spark, data_dir, configure, monkeypatch, uses_per_split
):
    partition_counts = []

    def spy_fan_out(*args, **kwargs):
        joined_df = skew.fan_out(*args, **kwargs)
        partition_counts.append(joined_df.rdd.getNumPartitions())
        return joined_df

    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(skew, "USES_PER_SPLIT", uses_per_split)
    monkeypatch.setattr(balance, "fan_out", spy_fan_out)
    df = balances.replace_touched_days(spark, data_dir)
    assert partition_counts == [max(13, spark.sparkContext.defaultParallelism)] * 2
    assert_matches_sql(df, sql.build_statement("replace_touched_days"), data_dir)
