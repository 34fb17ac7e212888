"""Tests for handling skewed keys, long graph paths and large groups of duplicate series."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from gasledger.inputs import Inputs
from gasledger.operators import graphs, matching, sequences, skew
from gasledger.workspace import eager_checkpoint, estimated_bytes
from tests.building import values


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = spark.range(6000).selectExpr(
        "id", "nullif(IF(id % 3 = 0, 0, id % 2000), 1) AS k"
    )
    dim_df = spark.range(3000).selectExpr("id % 1500 AS k", "id AS detail")
    assert values(skew.lookup(fact_df, dim_df, "k", how)) == values(
        fact_df.join(dim_df, "k", how)
    )


@pytest.mark.parametrize(("hot", "how"), [("0", "inner"), ("NULL", "left")])
def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, configure, hot, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    fact_df = spark.range(9000).selectExpr("id", f"IF(id % 3 = 0, {hot}, id) AS k")
    joined_df = skew.lookup(fact_df, spark.range(9000).toDF("k"), "k", how)
    (max_partition_rows,) = values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )[-1]
    assert max_partition_rows < 9000 / 5


def test_fan_out_distributes_hot_item_across_partitions(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(skew, "USES_PER_SPLIT", 10)
    figures = spark.range(6000).selectExpr(
        "string(id div 2) AS pubob_id", "id % 2 AS day"
    )
    members = spark.range(3000).selectExpr(
        "string(CASE WHEN id % 3 = 0 THEN 0 WHEN id > 50 THEN id END) AS pubob_id",
        "id AS model",
    )
    joined_df = skew.fan_out(figures, members)
    assert values(joined_df, "pubob_id", "day", "model") == values(
        figures.join(members, "pubob_id")
    )
    (max_partition_rows,) = values(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )[-1]
    assert max_partition_rows < 6000 / 5


@pytest.mark.parametrize(("broadcast_limit", "kept"), [("1m", 1000), ("16", 20_000)])
def test_prefilter_applies_only_when_keys_fit_broadcast(
    spark, configure, broadcast_limit, kept
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    df = spark.range(20_000).selectExpr("id", "concat('I', id) AS k")
    filtered_df = skew.prefilter_by_keys(df, df.where("id % 20 = 0"), "k")
    assert (filtered_df.where("id % 20 = 0").count(), filtered_df.count()) == (
        1000,
        kept,
    )


def test_large_key_set_is_filtered_exactly_after_aggregation(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "16")
    input_df = spark.range(3000).selectExpr("nullif(id % 1000, 1) AS k")
    keys_df = spark.range(1000).selectExpr("nullif(id % 500 * 2, 0) AS k")
    counts_df = skew.summarise_for_keys(
        input_df, keys_df, "k", lambda df: df.groupBy("k").count()
    )
    counts_df.explain()
    plan = capsys.readouterr().out
    assert plan.index("SortMergeJoin") < plan.index("partial_count")
    assert values(counts_df) == [(k, 3) for k in range(2, 1000, 2)]


def test_fits_broadcast_measures_size_when_estimate_exceeds_threshold(
    spark, data_root, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "2000")
    catalogue_df = Inputs(spark, str(data_root / "sf0.1")).catalogue.select("pubob_id")
    filtered_df = catalogue_df.where("length(pubob_id) < 6")
    assert estimated_bytes(filtered_df) > 2000
    assert skew.fits_broadcast(filtered_df)
    assert not skew.fits_broadcast(catalogue_df)


def test_join_summary_uses_aqe_skew_join_for_hot_key(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1000")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1000")
    df = spark.range(0, 9000, 1, 8).selectExpr("id", "IF(id % 9 = 0, id, 0) AS k")
    joined_df = skew.join_summary(df, df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 9000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_sliced_scan_matches_unsliced_window(spark, configure, monkeypatch):
    input_df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS g",
        "nullif(id * 7 % 900, 0) AS o",
        "nullif(id % 11, 0) AS v",
    )
    scans = {
        "n": sequences.count_before(),
        "total": sequences.sum_before("v"),
        "most": sequences.max_before("v"),
        "before": sequences.previous_row("v"),
        "after": sequences.next_row("v"),
    }
    expected = values(sequences.scan_groups(input_df, ["g"], ["o"], scans))

    configure(sequences.MAX_GROUP_ROWS_SETTING, "100")
    configure("spark.sql.adaptive.enabled", "false")
    slices, original = [], sequences.written
    monkeypatch.setattr(
        sequences, "written", lambda df: slices.append(original(df)) or slices[-1]
    )
    assert values(sequences.scan_groups(input_df, ["g"], ["o"], scans)) == expected
    slice_sizes = [
        size for (size,) in values(slices[0].groupBy("_slice").count(), "count")
    ]
    assert sum(slice_sizes) == 300
    assert max(slice_sizes) < 100


@pytest.mark.parametrize("limit", ["100", "100000"])
def test_last_row_is_flagged_regardless_of_group_size(spark, configure, limit):
    configure(sequences.MAX_GROUP_ROWS_SETTING, limit)
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, NULL, id % 50) AS g", "nullif(id % 7, 6) AS o", "id"
    )
    last_by_group = {
        group: (group, sort_key, row_id) for group, sort_key, row_id in values(df)
    }
    flagged_df = sequences.flag_last(df, ["g"], ["o", "id"], "is_last")
    assert values(flagged_df) == [
        (*row, last_by_group[row[0]] == row) for row in values(df)
    ]


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(9):
        df = eager_checkpoint(df.join(df, "id"))
    assert values(df) == [(0,), (1,), (2,)]
    assert estimated_bytes(df) <= 2**256


def bfs_components(edges):
    distances = {}
    for source in {a for a, _ in edges}:
        frontier, depth = {source}, 0
        while frontier := {
            b for a, b in edges if a in frontier and (source, b) not in distances
        }:
            depth += 1
            distances |= {(source, target): depth for target in frontier}
    return distances


@pytest.fixture(scope="module")
def edges():
    rng = random.Random(3)
    chain = rng.sample(range(70), 70)
    random_edges = [
        (rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(50)
    ]
    return [
        *zip(chain, chain[1:]),
        *random_edges,
        *random_edges[:5],
        (200, 200),
        (301, 300),
        (300, 301),
    ]


def test_shortest_paths_match_bfs(make, edges):
    paths = graphs.shortest_paths(make.rows("source INT, target INT", edges))
    assert values(paths) == sorted(
        (*pair, depth) for pair, depth in bfs_components(edges).items()
    )


def test_shortest_paths_from_expands_only_given_sources(make, edges):
    sources = [*range(100, 110), 100, 300, 999]
    edges_df = make.rows("source INT, target INT", edges)
    paths = graphs.shortest_paths_from(make.rows("source INT", zip(sources)), edges_df)
    all_paths = bfs_components(edges).items()
    assert values(paths) == sorted(
        (a, b, depth) for (a, b), depth in all_paths if a in sources
    )


def test_paths_through_hub_node_are_distributed_across_partitions(
    spark, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(skew, "USES_PER_SPLIT", 5)
    joins = []
    monkeypatch.setattr(
        graphs, "fan_out", lambda *a: joins.append(skew.fan_out(*a)) or joins[-1]
    )
    star_edges = spark.range(1, 201).selectExpr(
        "stack(2, -id, 0L, 0L, id) AS (source, target)"
    )
    assert graphs.shortest_paths(star_edges).where("depth = 2").count() == 200 * 200
    (max_partition_rows,) = values(
        joins[0].groupBy(spark_partition_id()).count(), "count"
    )[-1]
    assert max_partition_rows < 200 * 200 / 3


def test_connected_components_match_bfs(make, edges):
    min_ids = {}
    for node, reachable in bfs_components([*edges, *(edge[::-1] for edge in edges)]):
        min_ids[node] = min(reachable, min_ids.get(node, node))
    components = graphs.connected_components(make.rows("source INT, target INT", edges))
    assert values(components) == sorted(
        pair for pair in min_ids.items() if pair[0] != pair[1]
    )


def test_partial_duplicate_matches_equal_brute_force_comparison(make, monkeypatch):
    monkeypatch.setattr(matching, "_TILE_ROWS", 2)
    monkeypatch.setattr(matching, "CORE_SPARE_WEEKS", 1)
    rng = random.Random(5)
    variants = {
        f"I{n:02}": [rng.choice([0, 1, 1, 2]) for _ in range(5)] for n in range(90)
    }
    df = make.current(
        {
            item: [v * (d + 1) for v in weeks for d in range(7)]
            for item, weeks in variants.items()
        }
    )
    matching_weeks = {
        (a, b): sum(x == y != 0 for x, y in zip(variants[a], variants[b]))
        for a, b in combinations(variants, 2)
    }
    pairs = [(*pair, weeks) for pair, weeks in matching_weeks.items() if weeks >= 2]
    assert (
        values(matching.find_matching_pairs(df), "id_a", "id_b", "matching_weeks")
        == pairs
    )

    degrees = [(item, sum(item in pair for pair in pairs)) for item in variants]
    groups = matching.find_matching_groups(df)
    assert values(groups, "pubob_id", "direct_matches") == [
        row for row in degrees if row[1]
    ]


def test_exact_duplicates_are_grouped_without_pairwise_comparison(spark):
    num_copies = 30_000
    df = spark.range(num_copies * 14).selectExpr(
        "format_string('I%05d', id div 14) AS pubob_id",
        "date_add(DATE'2026-01-05', int(id % 14)) AS gas_day",
        "1D + id % 14 AS value_mcm",
    )
    groups = matching.find_matching_groups(df).groupBy(
        "group_id", "group_size", "direct_matches"
    )
    assert values(groups.count()) == [
        ("I00000", num_copies, num_copies - 1, num_copies)
    ]
