"""Resolve nested totals and detect double counting within them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gasledger.functions.columns import exprs
from gasledger.operators.graphs import shortest_paths_from, shortest_paths
from gasledger.operators.skew import fan_out, join_summary


def _member_edges(links: DataFrame) -> DataFrame:
    members = links.where("link_kind = 'member'")
    return members.selectExpr("pubob_id AS source", "linked_id AS target")


def compute_transitive_members(links: DataFrame) -> DataFrame:
    """Return the members of each total at any depth. An item in a cycle is its own member."""
    edges = _member_edges(links)
    totals = edges.selectExpr("source AS target", "true AS is_total").distinct()
    return join_summary(shortest_paths(edges), totals, ["target"], "left").selectExpr(
        "source AS total_id",
        "target AS member_id",
        "depth",
        "is_total IS NULL AS is_leaf",
    )


def find_double_counts(models: DataFrame, links: DataFrame) -> DataFrame:
    """Find items that a model counts more than once, directly or through its totals."""
    entries = (
        models.where("tier = 0")
        .selectExpr("model_name", "component", "side", "pubob_id AS source")
        .distinct()
    )
    paths = shortest_paths_from(entries, _member_edges(links)).where("source != target")
    indirect = fan_out(paths, entries, "source").select(
        "model_name", "component", "side", "target"
    )
    return (
        indirect.union(entries)
        .withColumnRenamed("target", "pubob_id")
        .groupBy("model_name", "pubob_id")
        .agg(
            *exprs(
                "count(*) AS entries",
                "sort_array(collect_set(component)) AS components",
                "any(side = 'supply') AND any(side = 'demand') AS both_sides",
            )
        )
        .where("entries > 1")
    )
