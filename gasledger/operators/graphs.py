"""Graph algorithms on ``(source, target)`` edge lists. Every iteration is checkpointed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gasledger.operators.skew import fan_out, join_summary
from gasledger.workspace import eager_checkpoint


def _expand_frontier(
    frontier: DataFrame, extensions: DataFrame, visited: DataFrame
) -> DataFrame:
    """Extend the frontier paths with ``extensions`` and return the pairs not yet ``visited``.

    Paths into a high-degree node are spread across tasks, since each joins to every outgoing path.
    """
    incoming = frontier.selectExpr("source", "target AS via", "depth AS so_far")
    return eager_checkpoint(
        fan_out(extensions.withColumnRenamed("source", "via"), incoming, "via")
        .groupBy("source", "target")
        .agg(expr("min(so_far + depth) AS depth"))
        .join(visited, ["source", "target"], "left_anti")
    )


def _build_one_hop_paths(edges: DataFrame) -> DataFrame:
    return eager_checkpoint(
        edges.selectExpr("source", "target", "1 AS depth").distinct()
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return each ``(source, target)`` connected by one or more edges, with its minimum ``depth``.

    Once all paths of up to ``n`` edges are known, each new shortest path of up to ``2n`` edges is
    a path of exactly ``n`` followed by a known path. Extending only those doubles the search depth
    per iteration without deriving a path at each of its split points. Each iteration checkpoints
    only the new paths.
    """
    paths = new_paths = _build_one_hop_paths(edges)
    frontier_depth = 1
    while not (frontier := new_paths.where(f"depth = {frontier_depth}")).isEmpty():
        new_paths = _expand_frontier(frontier, paths, paths)
        paths = paths.union(new_paths)
        frontier_depth *= 2
    return paths


def shortest_paths_from(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Find the shortest paths from each ``source`` in ``sources`` by breadth-first search."""
    hops = _build_one_hop_paths(edges)
    paths = frontier = eager_checkpoint(
        hops.join(sources.select("source").distinct(), "source")
    )
    while not frontier.isEmpty():
        frontier = _expand_frontier(frontier, hops, paths)
        paths = paths.union(frontier)
    return paths


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        expr("least(source, min(target)) AS anchor")
    )
    return join_summary(edges, min_neighbours, ["source"])


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has either a single edge to a root or only incoming edges."""
    nodes = edges.selectExpr("stack(2, source, 1, target, 0) AS (node, outgoing)")
    degrees = nodes.groupBy("node").agg(
        expr("sum(outgoing) > 0 AND count(*) > 1 AS inner_node")
    )
    return degrees.where("inner_node").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node. A component's root is its smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Edges always point from the larger node to the smaller.
    """
    edges = eager_checkpoint(
        edges.where("source != target")
        .selectExpr(
            "greatest(source, target) AS source", "least(source, target) AS target"
        )
        .distinct()
    )
    while not _is_forest_of_stars(edges):
        symmetric = edges.selectExpr(
            "stack(2, source, target, target, source) AS (source, target)"
        )
        large_star = (
            _with_min_neighbour(symmetric)
            .where("target > source")
            .selectExpr("target AS source", "anchor AS target")
            .distinct()
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "IF(target = anchor, source, target) AS source", "anchor AS target"
        )
        edges = eager_checkpoint(small_star.distinct())
    return edges.toDF("node", "root")
