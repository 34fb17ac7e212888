"""Approximate maximum inner product search using multiple shifted Hilbert curves.

An extra coordinate projects the vectors onto a sphere, where the nearest point is the one with the
largest inner product. Each curve orders the candidates by Hilbert key, and Spark range-partitions
them and assigns positions. A query is scored exactly against the candidates in a window around its
own key on each curve, and the results from all curves are merged.

The required window size depends on the data, so it is calibrated unless specified: a bounded
sample of the candidates is used as *probes* and searched by brute force, and the smallest window
that reaches the target recall is chosen. A query's result does not depend on the other queries.
Clustered vectors need narrow windows. Vectors spread uniformly over many dimensions need wide
ones, which on a few curves cost more than an exact search.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    row_number,
    struct,
    xxhash64,
)

from gasledger.llm.hilbert import Curve
from gasledger.llm.ordering import with_exclusive_prefix_sum
from gasledger.llm.vectors import (
    Hits,
    Vectors,
    as_vectors,
    hit_list_schema,
    merge_hits,
    search_tiles,
    filter_valid_vectors,
)
from gasledger.shipping import ship_library
from gasledger.workspace import written

log = logging.getLogger(__name__)

_NEIGHBOUR_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
_ROUNDING_TOLERANCE = 1e-12
_MIN_PAGE_ROWS = 256

# Composite key of a curve entry: vector hash, role and id.
_ENTRY_KEY = ["content", "role", "vec_id"]
_QUERY, _PROBE, _CANDIDATE = range(3)


@dataclass(frozen=True)
class CurveSearchConfig:
    """Settings for the curves, search window, sample limits and tile size.

    More ``curves`` reduce the total comparisons, but each adds a shuffle of the candidates.
    ``window`` is the number of candidates scored on each side of a query on each curve; if omitted,
    it is calibrated to ``target_recall``. An ``exact`` search scans one curve in full.
    """

    curves: int = 16
    window: int | None = None
    exact: bool = False
    target_recall: float = 0.96
    axes: int = 10
    sample_vectors: int = 4096
    sample_queries: int = 256
    page_rows: int = 1024
    tile_queries: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if self.curves < 1 or not 0 < self.target_recall < 1:
            raise ValueError(
                "a search needs a curve, and a recall of 1 is promised only if exact"
            )


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The neighbours found, the window size per side on each curve, and the probes' recall."""

    rows: DataFrame
    window: int
    sample_recall: float


def _rerank(
    queries: Vectors, candidates: Vectors, k: int, window: int | None = None
) -> Hits:
    """Return each query's exact top ``k`` candidates, restricted to its ``window`` if given.

    Matrix product rounding varies between tiles, so it is used only to build a shortlist. Final
    scores are then accumulated in component order.
    """
    eligible = queries.ids[:, None] != candidates.ids
    if window is not None:
        eligible &= candidates.places >= queries.places[:, None] - window
        eligible &= candidates.places < queries.places[:, None] + window
    approx_scores = np.where(eligible, queries.matrix @ candidates.matrix.T, -np.inf)
    num_duplicate_ids = len(candidates.ids) - len(np.unique(candidates.ids))
    cutoff_idx = max(len(candidates.ids) - k - num_duplicate_ids, 0)
    score_bounds = np.abs(queries.matrix).sum(axis=1) * np.abs(candidates.matrix).max()
    thresholds = (
        np.partition(approx_scores, cutoff_idx, axis=1)[:, cutoff_idx]
        - _ROUNDING_TOLERANCE * score_bounds
    )
    query_idx, candidate_idx = np.nonzero(
        eligible & (approx_scores >= thresholds[:, None])
    )

    scores = np.zeros(len(query_idx))
    for query_component, candidate_component in zip(
        queries.matrix.T, candidates.matrix.T
    ):
        scores += query_component[query_idx] * candidate_component[candidate_idx]
    return Hits(queries.ids[query_idx], candidates.ids[candidate_idx], scores).best(k)


def _project_to_sphere(matrix: np.ndarray, radius: float | np.ndarray) -> np.ndarray:
    scaled = matrix / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _project_to_equator(queries: np.ndarray) -> np.ndarray:
    """Normalise queries onto the sphere's equator, since only their direction matters."""
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    return _project_to_sphere(queries, np.where(norms > 0, norms, 1))


def _find_exact_neighbours(
    probes: Vectors, candidates: DataFrame, k: int, page_rows: int
) -> DataFrame:
    broadcast_probes = candidates.sparkSession.sparkContext.broadcast(probes)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), page_rows):
                page = as_vectors(
                    batch.slice(offset, page_rows),
                    broadcast_probes.value.matrix.shape[1],
                )
                yield from _rerank(
                    broadcast_probes.value, page, k
                ).as_lists().to_batches()

    return written(
        merge_hits(candidates.mapInArrow(score_batches, hit_list_schema("DOUBLE")), k)
    )


def _distance_quantile(distances: np.ndarray, quantile: float) -> float:
    """Return the nearest-rank ``quantile`` of the distances, or 0 if there are none."""
    return np.sort(distances)[: math.ceil(quantile * len(distances))].max(initial=0)


def _assign_curve_positions(
    entries: DataFrame, curves: list[Curve], dimensions: int, radius: float
) -> DataFrame:
    """Return one row per entry and ``curve``, with its position in ``place``.

    The position is the number of preceding candidates across all curves. Only the entry keys are
    sorted, not the vectors.
    """

    def compute_hilbert_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_vectors(batch, dimensions).matrix
            entry_keys = batch.select(_ENTRY_KEY)
            candidate_mask = batch["role"].to_numpy()[:, None] == _CANDIDATE
            points = np.where(
                candidate_mask,
                _project_to_sphere(matrix, radius),
                _project_to_equator(matrix),
            )
            for curve_idx, curve in enumerate(curves):
                curve_batch = entry_keys.append_column(
                    "curve", pa.array(np.full(len(batch), curve_idx, np.int64))
                )
                yield curve_batch.append_column("key", pa.array(curve.keys(points)))

    schema = entries.selectExpr(*_ENTRY_KEY, "0L AS curve", "0L AS key").schema
    keyed = entries.mapInArrow(compute_hilbert_keys, schema)
    is_candidate = col("role") == _CANDIDATE
    return with_exclusive_prefix_sum(
        keyed, ["curve", "key", *_ENTRY_KEY], is_candidate, "place"
    )


def _with_curve_positions(entries: DataFrame, positions: DataFrame) -> DataFrame:
    """Add each entry's ``curve`` and ``place`` pairs, replicating vectors only after the join."""
    entry_positions = positions.groupBy(_ENTRY_KEY).agg(
        collect_list(struct("curve", "place")).alias("at")
    )
    return written(entries.join(entry_positions, _ENTRY_KEY)).select(
        *entries.columns, inline("at")
    )


def _compute_required_windows(
    ground_truth: DataFrame, positions: DataFrame
) -> np.ndarray:
    """Return the smallest window that finds each true neighbour of a probe on any curve."""
    probe_positions = positions.where(col("role") == _PROBE)
    probe_positions = probe_positions.groupBy(
        col("vec_id").alias("query_id"), "curve"
    ).agg(F.min("place").alias("middle"))
    distances = (
        positions.where(col("role") == _CANDIDATE)
        .join(broadcast(ground_truth), "vec_id")
        .join(broadcast(probe_positions), ["query_id", "curve"])
        .groupBy("query_id", "vec_id")
        .agg(expr("min(greatest(middle - place, place - middle + 1)) AS needed"))
    )
    return distances.toArrow()["needed"].to_numpy()


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    search: CurveSearchConfig = CurveSearchConfig(),
) -> NeighbourSearchResult:
    """Find the approximate top ``k`` candidates by inner product for each query.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Result rows have
    ``query_id``, one-based ``rank``, ``vec_id`` and the exact double-precision ``score``. Ties go
    to the smaller id, and all candidates are returned if there are fewer than ``k``. A query never
    matches its own id.

    Rows with a null id, a null or zero vector, or a null or non-finite component are dropped.
    Shorter vectors are zero-padded. Ids are deduplicated, keeping the best score. For identical
    vectors only the ``k + 1`` smallest ids are kept, as no others can appear in a result. If either
    input is empty, the result is empty.
    """
    spark = queries.sparkSession
    ship_library(spark)
    queries, candidates = (
        filter_valid_vectors(df).where("exists(embedding, x -> x != 0)").distinct()
        for df in (queries, candidates)
    )
    duplicate_rank = row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = candidates.withColumn("copy_no", duplicate_rank).where(
        col("copy_no") <= k + 1
    )
    candidates = written(candidates.drop("copy_no"))

    norm_expr = "sqrt(aggregate(embedding, 0D, (total, x) -> total + double(x) * x))"
    stats = candidates.selectExpr(
        "count(*)", f"max({norm_expr})", "max(size(embedding))"
    )
    num_candidates, radius, dimensions = stats.first()
    if not num_candidates:
        return NeighbourSearchResult(
            spark.createDataFrame([], _NEIGHBOUR_SCHEMA), 0, 1.0
        )
    queries = written(
        queries.withColumn("embedding", F.slice("embedding", 1, dimensions))
    )

    shuffled = candidates.orderBy(xxhash64(lit(search.seed), "vec_id", "embedding"))
    sample = shuffled.limit(search.sample_vectors).toArrow()
    probes = sample[: search.sample_queries]
    ground_truth = _find_exact_neighbours(
        as_vectors(probes, dimensions), candidates, k, search.page_rows
    )
    points = _project_to_sphere(as_vectors(sample, dimensions).matrix, radius)
    fit_curve = partial(
        Curve.fit, points, search.axes, np.random.default_rng(search.seed)
    )
    curves = [fit_curve() for _ in range(1 if search.exact else search.curves)]

    vectors_by_role = {
        _QUERY: queries,
        _PROBE: spark.createDataFrame(probes),
        _CANDIDATE: candidates,
    }
    entries = (df.withColumn("role", lit(role)) for role, df in vectors_by_role.items())
    entries = reduce(DataFrame.union, entries).withColumn(
        "content", xxhash64("embedding")
    )
    positions = _assign_curve_positions(entries, curves, dimensions, radius)
    positions = positions.withColumn(
        "place", col("place") - col("curve") * num_candidates
    )

    required_windows = _compute_required_windows(ground_truth, positions)
    window = (
        num_candidates
        if search.exact
        else search.window or _distance_quantile(required_windows, search.target_recall)
    )
    window = max(int(window), k + 1)
    recall = (
        float(np.mean(required_windows <= window)) if len(required_windows) else 1.0
    )
    log.info(
        "%d curves, window %d of %d, sample recall %.3f",
        len(curves),
        window,
        num_candidates,
        recall,
    )

    # Queries routed to the same page share one matrix product, each masked to its own window.
    page_rows = min(max(2 * window, _MIN_PAGE_ROWS), search.page_rows)
    num_pages = -(-num_candidates // page_rows)

    def build_block_expr(position_expr: str) -> str:
        return f"curve * {num_pages} + least(greatest({position_expr}, 0), {num_candidates - 1}) DIV {page_rows}"

    positioned = _with_curve_positions(entries, positions)
    candidate_blocks = positioned.where(col("role") == _CANDIDATE).withColumn(
        "block", expr(build_block_expr("place"))
    )
    block_range = f"sequence({build_block_expr(f'place - {window}')}, {build_block_expr(f'place + {window - 1}')})"
    query_blocks = positioned.where(col("role") == _QUERY).withColumn(
        "block", explode(expr(block_range))
    )
    rerank = partial(_rerank, k=k, window=window)
    hits = search_tiles(
        candidate_blocks,
        query_blocks,
        rerank,
        dimensions,
        "DOUBLE",
        search.tile_queries,
    )
    return NeighbourSearchResult(merge_hits(hits, k), window, recall)
