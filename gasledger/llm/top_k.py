"""Exact top-k inner products by no-random-access aggregation (Fagin, Lotem and Naor, 2003).

Candidates are hash-partitioned into bounded-size blocks. Each block keeps two sorted lists per
dimension: descending for queries with a positive weight, ascending for the others. The lists are
only scanned sequentially. The entries read so far give each candidate a lower and an upper score
bound, and a query terminates once no other candidate's upper bound reaches the lower bounds of its
current top k. Exact scores are then computed for the top k, and the per-block results are merged.

Queries terminate early when a few dimensions or candidates dominate. For uniformly distributed
dense vectors, the bounds do not converge until most of each list has been scanned.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from gasledger.llm.vectors import (
    Hits,
    Vectors,
    merge_hits,
    search_tiles,
    filter_valid_vectors,
)
from gasledger.workspace import written

# Bounds are checked at the initial depth, then each time the depth grows by this factor.
_INITIAL_DEPTH = 8
_DEPTH_GROWTH_FACTOR = 4
# Above this fraction of each list, one dense matrix product is faster than sparse accumulation.
_SPARSE_SHARE = 1 / 32


class SortedLists:
    """Matrix columns sorted in descending order, minus their minimums, for sequential scanning.

    ``depth`` is the current scan depth, and ``products`` counts the multiplications performed.
    """

    def __init__(self, matrix: np.ndarray) -> None:
        self._rows = np.argsort(-matrix, axis=0, kind="stable")
        self._gains = np.take_along_axis(matrix, self._rows, axis=0) - matrix.min(
            axis=0
        )
        self.size = len(matrix)
        self.depth = 0
        self.products = 0

    def read_on(self, weights: np.ndarray, active_rows: np.ndarray) -> np.ndarray:
        """Advance the scan and return the score increments per query and active candidate."""
        start, self.depth = self.depth, min(
            self.depth * _DEPTH_GROWTH_FACTOR or _INITIAL_DEPTH, self.size
        )
        return self._weighted(
            weights, active_rows, start, self._gains[start : self.depth]
        )

    def unread(self, weights: np.ndarray, active_rows: np.ndarray) -> np.ndarray | int:
        """Return an upper bound on the remaining score per query and active candidate.

        Each list in which a candidate has not appeared contributes its last scanned value.
        """
        if self.depth == self.size:
            return 0
        last_values = self._gains[self.depth - 1]
        seen_sums = self._weighted(
            weights, active_rows, 0, np.tile(last_values, (self.depth, 1))
        )
        return (weights @ last_values)[:, None] - seen_sums

    def _weighted(
        self,
        weights: np.ndarray,
        active_rows: np.ndarray,
        start: int,
        values: np.ndarray,
    ) -> np.ndarray:
        """Sum the weighted ``values`` at list positions from ``start``, per query and candidate."""
        row_to_index = np.full(self.size, -1)
        row_to_index[active_rows] = np.arange(len(active_rows))
        indices = row_to_index[self._rows[start : start + len(values)]]
        if len(values) > _SPARSE_SHARE * self.size:
            dense = np.zeros((len(active_rows) + 1, values.shape[1]), values.dtype)
            np.put_along_axis(dense, indices, values, axis=0)
            self.products += weights.size * len(active_rows)
            return weights @ dense[:-1].T
        sums = np.zeros((len(active_rows), len(weights)), values.dtype)
        for dim in np.flatnonzero(weights.any(axis=0)):
            is_active = indices[:, dim] >= 0
            sums[indices[is_active, dim]] += np.outer(
                values[is_active, dim], weights[:, dim]
            )
            self.products += is_active.sum() * len(weights)
        return sums.T


def find_top_rows(weights: np.ndarray, lists: SortedLists, k: int) -> np.ndarray:
    """Return the indices of the ``k`` top-scoring rows per row of non-negative integer weights.

    Each score is multiplied by the row count and reduced by its row index, which makes scores
    unique and breaks ties in favor of the earlier row. Resolved queries are dropped, and candidates
    that cannot qualify for any pending query are pruned.
    """
    weights = weights * lists.size
    active_rows = np.arange(lists.size)
    top_rows = np.empty((len(weights), k), np.intp)
    pending = np.arange(len(weights))
    lower = np.tile(-active_rows, (len(weights), 1)).astype(weights.dtype)
    while len(pending):
        lower += lists.read_on(weights[pending], active_rows)
        threshold = np.partition(lower, -k, axis=1)[:, [-k]]
        can_qualify = lower + lists.unread(weights[pending], active_rows) >= threshold
        resolved = can_qualify.sum(axis=1) == k
        top_rows[pending[resolved]] = active_rows[
            np.nonzero(can_qualify[resolved])[1]
        ].reshape(-1, k)
        is_active = can_qualify[~resolved].any(axis=0)
        pending = pending[~resolved]
        active_rows = active_rows[is_active]
        lower = lower[np.ix_(~resolved, is_active)]
    return top_rows


def _quantise(
    queries: np.ndarray, candidates: np.ndarray, scale: int
) -> list[np.ndarray]:
    """Quantize to integers, stored as doubles if all sums stay exact, otherwise as Python ints."""
    matrices = [np.floor(scale * queries), np.floor(scale * candidates)]
    largest_term = np.prod([np.abs(matrix).max(initial=1) for matrix in matrices])
    if largest_term * candidates.size < 2**52:
        return matrices
    return [np.frompyfunc(int, 1, 1)(matrix) for matrix in matrices]


def _search_block(queries: Vectors, block: Vectors, k: int, scale: int) -> Hits:
    query_matrix, block_matrix = _quantise(queries.matrix, block.matrix, scale)
    weights = np.maximum(np.hstack([query_matrix, -query_matrix]), 0)
    # Over-fetch to allow for a self-match and for ids with multiple rows.
    max_rows_per_id = np.unique(block.ids, return_counts=True)[1].max()
    limit = min((k + 1) * int(max_rows_per_id), len(block_matrix))
    top_rows = find_top_rows(
        weights, SortedLists(np.hstack([block_matrix, -block_matrix])), limit
    )
    scores = (
        (block_matrix[top_rows] * query_matrix[:, None]).sum(axis=2).astype(np.int64)
    )
    hits = Hits(
        np.repeat(queries.ids, limit), block.ids[top_rows].ravel(), scores.ravel()
    )
    return hits.where(hits.query_ids != hits.vec_ids).best(k)


def exact_top_k(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    k: int,
    scale: int = 256,
    block_rows: int = 2048,
    tile_queries: int = 512,
) -> DataFrame:
    """Find each query's top ``k`` inner products, quantizing both inputs as ``floor(scale * x)``.

    Both inputs have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (one-based), ``vec_id`` and ``score``, with ties broken by the smaller id. If there are
    fewer than ``k`` candidates, all are returned. Self-matches are excluded by id.

    Rows with a null id or vector, or a null or non-finite component, are dropped. Zero vectors are
    kept, and shorter vectors are zero-padded. Duplicate ids count once, with their highest score.
    Returns no rows if either input is empty. A score that overflows 64 bits raises an error.
    """
    queries_df = filter_valid_vectors(queries_df)
    candidates_df = written(filter_valid_vectors(candidates_df).distinct())
    num_rows, dimensions = candidates_df.selectExpr(
        "count(*)", "nvl(max(size(embedding)), 0)"
    ).first()
    num_blocks = max(-(-num_rows // block_rows), 1)
    probes_df = queries_df.selectExpr(
        "vec_id",
        f"slice(embedding, 1, {dimensions}) AS embedding",
        f"explode(sequence(0L, {num_blocks - 1})) AS block",
    )
    blocks_df = candidates_df.withColumn(
        "block", pmod(xxhash64("vec_id", "embedding"), lit(num_blocks))
    )
    search = partial(_search_block, k=k, scale=scale)
    return merge_hits(
        search_tiles(blocks_df, probes_df, search, dimensions, "BIGINT", tile_queries),
        k,
    )
