"""Top-k retrieval for one query in one shard, using hybrid term- and document-at-a-time search.

Short posting lists are cheap to scan and contribute most of the score, so they are accumulated
term at a time. The partial scores form one more list, with their maximum as its upper bound, and
the k-th largest sets the initial score threshold. The rest is evaluated document at a time, as in
MaxScore: lists whose combined upper bounds fall below the threshold are non-essential, and are only
probed for candidates from the essential lists.

See Fontoura et al., "Evaluation Strategies for Top-k Queries over Memory-Resident Inverted Indexes"
(2011), and Turtle and Flood, "Query Evaluation: Strategies and Optimizations" (1995).
"""

from __future__ import annotations

import heapq
import sys
from bisect import bisect_left
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np

_END_OF_POSTINGS = sys.maxsize


class Postings:
    """A posting list of ascending document numbers and their scores for one or more terms."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray) -> None:
        self.docs, self.scores = docs, scores

    @cached_property
    def bound(self) -> int:
        return int(self.scores.max(initial=0))

    @cached_property
    def for_cursors(self) -> tuple[memoryview, memoryview]:
        """Document and score views that yield Python ints. The documents end with a sentinel."""
        return (
            np.append(self.docs.astype(np.int64), _END_OF_POSTINGS).data,
            self.scores.data,
        )


class Ranking(NamedTuple):
    """``(score, document)`` pairs by descending score, and the number of documents evaluated."""

    best: list[tuple[int, int]]
    visited: int


def _sum_postings(posting_lists: Sequence[Postings]) -> Postings:
    docs = np.concatenate([postings.docs for postings in posting_lists])
    total_scores = np.zeros(docs.max() + 1, np.int64)
    np.add.at(
        total_scores,
        docs,
        np.concatenate([postings.scores for postings in posting_lists]),
    )
    scored_docs = np.flatnonzero(total_scores)
    return Postings(scored_docs, total_scores[scored_docs])


def top_documents(posting_lists: Sequence[Postings], k: int, long_from: int) -> Ranking:
    """Return the top ``k`` documents by positive total score; ties go to the smaller number.

    Lists with at least ``long_from`` entries are treated as long. This affects only performance.
    """
    short_lists = [
        postings for postings in posting_lists if len(postings.docs) < long_from
    ]
    cursor_lists = [
        postings for postings in posting_lists if len(postings.docs) >= long_from
    ]
    threshold = 1
    if short_lists:
        merged = _sum_postings(short_lists)
        if len(merged.docs) >= k:
            threshold = int(np.partition(merged.scores, -k)[-k])
        is_competitive = (
            merged.scores + sum(postings.bound for postings in cursor_lists)
            >= threshold
        )
        cursor_lists.append(
            Postings(merged.docs[is_competitive], merged.scores[is_competitive])
        )
    return _top_k_with_skipping(
        sorted(cursor_lists, key=lambda postings: postings.bound), k, threshold
    )


def _top_k_with_skipping(
    posting_lists: Sequence[Postings], k: int, threshold: int
) -> Ranking:
    """Find the top ``k`` documents scoring at least ``threshold``, using MaxScore pruning.

    ``posting_lists`` must be sorted by ascending upper bound.
    """
    docs, scores = (
        [postings.for_cursors[i] for postings in posting_lists] for i in (0, 1)
    )
    cumulative_bounds = list(accumulate(postings.bound for postings in posting_lists))
    cursors = [0] * len(posting_lists)
    heap = []
    visited = 0
    while True:
        essential_indices = range(
            bisect_left(cumulative_bounds, threshold), len(posting_lists)
        )
        doc = min(
            [docs[i][cursors[i]] for i in essential_indices], default=_END_OF_POSTINGS
        )
        if doc == _END_OF_POSTINGS:
            return Ranking(
                [(score, -doc) for score, doc in sorted(heap, reverse=True)], visited
            )
        score, visited = 0, visited + 1
        for i in essential_indices:
            if docs[i][cursors[i]] == doc:
                score += scores[i][cursors[i]]
                cursors[i] += 1
        for i in reversed(range(essential_indices.start)):
            if score + cumulative_bounds[i] < threshold:
                break
            position = cursors[i] = bisect_left(docs[i], doc, cursors[i])
            if docs[i][position] == doc:
                score += scores[i][position]
        if score >= threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc)
            )
            if len(heap) == k:
                threshold = heap[0][0] + 1
