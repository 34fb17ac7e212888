"""Grid partitioning of unary-encoded points, for a range join under Manhattan distance.

Each of a point's 64 bits indicates which side of a hyperplane it lies on. A grid is a bitmask of
hyperplanes, and two points share a cell if none of those hyperplanes separates them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

NUM_HYPERPLANES = 64

# Up to this size, comparing all pairs in a cell is cheaper than subdividing it.
_SMALL_CELL_SIZE = 32
# Fibonacci hashing: 2**64 / golden ratio spreads masked points evenly over the product's high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Pairs = tuple[np.ndarray, np.ndarray]


class Cells(NamedTuple):
    """Point indices grouped by cell, and the size of each cell."""

    members: np.ndarray
    sizes: np.ndarray

    def only(self, mask: np.ndarray) -> Cells:
        return Cells(self.members[np.repeat(mask, self.sizes)], self.sizes[mask])

    def pair_counts(self) -> np.ndarray:
        return self.sizes * (self.sizes - 1.0) / 2

    def pairs(self) -> Iterator[Pairs]:
        """Yield all pairs within each cell, in batches of at most ``len(members)``."""
        cell_end = np.repeat(np.cumsum(self.sizes), self.sizes)
        left = np.arange(len(self.members))
        for offset in range(1, self.sizes.max(initial=0)):
            left = left[left + offset < cell_end[left]]
            yield self.members[left], self.members[left + offset]

    def divided(self, points: np.ndarray, grid: int) -> tuple[Cells, np.ndarray]:
        """Subdivide by a finer grid, returning the subcells and their parent cell indices.

        A hash collision may merge two subcells, which only adds candidate pairs.
        """
        parents = np.repeat(np.arange(len(self.sizes), dtype=np.uint64), self.sizes)
        keys = (
            parents << 32
            | (points[self.members] & np.uint64(grid)) * _HASH_MULTIPLIER >> 32
        )
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        subcells = Cells(self.members[order], np.diff(starts, append=len(keys)))
        return subcells, (keys[starts] >> 32).astype(np.int64)


@dataclass(frozen=True)
class Grids:
    """A grid hierarchy in which two points within ``max_distance`` share a cell at each level."""

    max_distance: int
    segment_bits: int

    def finer(self, grid: int) -> list[int]:
        """Distribute unused hyperplanes round-robin over finer grids, mixing unary thresholds."""
        bits_by_threshold = sorted(
            range(NUM_HYPERPLANES), key=lambda bit: bit % self.segment_bits
        )
        unused_bits = [bit for bit in bits_by_threshold if not grid >> bit & 1]
        grids = [grid] * (self.max_distance + 1)
        for i, bit in enumerate(unused_bits):
            grids[(i + bit % self.segment_bits) % len(grids)] |= 1 << bit
        return grids

    def candidates(
        self, points: np.ndarray, cells: Cells, grid: int
    ) -> Iterator[Pairs]:
        """Yield a superset of the pairs that share a ``grid`` cell and are within ``max_distance``.

        A cell is subdivided recursively as long as this reduces its pair count, summed over all
        finer grids. The output may contain duplicate pairs.
        """
        is_large = cells.sizes > _SMALL_CELL_SIZE
        yield from cells.only(~is_large).pairs()
        if not is_large.any():
            return
        large_cells = cells.only(is_large)
        splits = [
            (subgrid, *large_cells.divided(points, subgrid))
            for subgrid in self.finer(grid)
        ]
        split_pair_counts = sum(
            np.bincount(parents, subcells.pair_counts())
            for _, subcells, parents in splits
        )
        should_split = split_pair_counts < large_cells.pair_counts()
        yield from large_cells.only(~should_split).pairs()
        for subgrid, subcells, parents in splits:
            yield from self.candidates(
                points, subcells.only(should_split[parents]), subgrid
            )
