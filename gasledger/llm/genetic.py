"""One island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing is an array mapping each item to its bin, with consecutive bin IDs starting at 0. Genes
are whole bins, so that children inherit their parents' well-packed bins intact.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 24
_EMPTIEST_BINS_DISSOLVED = 3
_RANDOM_BINS_DISSOLVED = 8


def compute_bin_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth L2 lower bound on the number of bins.

    Items larger than half the capacity each need their own bin. Small items of at least a given
    length can only use gaps of at least that length, and any overflow needs additional bins.
    """
    sorted_lengths = np.sort(lengths)[::-1]
    small = sorted_lengths[2 * sorted_lengths <= capacity]
    gaps = capacity - sorted_lengths[2 * sorted_lengths > capacity]
    usable_space = (
        gaps.sum()
        - np.concatenate([[0], np.cumsum(gaps)])[np.searchsorted(gaps, small)]
    )
    overflow = int((np.cumsum(small) - usable_space).max(initial=0))
    return len(gaps) + -(-overflow // capacity)


class Island:
    """A population of packings of the same items."""

    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng
        self.bound = compute_bin_lower_bound(self.lengths, capacity)

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self.lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Score a packing, preferring fewer bins, then uneven loads, which help eliminate a bin."""
        loads = self._fills(packing)
        return len(loads), -int(loads @ loads)

    def _best_fit(self, packing: np.ndarray, disorder: float) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, with the order jittered by ``disorder``."""
        unplaced = np.flatnonzero(packing == _UNPLACED)
        priority = self.lengths[unplaced] * (
            1 + disorder * self.random.random(len(unplaced))
        )
        unplaced = unplaced[np.argsort(-priority, kind="stable")]

        # Encode each open bin's (free space, ID) as one integer so that bins sort by free space.
        free_space = self.capacity - self._fills(packing)
        next_bin = len(free_space)
        stride = len(free_space) + len(unplaced)
        open_bin_ids = np.flatnonzero(free_space)
        open_bins = np.sort(free_space[open_bin_ids] * stride + open_bin_ids).tolist()
        assignments = []
        for scaled_length in (self.lengths[unplaced] * stride).tolist():
            idx = bisect_left(open_bins, scaled_length)
            if idx < len(open_bins):
                target = open_bins.pop(idx)
            else:
                target = self.capacity * stride + next_bin
                next_bin += 1
            assignments.append(target % stride)
            insort(open_bins, target - scaled_length)
        packing[unplaced] = assignments
        return (np.cumsum(np.bincount(packing) > 0) - 1).astype(np.int32)[packing]

    def founders(self, population_size: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing plus increasingly random variants."""
        empty_packing = np.full(len(self.lengths), _UNPLACED, np.int32)
        return [
            self._best_fit(empty_packing.copy(), disorder=i / population_size)
            for i in range(population_size)
        ]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Create a child by injecting some of the donor's fuller bins into the receiver intact.

        Receiver bins that share an item with an injected bin are removed, and their remaining
        items are reinserted.
        """
        loads = self._fills(donor)
        candidate_bins = self.random.permutation(np.flatnonzero(loads >= loads.mean()))
        is_injected = np.zeros(len(loads), bool)
        is_injected[candidate_bins[: self.random.integers(_MAX_INJECTED_BINS) + 1]] = (
            True
        )
        is_moved = is_injected[donor]

        is_removed = np.zeros(receiver.max() + 1, bool)
        is_removed[receiver[is_moved]] = True
        child = np.where(is_removed[receiver], _UNPLACED, receiver)
        child[is_moved] = (
            len(is_removed) + (np.cumsum(is_injected) - 1)[donor[is_moved]]
        )
        return self._best_fit(child, disorder=0)

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the least-loaded bins and a few random ones, then reinsert their items."""
        loads = self._fills(packing)
        is_removed = np.zeros(len(loads), bool)
        is_removed[np.argsort(loads, kind="stable")[:_EMPTIEST_BINS_DISSOLVED]] = True
        is_removed[self.random.integers(len(loads), size=_RANDOM_BINS_DISSOLVED)] = True
        return self._best_fit(
            np.where(is_removed[packing], _UNPLACED, packing), disorder=0.5
        )

    def evolve(
        self, packings: list[np.ndarray], population_size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve the population and return the top ``population_size`` packings, best first.

        Each generation crosses every packing with a donor chosen by tournament selection, then keeps
        the best of the parents and children. Stops early if a packing is provably optimal.
        """
        population = {self.cost(packing): packing for packing in packings}
        for _ in range(generations):
            parents = [population[cost] for cost in sorted(population)]
            for receiver in parents:
                donor = parents[self.random.integers(len(parents), size=2).min()]
                child = self.crossover(receiver, donor)
                if self.cost(child) in population:
                    child = self.mutate(child)
                population[self.cost(child)] = child
            population = {
                cost: population[cost] for cost in sorted(population)[:population_size]
            }
            if min(population)[0] == self.bound:
                break
        return [population[cost] for cost in sorted(population)[:population_size]]
