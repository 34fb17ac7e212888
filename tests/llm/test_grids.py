from __future__ import annotations

import numpy as np
import pytest

from gasledger.llm.grids import Cells, Grids

LOW_BITS = np.uint64(0x5555555555555555)


def to_unary_points(fingerprints):
    """Convert fingerprints to points by unary-encoding each 2-bit segment."""
    low = fingerprints & LOW_BITS
    high = fingerprints >> 1 & LOW_BITS
    return low | high | (low & high) << 1


def candidates(points, cell_sizes, max_distance=3):
    cells = Cells(np.arange(len(points)), np.array(cell_sizes, np.int32))
    return Grids(max_distance, segment_bits=2).candidates(points, cells, grid=0)


@pytest.mark.parametrize("max_distance", [0, 1, 3, 6])
@pytest.mark.parametrize("flip_chance", [0.01, 0.04, 0.1])
def test_candidates_include_all_close_pairs_and_never_cross_cells(
    max_distance, flip_chance
):
    rng = np.random.default_rng(5)
    cell_sizes = [700, 1, 20, 500]
    flips = np.packbits(rng.random((sum(cell_sizes), 64)) < flip_chance).view(np.uint64)
    points = to_unary_points(flips ^ rng.integers(2**64, dtype=np.uint64))
    cell_ids = np.repeat(range(len(cell_sizes)), cell_sizes)
    same_cell = cell_ids[:, None] == cell_ids
    is_close = np.bitwise_count(points[:, None] ^ points) <= max_distance

    is_candidate = np.eye(len(points), dtype=bool)
    for left, right in candidates(points, cell_sizes, max_distance):
        is_candidate[left, right] = is_candidate[right, left] = True
    assert is_candidate[is_close & same_cell].all()
    assert not is_candidate[~same_cell].any()


def test_candidate_count_scales_linearly_for_random_points():
    for count in (20_000, 160_000):
        points = to_unary_points(
            np.random.default_rng(6).integers(2**64, size=count, dtype=np.uint64)
        )
        assert sum(len(left) for left, _ in candidates(points, [count])) < 40 * count


def test_identical_points_are_paired_exactly_once():
    assert (
        sum(len(left) for left, _ in candidates(np.ones(100, np.uint64), [100])) == 4950
    )
    assert not list(candidates(np.ones(0, np.uint64), []))
