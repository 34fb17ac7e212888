from __future__ import annotations

import math
import zlib
from itertools import product

import numpy as np
import pytest

from gasledger.llm import neighbours, queries
from gasledger.llm.hilbert import Curve, compute_hilbert_keys
from gasledger.llm.neighbours import CurveSearchConfig, find_nearest_neighbours
from tests.building import values
from tests.llm.corpus import VECTOR_SCHEMA, brute_force_top_k, with_clashing_columns


def recall(actual, expected):
    """Return the fraction of true neighbours retrieved with their exact scores."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    hits = {(query, *rest) for query, _, *rest in actual}
    return np.mean([(query, *rest) in hits for query, _, *rest in expected])


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = compute_hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)) == {1}


def test_sample_recall_meets_target_and_depends_on_curve_locality(
    spark, data_root, monkeypatch
):
    vectors_df = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").drop(
        "label"
    )
    expected = brute_force_top_k(
        values(vectors_df), lambda vec_id: vec_id % 20 == 0, 20
    )
    neighbours_df = queries.approximate_neighbours(spark, f"{data_root}/sf0.1")
    assert recall(values(neighbours_df), expected) >= 0.95

    class HashedCurve(Curve):
        def keys(self, points):
            return np.array(
                [zlib.crc32(key.tobytes()) for key in super().keys(points)], np.int64
            )

    queries_df = vectors_df.where("vec_id % 20 = 0")
    fixed_window_config = CurveSearchConfig(
        window=find_nearest_neighbours(queries_df, vectors_df, 20).window
    )
    monkeypatch.setattr(neighbours, "Curve", HashedCurve)
    assert (
        recall(
            values(
                find_nearest_neighbours(
                    queries_df, vectors_df, 20, fixed_window_config
                ).rows
            ),
            expected,
        )
        < 0.9
    )


@pytest.mark.parametrize("lengths", [(1, 1), (0.2, 3)])
def test_recall_holds_for_out_of_sample_queries(make, lengths):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=6000)]
    vectors += 0.1 * rng.normal(size=vectors.shape)
    vectors *= rng.uniform(*lengths, (6000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make.rows(VECTOR_SCHEMA, rows)
    config = CurveSearchConfig(sample_queries=60, page_rows=64, tile_queries=50)
    result = find_nearest_neighbours(
        vectors_df.where("vec_id % 20 = 0"), vectors_df, 10, config
    )
    assert (
        recall(
            values(result.rows),
            brute_force_top_k(rows, lambda vec_id: vec_id % 20 == 0, 10),
        )
        >= 0.9
    )
    assert result.sample_recall >= config.target_recall
    if lengths == (1, 1):
        assert result.window < 100


def uniform_unit_vectors():
    vectors = np.random.default_rng(5).normal(size=(4000, 16))
    return list(
        enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist())
    )


def test_more_curves_reduce_comparisons_and_queries_are_independent(make):
    rows = uniform_unit_vectors()
    vectors_df = make.rows(VECTOR_SCHEMA, rows)
    query_subset_df, queries_df = (
        vectors_df.where(f"vec_id % {stride} = 0") for stride in (100, 2)
    )
    coarse, fine = (
        find_nearest_neighbours(
            queries_df, vectors_df, 5, CurveSearchConfig(num_curves)
        )
        for num_curves in (6, 24)
    )
    assert 24 * fine.window < 0.7 * 6 * coarse.window
    actual = values(fine.rows)
    assert (
        0.95
        <= recall(actual, brute_force_top_k(rows, lambda vec_id: vec_id % 2 == 0, 5))
        < 1
    )
    subset_result = find_nearest_neighbours(
        query_subset_df, vectors_df, 5, CurveSearchConfig(24, page_rows=64)
    )
    assert values(subset_result.rows) == [row for row in actual if row[0] % 100 == 0]


def test_exact_search_matches_brute_force(make):
    rows = uniform_unit_vectors()
    vectors_df = make.rows(VECTOR_SCHEMA, rows)
    result = find_nearest_neighbours(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 9, CurveSearchConfig(exact=True)
    )
    assert values(result.rows) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 5 == 0, 9
    )


def test_duplicate_vectors_break_ties_by_smallest_id(make):
    vectors = np.random.default_rng(4).normal(size=(300, 8))
    vectors[::3] = 10 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    vectors_df = make.rows(VECTOR_SCHEMA, rows)
    result = find_nearest_neighbours(vectors_df.where("vec_id % 3 = 0"), vectors_df, 4)
    assert values(result.rows) == brute_force_top_k(
        rows, lambda vec_id: vec_id % 3 == 0, 4
    )


def test_handles_edge_case_vectors(make):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.inf, 1.0]),
        (8, [0.0, -0.0]),
        (9, []),
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [0.5]),
        (1, [0.5]),
        (1, [0.25]),
        (2, [0.0, -1.0]),
    ]
    vectors_df = with_clashing_columns(
        make.rows(VECTOR_SCHEMA, [*valid_rows, *invalid_rows, (None, [9.0])])
    )
    result = find_nearest_neighbours(
        vectors_df.where("vec_id = 0 OR vec_id > 4"), vectors_df, 20
    )
    assert values(result.rows) == [(0, 1, 1, 0.5), (0, 2, 2, -2.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_result_is_empty_without_queries_or_candidates(make, rows):
    vectors_df = make.rows(VECTOR_SCHEMA, rows)
    assert find_nearest_neighbours(
        vectors_df.where("vec_id = 0"), vectors_df, 20
    ).rows.isEmpty()
