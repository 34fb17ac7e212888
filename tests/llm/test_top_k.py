from __future__ import annotations

import math

import numpy as np
import pytest

from gasledger.llm import queries, top_k
from tests.building import values
from tests.comparing import assert_matches_sql
from tests.llm.corpus import VECTOR_SCHEMA, brute_force_top_k, with_clashing_columns


def test_top_k_on_sample_vectors_matches_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = queries.top_inner_products(spark, data_dir)
    assert_matches_sql(result, queries.TOP_INNER_PRODUCTS_SQL, data_dir)


@pytest.mark.parametrize("magnitude", [1 / 256, 1.0, 2.0**20])
def test_ties_and_duplicates_across_blocks_match_brute_force(make, magnitude):
    vectors = np.random.default_rng(1).integers(-2, 3, (300, 4)) * magnitude
    vectors[::3] = vectors[1]
    rows = list(enumerate(vectors.tolist(), -20))
    df = make.rows(VECTOR_SCHEMA, rows)
    query_df = df.where("vec_id % 7 = 0")
    result = top_k.exact_top_k(query_df, df, 5, block_rows=40, tile_queries=9)
    assert values(result) == brute_force_top_k(
        rows,
        lambda vec_id: vec_id % 7 == 0,
        5,
        lambda x: np.floor(256 * x).astype(np.int64),
    )


def test_scan_stops_early_when_no_unseen_row_can_qualify():
    matrix = np.random.default_rng(2).integers(0, 10, (1000, 6)).astype(float)
    matrix[[5, 700, 900]] += 100
    sorted_lists = top_k.SortedLists(matrix)
    assert top_k.find_top_rows(np.ones((1, 6)), sorted_lists, 3).tolist() == [
        [5, 700, 900]
    ]
    assert sorted_lists.depth < 50


def test_skewed_vector_norms_need_fewer_products_than_brute_force():
    rng = np.random.default_rng(3)
    matrix = np.floor(100 * rng.random((2048, 16)) * rng.pareto(1.2, (2048, 1)))
    weights = rng.integers(0, 100, (50, 16)).astype(float)
    sorted_lists = top_k.SortedLists(matrix)
    expected = np.argsort(-weights @ matrix.T, axis=1, kind="stable")[:, :5]
    assert (
        top_k.find_top_rows(weights, sorted_lists, 5).tolist()
        == np.sort(expected).tolist()
    )
    assert sorted_lists.products < 0.1 * len(weights) * matrix.size


def test_handles_invalid_and_edge_case_vectors(make):
    invalid = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [-math.inf]),
        (None, [9.0]),
    ]
    valid = [
        (0, [1.0, -0.001]),
        (1, [0.0, 0.0]),
        (2, [0.5]),
        (2, [0.5]),
        (2, [0.25]),
        (3, []),
    ]
    df = with_clashing_columns(
        make.rows(VECTOR_SCHEMA, [*valid, (4, [0.0, 1.0]), *invalid])
    )
    result = top_k.exact_top_k(df.where("vec_id = 0 OR vec_id > 4"), df, 5)
    assert values(result) == [
        (0, 1, 2, 256 * 128),
        (0, 2, 1, 0),
        (0, 3, 3, 0),
        (0, 4, 4, -256),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(0, [])]])
def test_result_is_empty_without_other_vectors(make, rows):
    df = make.rows(VECTOR_SCHEMA, rows)
    assert top_k.exact_top_k(df, df, 5).isEmpty()
