"""Compare sketch-based approximations with exact SQL results."""

from __future__ import annotations

import math

import pytest

from gasledger.plans import figures
from tests import awkward
from tests.building import values
from tests.comparing import run_sql

INGEST_MONTH_SQL = "date_trunc('month', timezone('UTC', ingested_at))::DATE"


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def data_dir(request, make, data_root, tmp_path_factory):
    if request.param == "awkward":
        return make.folder(tmp_path_factory.mktemp("awkward"), **awkward.build_tables())
    return str(data_root / request.param)


def exact(statement, data_dir):
    return [tuple(row.values()) for row in run_sql(statement, data_dir)[1]]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    statement = f"""
        SELECT {INGEST_MONTH_SQL} AS month_start, count(*), count(DISTINCT pubob_id),
               count(DISTINCT (gas_day, pubob_id)) FILTER (gas_day IS NOT NULL),
               count(DISTINCT (gas_day, pubob_id, applicable_at, generated_time))
        FROM gas_revisions GROUP BY ROLLUP (month_start) ORDER BY month_start NULLS FIRST"""
    estimates = values(figures.approx_log_profile(spark, data_dir))
    for actual, expected in zip(estimates, exact(statement, data_dir), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_lag_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    statement = """
        SELECT category, list_sort(list(epoch(applicable_at - (gas_day + TIME '06:00')) / 3600))
        FROM gas_revisions LEFT JOIN gas_catalogue USING (pubob_id)
        WHERE gas_day IS NOT NULL AND applicable_at IS NOT NULL
        GROUP BY category ORDER BY category NULLS FIRST"""
    estimates = values(figures.approx_publication_lag(spark, data_dir))
    for actual, (category, lags) in zip(
        estimates, exact(statement, data_dir), strict=True
    ):
        n = len(lags)
        assert (actual[0], actual[1], actual[5]) == (category, n, lags[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), actual[2:5]):
            low = max(math.floor((q - 0.002) * n), 1)
            high = min(math.ceil((q + 0.002) * n), n)
            assert lags[low - 1] <= estimate <= lags[high - 1]


def test_heavy_hitters_include_all_frequent_items_and_no_rare_items(spark, data_dir):
    statement = f"""
        SELECT {INGEST_MONTH_SQL} AS month_start, pubob_id, count(*),
               (sum(count(*)) OVER (PARTITION BY month_start))::BIGINT
        FROM gas_revisions GROUP BY month_start, pubob_id"""
    actual = {
        row[:2]: row[2:]
        for row in values(figures.approx_busiest_items(spark, data_dir))
    }
    for month, item, item_rows, month_rows in exact(statement, data_dir):
        if (month, item) in actual:
            assert item_rows >= 0.015 * month_rows
            assert actual[month, item] == (
                pytest.approx(item_rows, abs=0.005 * month_rows),
                month_rows,
            )
        else:
            assert item_rows < 0.02 * month_rows
