from __future__ import annotations

import re

import pytest

from gasledger.operators import prices
from tests.building import day, values


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_ranking_partitions_scale_with_pair_count(
    make, configure, monkeypatch, plan_of, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    monkeypatch.setattr(prices, "PAIRS_PER_TASK", 7)
    quotes = [(f"P{i}", day(n), float(n)) for i in range(6) for n in range(3)]
    flows = [(day(n), "in", None, float(-n)) for n in range(3)]
    correlations_df = prices.correlate_price_drivers(
        make.rows("price_id STRING, gas_day DATE, price DOUBLE", quotes),
        make.rows("gas_day DATE, driver STRING, side STRING, mcm DOUBLE", flows),
        max_lag_days=1,
    )
    last_shuffle = re.search("Exchange hashpartitioning.*", plan_of(correlations_df))[0]
    assert re.search(r"\(price_id#\d+, 5\), REPARTITION_BY_NUM", last_shuffle)
    expected = [(0, 3, -1.0)] * 6 + [(1, 2, -1.0)] * 6
    assert values(correlations_df, "lag_days", "pairs", "rank_correlation") == expected
