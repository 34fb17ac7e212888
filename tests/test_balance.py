from __future__ import annotations

import pytest

from gasledger import defaults
from gasledger.operators import drilldown, report
from gasledger.operators.balance import component_breakdown, daily_balance
from gasledger.operators.catalogue import active_items
from gasledger.operators.models import Component, declare_model, select_models
from gasledger.operators.revisions import get_current_figures, mark_latest
from tests.building import day, figure, member, values


def compute_breakdown(log, members):
    return component_breakdown(get_current_figures(log, members), members)


def test_selects_latest_revision_even_when_value_is_null(make):
    noon = "2026-01-06 12:00"
    log = make.log(
        figure("A", 0, None, applicable_at=noon, generated_time="2026-01-06 15:30"),
        figure("A", 0, 1.0, applicable_at=noon, generated_time="2026-01-06 12:01"),
        figure("A", 0, 2.0, applicable_at=noon),
        figure("A", 0, 3.0, generated_time="2026-02-01 00:00"),
        {"gas_day": None, "value_raw": 4.0},
    )
    assert values(get_current_figures(log), "row_id", "value_mcm") == [(1, None)]
    assert values(mark_latest(log), "row_id", "is_latest") == [
        (n, n == 1) for n in range(1, 6)
    ]


def test_falls_back_to_sites_only_on_days_without_official_row(spark, make):
    totals = [
        figure("TOTAL", 0, 5.0),
        figure("TOTAL", 1, 0.0),
        figure("TOTAL", 2, None),
    ]
    sites = [figure(site, n, 3.5) for site in "XY" for n in range(4)]
    model = declare_model(
        spark, [Component("LNG", "supply", ["TOTAL"], fallback=["X", "Y"])]
    )
    assert values(
        compute_breakdown(make.log(*totals, *sites), model), "gas_day", "volume_mcm"
    ) == [
        (day(0), 5.0),
        (day(1), 0.0),
        (day(2), 0.0),
        (day(3), 7.0),
    ]


def test_each_sign_mode_aggregates_one_flow_direction(make):
    current = make.current({"X": [3, 0], "Y": [-2, 0]})
    members = make.models(
        *(member("in", item, agg_mode="sign_positive") for item in "XY"),
        *(member("out", item, "demand", agg_mode="sign_negative") for item in "XY"),
    )
    assert values(component_breakdown(current, members)) == [
        (day(0), "in", "supply", 3.0),
        (day(0), "out", "demand", 2.0),
    ]


def test_status_and_completeness(make):
    current = make.current({"S": [12, 8, 12.001, 7.999, None], "D": [10] * 5})
    members = make.models(
        member("s", "S"), member("d", "D", "demand"), member("never", "N")
    )
    balance = daily_balance(component_breakdown(current, members))
    assert values(balance, "gas_day", "status", "complete") == [
        (day(0), "balanced", True),
        (day(1), "balanced", True),
        (day(2), "surplus", True),
        (day(3), "deficit", True),
        (day(4), "deficit", False),
    ]


def test_no_day_is_complete_if_none_has_all_components(make):
    current = make.current({"A": [1], "B": [None, 1]})
    balance = daily_balance(
        component_breakdown(current, make.models(*map(member, "ab", "AB")))
    )
    assert values(balance, "complete") == [(False,), (False,)]
    assert values(report.build_report_index(balance), "default_day") == [(day(1),)]


def test_rejects_unknown_aggregation_mode(make):
    with pytest.raises(ValueError, match="mean"):
        Component("c", "supply", ["A"], mode="mean")
    models = make.models(
        member("c", "A"), member("c", "A", model_name="mine", agg_mode="Sum")
    )
    assert select_models(models, "default").count() == 1
    with pytest.raises(ValueError, match="Sum"):
        select_models(models, "mine")


def test_default_model_splits_entry_total_with_non_negative_residual(spark, make):
    current = make.current(
        {
            "PUBOBJ627": [100, 100, 100],
            "PUBOB407": [60, 80, None, 6],
            "PUBOB452": [30, 30, None, 3],
        }
    )
    breakdown = component_breakdown(current, defaults.default_model(spark))
    split = report.split_entry_total(
        breakdown, current, defaults.default_site_lists(spark)
    )
    volumes = {row[:2]: row[3] for row in values(split)}
    parts = (*report.ENTRY_PARTS, report.ENTRY_RESIDUAL)
    assert [[volumes.pop((day(n), part)) for part in parts] for n in range(4)] == [
        [60, 30, 10],
        [80, 30, 0],
        [0, 0, 100],
        [6, 3, 0],
    ]
    assert not volumes


def test_filters_zero_volume_sites_before_rounding(make):
    current = make.current({"A": [0], "B": [0.00004], "C": [-1]})
    sites = make.table("site_lists", [("LNG", item, item, True) for item in "ABC"])
    ranked = drilldown.rank_drilldown_sites(current, sites, make.catalogue())
    assert values(ranked, "site_rank", "label", "volume_mcm") == [
        (1, "B", 0.0),
        (2, "C", -1.0),
    ]


def test_all_relevant_items_are_active_without_category_column(make):
    catalogue = make.catalogue(
        "A",
        {"pubob_id": "B", "category": "Notices"},
        {"pubob_id": "C", "relevant": None},
    )
    assert values(active_items(catalogue), "pubob_id") == [("A",)]
    assert values(active_items(catalogue.drop("category")), "pubob_id") == [
        ("A",),
        ("B",),
    ]
