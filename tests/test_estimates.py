"""Tests that evaluate the fitted models on held-out data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from gasledger.estimates import demand, discovery, risk
from gasledger.inputs import Inputs
from gasledger.operators.revisions import get_current_figures
from gasledger.plans import balances, forecasts
from gasledger.workspace import written
from tests.building import day, figure, member, values


def test_forecast_is_robust_to_spikes_and_has_no_target_leakage(make):
    weather = np.random.default_rng(0).uniform(0, 15, 70)
    true_demand = 60 - 3 * weather - 4 * (np.arange(70) % 7 >= 5)
    noisy_weather = weather.copy()
    noisy_demand = true_demand.copy()
    noisy_weather[[3, 60]] *= 1000
    noisy_demand[10] *= 1000
    noisy_demand[56:] = 1
    short = [None] * 50 + [1] * 20
    current = make.current(
        {"D": noisy_demand, "W": noisy_weather, "FLAT": [5] * 70, "SHORT": short}
    )
    weather_ids = {"D": "W", "FLAT": "FLAT", "SHORT": "W"}
    links = make.table(
        "series_links", [(a, "weather", b) for a, b in weather_ids.items()]
    )
    predictions = demand.forecast_demand(
        demand.join_weather_and_demand(current, links), day(56)
    )
    assert values(
        predictions, "pubob_id", "gas_day", "baseline_mcm", "predicted_mcm"
    ) == [
        *(
            (
                "D",
                day(n),
                pytest.approx(np.median(noisy_demand[:56])),
                pytest.approx(true_demand[n]),
            )
            for n in range(56, 70)
        ),
        *(("FLAT", day(n), 5.0, 5.0) for n in range(56, 70)),
    ]


def test_forecast_outperforms_median_baseline_on_holdout(spark, data_root):
    predictions = forecasts.demand_forecast(spark, str(data_root / "sf0.01"))
    errors = demand.compute_forecast_errors(predictions).first()
    assert errors.model_error < 0.3 * errors.baseline_error


def test_revision_risk_meets_auc_threshold_on_holdout(spark, data_root):
    scored = forecasts.revision_risk(spark, str(data_root / "sf0.01"))
    revised, scores = map(np.array, zip(*values(scored, "revised", "risk")))
    auc = (np.sign(scores[revised][:, None] - scores[~revised]).mean() + 1) / 2
    assert 0 <= scores.min() <= scores.max() <= 1
    assert auc > 0.75
    assert risk.compute_auc(scored) == pytest.approx(auc)


@pytest.mark.parametrize("test_from", [day(0), day(9)])
def test_revision_risk_uses_only_first_publication_and_scores_unseen_items(
    make, test_from
):
    revision_fields = {"applicable_at": "2026-02-01", "quality_indicator": "A"}
    log = make.log(
        *(figure("A", n, 1.0) for n in range(11)),
        *(figure("A", n, 2.0, **revision_fields) for n in range(0, 11, 2)),
        figure("A", 9, 3.0, quality_indicator="repeat"),
        figure("NEW", 9, None, quality_indicator="unseen"),
        {"gas_day": None},
    )
    scored = risk.predict_revision_risk(risk.get_first_publications(log), test_from)
    columns = ("pubob_id", "gas_day", "revised", "first_flag", "risk")
    *_, unrevised, revised, unseen = values(scored, *columns)
    assert (unrevised[2:4], revised[2:4]) == ((False, None), (True, None))
    assert unrevised[4] == revised[4]
    assert 0 < unseen[4] < 1


def test_nowcast_recovers_held_out_components(spark, data_root, tmp_path):
    source = data_root / "sf0.01"
    inputs = Inputs(spark, str(source))
    names = ["Power generation", "Residential/commercial", "Interconnector exports"]
    days = [date(2026, month, 11) for month in (1, 2, 3)]
    members = inputs.models.where("model_name = 'default'").where(
        col("component").isin(names)
    )
    items = [item for (item,) in values(members, "pubob_id")]
    is_held_out = col("pubob_id").isin(items) & col("gas_day").isin(days)
    inputs.log.where(~is_held_out).write.parquet(
        str(tmp_path / "gas_revisions.parquet")
    )
    for table in ("balance_models", "series_links", "generation_readings"):
        (tmp_path / f"{table}.parquet").symlink_to(source / f"{table}.parquet")

    actuals = {
        row[:2]: row[3]
        for row in values(balances.component_breakdown(spark, str(source)))
    }
    estimates = forecasts.partial_day_nowcast(spark, str(tmp_path)).collect()
    relative_errors = [
        abs(row.estimated_mcm / actuals[row.gas_day, row.component] - 1)
        for row in estimates
        if (row.gas_day, row.component) in actuals
    ]
    assert len(relative_errors) == len(names) * len(days)
    assert np.median(relative_errors) < 0.02
    assert max(relative_errors) < 0.1


def test_nowcast_imputes_missing_supply_to_avoid_false_deficit(spark, make, tmp_path):
    data_dir = make.folder(
        tmp_path,
        gas_revisions=[
            *(figure("S", n, 10.0) for n in (1, 2)),
            *(figure("D", n, 9.0) for n in (0, 1, 2)),
            figure("SITE", 0, math.nan),
        ],
        balance_models=[member("s", "S"), member("d", "D", "demand")],
        series_links=[("S", "member", "SITE")],
    )
    (row,) = forecasts.partial_day_nowcast(spark, data_dir).collect()
    assert (row.gas_day, row.component, row.method) == (day(0), "s", "usual_level")
    assert (row.published_balance_mcm, row.published_status) == (-9.0, "deficit")
    assert (row.nowcast_balance_mcm, row.nowcast_status) == (1.0, "balanced")


def test_discovery_finds_true_members_among_correlated_sites(make):
    rng = np.random.default_rng(2)
    days = np.arange(170)
    seasonality = 4 + np.sin(days / 40) - (days % 7 >= 5)
    sites = {f"S{n:02}": seasonality + rng.uniform(-1, 1, len(days)) for n in range(60)}
    unpublished = seasonality + rng.uniform(-1, 1, len(days))
    totals = {
        "GAP": sites["S00"] + sites["S01"] + sites["S02"],
        "BARE": sites["S03"] + sites["S04"] + sites["S05"],
        "WHOLE": sites["S06"] + sites["S07"],
        "HOPELESS": sites["S08"] + unpublished,
    }
    totals["GAP"][[5, 50]] = 0, 9000
    sites["S01"][70] *= 1000
    sites["S02"] = [
        None if n % 17 == 0 else flow for n, flow in enumerate(sites["S02"])
    ]
    known_links = [
        "GAP S00",
        "GAP S00",
        "GAP ABSENT",
        "WHOLE S06",
        "WHOLE S07",
        "HOPELESS S08",
    ]
    links = make.table(
        "series_links", [(a, "member", b) for a, b in map(str.split, known_links)]
    )
    catalogue = make.catalogue(
        {"pubob_id": "BARE", "description": "Offtake, Area Total"}
    )

    result = discovery.discover_members(make.current(sites | totals), catalogue, links)
    assert values(result, "total_id", "member_id", "outcome") == [
        ("BARE", "S03", "explained"),
        ("BARE", "S04", "explained"),
        ("BARE", "S05", "explained"),
        ("GAP", "S01", "explained"),
        ("GAP", "S02", "explained"),
        ("HOPELESS", None, "no_site_stands_out"),
        ("WHOLE", None, "no_gap"),
    ]


def test_discovery_reports_every_total_and_ignores_unrelated_sites(make, monkeypatch):
    rng = np.random.default_rng(3)
    flows = 4 + rng.uniform(-1, 1, (1000, 170))
    flows[301] *= -1
    totals = {
        "LARGE": flows[:301].sum(axis=0),
        "LARGE_WHOLE": flows[:300].sum(axis=0),
        "NEGATIVE": flows[0] + flows[301],
        "NET": flows[1] - flows[302],
        "OVERLINKED": flows[2],
        "MANY_SMALL": flows[310:410].sum(axis=0),
        "BRIEF": (flows[4] + flows[303])[:10],
    }
    published = [[None if rng.random() < 0.01 else v for v in flow] for flow in flows]
    members = {
        "LARGE": range(300),
        "LARGE_WHOLE": range(300),
        "NEGATIVE": [0],
        "NET": [1],
    }
    members |= {
        "OVERLINKED": [2, 3],
        "MANY_SMALL": [310],
        "BRIEF": [4],
        "UNPUBLISHED": [5],
    }
    links = [
        (total, "member", f"S{n}")
        for total, indices in members.items()
        for n in indices
    ]
    links = make.table("series_links", links)

    def run_discovery(site_count):
        current = make.current(
            {f"S{n}": published[n] for n in range(site_count)} | totals
        )
        result = discovery.discover_members(current, make.catalogue(), links)
        return values(
            result, "total_id", "member_id", "sign", "outcome", "variance_explained"
        )

    baseline = run_discovery(410)
    assert [row[:4] for row in baseline] == [
        ("BRIEF", None, None, "too_few_days"),
        ("LARGE", "S300", 1, "explained"),
        ("LARGE_WHOLE", None, None, "no_gap"),
        ("MANY_SMALL", None, None, "no_site_stands_out"),
        ("NEGATIVE", "S301", 1, "explained"),
        ("NET", "S302", -1, "explained"),
        ("OVERLINKED", "S3", -1, "explained"),
        ("UNPUBLISHED", None, None, "no_figures"),
    ]
    monkeypatch.setattr(discovery, "TILE_GAPS", 2)
    monkeypatch.setattr(discovery, "TILE_SITES", 300)
    assert run_discovery(1000) == baseline


def test_discovery_is_robust_to_large_noisy_member_and_partial_duplicates(make):
    rng = np.random.default_rng(4)
    large = rng.normal(150, 20, 170)
    flows = 4 + rng.uniform(-1, 1, (40, 170))
    sites = {f"S{n:02}": flow for n, flow in enumerate(flows)}
    sites["LARGE"] = [
        None if n % 5 == 0 else v + 15 * (n % 41 == 1) for n, v in enumerate(large)
    ]
    sites["RETIRED"], sites["RENEWED"] = flows[2][:85], [None] * 85 + list(
        flows[2][85:]
    )
    totals = {"UNEVEN": large + flows[0], "COPIED": flows[1] + flows[2]}
    links = make.table(
        "series_links", [("UNEVEN", "member", "LARGE"), ("COPIED", "member", "S01")]
    )

    result = discovery.discover_members(
        make.current(sites | totals), make.catalogue(), links
    )
    assert values(result, "total_id", "member_id") == [
        ("COPIED", "S02"),
        ("UNEVEN", "S00"),
    ]


@pytest.fixture(scope="module")
def reconciled(spark, data_root):
    """Return the sample inputs, current figures, links and member sites of reconciled totals."""
    inputs = Inputs(spark, str(data_root / "sf0.01"))
    current = written(get_current_figures(inputs.log))
    result = discovery.discover_members(current, inputs.catalogue, inputs.links)
    outcomes = dict(values(result, "total_id", "outcome"))
    links = values(inputs.links.distinct())
    sites = {item for (item,) in values(current.dropna(subset="value_mcm"), "pubob_id")}
    members = defaultdict(list)
    for total, kind, item in links:
        if (
            kind == "member"
            and outcomes.get(total) == "no_gap"
            and item in sites - outcomes.keys()
        ):
            members[total].append(item)
    return inputs, current, links, dict(members)


def test_discovery_recovers_held_out_members_in_sample_data(make, reconciled):
    inputs, current, links, members = reconciled
    held_out = {(total, sites[len(sites) // 2]) for total, sites in members.items()}

    known_links = make.table(
        "series_links", [link for link in links if link[::2] not in held_out]
    )
    result = discovery.discover_members(current, inputs.catalogue, known_links).dropna(
        subset="member_id"
    )
    discovered = {
        pair for pair in values(result, "total_id", "member_id") if pair[0] in members
    }
    assert discovered <= held_out
    assert len(discovered) >= 0.9 * len(held_out) >= 9


def test_discovery_recovers_sample_members_in_leave_one_out_trials(make, reconciled):
    inputs, current, links, members = reconciled
    trials = [
        (total, site, f"{total} less {site}")
        for total in members
        for site in members[total]
    ]
    trial_links = [
        (trial, kind, item if item != site else "UNPUBLISHED")
        for total, site, trial in trials
        for parent, kind, item in links
        if parent == total != item and kind == "member"
    ]
    trials_df = make.rows("pubob_id STRING, site STRING, trial STRING", trials)
    trial_totals = current.join(trials_df, "pubob_id").withColumn(
        "pubob_id", col("trial")
    )
    figures = current.union(trial_totals.select(current.columns))

    all_links = make.table("series_links", links + trial_links)
    result = discovery.discover_members(figures, inputs.catalogue, all_links)
    trial_matches = result.where("total_id LIKE '% less %' AND member_id IS NOT NULL")
    discovered = set(values(trial_matches, "total_id", "member_id"))
    assert discovered <= {(trial, site) for _, site, trial in trials}
    assert len(discovered) >= 0.9 * len(trials) >= 30
