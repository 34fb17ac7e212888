"""Tests for queries on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

from functools import partial

import pytest

from gasledger.plans import balances, feeds, figures, items, reconciliation
from tests.building import day, figure, generation_body, utc_timestamp, member, values


@pytest.fixture
def run(spark, make, tmp_path):
    return lambda query, **tables: query(spark, make.folder(tmp_path, **tables))


def revision_timestamps(day_offset):
    """Return the timestamp fields for a revision published and ingested on the given day."""
    return dict.fromkeys(("applicable_at", "ingested_at"), str(day(day_offset)))


def members(total_id, *member_ids):
    return [(total_id, "member", member_id) for member_id in member_ids]


def test_delay_is_attributed_to_missing_component_only(run):
    delays_df = run(
        balances.component_delays,
        gas_revisions=[
            *(figure("F", n, 1.0, **revision_timestamps(n + 1)) for n in range(4)),
            figure("S", 0, 1.0, **revision_timestamps(5)),
        ],
        balance_models=[member("fast", "F"), member("slow", "S")],
    )
    columns = ("component", "days", "days_missing", "usual_delay_days", "days_last")
    assert values(delays_df, *columns) == [
        ("fast", 4, 0, 1.0, 0),
        ("slow", 1, 3, 5.0, 1),
    ]


def test_restatements_report_cause_and_balance_effect(run):
    causes_df = run(
        partial(balances.restatement_causes, instant=utc_timestamp(str(day(5)))),
        gas_revisions=[
            *(
                figure(item, 0, 4.0, **revision_timestamps(1))
                for item in ("SITE", "HOMES", "LINK", "SAME")
            ),
            figure("TOTAL", 0, 5.0, **revision_timestamps(9)),
            figure("HOMES", 0, 7.0, **revision_timestamps(9)),
            figure("LINK", 0, -1.0, **revision_timestamps(9)),
            figure("LATE", 0, 2.0, **revision_timestamps(9)),
            figure("LATE", 8, 2.0, **revision_timestamps(9)),
        ],
        balance_models=[
            member("entry", "TOTAL"),
            member("entry", "SITE", tier=1),
            member("homes", "HOMES", "demand"),
            member("imports", "LINK", agg_mode="sign_positive"),
            member("late", "LATE"),
            member("same", "SAME"),
        ],
    )
    assert values(causes_df, "gas_day", "component", "balance_effect_mcm", "cause") == [
        (day(0), "entry", 1.0, "changed_source"),
        (day(0), "homes", -3.0, "revised"),
        (day(0), "imports", -4.0, "vanished"),
        (day(0), "late", 2.0, "appeared"),
    ]


def test_vintage_includes_only_revisions_ingested_by_cutoff(run):
    vintages_df = run(
        balances.balance_vintages,
        gas_revisions=[
            figure("D", 0, 10.0, **revision_timestamps(1)),
            figure("S", 0, 9.0, **revision_timestamps(3)),
            figure("S", 0, 15.0, **revision_timestamps(40)),
        ],
        balance_models=[member("s", "S"), member("d", "D", "demand")],
    )
    assert values(vintages_df.drop("gas_day", "complete")) == [
        *((age, -10.0, "deficit", "surplus", 15.0) for age in (1, 2)),
        *((age, -1.0, "balanced", "surplus", 6.0) for age in (3, 7, 30)),
    ]


def test_duplicate_series_are_double_counted_only_when_days_overlap(run):
    spans = {"OLD": range(21), "BOTH": range(42), "NEW": range(21, 42)}
    duplicates_df = run(
        items.copied_series_in_models,
        gas_revisions=[
            figure(item, n, n + 1.0) for item, span in spans.items() for n in span
        ],
        balance_models=[
            *(member("a", item, model_name="handover") for item in ("OLD", "NEW")),
            *(member("a", item, model_name="overlap") for item in ("OLD", "BOTH")),
            member("a", "NEW", model_name="single"),
        ],
    )
    assert values(
        duplicates_df, "model_name", "pubob_id", "copies_used", "counts_twice"
    ) == [
        ("handover", "NEW", 2, False),
        ("handover", "OLD", 2, False),
        ("overlap", "BOTH", 2, True),
        ("overlap", "OLD", 2, True),
        ("single", "NEW", 1, False),
    ]


def test_generation_dry_run_classifies_new_unchanged_restated_and_stale_readings(run):
    timestamps = {"start_time": "2026-04-14 08:30", "publish_time": "2026-04-14 09:00"}
    stored_reading = {
        "settlement_date": "2026-04-14",
        "generation_mw": 100.0,
        **timestamps,
    }
    body = generation_body(
        {"settlementPeriod": 1},
        {"settlementPeriod": 2, "generation": 110},
        {"settlementPeriod": 2, "generation": 120},
        {
            "settlementPeriod": 3,
            "generation": 90,
            "publishTime": "2026-04-14T08:45:00Z",
        },
        {"settlementPeriod": 4},
    )
    preview_df = run(
        feeds.generation_dry_run,
        generation_readings=[
            stored_reading | {"settlement_period": period} for period in (1, 2, 3)
        ],
        generation_responses=[{"body": body}],
    )
    assert values(preview_df.drop("settlement_date", "fuel_type")) == [
        (1, 1, "unchanged", 100.0, 100.0, False),
        (2, 2, "update", 100.0, 120.0, False),
        (3, 1, "update", 100.0, 90.0, True),
        (4, 1, "insert", None, 100.0, False),
    ]


def test_totals_reconcile_with_members_within_one_percent(run):
    series = {
        "T": [100.0, 100.0, 100.0, None],
        "A": [60.0, 60.0, None, 1.0],
        "B": [39.5],
    }
    reconciled_df = run(
        reconciliation.reconcile_totals,
        gas_revisions=[
            figure(item, *point)
            for item, volumes in series.items()
            for point in enumerate(volumes)
        ],
        series_links=members("T", "A", "B", "B"),
    )
    assert values(reconciled_df.drop("total_id")) == [
        (day(0), 100.0, 99.5, 0.5, 2, 2, "agrees"),
        (day(1), 100.0, 60.0, 40.0, 2, 1, "differs"),
        (day(2), 100.0, None, None, 2, 0, "no_members"),
        (day(3), None, 1.0, None, 2, 1, "no_total"),
    ]


def test_linepack_check_detects_double_counting_model(run):
    volumes = {"S": 50.0, "D": 47.0, "AGAIN": 20.0, "OPEN": 300.0, "CLOSE": 302.0}
    default_model = [member("s", "S"), member("d", "D", "demand")]
    legacy_model = [
        row | {"model_name": "legacy"} for row in (*default_model, member("x", "AGAIN"))
    ]
    result_df = run(
        reconciliation.linepack_check,
        gas_revisions=[
            *(figure(item, 0, v) for item, v in volumes.items()),
            figure("S", 1, 5.0),
        ],
        balance_models=default_model + legacy_model,
        site_lists=[("Opening linepack", "OPEN"), ("Closing linepack", "CLOSE")],
    )
    assert values(result_df) == [
        ("default", day(0), 3.0, 300.0, 302.0, 1.0, "consistent"),
        ("default", day(1), 5.0, None, None, None, "unknown"),
        ("legacy", day(0), 23.0, 300.0, 302.0, 21.0, "inconsistent"),
        ("legacy", day(1), 5.0, None, None, None, "unknown"),
    ]


def test_energy_is_converted_using_latest_calorific_value(run):
    """111.6 GWh is 10 mcm at the fixed factor, and 111.6 * 3.6 / 36 = 11.16 mcm at 36 MJ/scm."""
    converted_df = run(
        figures.calorific_conversion,
        gas_revisions=[
            *(figure("E", n, 111.6, unit_raw="GWh") for n in range(3)),
            figure("E", 3, 10.0),
            *(
                figure("HEAT", n, value, unit_raw="MJ/scm")
                for n, value in ((1, 36.0), (2, 0.0))
            ),
        ],
        series_links=[("E", "calorific", "HEAT")],
    )
    assert values(converted_df, "gas_day", "calorific_day", "measured_mcm") == [
        (day(0), None, pytest.approx(10)),
        (day(1), day(1), pytest.approx(11.16)),
        (day(2), day(1), pytest.approx(11.16)),
        (day(3), day(1), 10),
    ]


def test_member_unit_is_inferred_from_residual_of_total(run):
    units_df = run(
        reconciliation.verify_member_units,
        gas_revisions=[
            *(figure("T", n, 10.0) for n in range(4)),
            *(figure("GOOD", n, 8.0) for n in range(5)),
            *(
                figure("ODD", n, v, unit_raw="?")
                for n, v in enumerate([22.32, 23.0, 2.0, 0.0])
            ),
            figure("LONE", 0, 5.2),
            figure("ONLY", 0, 5.0),
        ],
        series_links=[
            *members("T", "T", "GOOD", "ODD", "ODD", "MUTE"),
            *members("LONE", "ONLY"),
        ],
    )
    assert values(units_df) == [
        ("LONE", "ONLY", 1, 0, 0, 1, 1, "mcm"),
        ("T", "GOOD", 4, 0, 0, 0, 0, None),
        ("T", "ODD", 3, 0, 2, 1, 0, "gwh"),
    ]


def test_price_correlates_with_supply_at_two_day_lag(run):
    supply = [3.0, 1.0, 4.0, 4.0, 9.0]
    quotes = {2: 30.0, 3: 10.0, 4: 800.0, 5: 50.0, 6: None}
    drivers_df = run(
        balances.price_drivers,
        gas_catalogue=[{"pubob_id": "P", "category": "Price"}],
        gas_revisions=[
            *(figure("S", n, mcm) for n, mcm in enumerate(supply)),
            *(figure("D", n, 2.0) for n in range(4)),
            *(figure("P", n, pence, unit_raw="p/therm") for n, pence in quotes.items()),
        ],
        balance_models=[member("in", "S"), member("out", "D", "demand")],
    )
    # Supply ranks are 2, 1, 3.5, 3.5 and price ranks are 2, 1, 4, 3. The fifth day is incomplete.
    assert values(
        drivers_df.where("lag_days = 2"), "driver", "side", "pairs", "rank_correlation"
    ) == [
        ("balance", None, 4, 0.948683),
        ("in", "supply", 4, 0.948683),
        ("out", "demand", 4, None),
    ]
