from __future__ import annotations

import math
from datetime import datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from gasledger.functions import days, labels, numbers, parsing, units
from tests.building import utc_timestamp


def evaluate_expression(make, schema, inputs, expression):
    df = make.rows(
        schema, [row if isinstance(row, tuple) else (row,) for row in inputs]
    )
    return dict(zip(inputs, df.select(expression).toArrow().column(0).to_pylist()))


def test_value_to_mcm_converts_supported_unit_spellings(make):
    cases = {
        (11_160_000.0, "kWh"): 1.0,
        (11_160_000.0, " kw/h\xa0"): 1.0,
        (22_320_000.0, "KWH/d"): 2.0,
        (11.16, "GWh/day"): 1.0,
        (-3.0, "mscm/d"): -3.0,
        (1.0, "kWh/day"): None,
        (1.0, "p/kWh"): None,
        (1.0, None): None,
        (None, "mcm"): None,
        (math.inf, "mcm"): None,
        (math.nan, "mcm"): None,
    }
    assert (
        evaluate_expression(
            make, "v DOUBLE, u STRING", cases, units.value_to_mcm("v", "u")
        )
        == cases
    )


def test_conversion_factor_is_configurable(make):
    df = make.rows("kwh DOUBLE, gwh DOUBLE, unit STRING", [(2e7, 20.0, "GWh")])
    converted = df.select(
        units.kwh_to_mcm("kwh", 10),
        units.gwh_to_mcm("gwh", 10),
        units.value_to_mcm("gwh", "unit", 10),
    )
    assert tuple(converted.first()) == (2.0, 2.0, 2.0)


@pytest.mark.parametrize("session_zone", ["UTC", "America/Los_Angeles"])
def test_gas_day_uses_london_time_and_bounds_contain_timestamp(
    make, configure, session_zone
):
    configure("spark.sql.session.timeZone", session_zone)
    starts = [
        utc_timestamp(text) for text in ("2026-03-27", "2026-10-23", "1969-12-30")
    ]
    timestamps = [
        start + timedelta(minutes=30 * n) for start in starts for n in range(200)
    ]
    timestamps += [ts - timedelta(microseconds=1) for ts in timestamps]
    gas_day = days.gas_day("t")
    df = make.rows("t TIMESTAMP", zip(timestamps)).withColumns(
        {"day": gas_day, "start": days.day_start(gas_day), "end": days.day_end(gas_day)}
    )
    for row in df.toArrow().to_pylist():
        wall_clock = row["t"].astimezone(ZoneInfo("Europe/London")).replace(tzinfo=None)
        assert row["day"] == (wall_clock - timedelta(hours=6)).date()
        assert row["start"] <= row["t"] < row["end"]


def test_day_hours_accounts_for_dst_transitions(make):
    cases = {"2026-03-28": 23, "2026-03-29": 24, "2026-10-24": 25, None: None}
    assert evaluate_expression(make, "d DATE", cases, days.day_hours("d")) == cases


def test_parse_number_accepts_only_finite_decimal_literals(make):
    cases = {" 12 ": 12.0, "-.5": -0.5, "+3.": 3.0, "1E3": 1000.0}
    cases |= dict.fromkeys(
        ["NaN", "Infinity", "3d", "1,204.5", "0x1p3", "1e999", "1\n", "", None]
    )
    assert (
        evaluate_expression(make, "t STRING", cases, parsing.parse_number("t")) == cases
    )


def test_feed_dates_are_parsed_day_first(make):
    cases = {
        "05/07/2026": datetime(2026, 7, 5),
        " 5/7/2026 9:05 ": datetime(2026, 7, 5, 9, 5),
        "29/03/2026 01:30:15": datetime(2026, 3, 29, 1, 30, 15),
    }
    invalid_dates = [
        "31/02/2026",
        "7/13/2026",
        "5/7/26",
        "5/7/0000",
        "5/7/2026 24:00",
        "2026",
        "",
    ]
    cases |= dict.fromkeys([*invalid_dates, None])
    assert (
        evaluate_expression(make, "t STRING", cases, parsing.parse_day_first("t"))
        == cases
    )


def test_parse_instant_requires_time_zone(make):
    cases = {
        "2026-07-05T05:00:00Z": utc_timestamp("2026-07-05 05:00"),
        "2026-07-05T05:00Z": utc_timestamp("2026-07-05 05:00"),
        "2026-07-05T05:00:00.000007+01:00": utc_timestamp("2026-07-05 04:00:00.000007"),
        "2026-07-05T05:00-0130": utc_timestamp("2026-07-05 06:30"),
    }
    cases |= dict.fromkeys(
        ["2026-07-05T05:00:00", "2026-07-05", "2026-02-30T05:00:00Z", "now"]
    )
    assert (
        evaluate_expression(make, "t STRING", cases, parsing.parse_instant("t"))
        == cases
    )


def test_converts_aliases_to_labels(make):
    cases = {
        "OUT_HumblyGrove": "Humbly Grove",
        "out_keadby2a": "Out Keadby2A",
        "OUT_éST-fergus_end": "Ést-Fergus",
        "PUBOBJ2413": "Pubobj2413",
        "OUT_": "",
        None: None,
    }
    assert (
        evaluate_expression(
            make, "t STRING", cases, labels.alias_to_label("t", "OUT_", "_end")
        )
        == cases
    )


def test_slugify_converts_descriptions_to_aliases(make):
    cases = {"[New] Entry, Rough!": "_new_entry_rough_", "a" * 90: "a" * 80, None: None}
    assert evaluate_expression(make, "t STRING", cases, labels.slugify("t")) == cases


def test_display_round_ignores_floating_point_error_at_ties(make):
    cases = {50.703499999999995: 50.704, 50.703500000000005: 50.704, 50.70349: 50.703}
    assert (
        evaluate_expression(make, "v DOUBLE", cases, numbers.display_round("v", 3))
        == cases
    )


def test_formats_volumes_with_sign_and_at_most_one_decimal(make):
    cases = {
        1204.45: "+1,204.5 mcm",
        -2.25: "-2.3 mcm",
        30.0: "+30 mcm",
        -0.01: "-0 mcm",
    }
    assert (
        evaluate_expression(make, "v DOUBLE", cases, labels.format_signed_volume("v"))
        == cases
    )
