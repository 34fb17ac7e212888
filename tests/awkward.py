"""Synthetic input tables in which nearly every row is an edge case.

Covers NaN and infinite values, nulls in every nullable column, duplicate keys, a hot key holding a
third of the revision log, a DST transition, cyclic aggregate links and malformed response bodies.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, time, timedelta

from tests.building import GAS_HEADER, gas_body, generation_body, utc_timestamp, member

ENTRY = "Subterminal entry (UKCS + Norway)"
DAYS = [date(2026, 2, 23) + timedelta(n) for n in range(37)]
ITEMS = [f"I{n}" for n in range(14)] + ["é'\"x", "i1"]
UNITS = {
    "mcm": 1,
    " MSCM/d": 1,
    "kWh\xa0": 11.16e6,
    "GWh/day": 11.16,
    "p/kWh": 1,
    None: 1,
}


def _gas_revisions(rng: random.Random) -> list[dict]:
    def make_revision(item_id: str, gas_day: date | None) -> dict:
        noon = datetime.combine(gas_day or DAYS[0], time(12))
        unit = rng.choices(list(UNITS), [8, 4, 4, 4, 1, 1])[0]
        value = rng.uniform(-1, 6) * rng.choices([1, 1000], [40, 1])[0] * UNITS[unit]
        ingested_at = utc_timestamp(
            str(noon + timedelta(rng.choice([0, 1, 2, 2, 5, 9])))
        )
        return {
            "gas_day": gas_day,
            "pubob_id": item_id,
            "value_raw": rng.choices(
                [value, 0.0, None, math.nan, -math.inf], [20, 1, 1, 1, 1]
            )[0],
            "unit_raw": unit,
            "value_mcm": rng.choice([None, 1.5]),
            "applicable_at": rng.choice(
                [None, noon, noon + timedelta(2), noon + timedelta(9)]
            ),
            "generated_time": rng.choice(
                [None, noon + timedelta(minutes=rng.randrange(90))]
            ),
            "quality_indicator": rng.choice(
                [None, "L", "A", ' "a,\r\nb" ', "\r", "N/A"]
            ),
            "ingested_at": ingested_at,
            "updated_at": ingested_at + timedelta(microseconds=7),
        }

    rows = [
        make_revision(item_id, gas_day)
        for item_id in ITEMS
        for gas_day in [*DAYS[:9], *DAYS[10:], None]
        for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3]))
    ]
    rows += [make_revision("I0", DAYS[20]) for _ in range(len(rows) // 2)]
    flows = [rng.uniform(1, 5) for _ in DAYS]
    duplicate_ranges = {
        "C1": (14, 28),
        "C2": (14, 28),
        "C3": (14, 35),
        "C4": (21, 35),
        "C5": (28, 35),
    }
    for item_id, (start, stop) in duplicate_ranges.items():
        unit = rng.choice(list(UNITS)[:4])
        rows += [
            make_revision(item_id, DAYS[n])
            | {"value_raw": flows[n] * UNITS[unit], "unit_raw": unit}
            for n in range(start, stop)
        ]
    rng.shuffle(rows)
    return rows


def _catalogue() -> list[dict]:
    key_names = {
        "I0": "nts_energy_offtaken_vorl2a_on-sea_nts_power_station",
        "I1": "NTS_ENERGY_OFFTAKEN_éÅx\n_POWER_STATION",
        "I2": "nts_energy_offtaken_Meter_1_power_station",
        "I3": "NDM_EA",
        "I4": "DM_SC\n",
        "I5": "OUT_HumblyGrove",
        "I6": "OUT_",
    }
    frequencies = [
        "Daily",
        "Cyclic every 720 minutes",
        "Daily",
        "Cyclic every 0 minutes",
        None,
    ]
    return [
        {
            "pubob_id": item_id,
            "key_name": key_names.get(item_id),
            "category": ["Demand", "Supplies", "Supplies", "Storage", "demand ", None][
                n % 6
            ],
            "native_unit": list(UNITS)[n % 6],
            "description": ["SYSTEM entry volume, x", None][n % 5 == 4],
            "relevant": None if n == 3 else n != 9,
            "value_type": ["flow", "stock", "price", None][n % 4],
            "frequency": "Monthly on day 3" if n == 8 else frequencies[n % 5],
        }
        for n, item_id in enumerate([*ITEMS[:12], "SILENT", *ITEMS[14:]])
    ]


def _readings(rng: random.Random) -> list[dict]:
    start = utc_timestamp("2026-03-26 00:00")
    rows = [
        {
            "settlement_date": (start + timedelta(minutes=30 * n)).date(),
            "settlement_period": n % 48 + 1,
            "generation_mw": rng.uniform(5_000, 9_000),
            "start_time": start + timedelta(minutes=30 * n),
            "publish_time": start,
            "fetched_at": "2026-03-30 10:00",
        }
        for n in range(48 * 5)
    ]
    for row in rng.choices(rows[:40], k=150):
        rows.append(
            {
                "settlement_date": rng.choice([row["settlement_date"]] * 5 + [None]),
                "settlement_period": rng.choice(
                    [row["settlement_period"]] * 5 + [0, 77]
                ),
                "fuel_type": rng.choice(["CCGT", "OCGT", "ccgt", "INTFR", None]),
                "generation_mw": rng.choice([-300.0, 20.0, 20.0, None, math.nan]),
                "start_time": rng.choice(
                    [row["start_time"], start + timedelta(hours=7), None]
                ),
                "publish_time": rng.choice(
                    [start - timedelta(1), start + timedelta(1), None]
                ),
                "fetched_at": rng.choice(
                    ["2026-03-29", "2026-03-31 00:00", "2026-03-31 09:00"]
                ),
            }
        )
    return rows


def _gas_responses() -> list[dict]:
    existing_key = "15/3/2026,15/3/2026 12:00,"
    bodies = [
        gas_body(
            "1/4/2026,2/4/2026 9:05,x,1e1,L", "01/04/2026,02/04/2026 09:05:00,,11,"
        ),
        gas_body(
            f"{existing_key},2.5",
            f"{existing_key},NaN",
            ",,,3d",
            ' 2/4/2026 , ,,"1,204.5"," A "',
        ),
        gas_body("1/4/2026,2/4/2026 9:05,,12", "3/4/2026", "4/4/2026,,,-.5,A,surplus"),
        '\r\n  \r\n Value ,x,"Generated Time",Applicable At,Applicable For\r\n'
        '7,"a,""b""",5/4/2026,,4/4/2026\r\n\r\n',
        gas_body("1/4/2026,,,1", "31/2/2026,,,1"),
        gas_body("1/4/2026,1/4/2026 24:00,,1"),
        gas_body("2026-04-01,,,1"),
        GAS_HEADER.lower() + "\n1/4/2026,,,1",
        "<html>\n<p>down</p>",
        GAS_HEADER,
        "",
        None,
    ]
    rows = [
        {"pubob_id": item_id, "body": body, "date_to": f"2026-04-{10 + n % 5}"}
        for item_id in ("I0", "I2", "I9", "NOWHERE")
        for n, body in enumerate(bodies)
    ]
    rows += [
        {"pubob_id": "I1", "body": bodies[0], "http_status": s} for s in (None, 400)
    ]
    return [
        row | {"fetched_at": f"2026-04-{20 - n % 7} 23:30"}
        for n, row in enumerate(rows)
    ]


def _backfill_responses() -> list[dict]:
    """Build overlapping responses around 4 March, which is missing from the revision log."""
    lines = [f"{n}/3/2026,,,{n}" for n in range(1, 9)] + [
        "4/3/2026,5/3/2026,,x,A",
        ",,,1",
    ]
    date_ranges = [
        (DAYS[9], DAYS[9]),
        (DAYS[7], DAYS[11]),
        (DAYS[0], DAYS[8]),
        (DAYS[9], DAYS[30]),
    ]
    bodies = [
        gas_body(*lines, "31/2/2026,,,1"),
        gas_body(*lines),
        None,
        gas_body("4/3/2026,,,7"),
    ]
    return [
        {"pubob_id": item_id, "date_from": date_from, "date_to": date_to, "body": body}
        for item_id in ("I0", "I1", "I2", "SILENT", "NOWHERE")
        for (date_from, date_to), body in zip(date_ranges, bodies)
    ]


def _generation_responses() -> list[dict]:
    existing_reading = {
        "settlementDate": "2026-03-26",
        "settlementPeriod": "3",
        "generation": "n/a",
    }
    valid_body = generation_body(
        {}, {"generation": "-1.5"}, existing_reading, {"fuelType": "WIND"}
    )
    bodies = [
        valid_body,
        f'\n {{"meta": [1], "data": {generation_body({"publishTime": "soon"})}}} ',
        generation_body({"settlementDate": "2026-02-30", "startTime": None}),
        generation_body(
            {"settlementPeriod": 9, "startTime": "2026-04-14T05:30:00+01:00"}
        ),
        generation_body({}, {"settlementPeriod": 1.5}),
        generation_body({"settlementPeriod": None}),
        generation_body({"startTime": "2026-04-14T08:30:00"}),
        valid_body[:-1],
        valid_body + "]",
        valid_body + " x",
        *("[1]", "[null]", "[]", "{}", '{"data": "[1]"}', '{"data": {}}', "{}, {}"),
        *("{'data': []}", "7", "", None),
    ]
    rows = [{"body": body} for body in bodies] + [
        {"body": valid_body, "http_status": 503}
    ]
    return [row | {"fetched_at": f"2026-04-{20 - n % 7}"} for n, row in enumerate(rows)]


def _archive() -> list[dict]:
    key_header = "gas_day,pubob_id,applicable_at,generated_time"
    bodies = [
        f"{key_header},value_raw,unit_raw,ingested_at\n"
        "2025-01-01 00:00:00,I0,2025-01-02 10:00:00,NaT,11.16, GWh ,"
        "2025-01-03T01:00:00.000007+01:00\n"
        "2025-01-01,I0,2025-01-02 10:00:00,,2,mcm\n"
        "2026-03-15,I0,2026-03-15 12:00:00,,2,mcm\n"
        "#REF,,,,#REF",
        'remark,generated_time,applicable_at,pubob_id,gas_day\r\n"a,b",,,I1,2025-01-01\r\nx',
        "gas_day,pubob_id,applicable_at\n2025-01-01,I3,",
        key_header,
        "",
    ]
    return [{"body": body} for body in bodies]


def _models() -> list[dict]:
    default_model = [
        member(ENTRY, "I1"),
        member(ENTRY, "I2", tier=1),
        member(ENTRY, "I2", tier=2),
        member(ENTRY, "I3", tier=1),
        member("LNG", "I4", agg_mode="sign_positive"),
        member("LNG", "I5", agg_mode="sign_positive", tier=1),
        member("Power generation", "I0", "demand"),
        member("Power generation", "I0", "demand"),
        member("Link", "I6", agg_mode="sign_positive"),
        member("Link", "I7", "demand", agg_mode="sign_negative"),
        member("Note", "I8", "memo"),
        member("Never", "SILENT"),
    ]
    return [
        *default_model,
        *(
            row | {"model_name": "legacy"}
            for row in [*default_model[:7], member("Import", "I9")]
        ),
        member("Own", "I0", model_name="desk"),
        member("Own", "I0", model_name="broken", tier=1),
        member("Own", "NOWHERE", "Supply", model_name="broken", agg_mode="Sum"),
    ]


def _site_lists() -> list[tuple]:
    return [
        ("UKCS production", "I2", "Twin", True),
        ("UKCS production", "I2", "Twin", True),
        ("UKCS production", "I2", "Other name", True),
        ("UKCS production", "I10", "Twin", True),
        ("Norway (Langeled)", "I11", None, False),
        ("Other entry sites", "SILENT", None, True),
        ("LNG", "I5", None, True),
        ("LNG", "I6", None, True),
        ("LNG", "I13", None, True),
        ("Opening linepack", "I10", None, False),
        ("Closing linepack", "I11", None, False),
    ]


def _links() -> list[tuple]:
    edges = [
        "I1 I2",
        "I1 I2",
        "I1 I3",
        "I2 I4",
        "I3 I4",
        "I4 I0",
        "I0 I1",
        "I6 I6",
        "GONE I7",
    ]
    return [
        *((parent, "member", child) for parent, child in map(str.split, edges)),
        ("I9", "member", "SILENT"),
        ("I5", "inflow", "I6"),
        ("I5", "outflow", "I6"),
        ("I5", "outflow", "I7"),
        ("I8", "inflow", "SILENT"),
        *(
            ("I0", kind, item_id)
            for kind in ("weather", "calorific")
            for item_id in ("I0", "I1", "GONE")
        ),
    ]


def _catalogue_sheet() -> list[dict]:
    return [
        {"pubob_id": "I0", "description": "replaced by a later line"},
        {
            "pubob_id": " I0 ",
            "description": ' Né, "w"\n' + "x" * 90,
            "curated_name": "  ",
        },
        _catalogue()[1] | {"curated_name": " Kept "},
        {"pubob_id": "NEW", "category": "Storage PRICE", "relevant": True},
        {"pubob_id": "NEW2", "category": "Storage", "relevant": True},
        {"pubob_id": "  ", "description": "no id"},
        {"pubob_id": None},
    ]


def build_tables() -> dict[str, list]:
    rng = random.Random(7)
    return {
        "gas_revisions": _gas_revisions(rng),
        "gas_catalogue": _catalogue(),
        "catalogue_sheet": _catalogue_sheet(),
        "value_type_rules": [(2, "STORAGE", "stock"), (1, "Price", "price")],
        "gas_responses": _gas_responses(),
        "backfill_responses": _backfill_responses(),
        "generation_readings": _readings(rng),
        "generation_responses": _generation_responses(),
        "archive_files": _archive(),
        "balance_models": _models(),
        "site_lists": _site_lists(),
        "series_links": _links(),
    }
