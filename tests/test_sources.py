"""Feed bodies and URLs in these tests are synthetic; no test accesses the network."""

from __future__ import annotations

import csv
import io
import json
import random
from collections import Counter
from datetime import date
from functools import partial
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from gasledger import cli
from gasledger.jobs import refresh
from gasledger.plans import feeds
from gasledger.sources import archive, fetching, gas_feed, generation_feed
from gasledger.sources.csv_bodies import with_csv_records
from gasledger.sources.responses import record_count
from gasledger.store import specs
from tests.building import GAS_HEADER, gas_body, generation_body, values

RUN_DAY = date(2026, 4, 14)


def test_csv_parser_round_trips_csv_writer_output(make):
    rng = random.Random(1)
    rows = [
        [
            str(n),
            *("".join(rng.choices('a ,"é\\', k=rng.randrange(5))) for _ in range(3)),
        ]
        for n in range(500)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(row[::-1] for row in [["n", "a", "b", "c"], *rows])
    bodies_df = make.rows("body STRING", [(buffer.getvalue(),)])
    parsed = with_csv_records(
        bodies_df, "body", {name: name for name in "nabc"}
    ).first()
    assert parsed.header == ["c", "b", "a", "n"]
    assert [list(record) for record in parsed.records] == rows


def parse_outcomes(make, feed, table_name, cases):
    responses_df = make.table(
        table_name, [{"http_status": status, "body": body} for status, body in cases]
    )
    parsed_df = feed.parse_responses(responses_df).select(
        "response_id", "outcome", record_count()
    )
    return dict(zip(cases, [row[1:] for row in values(parsed_df)]))


def test_gas_response_gets_first_matching_outcome(make):
    cases = {
        (200, gas_body(*["1/4/2026,,junk,junk"] * 20_000)): ("loaded", 20_000),
        (500, gas_body("1/4/2026,,,1")): ("fetch_failed", 0),
        (None, None): ("fetch_failed", 0),
        (200, None): ("no_data", 0),
        (200, GAS_HEADER + "\n \n"): ("no_data", 0),
        (200, "Value\n31/2/2026"): ("bad_header", 0),
        (200, gas_body("1/4/2026,,,1", "1/4/2026,soon,,1")): ("bad_date", 0),
    }
    assert parse_outcomes(make, gas_feed, "gas_responses", cases) == cases


def test_generation_response_gets_first_matching_outcome(make):
    cases = {
        (200, generation_body({}, {"settlementPeriod": "7"})): ("loaded", 2),
        (200, f'{{"data": {generation_body({})}}}'): ("loaded", 1),
        (429, "[]"): ("fetch_failed", 0),
        (200, generation_body({}) + "[]"): ("bad_json", 0),
        (200, generation_body({}) + ',"meta":{}'): ("bad_json", 0),
        (200, f'[],"data":{generation_body({})}'): ("bad_json", 0),
        (200, f'{{"data":{generation_body({})}}},{{"_end":true}}] junk'): (
            "bad_json",
            0,
        ),
        (200, generation_body({"generation": float("nan")})): ("bad_json", 0),
        (200, '"text"'): ("bad_json", 0),
        (200, '{"data": null}'): ("no_data", 0),
        (200, generation_body({}, {"fuelType": "WIND", "startTime": ""})): (
            "bad_record",
            0,
        ),
    }
    assert parse_outcomes(make, generation_feed, "generation_responses", cases) == cases


def test_live_requests_are_built_sent_once_and_landed(store, make, tmp_path):
    request_log = tmp_path / "sent.txt"

    def fake_get(url, timeout):
        with open(request_log, "a") as log_file:
            log_file.write(url + "\n")
        if "ids=DOWN" in url:
            return None, "timed out", None
        return 200, None, f"{timeout} {url}"

    catalogue_df = make.catalogue("A&B", "DOWN", {"pubob_id": "OFF", "relevant": False})
    endpoints = {
        "gas": "https://gas.invalid/data",
        "generation": "https://power.invalid/data",
    }
    source = fetching.HttpSource(endpoints, tasks=2, get=fake_get)
    requests_df = fetching.request_plan(catalogue_df, RUN_DAY, lookback_days=2)
    first_run = refresh.land_responses(store, source, requests_df).rows.collect()
    second_run = refresh.land_responses(store, source, requests_df).rows.collect()

    assert len(request_log.read_text().splitlines()) == 6
    assert len({row.response_id for row in first_run + second_run}) == 6
    assert max(row.response_id for row in first_run) < min(
        row.response_id for row in second_run
    )
    responses = {row.pubob_id: row for row in first_run}
    assert (responses["DOWN"].http_status, responses["DOWN"].error_text) == (
        None,
        "timed out",
    )
    assert responses[None].body == (
        "30 https://power.invalid/data"
        "?settlementDateFrom=2026-04-12&settlementDateTo=2026-04-14&format=json"
    )
    timeout, url = responses["A&B"].body.split()
    assert timeout == "45"
    assert dict(parse_qsl(urlsplit(url).query)) == {
        "applicableFor": "Y",
        "dateFrom": "2026-04-12T00:00:00",
        "dateTo": "2026-04-14T23:59:59",
        "dateType": "GASDAY",
        "latestFlag": "N",
        "ids": "A&B",
        "type": "CSV",
    }


class FakeResponse(io.BytesIO):
    status = 200


@pytest.mark.parametrize(
    ("happening", "status", "body"),
    [
        (FakeResponse("Value".encode("utf-8-sig")), 200, "Value"),
        (HTTPError("https://gas.invalid", 503, "busy", None, None), 503, None),
        (URLError("no such host"), None, None),
        (TimeoutError(), None, None),
    ],
)
def test_http_get_returns_errors_instead_of_raising(
    monkeypatch, happening, status, body
):
    def fake_urlopen(url, timeout):
        assert timeout == 45
        if isinstance(happening, Exception):
            raise happening
        return happening

    monkeypatch.setattr(fetching, "urlopen", fake_urlopen)
    actual_status, error, actual_body = fetching.http_get("https://gas.invalid", 45)
    assert (actual_status, actual_body) == (status, body)
    assert (error is None) == (status == 200)


def test_feeds_are_replayed_unless_live_access_is_enabled(spark, make, tmp_path):
    data_dir = make.folder(
        tmp_path,
        gas_catalogue=[{"pubob_id": "A"}, {"pubob_id": "B"}],
        gas_responses=[{"body": "first"}, {"body": "retry"}, {"date_to": "2026-04-13"}],
        generation_responses=[{"body": "[]"}],
    )
    landed_df = feeds.live_feed_fetch(spark, data_dir)
    assert values(landed_df, "source", "feed", "pubob_id", "attempts", "body") == [
        ("replay", "gas", "A", 2, "retry"),
        ("replay", "gas", "B", 0, None),
        ("replay", "generation", None, 1, "[]"),
    ]


@pytest.mark.parametrize(("lookback_days", "days_covered"), [(1, 2), (3, 4), (7, 4)])
def test_replay_covers_intersection_of_requested_and_landed_days(
    spark, make, tmp_path, lookback_days, days_covered
):
    data_dir = make.folder(
        tmp_path,
        gas_catalogue=[{"pubob_id": "A"}],
        gas_responses=[{"date_from": "2026-04-11", "date_to": "2026-04-14"}],
        generation_responses=[{"body": "[]"}],
    )
    landed_df = feeds.live_feed_fetch(spark, data_dir, lookback_days=lookback_days)
    (gas,) = landed_df.where("feed = 'gas'").collect()
    assert (gas.covers_to, (gas.covers_to - gas.covers_from).days + 1) == (
        RUN_DAY,
        days_covered,
    )


def replayed_bodies(make, gas_bodies, generation_json, lookback_days, **options):
    date_range = {"date_from": "2026-04-11", "date_to": "2026-04-14"}
    gas_rows = [
        {"pubob_id": item, "body": body, **date_range}
        for item, body in gas_bodies.items()
    ]
    generation_rows = [{"body": generation_json, "fetched_at": "2026-04-14 09:00:00"}]
    source = fetching.ReplaySource(
        make.table("gas_responses", gas_rows),
        make.table("generation_responses", generation_rows),
        **options,
    )
    requests_df = fetching.request_plan(
        make.catalogue(*gas_bodies), RUN_DAY, lookback_days
    )
    return dict(
        values(
            source.answer(fetching.prepare_requests(requests_df)), "pubob_id", "body"
        )
    )


def test_replay_drops_records_before_lookback_window(make):
    retained_lines = ["13/4/2026,,,3", "14/4/2026 0:00,,,4", "31/2/2026,,,5", ",,,6"]
    gas_bodies = {
        "plain": gas_body(
            "11/4/2026,,,1",
            retained_lines[0],
            "12/4/2026 23:59,,,2",
            *retained_lines[1:],
        ),
        "reordered": 'Value, Applicable For \n"1,5","12/4/2026"\n"2,5","13/4/2026"\n',
        "recent": gas_body("", *retained_lines),
        "page": "<html>\n11/4/2026\n</html>",
        "silent": None,
    }
    days = ["2026-04-12", "2026-04-13", None, "2026-04-14"]
    readings_json = generation_body(*({"settlementDate": day} for day in days))
    generation_json = f'{{"data": {readings_json}}}'

    filtered = replayed_bodies(make, gas_bodies, generation_json, lookback_days=1)
    assert json.loads(filtered.pop(None)) == json.loads(readings_json)[1:]
    assert filtered.pop("plain").splitlines() == [GAS_HEADER, *retained_lines]
    assert filtered.pop("reordered").splitlines() == [
        "Value, Applicable For ",
        '"2,5","13/4/2026"',
    ]
    assert filtered == {item: gas_bodies[item] for item in ("recent", "page", "silent")}
    unfiltered = gas_bodies | {None: generation_json}
    assert (
        replayed_bodies(make, gas_bodies, generation_json, lookback_days=3)
        == unfiltered
    )
    assert (
        replayed_bodies(
            make, gas_bodies, generation_json, lookback_days=1, verbatim=True
        )
        == unfiltered
    )


def test_date_filter_leaves_malformed_generation_bodies_unchanged(make):
    valid_body = generation_body({"settlementDate": "2026-04-01"}, {})
    bodies = [
        valid_body[:-9],
        f"{valid_body} x",
        f"{valid_body[:-1]}, 7]",
        f"{valid_body[:-1]}, null]",
        "",
        None,
    ]
    responses_df = make.table(
        "generation_responses", [{"body": body} for body in bodies]
    )
    filtered_df = generation_feed.without_days_before(responses_df, lit(RUN_DAY))
    assert values(filtered_df) == values(responses_df)


def test_live_fetch_requires_only_catalogue(spark, make, tmp_path, configure):
    configure(feeds.LIVE_FEEDS_SETTING, "true")
    items = [f"I{n}" for n in range(40)]
    make.catalogue(*items).coalesce(1).write.parquet(
        str(tmp_path / "gas_catalogue.parquet")
    )

    def fake_get(url, timeout):
        return 200, None, f"{TaskContext.get().partitionId()} {timeout} {url}"

    source = fetching.HttpSource(tasks=7, get=fake_get)
    landed_df = feeds.live_feed_fetch(
        spark, str(tmp_path), RUN_DAY, lookback_days=5, live=source
    )
    responses = [
        (feed, *body.split()) for feed, body in values(landed_df, "feed", "body")
    ]
    assert Counter((feed, timeout) for feed, _, timeout, _ in responses) == {
        ("gas", "45"): 40,
        ("generation", "30"): 1,
    }
    assert len({partition_id for _, partition_id, _, _ in responses}) == 7
    assert all(
        "From=2026-04-09" in url and "To=2026-04-14" in url for *_, url in responses
    )


def test_cli_refresh_uses_live_source(store, make, monkeypatch):
    bodies_by_timeout = {45: gas_body("5/1/2026,,,7"), 30: generation_body({})}
    stub_source = partial(
        fetching.HttpSource,
        get=lambda url, timeout: (200, None, bodies_by_timeout[timeout]),
    )
    monkeypatch.setattr(fetching, "HttpSource", stub_source)
    store.table(specs.CATALOGUE).write(make.catalogue("A"))
    cli.main(["refresh", "--store", store.folder.path, "--fetch-tasks", "2"])
    assert values(store.table(specs.GAS_LOG).read(), "value_mcm") == [(7.0,)]
    assert values(store.table(specs.GENERATION).read(), "generation_mw") == [(100.0,)]


def test_archive_preserves_headers_and_row_order_across_splits(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    header = "gas_day,applicable_at,generated_time,value_raw,pubob_id"
    lines = [*[" "] * 9, header, *(f"2026-01-05,,,{n},A" for n in range(200))]
    (tmp_path / "a.csv").write_text("\r\n".join(lines))
    (tmp_path / "b.csv").write_text(
        "pubob_id,gas_day,applicable_at,generated_time\n\nB\n"
    )
    (tmp_path / "c.csv").write_text(
        "gas_day,pubob_id,generated_time\n" + "2026-01-05,C,\n" * 99
    )

    parsed_df = archive.parse_files(
        archive.read_files(spark, str(tmp_path), piece_lines=7)
    )
    actual = values(
        archive.revisions(parsed_df), *archive.ARRIVAL_ORDER, "pubob_id", "value_raw"
    )
    assert [row[2:] for row in actual] == [*(("A", n) for n in range(200)), ("B", None)]
    assert len({row[:2] for row in actual}) == len(actual)
    assert values(archive.rejected_files(parsed_df), "file_id") == [(2,)]
