"""Feed source tests. Responses come from fake transports, so no network access is needed."""

from __future__ import annotations

from collections import Counter
from datetime import date
from functools import partial
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import StreamingQueryException

from gasledger import cli
from gasledger.operators.sequences import MAX_GROUP_ROWS_SETTING
from gasledger.sources import feed_source, fetching
from gasledger.sources.feed_source import PollingConfig
from gasledger.sources.fetching import HttpSource, RetryPolicy
from gasledger.store import specs
from gasledger.streaming import polling
from tests.building import day, gas_body, generation_body, values

NO_BACKOFF = RetryPolicy(first_pause_seconds=0)


class FakeTransport:
    """Fake HTTP transport that logs requests to a file.

    Each ``BUSY`` request returns 503 on its first attempt. A request named in the poison file
    fails its task before it is logged.
    """

    def __init__(self, directory):
        self.record = directory / "sent.txt"
        self.poison = directory / "poison.txt"
        self.record.touch()

    def sent(self):
        return Counter(self.record.read_text().splitlines())

    def __call__(self, url, time_limit):
        params = dict(parse_qsl(urlsplit(url).query))
        item = params.get("ids", "power")
        run_day = date.fromisoformat(
            params.get("dateTo", params.get("settlementDateTo"))[:10]
        )
        request = f"{item} {(run_day - day(0)).days}"
        if self.poison.exists() and self.poison.read_text() == request:
            raise MemoryError("the executor is lost")
        with open(self.record, "a") as log_file:
            log_file.write(f"{request}\n")
        if item == "BUSY" and self.sent()[request] == 1:
            return 503, "busy", None
        if item == "power":
            return 200, None, generation_body({"generation": run_day.day})
        return 200, None, gas_body(f"{run_day:%d/%m/%Y},,,1")


@pytest.fixture
def transport(tmp_path):
    return FakeTransport(tmp_path)


def read(spark, transport, config, condition="true"):
    http = HttpSource(tasks=2, get=transport, retries=NO_BACKOFF)
    return feed_source.read_feeds(spark, config, condition, http)


@pytest.mark.parametrize(
    ("condition", "sent"),
    [
        ("date_to = DATE'2026-01-07'", ["A 2", "B 2", "power 2"]),
        ("date_from > DATE'2026-04-10' AND feed = 'gas'", ["A 99", "B 99"]),
        (
            "date_to <= '2026-01-06' AND pubob_id IN ('B', 'C') AND attempts = 1",
            ["B 0", "B 1"],
        ),
        ("date_to > DATE'2030-01-01'", []),
    ],
)
def test_filter_pushdown_skips_non_matching_requests(spark, transport, condition, sent):
    responses = read(
        spark, transport, PollingConfig(["A", "B"], day(0), day(99), 3), condition
    )
    assert responses.count() == len(sent)
    assert transport.sent() == Counter(sent)


def test_filters_do_not_leak_between_queries(spark, transport):
    responses = read(spark, transport, PollingConfig(["A"], day(0), day(2)))
    assert responses.where("feed = 'gas'").count() == 3
    assert responses.where("date_to = DATE'2026-01-05'").count() == 2
    assert responses.count() == transport.sent().total() == 6


def test_source_sends_planned_requests_and_replays_cached_responses(
    spark, make, transport, tmp_path
):
    items = ["A&B c", "BUSY"]
    config = PollingConfig(items, day(9), day(9), 2, str(tmp_path / "receipts"))
    planned = fetching.prepare_requests(
        fetching.request_plan(make.catalogue(*items), day(9), 2)
    )
    first_read = values(read(spark, transport, config))
    assert [row[: len(planned.columns)] for row in first_read] == values(planned)
    assert values(read(spark, transport, config)) == first_read
    assert transport.sent() == {"A&B c 9": 1, "BUSY 9": 2, "power 9": 1}


@pytest.mark.parametrize(
    ("statuses", "attempts"),
    [([200], 1), ([404], 1), ([503, 429, 200], 3), ([500] * 9, 4)],
)
def test_retries_only_transient_errors_with_exponential_backoff(
    monkeypatch, statuses, attempts
):
    delays = []
    responses = iter((status, None, None) for status in statuses)
    monkeypatch.setattr(fetching, "sleep", delays.append)
    assert RetryPolicy(4).send(partial(next, responses)) == (
        attempts,
        (statuses[-1], None, None),
    )
    assert len(delays) == attempts - 1
    assert all(2**i <= delay <= 2 ** (i + 1) for i, delay in enumerate(delays))


def test_refresh_retries_transient_errors(make, transport):
    requests = fetching.prepare_requests(
        fetching.gas_requests(make.catalogue("A", "BUSY"), [day(0)])
    )
    responses = HttpSource(get=transport, retries=NO_BACKOFF).answer(requests)
    assert values(responses, "attempts", "http_status") == [(1, 200), (2, 200)]


def test_restarted_stream_does_not_resend_completed_requests(store, make, transport):
    catalogue = make.catalogue("A", "BUSY", {"pubob_id": "OFF", "relevant": False})
    store.table(specs.CATALOGUE).write(catalogue)
    http = HttpSource(tasks=1, threads=1, get=transport, retries=NO_BACKOFF)

    def poll_until(last_day):
        polling.poll_feeds(store, day(0), last_day, http=http).awaitTermination()

    poll_until(day(0))
    transport.poison.write_text("A 2")
    with pytest.raises(StreamingQueryException, match="the executor is lost"):
        poll_until(day(2))
    assert (
        "A 1" in transport.sent() and store.table(specs.GAS_LOG).stored().count() == 2
    )
    transport.poison.write_text("")
    poll_until(day(3))

    attempts = {"power": 1, "A": 1, "BUSY": 2}
    assert transport.sent() == {
        f"{item} {n}": attempts[item] for item in attempts for n in range(4)
    }
    landed = store.table(specs.LANDED_RESPONSES).read()
    assert Counter(values(landed, "attempts", "http_status")) == {
        (1, 200): 8,
        (2, 200): 4,
    }
    assert store.table(specs.GAS_LOG).stored().count() == 8
    assert values(store.table(specs.GENERATION).read(), "generation_mw") == [
        (day(3).day,)
    ]


def test_cli_polls_feeds_and_enforces_item_limit(store, make, transport, monkeypatch):
    monkeypatch.setattr(fetching, "HttpSource", partial(HttpSource, get=transport))
    store.table(specs.CATALOGUE).write(make.catalogue("A", "B"))
    command = ["poll", "--run-day", str(day(1)), "--store", store.folder.path]
    cli.main(command)
    assert transport.sent() == {"A 1": 1, "B 1": 1, "power 1": 1}
    monkeypatch.setattr(polling, "MAX_POLLED_ITEMS", 1)
    with pytest.raises(ValueError, match="more than 1"):
        cli.main(command)


def test_large_item_list_is_passed_to_tasks_as_table(
    spark, store, make, transport, monkeypatch, configure
):
    monkeypatch.setattr(polling, "MAX_LISTED_ITEMS", 2)
    configure(MAX_GROUP_ROWS_SETTING, "2")
    item_ids = ["b", "A", "\u00e9", "C", "a"]
    run_days = (day(0), day(1))
    items, table = polling.prepare_polled_items(
        make.catalogue(*item_ids, "A"), store.folder / "items"
    )
    config = PollingConfig(items, *run_days, item_table=table)
    assert config.options()["items"] == "[]"

    assert read(spark, transport, config, "pubob_id = 'C'").count() == 2
    assert transport.sent() == {"C 0": 1, "C 1": 1}
    from_table, from_list = (
        read(spark, transport, cfg)
        for cfg in (config, PollingConfig(item_ids, *run_days))
    )
    assert values(from_table.drop("fetched_at")) == values(from_list.drop("fetched_at"))
