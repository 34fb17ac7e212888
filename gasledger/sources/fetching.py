"""Requests to the two feeds, and the sources that answer them.

Requests are rows, so executors send them in parallel. A request that fails becomes a row with an
error and never an exception, so one bad item cannot stop the others.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from http.client import HTTPException
from time import sleep, time_ns
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import quote_plus
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    expr,
    format_string,
    greatest,
    lit,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from gasledger.functions.columns import join_null_safe
from gasledger.functions.days import utc_date
from gasledger.operators.catalogue import active_items
from gasledger.operators.merges import keep_last, get_new_rows
from gasledger.operators.skew import lookup
from gasledger.shipping import ship_library
from gasledger.sources import gas_feed, generation_feed

LOOKBACK_DAYS = 3
FETCH_TASKS = 4

# The public endpoints, their query strings, and how many seconds each may take to answer.
ENDPOINTS = {
    "generation": "https://data.elexon.co.uk/bmrs/api/v1/datasets/FUELHH",
    "gas": "https://data.nationalgas.com/api/find-gas-data-download",
}
GENERATION_QUERY = "settlementDateFrom=%s&settlementDateTo=%s&format=json"
GAS_QUERY = "applicableFor=Y&dateFrom=%s&dateTo=%s&dateType=GASDAY&latestFlag=%s&ids=%s&type=CSV"
TIMEOUT_SECONDS = {"generation": 30, "gas": 45}

REQUEST_KEY = ("feed", "pubob_id", "date_to")
_REQUEST_COLUMNS = ("feed", "pubob_id", "date_from", "date_to")
_COVERAGE_EXPRS = ("date_from AS covers_from", "date_to AS covers_to")
_RESPONSE_FIELDS = {
    "response_id": pa.int64(),
    "fetched_at": pa.timestamp("us", "UTC"),
    "http_status": pa.int32(),
    "error_text": pa.string(),
    "body": pa.string(),
}

HttpResult = tuple[int | None, str | None, str | None]


def _with_date_ranges(
    rows: DataFrame, run_days: Sequence[date], lookback_days: int
) -> DataFrame:
    days = lit(list(run_days)).cast("array<date>")
    return rows.withColumn("date_to", explode(days)).withColumn(
        "date_from", date_sub("date_to", lookback_days)
    )


def gas_requests(
    catalogue: DataFrame, run_days: Sequence[date], lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """One request per active item and run day, for all revisions of the look-back days."""
    items = active_items(catalogue).select("pubob_id", "key_name", "native_unit")
    return gas_requests_for(_with_date_ranges(items, run_days, lookback_days))


def gas_requests_for(ranges: DataFrame) -> DataFrame:
    """Requests for any ``(pubob_id, date_from, date_to)``, such as the gaps of a backfill."""
    return ranges.selectExpr(
        "'gas' AS feed",
        "*",
        "concat(CAST(date_from AS STRING), 'T00:00:00') AS range_from",
        "concat(CAST(date_to AS STRING), 'T23:59:59') AS range_to",
        "'N' AS latest_flag",
    )


def request_plan(
    catalogue: DataFrame, run_day: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """All requests of one refresh: one for generation and one per active item."""
    one_row = catalogue.sparkSession.sql("SELECT 'generation' AS feed")
    generation = _with_date_ranges(one_row, [run_day], lookback_days).selectExpr(
        "*",
        "CAST(date_from AS STRING) AS range_from",
        "CAST(date_to AS STRING) AS range_to",
    )
    gas = gas_requests(catalogue, [run_day], lookback_days)
    return gas.unionByName(generation, allowMissingColumns=True)


def prepare_requests(requests: DataFrame) -> DataFrame:
    """The requests as every source takes them, with their ``query`` string and ``time_limit``."""
    dates = url_encode("range_from"), url_encode("range_to")
    gas = format_string(GAS_QUERY, *dates, "latest_flag", url_encode("pubob_id"))
    is_gas = col("feed") == "gas"
    return requests.select(
        *_REQUEST_COLUMNS,
        when(is_gas, gas)
        .otherwise(format_string(GENERATION_QUERY, *dates))
        .alias("query"),
        when(is_gas, TIMEOUT_SECONDS["gas"])
        .otherwise(TIMEOUT_SECONDS["generation"])
        .alias("time_limit"),
    )


def query_string(feed: str, item: str | None, first_day: date, last_day: date) -> str:
    """The ``query`` that ``ready_to_send`` gives one planned request."""
    if feed != "gas":
        return GENERATION_QUERY % (first_day, last_day)
    values = f"{first_day}T00:00:00", f"{last_day}T23:59:59", "N", item
    return GAS_QUERY % tuple(map(quote_plus, values))


class Source(Protocol):
    """Anything that answers requests."""

    def answer(self, requests: DataFrame) -> DataFrame:
        """Each request that is ``ready_to_send``, with each of its responses or alone.

        The added columns are ``attempts``, the days answered as ``covers_from`` and ``covers_to``,
        and ``response_id``, ``fetched_at``, ``http_status``, ``error_text`` and ``body``.
        """


@dataclass(frozen=True)
class ReplaySource:
    """Answers each request with the last response landed for its run day, without a network.

    A request that looks back less far than the landed one did gets a body without the earlier days,
    unless the replay is ``verbatim``. Where a gas request looks back further, ``covers_from`` lies
    after ``date_from`` and so shows which days were not answered.
    """

    gas_responses: DataFrame
    generation_responses: DataFrame | None = None
    verbatim: bool = False

    def answer(self, requests: DataFrame) -> DataFrame:
        landed = self.gas_responses.withColumn("feed", lit("gas"))
        landed = landed.selectExpr(
            *REQUEST_KEY, "date_from AS covers_from", *_RESPONSE_FIELDS
        )
        if self.generation_responses is not None:
            polls = self.generation_responses.select(
                lit("generation").alias("feed"),
                utc_date("fetched_at").alias("date_to"),
                *(
                    name
                    for name in _RESPONSE_FIELDS
                    if name in self.generation_responses.columns
                ),
            )
            landed = landed.unionByName(polls, allowMissingColumns=True)
        last = keep_last(landed, REQUEST_KEY, ["response_id"], attempts=count("*"))
        answered = join_null_safe(requests, last, REQUEST_KEY, "left")
        if not self.verbatim:
            gas_from = expr("IF(date_from > covers_from, date_from, NULL)")
            generation_from = expr("IF(feed = 'generation', date_from, NULL)")
            answered = gas_feed.drop_records_before(answered, gas_from)
            answered = generation_feed.without_days_before(answered, generation_from)
        return answered.fillna(0, ["attempts"]).withColumns(
            {
                "covers_from": greatest("covers_from", "date_from"),
                "covers_to": col("date_to"),
            }
        )


@dataclass(frozen=True)
class HistorySource:
    """Answers a gas request with all stored responses of its item that cover any of its days."""

    responses: DataFrame

    def answer(self, requests: DataFrame) -> DataFrame:
        stored = self.responses.selectExpr(
            "pubob_id", *_COVERAGE_EXPRS, *_RESPONSE_FIELDS
        )
        paired = lookup(stored, requests, "pubob_id", salt_by=["response_id"])
        answered = paired.where("covers_from <= date_to AND date_from <= covers_to")
        unanswered = get_new_rows(requests, answered, _REQUEST_COLUMNS)
        return answered.unionByName(unanswered, allowMissingColumns=True).selectExpr(
            *requests.columns,
            *_RESPONSE_FIELDS,
            "bigint(response_id IS NOT NULL) AS attempts",
            "greatest(covers_from, date_from) AS covers_from",
            "least(covers_to, date_to) AS covers_to",
        )


def http_get(url: str, time_limit: float) -> HttpResult:
    """The status, error and body of one request."""
    try:
        with urlopen(url, timeout=time_limit) as response:
            return response.status, None, response.read().decode("utf-8-sig", "replace")
    except HTTPError as error:
        return error.code, str(error), None
    except (OSError, HTTPException) as error:
        return None, f"{type(error).__name__}: {error}", None


@dataclass(frozen=True)
class RetryPolicy:
    """How often to send a request in all, while a feed says that it is busy or briefly down.

    The pause doubles each time and is shortened at random, so that tasks do not come back in step.
    A request that got no answer has the status ``None``. It may have used up its whole time limit,
    so by default it is left to the next run, whose look-back covers it.
    """

    attempts: int = 3
    first_pause_seconds: float = 2.0
    statuses: Collection[int | None] = (429, 500, 502, 503, 504)

    def send(self, request: Callable[[], HttpResult]) -> tuple[int, HttpResult]:
        """The number of attempts made, and the last reply."""
        attempt, reply = 1, request()
        while reply[0] in self.statuses and attempt < self.attempts:
            sleep(
                self.first_pause_seconds * 2 ** (attempt - 1) * random.uniform(0.5, 1)
            )
            attempt, reply = attempt + 1, request()
        return attempt, reply


@dataclass(frozen=True)
class HttpSource:
    """Asks the live feeds, with at most ``tasks * threads`` requests under way at a time.

    Every action on the answers sends the requests again, so land them before anything else.
    """

    endpoints: Mapping[str, str] = field(default_factory=ENDPOINTS.copy)
    tasks: int = FETCH_TASKS
    threads: int = 4
    get: Callable[[str, float], HttpResult] = http_get
    retries: RetryPolicy = RetryPolicy()

    @property
    def requests_at_once(self) -> int:
        """How many answers a task holds before it passes them on."""
        return 16 * self.threads

    def ask(self, feed: str, query: str, time_limit: float) -> tuple[int, HttpResult]:
        return self.retries.send(
            lambda: self.get(f"{self.endpoints[feed]}?{query}", time_limit)
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        ship_library(requests.sparkSession)
        tasks = self.tasks
        step = self.requests_at_once
        added = _RESPONSE_FIELDS | {"attempts": pa.int64()}
        # Ids count up from the run's start in microseconds, so those of a later run are greater.
        first_id = time_ns() // 1000

        def ask(request: dict) -> tuple:
            attempts, reply = self.ask(
                request["feed"], request["query"], request["time_limit"]
            )
            return time_ns() // 1000, *reply, attempts

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            next_id = first_id + TaskContext.get().partitionId()
            with ThreadPoolExecutor(self.threads) as pool:
                for batch in batches:
                    for offset in range(0, batch.num_rows, step):
                        sent = batch.slice(offset, step)
                        ids = range(next_id, next_id + sent.num_rows * tasks, tasks)
                        next_id = ids.stop
                        answers = zip(*pool.map(ask, sent.to_pylist()))
                        for (name, kind), values in zip(added.items(), (ids, *answers)):
                            sent = sent.append_column(name, pa.array(values, kind))
                        yield sent

        schema = StructType([*requests.schema, *from_arrow_schema(pa.schema(added))])
        answers = requests.repartition(tasks).mapInArrow(fetch, schema)
        return answers.selectExpr("*", *_COVERAGE_EXPRS)
