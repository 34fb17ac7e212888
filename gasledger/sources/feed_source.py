"""Spark data source for the gas and generation feeds, with one row per request and its response.

Each *run day* has one generation request and one request per item, covering the lookback window
that ends on that day. ``read_feeds`` reads the source in batch mode. Filters on ``date_to``,
``date_from``, ``feed`` and ``pubob_id`` are pushed down, so pruned requests are never sent.
``stream_feeds`` reads it as a stream whose offset is the next run day to fetch.

Spark may retry a task or batch, but the feeds return a different response each time. To make
retries idempotent, each response can be cached as a *receipt* in a shared directory and replayed.
"""

from __future__ import annotations

import hashlib
import json
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from datetime import UTC, date, datetime, timedelta
from itertools import chain, islice
from typing import NamedTuple

import pyarrow.parquet as pq
from pyarrow import RecordBatch, fs
from pyspark.sql import Column, DataFrame, SparkSession, datasource

from gasledger.functions.days import DAY
from gasledger.shipping import on_python_path
from gasledger.sources.fetching import (
    LOOKBACK_DAYS,
    TIMEOUT_SECONDS,
    HttpSource,
    query_string,
)
from gasledger.store.specs import LANDED_RESPONSES, schema_of
from gasledger.workspace import written

_PUSHDOWN_SETTING = "spark.sql.python.filterPushdown.enabled"
_AVAILABLE_NOW_SETTING = "spark.sql.streaming.triggerAvailableNowWrapper.enabled"
_EPOCH = date(1970, 1, 1)
_BATCH_ROWS, _BUFFER_BYTES = 1024, 2**20
_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda value, candidates: value in candidates,
    datasource.StringStartsWith: str.startswith,
}


class _DateRange(NamedTuple):
    date_from: date
    date_to: date


class _Series(NamedTuple):
    number: int
    feed: str
    pubob_id: str | None


@dataclass(frozen=True)
class PollingConfig:
    """Items and run days to poll. Run days end on ``last_day``, or the current UTC date if unset.

    ``receipts`` is a directory that all executors can open with PyArrow, such as a shared mount or
    an ``hdfs://`` or ``s3://`` URI. Without it, a retried task resends its requests.

    ``items`` is copied to every task. For a long list, leave it empty and set ``item_table``
    instead. This is a similarly accessible directory of Parquet files containing each ``pubob_id``
    and its one-based ``number``, which tasks read in small batches.
    """

    items: Sequence[str]
    first_day: date
    last_day: date | None = None
    lookback_days: int = LOOKBACK_DAYS
    receipts: str | None = None
    item_table: str | None = None

    def __post_init__(self) -> None:
        if self.item_table and self.items:
            raise ValueError("give either items or an item table")

    def options(self) -> dict[str, str]:
        values = asdict(self) | {"items": json.dumps([*self.items])}
        return {name: str(value) for name, value in values.items() if value is not None}

    @staticmethod
    def from_options(options: Mapping[str, str]) -> PollingConfig:
        parsers = {
            "items": json.loads,
            "first_day": date.fromisoformat,
            "last_day": date.fromisoformat,
            "lookback_days": int,
            "receipts": str,
            "item_table": str,
        }
        provided_names = (name for name in parsers if name in options)
        return PollingConfig(
            **{name: parsers[name](options[name]) for name in provided_names}
        )

    def end(self) -> date:
        """Return the exclusive upper bound of the run days that are due."""
        return max(
            (self.last_day or datetime.now(UTC).date()) + timedelta(1), self.first_day
        )

    def spans(self, start: date, end: date) -> list[_DateRange]:
        days = (start + timedelta(offset) for offset in range((end - start).days))
        return [_DateRange(day - timedelta(self.lookback_days), day) for day in days]

    def series(self) -> list[_Series]:
        gas_series = (
            _Series(i, "gas", item) for i, item in enumerate(sorted({*self.items}), 1)
        )
        return [_Series(0, "generation", None), *gas_series]


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def iter_parquet_batches(uri: str) -> Iterator[RecordBatch]:
    """Yield small record batches from a directory of Parquet files, in stored order."""
    filesystem, directory = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(directory))
    for path in sorted(entry.path for entry in entries if entry.extension == "parquet"):
        with filesystem.open_input_file(path) as source:
            parquet_file = pq.ParquetFile(
                source, buffer_size=_BUFFER_BYTES, pre_buffer=False
            )
            yield from parquet_file.iter_batches(_BATCH_ROWS, use_threads=False)


class _ReceiptStore:
    """One small file per completed request, grouped by run day for expiry by a retention policy."""

    def __init__(self, uri: str) -> None:
        self._files, self._folder = _resolve_filesystem(uri)

    def path(self, run_day: date, query: str) -> str:
        return f"{self._folder}/{run_day}/{hashlib.sha256(query.encode()).hexdigest()}.json"

    def find(self, path: str) -> list | None:
        if self._files.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self._files.open_input_stream(path) as stream:
            return json.loads(stream.read())

    def keep(self, path: str, response: list) -> None:
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self._files.create_dir(path.rpartition("/")[0])
        with self._files.open_output_stream(temp_path) as stream:
            stream.write(json.dumps(response).encode())
        self._files.move(temp_path, path)


@dataclass
class _RequestPartition(datasource.InputPartition):
    """The requests assigned to one task: one per series and run day.

    With an item table, the task gets the items whose number modulo the task count is ``task_no``.
    """

    spans: Sequence[_DateRange]
    series: Sequence[_Series]
    task_no: int


class _BaseFeedReader:
    """Request partitioning and fetching logic shared by the batch and stream readers."""

    def __init__(self, config: PollingConfig, http: HttpSource) -> None:
        self.polling, self.http = config, http
        self.pushed: list[datasource.Filter] = []

    def shares(
        self, date_ranges: Sequence[_DateRange], series: Sequence[_Series]
    ) -> list[_RequestPartition]:
        max_tasks = self.http.tasks
        num_tasks = max(
            max_tasks if self.polling.item_table else min(max_tasks, len(series)), 1
        )
        return [
            _RequestPartition(date_ranges, series[i::num_tasks], i)
            for i in range(num_tasks)
        ]

    def _from_table(self, partition: _RequestPartition) -> Iterator[_Series]:
        for batch in (
            iter_parquet_batches(self.polling.item_table)
            if self.polling.item_table
            else ()
        ):
            in_partition = (
                batch["number"].to_numpy() % max(self.http.tasks, 1)
                == partition.task_no
            )
            for item in batch.filter(in_partition).to_pylist():
                series = _Series(item["number"], "gas", item["pubob_id"])
                if all(
                    _may_match_filter(series, predicate) for predicate in self.pushed
                ):
                    yield series

    def _ask(self, date_range: _DateRange, series: _Series, query: str) -> list:
        attempts, result = self.http.ask(
            series.feed, query, TIMEOUT_SECONDS[series.feed]
        )
        # IDs are in microseconds, as for other live requests, counting from the run day's start.
        response_id = (date_range.date_to - _EPOCH).days * DAY * 10**6 + series.number
        return [attempts, response_id, datetime.now(UTC).isoformat(), *result]

    def read(self, partition: _RequestPartition) -> Iterator[tuple]:
        cache = self.polling.receipts and _ReceiptStore(self.polling.receipts)

        def fetch_row(request: tuple[_DateRange, _Series]) -> tuple:
            date_range, (_, feed, item) = request
            query = query_string(feed, item, *date_range)
            if not cache:
                response = self._ask(*request, query)
            elif not (
                response := cache.find(path := cache.path(date_range.date_to, query))
            ):
                cache.keep(path, response := self._ask(*request, query))
            attempts, response_id, fetched_at, *result = response
            request_fields = (
                feed,
                item,
                *date_range,
                query,
                TIMEOUT_SECONDS[feed],
                *date_range,
            )
            return (
                *request_fields,
                attempts,
                response_id,
                datetime.fromisoformat(fetched_at),
                *result,
            )

        requests = (
            (date_range, series)
            for date_range in partition.spans
            for series in chain(partition.series, self._from_table(partition))
        )
        with ThreadPoolExecutor(self.http.threads) as pool:
            while batch := [*islice(requests, self.http.requests_at_once)]:
                yield from pool.map(fetch_row, batch)


class _BatchReader(_BaseFeedReader, datasource.DataSourceReader):
    def __init__(self, config: PollingConfig, http: HttpSource) -> None:
        super().__init__(config, http)
        self.spans = config.spans(config.first_day, config.end())
        self.series = config.series()

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterable[datasource.Filter]:
        """Prune requests using the supported filters. Spark still applies all filters afterwards."""
        for predicate in filters:
            if type(predicate) in _COMPARISONS:
                self.pushed.append(predicate)
                self.spans = [
                    date_range
                    for date_range in self.spans
                    if _may_match_filter(date_range, predicate)
                ]
                self.series = [
                    series
                    for series in self.series
                    if _may_match_filter(series, predicate)
                ]
        return filters

    def partitions(self) -> list[_RequestPartition]:
        return self.shares(self.spans, self.series)


def _may_match_filter(
    candidate: _DateRange | _Series, predicate: datasource.Filter
) -> bool:
    (name,) = predicate.attribute
    if name not in candidate._fields:
        return True
    value = getattr(candidate, name)
    return value is not None and _COMPARISONS[type(predicate)](value, predicate.value)


class _StreamReader(_BaseFeedReader, datasource.DataSourceStreamReader):
    def initialOffset(self) -> dict[str, str]:
        return {"next_day": self.polling.first_day.isoformat()}

    def latestOffset(self) -> dict[str, str]:
        return {"next_day": self.polling.end().isoformat()}

    def partitions(
        self, start: dict[str, str], end: dict[str, str]
    ) -> list[_RequestPartition]:
        days = (date.fromisoformat(offset["next_day"]) for offset in (start, end))
        return self.shares(self.polling.spans(*days), self.polling.series())


def _register_data_source(spark: SparkSession, http: HttpSource) -> str:
    """Register a format using the endpoints, limits and retries of ``http``, and return its name."""
    format_name = f"gas_feeds_{uuid.uuid4().hex}"

    class FeedDataSource(datasource.DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return schema_of(LANDED_RESPONSES.columns)

        def reader(self, schema: object) -> _BatchReader:
            return _BatchReader(PollingConfig.from_options(self.options), http)

        def streamReader(self, schema: object) -> _StreamReader:
            return _StreamReader(PollingConfig.from_options(self.options), http)

    with on_python_path(spark):
        spark.dataSource.register(FeedDataSource)
    return format_name


def read_feeds(
    spark: SparkSession,
    config: PollingConfig,
    condition: Column | str = "true",
    http: HttpSource = HttpSource(),
) -> DataFrame:
    """Eagerly send each request that may match ``condition`` once, and return matching responses.

    The condition is a parameter because Spark 4.1 also applies a filter pushed into a Python
    source to later queries on the same DataFrame.
    """
    spark.conf.set(_PUSHDOWN_SETTING, "true")
    reader = spark.read.format(_register_data_source(spark, http)).options(
        **config.options()
    )
    return written(reader.load().where(condition))


def stream_feeds(
    spark: SparkSession, config: PollingConfig, http: HttpSource = HttpSource()
) -> DataFrame:
    """Stream the responses for each run day as it becomes due."""
    # Without this, an available-now query would stop after replaying a batch.
    spark.conf.set(_AVAILABLE_NOW_SETTING, "true")
    return (
        spark.readStream.format(_register_data_source(spark, http))
        .options(**config.options())
        .load()
    )
