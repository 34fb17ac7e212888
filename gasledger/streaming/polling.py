"""Streaming refresh job that polls the feeds directly, once per run day."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gasledger.folders import Folder
from gasledger.functions.days import DAY
from gasledger.jobs.refresh import refresh_gas_log, refresh_generation
from gasledger.operators.catalogue import active_items
from gasledger.operators.sequences import count_before, scan_all
from gasledger.settings import Settings
from gasledger.sources import feed_source
from gasledger.sources.fetching import LOOKBACK_DAYS, HttpSource
from gasledger.store import Store, specs
from gasledger.streaming.sinks import checkpoint_folder, start
from gasledger.workspace import run_concurrently, written

# A data source has no SparkSession during planning, so item IDs are passed to it as a list, or as
# a Parquet table above this limit.
MAX_LISTED_ITEMS = 10_000
# Each item's response ID is a distinct microsecond of the run day, which caps the item count.
MAX_POLLED_ITEMS = DAY * 10**6 - 1

_QUERY_NAME = "poll_feeds"


def prepare_polled_items(
    catalogue: DataFrame, table: Folder
) -> tuple[list[str], str | None]:
    """Return the active item IDs as ``(ids, None)``.

    Above ``MAX_LISTED_ITEMS``, write them to ``table`` and return ``([], table.uri)`` instead.
    """
    items = active_items(catalogue).select("pubob_id").dropna()
    if (count := items.count()) > MAX_POLLED_ITEMS:
        raise ValueError(
            f"more than {MAX_POLLED_ITEMS} items are active; schedule the refresh"
        )
    if count <= MAX_LISTED_ITEMS:
        return [item_id for (item_id,) in items.collect()], None
    ranked = scan_all(
        items.distinct(), ["pubob_id"], {"earlier": count_before()}, sizes=items
    )
    numbered = ranked.selectExpr("earlier + 1 AS number", "pubob_id")
    numbered.orderBy("number").write.parquet(table.path)
    return [], table.uri


def store_responses(store: Store, catalogue: DataFrame, responses: DataFrame) -> None:
    """Store the raw responses from both feeds and ingest their new records.

    The responses are materialized first so that they are fetched only once.
    """
    materialized = written(responses)
    run_concurrently(
        lambda: store.table(specs.LANDED_RESPONSES).write(materialized),
        lambda: refresh_generation(store, materialized.where("feed = 'generation'")),
        lambda: refresh_gas_log(store, materialized.where("feed = 'gas'"), catalogue),
    )


def poll_feeds(
    store: Store,
    first_day: date,
    last_day: date | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    http: HttpSource = HttpSource(),
    every: str | None = None,
    receipts: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start a query that refreshes the store for each run day, backfilling any missed days.

    The query polls the items that are active at startup. Completed requests are not resent after a
    restart, even if their micro-batch did not finish. They are replayed from the ``receipts``
    directory, which is next to the checkpoint by default. A large item list is written to
    ``_items`` in that directory on each start.
    """
    store.settle(settings)
    store.create_tables()
    catalogue = store.table(specs.CATALOGUE).read()
    receipts = receipts or checkpoint_folder(store, f"{_QUERY_NAME}_receipts").uri
    table = Folder(store.spark, receipts) / "_items" / uuid.uuid4().hex
    item_ids, items_uri = prepare_polled_items(catalogue, table)
    config = feed_source.PollingConfig(
        item_ids, first_day, last_day, lookback_days, receipts, items_uri
    )

    def write_batch(batch: DataFrame, _: str) -> None:
        store_responses(store, store.table(specs.CATALOGUE).read(), batch)

    return start(
        feed_source.stream_feeds(store.spark, config, http),
        store,
        _QUERY_NAME,
        write_batch,
        every,
    )
