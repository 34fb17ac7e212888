"""Streaming ingestion into the revision log and the generation table."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from gasledger.jobs.imports import import_log
from gasledger.jobs.refresh import refresh_gas_log
from gasledger.operators.generation import filter_gas_fired, with_gas_day
from gasledger.settings import Settings
from gasledger.store import Store, WriteSummary, specs
from gasledger.streaming.sinks import start

# The store's generation table, with upsert conflicts resolved by highest ID, not arrival order.
GENERATION_BY_ID = replace(specs.GENERATION, version=("reading_id",))


def append_revisions(
    revisions: DataFrame,
    store: Store,
    every: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Append typed revisions to the log, skipping duplicates no matter how late they arrive."""
    settings = store.settle(settings)

    def write_batch(batch: DataFrame, _: str) -> None:
        import_log(store, batch, settings)

    return start(revisions, store, "append_revisions", write_batch, every)


def ingest_responses(
    responses: DataFrame,
    store: Store,
    catalogue: DataFrame,
    every: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start a query that refreshes the gas log from each micro-batch of responses."""
    settings = store.settle(settings)

    def write_batch(batch: DataFrame, _: str) -> None:
        refresh_gas_log(store, batch, catalogue, settings)

    return start(responses, store, "ingest_responses", write_batch, every)


def write_readings(store: Store, batch: DataFrame) -> WriteSummary:
    """Upsert readings, keeping the highest ``reading_id`` per key regardless of arrival order."""
    return store.table(GENERATION_BY_ID).write(
        with_gas_day(batch), now=col("fetched_at")
    )


def upsert_readings(
    readings: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Start a query that upserts new and restated gas-fired readings."""
    return start(
        filter_gas_fired(readings),
        store,
        "upsert_readings",
        lambda df, _: write_readings(store, df),
        every,
    )
