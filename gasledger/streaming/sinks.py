"""Helpers for writing a stream to a store through a ``foreachBatch`` sink."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gasledger.folders import Folder
from gasledger.store import Store
from gasledger.workspace import releasing_tables


def checkpoint_folder(store: Store, name: str) -> Folder:
    return store.folder / "checkpoints" / name


def rebind_to_store_session(store: Store, batch: DataFrame) -> DataFrame:
    """Rebind a micro-batch to the store's session, as stateful queries disable AQE in their own."""
    name = f"batch_{uuid.uuid4().hex}"
    batch.createGlobalTempView(name)
    try:
        return store.spark.table(
            f"{store.spark.conf.get('spark.sql.globalTempDatabase')}.{name}"
        )
    finally:
        store.spark.catalog.dropGlobalTempView(name)


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    batch_writer: Callable[[DataFrame, str], object],
    every: str | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch to ``batch_writer``, resuming from the store's checkpoint ``name``.

    Each batch gets a unique label that is stable across retries. ``every`` is a trigger interval
    such as ``"5 minutes"``; without it, the query processes the available data and stops.
    Intermediate tables are deleted after each batch, so the query can run indefinitely.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # The query ID is stored in the checkpoint, so it changes exactly when batch IDs reset.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with releasing_tables():
            batch_writer(batch, f"{query_id}/{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .outputMode(mode)
        .option("checkpointLocation", checkpoint_folder(store, name).path)
        .trigger(**trigger)
        .start()
    )
