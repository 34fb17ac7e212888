"""Registry of streaming jobs that read Parquet files from a landing directory.

The landing directory has one subdirectory per input table, such as ``gas_revisions``. Files are
processed in modification time order and must be moved in atomically, not written in place.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gasledger.folders import Folder
from gasledger.inputs import Inputs
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.settings import Settings
from gasledger.sources.schemas import SCHEMAS
from gasledger.store import Store, specs
from gasledger.streaming import alerts, balance, health, ingest, power

MAX_BATCH_BYTES = 2**36


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job's entry point, source tables and additional required arguments."""

    start: Callable[..., StreamingQuery]
    follows: tuple[str, ...]
    needs_catalogue: bool = False
    needs_model: bool = False
    needs_settings: bool = True


JOBS = {
    "ingest": StreamingJob(
        ingest.ingest_responses, ("gas_responses",), needs_catalogue=True
    ),
    "append": StreamingJob(ingest.append_revisions, ("gas_revisions",)),
    "generation": StreamingJob(
        ingest.upsert_readings, ("generation_readings",), needs_settings=False
    ),
    "balance": StreamingJob(balance.keep_balance, ("gas_revisions",), needs_model=True),
    "alerts": StreamingJob(alerts.watch_revisions, ("gas_revisions",)),
    "health": StreamingJob(
        health.watch_feed,
        ("gas_responses",),
        needs_catalogue=True,
        needs_settings=False,
    ),
    "power": StreamingJob(
        power.join_gas_and_power,
        ("gas_revisions", "generation_readings"),
        needs_model=True,
    ),
}


def read_landing_stream(
    landing: Folder, table: str, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream an input table with its declared schema, splitting a backlog into micro-batches.

    The table's directory is created if it does not exist yet.
    """
    reader = landing.spark.readStream.schema(SCHEMAS[table]).options(
        maxBytesPerTrigger=batch_bytes
    )
    return reader.parquet((landing / table).create().path, recursiveFileLookup=True)


def start_streaming_job(
    name: str,
    landing: Folder,
    store: Store,
    config: Inputs,
    model: str = DEFAULT_MODEL,
    every: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start or resume the named job. The catalogue and model are fixed at startup."""
    job, job_kwargs = JOBS[name], {}
    if job.needs_catalogue:
        job_kwargs["catalogue"] = store.table(specs.CATALOGUE).read()
    if job.needs_model:
        job_kwargs["members"] = select_models(config.models, model)
    if job.needs_settings:
        job_kwargs["settings"] = settings
    streams = (read_landing_stream(landing, table) for table in job.follows)
    return job.start(*streams, store=store, every=every, **job_kwargs)
