"""Streaming health metrics for gas feed responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from gasledger.functions.columns import exprs
from gasledger.functions.days import utc_date
from gasledger.operators.merges import collect_distinct_days
from gasledger.operators.skew import lookup
from gasledger.sources.gas_feed import parse_responses
from gasledger.sources.responses import LOADED, NO_DATA, has_failed, summarize_responses
from gasledger.store import Store, TableSpec, specs
from gasledger.streaming.sinks import start
from gasledger.workspace import eager_checkpoint

_GROUP_COLUMNS = {"fetch_day": "DATE", "category": "STRING"}
_COUNT_COLUMNS = ("responses", "loaded", "no_data", "failed", "records")

FEED_HEALTH = TableSpec(
    "feed_health",
    {
        **_GROUP_COLUMNS,
        **dict.fromkeys(_COUNT_COLUMNS, "BIGINT"),
        "last_loaded_at": "TIMESTAMP",
    },
    key=(*_GROUP_COLUMNS,),
    mode=specs.UPSERT,
)

# Counts per micro-batch. The batch label is part of the key, so retries are not double-counted.
BATCH_HEALTH = TableSpec(
    "batch_health",
    {"batch": "STRING", **FEED_HEALTH.columns},
    key=("batch", *_GROUP_COLUMNS),
    mode=specs.APPEND,
    day="fetch_day",
    period="month",
)


def _aggregate_counts(counts: DataFrame, *group_cols: str) -> DataFrame:
    sums = (f"sum({name}) AS {name}" for name in _COUNT_COLUMNS)
    return counts.groupBy(*group_cols).agg(
        *exprs(*sums, "max(last_loaded_at) AS last_loaded_at")
    )


def feed_health(responses: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count loaded, empty and failed responses per day and category."""
    categories = catalogue.select("pubob_id", "category")
    outcomes = summarize_responses(parse_responses(responses)).select(
        "response_id",
        "pubob_id",
        utc_date("fetched_at").alias("fetch_day"),
        *exprs(
            "1 AS responses",
            f"int(outcome = '{LOADED}') AS loaded",
            f"int(outcome = '{NO_DATA}') AS no_data",
            "records",
            f"IF(outcome = '{LOADED}', fetched_at, NULL) AS last_loaded_at",
        ),
        has_failed().cast("int").alias("failed"),
    )
    return _aggregate_counts(
        lookup(outcomes, categories, "pubob_id", "left", ["response_id"]),
        *_GROUP_COLUMNS,
    )


def count_batch(
    store: Store, catalogue: DataFrame, responses: DataFrame, batch: str
) -> None:
    """Append a micro-batch's counts, then upsert the recomputed totals for the affected days."""
    counts = eager_checkpoint(feed_health(responses, catalogue))
    batch_table = store.table(BATCH_HEALTH)
    batch_table.write(counts.withColumn("batch", lit(batch)))
    store.table(FEED_HEALTH).write(
        _aggregate_counts(
            batch_table.stored(collect_distinct_days(counts, "fetch_day")),
            *_GROUP_COLUMNS,
        )
    )


def watch_feed(
    responses: DataFrame, store: Store, catalogue: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the feed health table."""
    return start(
        responses, store, "watch_feed", partial(count_batch, store, catalogue), every
    )
