"""Streaming alerts for revisions that change a figure by more than a threshold."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from gasledger.operators.history import ALERT_SHARE, revision_alerts
from gasledger.operators.merges import collect_distinct_days, keep_last
from gasledger.operators.revisions import (
    FIGURE_KEY,
    filter_dated_rows,
    revision_order,
    with_mcm,
)
from gasledger.operators.skew import prefilter_by_keys
from gasledger.settings import Settings
from gasledger.store import Store, TableSpec, specs
from gasledger.streaming.sinks import start
from gasledger.workspace import eager_checkpoint

# The latest row per figure from each micro-batch. A figure's current value is its latest row
# across all batches, so the table can be append-only.
WATCHED_FIGURES = TableSpec(
    "watched_figures",
    {
        "row_id": "BIGINT",
        "gas_day": "DATE",
        "pubob_id": "STRING",
        "applicable_at": "TIMESTAMP_NTZ",
        "generated_time": "TIMESTAMP_NTZ",
        "value_mcm": "DOUBLE",
    },
    key=("row_id", "gas_day"),
    mode=specs.APPEND,
    day="gas_day",
    period="month",
    provenance={"batch": "STRING"},
)

REVISION_ALERTS = TableSpec(
    "revision_alerts",
    {
        "row_id": "BIGINT",
        "gas_day": "DATE",
        "pubob_id": "STRING",
        "previous_row_id": "BIGINT",
        "previous_mcm": "DOUBLE",
        "new_mcm": "DOUBLE",
    },
    key=("row_id", "gas_day"),
    mode=specs.APPEND,
    day="gas_day",
    period="month",
)


def raise_alerts(
    store: Store, threshold: float, incoming: DataFrame, batch: str
) -> None:
    """Write a micro-batch's alerts and latest figures. Retries ignore the batch's own figures."""
    watched_table = store.table(WATCHED_FIGURES)
    history = watched_table.stored(collect_distinct_days(incoming)).where(
        col("batch") != batch
    )
    previous = prefilter_by_keys(
        history.select(*incoming.columns), incoming, *FIGURE_KEY
    )
    store.table(REVISION_ALERTS).write(
        eager_checkpoint(revision_alerts(incoming, previous, threshold))
    )
    latest = keep_last(incoming, FIGURE_KEY, revision_order(incoming))
    watched_table.write(eager_checkpoint(latest).withColumn("batch", lit(batch)))


def watch_revisions(
    revisions: DataFrame,
    store: Store,
    threshold: float = ALERT_SHARE,
    every: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Write an alert when the relative change in a figure's current value exceeds ``threshold``."""
    gwh_per_mcm = store.settle(settings).gwh_per_mcm
    incoming = with_mcm(filter_dated_rows(revisions), gwh_per_mcm).select(
        *WATCHED_FIGURES.columns
    )
    return start(
        incoming,
        store,
        "watch_revisions",
        partial(raise_alerts, store, threshold),
        every,
    )
