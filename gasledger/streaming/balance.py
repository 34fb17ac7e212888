"""Streaming job that incrementally recomputes the balance as revisions arrive."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from gasledger.functions.days import GasDays
from gasledger.jobs.changes import compute_config_fingerprint
from gasledger.jobs.persist import restate_balance
from gasledger.operators.merges import collect_distinct_days, keep_last
from gasledger.operators.revisions import (
    FIGURE_KEY,
    PUBLICATION_COLUMNS,
    filter_dated_rows,
    revision_order,
)
from gasledger.operators.skew import prefilter_by_keys
from gasledger.settings import Settings
from gasledger.store import Store, TableSpec, specs
from gasledger.streaming.sinks import checkpoint_folder, rebind_to_store_session, start
from gasledger.workspace import cached, run_concurrently, written

# Unlike the revision log, this also keeps later duplicates, as the latest copy is the current row.
RECEIVED_REVISIONS = TableSpec(
    "received_revisions",
    {
        "row_id": "BIGINT",
        "gas_day": "DATE",
        "pubob_id": "STRING",
        "applicable_at": "TIMESTAMP_NTZ",
        "generated_time": "TIMESTAMP_NTZ",
        "value_raw": "DOUBLE",
        "unit_raw": "STRING",
    },
    key=("row_id", "gas_day"),
    mode=specs.APPEND,
    day="gas_day",
    period="month",
)

# The streaming state, materialized as a table so that whole days can be aggregated.
LATEST_FIGURES = replace(
    RECEIVED_REVISIONS,
    name="newest_figures",
    key=FIGURE_KEY,
    mode=specs.UPSERT,
    version=(*PUBLICATION_COLUMNS, "row_id"),
)

_MODEL_FILE = "model.txt"


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return an update-mode stream of the revisions that become the latest for their figure.

    Spark keeps each figure's latest revision as keyed state. There is no watermark, so late data is
    never dropped, and partial aggregation reduces hot keys before the shuffle. The timestamp is
    constant within a micro-batch, which distinguishes a new latest revision from an unchanged one.
    """
    timestamped = filter_dated_rows(revisions).withColumn(
        "batch_time", current_timestamp()
    )
    latest = keep_last(timestamped, FIGURE_KEY, revision_order(revisions))
    return latest.where(col("batch_time") == current_timestamp()).drop("batch_time")


def apply_revisions(
    store: Store,
    members: DataFrame,
    revisions: DataFrame,
    settings: Settings | None = None,
    days: GasDays | None = None,
) -> None:
    """Upsert revisions into the latest figures and recompute the balance for the affected days.

    This is idempotent and never reads superseded revisions. Pass ``days`` if the distinct days in
    ``revisions`` have already been collected.
    """
    settings = store.settle(settings)
    figures_table = store.table(LATEST_FIGURES)
    if days is None:
        days = collect_distinct_days(filter_dated_rows(revisions))
    if days:
        figures_table.write(filter_dated_rows(revisions))
        restate_balance(store, figures_table.stored(days), members, days, settings)


def _check_model(store: Store, members: DataFrame) -> None:
    """Reject a restart with a different model, as the state covers only the original members."""
    checkpoint = checkpoint_folder(store, LATEST_FIGURES.name)
    fingerprint = compute_config_fingerprint(members, "members")
    stored_fingerprint = (checkpoint / _MODEL_FILE).text()
    if stored_fingerprint is None:
        checkpoint.add_bytes(_MODEL_FILE, fingerprint.encode())
    elif stored_fingerprint != fingerprint:
        raise ValueError(
            f"the stream into {store.folder.path} was started with another model"
        )


def keep_balance(
    revisions: DataFrame,
    store: Store,
    members: DataFrame,
    every: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Start a query that stores revisions and updates one model's breakdown and balance."""
    settings = store.settle(settings)
    # Every micro-batch reads the members, so materialize them for fast reads and a known size.
    members = written(members)
    _check_model(store, members)
    revisions = revisions.select(*RECEIVED_REVISIONS.columns)
    latest = get_latest_revisions(prefilter_by_keys(revisions, members, "pubob_id"))

    def write_batch(batch: DataFrame, _: str) -> None:
        with cached(rebind_to_store_session(store, batch)) as df:
            # Collecting the days warms the cache; otherwise both writes would compute the batch.
            updates = df.where("has_won")
            days = collect_distinct_days(updates)
            run_concurrently(
                lambda: store.table(RECEIVED_REVISIONS).write(
                    df.where("has_won IS NULL")
                ),
                lambda: apply_revisions(store, members, updates, settings, days),
            )

    combined = latest.withColumn("has_won", lit(True)).unionByName(revisions, True)
    return start(
        combined, store, LATEST_FIGURES.name, write_batch, every, mode="update"
    )
