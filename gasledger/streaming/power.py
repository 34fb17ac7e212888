"""Gas burn and gas-fired generation per gas day, from two streams that both receive revisions.

Stream-stream joins are append-only, but a restatement must update an existing row. Both streams are
therefore unioned into one query, which maintains each side's latest rows and joins the daily totals.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gasledger.functions.days import is_in_days
from gasledger.operators.generation import filter_gas_fired, aggregate_gas_fired_by_day
from gasledger.operators.merges import collect_distinct_days
from gasledger.operators.power import compute_gas_burn, filter_power_members
from gasledger.operators.revisions import get_current_figures, filter_dated_rows
from gasledger.operators.skew import prefilter_by_keys
from gasledger.settings import Settings
from gasledger.store import Store, TableSpec, specs
from gasledger.streaming.balance import RECEIVED_REVISIONS
from gasledger.streaming.ingest import write_readings
from gasledger.streaming.sinks import start
from gasledger.workspace import cached, run_concurrently

POWER_REVISIONS = replace(RECEIVED_REVISIONS, name="power_revisions")

GAS_POWER_DAYS = TableSpec(
    "gas_power_days",
    {
        "gas_day": "DATE",
        "gas_mcm": "DOUBLE",
        "electricity_gwh": "DOUBLE",
        "readings": "BIGINT",
    },
    key=("gas_day",),
    mode=specs.UPSERT,
)


def _restate_gas_burn(
    store: Store, members: DataFrame, revisions: DataFrame, settings: Settings
) -> DataFrame:
    """Store the revisions and return daily gas burn, recomputing only the affected days."""
    revisions_table = store.table(POWER_REVISIONS)
    days = collect_distinct_days(revisions)
    revisions_table.write(revisions)
    unchanged = store.table(GAS_POWER_DAYS).read().where(~is_in_days("gas_day", days))
    current = get_current_figures(
        revisions_table.stored(days), gwh_per_mcm=settings.gwh_per_mcm
    )
    return compute_gas_burn(current, members).union(
        unchanged.select("gas_day", "gas_mcm").dropna()
    )


def apply_batch(
    store: Store,
    members: DataFrame,
    revisions: DataFrame,
    readings: DataFrame,
    settings: Settings | None = None,
) -> None:
    """Ingest a micro-batch of revisions and readings, then overwrite the joined daily totals.

    A restated start time can move a reading to another day, so electricity is fully reaggregated.
    The generation table is small, with one row per half hour and gas fuel type.
    """
    settings = store.settle(settings)
    store.recover(GAS_POWER_DAYS)
    gas_burn, _ = run_concurrently(
        lambda: _restate_gas_burn(store, members, revisions, settings),
        lambda: write_readings(store, readings),
    )
    electricity = aggregate_gas_fired_by_day(store.table(specs.GENERATION).read())
    store.table(GAS_POWER_DAYS).replace_all(
        gas_burn.join(electricity, "gas_day", "full")
    )


def join_gas_and_power(
    revisions: DataFrame,
    readings: DataFrame,
    store: Store,
    members: DataFrame,
    every: str | None = None,
    settings: Settings | None = None,
) -> StreamingQuery:
    """Maintain the joined daily totals, regardless of arrival order or lag between the streams."""
    gas = filter_dated_rows(revisions).select(*POWER_REVISIONS.columns)
    gas = prefilter_by_keys(gas, filter_power_members(members), "pubob_id")

    def write_batch(batch: DataFrame, _: str) -> None:
        with cached(batch):
            new_revisions = batch.where("row_id IS NOT NULL").select(*gas.columns)
            new_readings = batch.where("reading_id IS NOT NULL").select(
                *readings.columns
            )
            apply_batch(store, members, new_revisions, new_readings, settings)

    combined = gas.unionByName(filter_gas_fired(readings), allowMissingColumns=True)
    return start(combined, store, "join_gas_and_power", write_batch, every)


def read_combined_days(store: Store) -> DataFrame:
    """Read the totals for days that have both gas and electricity data."""
    return store.table(GAS_POWER_DAYS).read().select(*GAS_POWER_DAYS.columns).dropna()
