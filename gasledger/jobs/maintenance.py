"""Maintenance jobs that initialise a store, repair its log and change its settings."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation

from gasledger.functions.columns import exprs
from gasledger.jobs.persist import store_produced_days
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.revisions import with_mcm
from gasledger.settings import Settings
from gasledger.store import Store, specs

logger = logging.getLogger(__name__)


def create_missing_tables(store: Store) -> DataFrame:
    """Create any missing tables and return each core table's status, write mode and row count."""
    created = store.create_tables()
    summaries = (
        store.table(spec)
        .stored()
        .selectExpr(
            f"'{spec.name}' AS table_name",
            f"IF({created[spec.name]}, 'created', 'already exists') AS status",
            f"'{spec.mode}' AS write_mode",
            "count(*) AS row_count",
        )
        for spec in specs.CORE_TABLES
    )
    return reduce(DataFrame.union, summaries)


@dataclass(frozen=True)
class RepairSummary:
    """Counts of rows with a null ``value_mcm`` before and after a repair."""

    null_before: int
    null_after: int

    @property
    def repaired(self) -> int:
        """Net rows repaired. Negative if unknown units nulled more values than were filled."""
        return self.null_before - self.null_after


def repair_units(store: Store, settings: Settings | None = None) -> RepairSummary:
    """Recompute ``value_mcm`` for every log row, preserving lineage timestamps."""
    return _convert_log(store, store.settle(settings))


def _convert_log(store: Store, settings: Settings) -> RepairSummary:
    observation = Observation()
    null_counts = exprs(
        "count_if(earlier_mcm IS NULL) AS null_before",
        "count_if(value_mcm IS NULL) AS null_after",
    )

    def convert(log: DataFrame) -> DataFrame:
        renamed = log.withColumnRenamed("value_mcm", "earlier_mcm")
        return with_mcm(renamed, settings.gwh_per_mcm).observe(
            observation, *null_counts
        )

    store.table(specs.GAS_LOG).rewrite(convert)
    summary = RepairSummary(**observation.get)
    logger.info("%s: %s rows repaired", summary, summary.repaired)
    return summary


def restate(
    store: Store, models: DataFrame, settings: Settings, model: str = DEFAULT_MODEL
) -> RepairSummary:
    """Apply new settings to the store and recompute the log volumes, breakdown and balance.

    All three derive from immutable raw values and units, so the job is idempotent and a rerun
    completes an interrupted run. No other job can write figures until it has completed.
    """
    members = select_models(models, model)
    with store.changing_settings(settings):
        summary = _convert_log(store, settings)
        store_produced_days(
            store, store.table(specs.GAS_LOG).stored(), members, settings, None
        )
    return summary
