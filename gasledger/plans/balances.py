"""Queries for the supply and demand balance and the models that define it."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gasledger.functions.days import is_in_days
from gasledger.functions.numbers import round_volume_columns
from gasledger.inputs import Inputs
from gasledger.jobs import persist, snapshots
from gasledger.jobs.imports import import_log
from gasledger.operators import balance, models, prices, trends, vintages
from gasledger.operators.merges import LINEAGE_COLUMNS, collect_distinct_days
from gasledger.operators.models import DEFAULT_MODEL, select_models, filter_valid_models
from gasledger.operators.revisions import get_current_figures
from gasledger.plans import create_store
from gasledger.store import Store, specs
from gasledger.workspace import eager_checkpoint

LEGACY_MODEL = "legacy"
BY_MODEL = ("model_name",)


def component_breakdown(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute daily supply and demand by component, summing sites if there is no official total."""
    inputs = Inputs(spark, data_dir)
    members = select_models(inputs.models, model)
    return balance.component_breakdown(
        get_current_figures(inputs.log, members), members
    )


def daily_balance(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute each gas day's surplus or deficit and flag whether its data is complete."""
    return balance.daily_balance(component_breakdown(spark, data_dir, model))


def rolling_balance_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the balance's 7-day mean, running total and status streak over complete days."""
    return trends.compute_rolling_trend(daily_balance(spark, data_dir))


def monthly_component_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly supply and demand mix over complete days."""
    breakdown = eager_checkpoint(component_breakdown(spark, data_dir))
    return trends.compute_monthly_mix(breakdown, balance.daily_balance(breakdown))


def price_drivers(
    spark: SparkSession, data_dir: str, max_lag_days: int = prices.MAX_LAG_DAYS
) -> DataFrame:
    """Correlate each price with the balance and its components at lags up to ``max_lag_days``."""
    inputs = Inputs(spark, data_dir)
    breakdown = eager_checkpoint(component_breakdown(spark, data_dir))
    drivers = prices.get_driver_values(breakdown, balance.daily_balance(breakdown))
    current_prices = prices.get_current_prices(inputs.log, inputs.catalogue)
    return prices.correlate_price_drivers(current_prices, drivers, max_lag_days)


def missing_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each incomplete day's missing components with their last reported values."""
    return balance.find_missing_components(
        eager_checkpoint(component_breakdown(spark, data_dir))
    )


def balance_vintages(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute each day's balance as of 1, 2, 3, 7 and 30 days later."""
    inputs = Inputs(spark, data_dir)
    return vintages.compute_balance_vintages(
        inputs.log, select_models(inputs.models, model)
    )


def restatement_causes(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2026, 3, 1, tzinfo=UTC),
    model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Attribute balance restatements since ``instant`` to components and classify the cause."""
    inputs = Inputs(spark, data_dir)
    return vintages.find_restatement_causes(
        inputs.log, select_models(inputs.models, model), instant
    )


def component_delays(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Summarise each component's ingestion lag and how often it delays a complete balance."""
    inputs = Inputs(spark, data_dir)
    return vintages.compute_component_delays(
        inputs.log, select_models(inputs.models, model)
    )


def custom_model_balances(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Compute the daily balance for every valid model.

    Invalid models are written to the ``rejected_models`` table in ``store_dir``, or in a new
    store if none is given.
    """
    inputs = Inputs(spark, data_dir)
    store = Store(spark, store_dir) if store_dir else create_store(spark)
    persist.set_aside_rejected_models(store, inputs.models)
    members = filter_valid_models(inputs.models)
    breakdown = balance.component_breakdown(
        get_current_figures(inputs.log, members), members, BY_MODEL
    )
    balances = balance.daily_balance(
        breakdown, BY_MODEL, tasks=balance.estimate_task_count(members)
    )
    return round_volume_columns(balances, "total_supply", "total_demand", "balance_mcm")


def model_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every model for unknown modes and sides, duplicate members and members with no data."""
    inputs = Inputs(spark, data_dir)
    return models.validate_models(inputs.models, inputs.catalogue, inputs.log)


def fallback_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each valid model's components used the official total or fell back to sites."""
    inputs = Inputs(spark, data_dir)
    members = filter_valid_models(inputs.models)
    return balance.audit_fallbacks(get_current_figures(inputs.log, members), members)


def model_change_impact(
    spark: SparkSession,
    data_dir: str,
    old_model: str = LEGACY_MODEL,
    new_model: str = DEFAULT_MODEL,
) -> DataFrame:
    """Compute the change in each day's balance when switching from one model to another."""
    inputs = Inputs(spark, data_dir)
    members = select_models(inputs.models, old_model, new_model)
    breakdown = balance.component_breakdown(
        get_current_figures(inputs.log, members), members, BY_MODEL
    )
    return balance.compute_model_change_impact(
        eager_checkpoint(breakdown), old_model, new_model
    )


def persist_balance(
    spark: SparkSession,
    data_dir: str,
    old_model: str = LEGACY_MODEL,
    new_model: str = DEFAULT_MODEL,
    cutover_day: date = date(2026, 3, 1),
    old_run_at: datetime = datetime(2026, 4, 1, tzinfo=UTC),
    new_run_at: datetime = datetime(2026, 4, 2, tzinfo=UTC),
) -> DataFrame:
    """Persist and return the breakdown and balance, using ``new_model`` from ``cutover_day`` on."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    all_models, log = inputs.models, inputs.log
    persist.persist_balance(store, all_models, old_model, log=log, now=old_run_at)
    persist.persist_balance(
        store, all_models, new_model, log=log, now=new_run_at, since=cutover_day
    )
    snapshots.publish_snapshot(store, tables=snapshots.BALANCE_TABLES)
    breakdown = store.table(specs.COMPONENT_BREAKDOWN).read().drop(*LINEAGE_COLUMNS)
    return breakdown.join(store.table(specs.DAILY_BALANCE).read(), "gas_day")


def replace_touched_days(
    spark: SparkSession,
    data_dir: str,
    last_run_at: datetime = datetime(2026, 3, 30, tzinfo=UTC),
) -> DataFrame:
    """Return all models' stored breakdowns after overwriting days revised since ``last_run_at``."""
    inputs = Inputs(spark, data_dir)
    log = inputs.log
    members = filter_valid_models(inputs.models)
    table = create_store(spark).table(specs.MODEL_BREAKDOWNS)
    is_new = col("ingested_at") >= last_run_at
    persist.restate_days(
        table, log.where(~is_new), members, None, BY_MODEL, now=last_run_at
    )
    persist.restate_days(
        table, log, members, collect_distinct_days(log.where(is_new)), BY_MODEL
    )
    is_rewritten = (col("updated_at") != last_run_at).alias("rewritten")
    return table.read().select(*specs.MODEL_BREAKDOWNS.columns, is_rewritten)


def catch_up_balance(
    spark: SparkSession,
    data_dir: str,
    last_run_at: datetime = datetime(2026, 3, 30, tzinfo=UTC),
) -> DataFrame:
    """Return the stored balance after incrementally applying revisions since ``last_run_at``.

    ``restated`` flags the days that were reprocessed because they received a new revision.
    """
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    is_new = col("ingested_at") >= last_run_at
    for batch_filter in (~is_new, is_new):
        import_log(store, inputs.log.where(batch_filter))
        restated_days = persist.catch_up_balance(store, inputs.models)
    stored_balance = store.table(specs.DAILY_BALANCE).read().drop(*LINEAGE_COLUMNS)
    return stored_balance.withColumn("restated", is_in_days("gas_day", restated_days))
