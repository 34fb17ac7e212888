"""Power generation, on its own and beside the gas that it burns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.inputs import Inputs
from gasledger.operators import generation, power
from gasledger.operators.catalogue import filter_power_stations
from gasledger.operators.generation import (
    get_current_readings,
    aggregate_gas_fired_by_day,
)
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.revisions import get_current_figures


def fuel_mix_by_gas_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel's energy, peak output and share per gas day."""
    return generation.compute_fuel_mix(
        get_current_readings(Inputs(spark, data_dir).readings)
    )


def settlement_period_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fuel has all of each day's settlement periods, with correct start times."""
    return generation.audit_settlement_periods(
        get_current_readings(Inputs(spark, data_dir).readings)
    )


def stale_overwrite_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that were overwritten by a stale batch."""
    return generation.find_stale_overwrites(Inputs(spark, data_dir).readings)


def generation_write_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows inserted and updated by each batch of readings."""
    return generation.summarise_upserts(Inputs(spark, data_dir).readings)


def align_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each power station's daily gas burn to gas-fired generation on the gas day."""
    inputs = Inputs(spark, data_dir)
    figures = get_current_figures(inputs.log, filter_power_stations(inputs.catalogue))
    return power.align_generation(
        figures, aggregate_gas_fired_by_day(get_current_readings(inputs.readings))
    )


def _compute_burn_and_electricity(
    inputs: Inputs, model: str
) -> tuple[DataFrame, DataFrame]:
    members = power.filter_power_members(select_models(inputs.models, model))
    gas_burn = power.compute_gas_burn(get_current_figures(inputs.log, members), members)
    return gas_burn, aggregate_gas_fired_by_day(get_current_readings(inputs.readings))


def gas_power_efficiency(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute the efficiency implied by each day's gas burn and gas-fired generation."""
    return power.efficiency(
        *_compute_burn_and_electricity(Inputs(spark, data_dir), model)
    )


def gas_burn_estimate(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Estimate gas burn from generation data, which is published sooner."""
    return power.estimate_gas_burn(
        *_compute_burn_and_electricity(Inputs(spark, data_dir), model)
    )
