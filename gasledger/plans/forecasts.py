"""Queries that fit statistical models and generate predictions."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gasledger.estimates import demand, nowcast, risk
from gasledger.inputs import Inputs
from gasledger.operators.balance import component_breakdown
from gasledger.operators.generation import (
    get_current_readings,
    aggregate_gas_fired_by_day,
)
from gasledger.operators.links import get_linked_items
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.revisions import FIGURE_KEY, get_current_figures
from gasledger.workspace import eager_checkpoint, written

logger = logging.getLogger(__name__)


def _load_weather_days(inputs: Inputs) -> DataFrame:
    links = inputs.links
    return demand.join_weather_and_demand(
        get_current_figures(inputs.log, get_linked_items(links, "weather")), links
    )


def weather_demand_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each region's demand on its weather index."""
    return demand.fit_weather_regression(_load_weather_days(Inputs(spark, data_dir)))


def demand_forecast(
    spark: SparkSession, data_dir: str, test_from: date = date(2026, 3, 15)
) -> DataFrame:
    """Forecast regional demand from ``test_from`` onwards and log the test error."""
    predictions = eager_checkpoint(
        demand.forecast_demand(_load_weather_days(Inputs(spark, data_dir)), test_from)
    )
    errors = demand.compute_forecast_errors(predictions).first()
    logger.info("median relative error: forecast %s, baseline %s", *errors)
    return predictions


def revision_risk(
    spark: SparkSession, data_dir: str, test_from: date = date(2026, 3, 1)
) -> DataFrame:
    """Predict each figure's revision risk from ``test_from`` onwards and log the ROC AUC."""
    figures = written(risk.get_first_publications(Inputs(spark, data_dir).log))
    scored = eager_checkpoint(risk.predict_revision_risk(figures, test_from))
    logger.info(
        "area under the ROC curve on the later days: %s", risk.compute_auc(scored)
    )
    return scored


def partial_day_nowcast(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Estimate the missing components of incomplete days and compute the resulting balance."""
    inputs = Inputs(spark, data_dir)
    members = select_models(inputs.models, model)
    links = inputs.links
    figures = get_current_figures(
        inputs.log, members, nowcast.get_signal_items(members, links)
    )
    current = eager_checkpoint(figures.select(*FIGURE_KEY, "value_raw", "value_mcm"))
    breakdown = eager_checkpoint(component_breakdown(current, members))
    electricity = aggregate_gas_fired_by_day(get_current_readings(inputs.readings))
    estimates = nowcast.estimate_missing(
        breakdown, current, members, links, electricity
    )
    return nowcast.with_nowcast_balance(estimates, breakdown)
