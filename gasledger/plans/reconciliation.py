"""Queries that reconcile published figures against each other and against physical stock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gasledger.inputs import Inputs
from gasledger.operators import reconcile
from gasledger.operators.balance import component_breakdown, daily_balance
from gasledger.operators.links import get_linked_items
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.revisions import get_current_figures, get_current_volumes
from gasledger.plans.balances import BY_MODEL, LEGACY_MODEL
from gasledger.workspace import eager_checkpoint


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each official total against the sum of its members."""
    inputs = Inputs(spark, data_dir)
    links = inputs.links
    current = get_current_figures(inputs.log, get_linked_items(links, "member"))
    return reconcile.reconcile_totals(current, links)


def verify_member_units(
    spark: SparkSession,
    data_dir: str,
    tolerance_share: float = reconcile.UNIT_TOLERANCE_SHARE,
) -> DataFrame:
    """Infer each member's actual publication unit from its share of the total."""
    inputs = Inputs(spark, data_dir)
    links = inputs.links
    current = eager_checkpoint(
        get_current_figures(inputs.log, get_linked_items(links, "member"))
    )
    return reconcile.verify_member_units(current, links, tolerance_share)


def linepack_check(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = (DEFAULT_MODEL, LEGACY_MODEL),
    tolerance_mcm: float = reconcile.LINEPACK_TOLERANCE_MCM,
) -> DataFrame:
    """Reconcile each model's balance against the daily change in linepack (gas in the pipes)."""
    inputs = Inputs(spark, data_dir)
    members = select_models(inputs.models, *models)
    site_lists = inputs.site_lists
    current = get_current_volumes(
        inputs.log, members, reconcile.get_linepack_sites(site_lists)
    )
    balance = daily_balance(component_breakdown(current, members, BY_MODEL), BY_MODEL)
    reconciled = reconcile.check_linepack(balance, current, site_lists, tolerance_mcm)
    volume_cols = ("balance_mcm", "opening_mcm", "closing_mcm", "unexplained_mcm")
    return reconciled.select(*BY_MODEL, "gas_day", *volume_cols, "verdict")


def storage_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each storage site's flows against the change in its stock."""
    inputs = Inputs(spark, data_dir)
    links = inputs.links
    current = get_current_figures(
        inputs.log, get_linked_items(links, "inflow", "outflow")
    )
    return reconcile.check_storage_stock(current, links)
