"""Queries that build and publish the report and its sections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.inputs import Inputs
from gasledger.jobs import scheduled
from gasledger.jobs.imports import import_history
from gasledger.jobs.persist import persist_balance
from gasledger.jobs.publish import PublishedReport, publish_report, get_reported_items
from gasledger.operators import drilldown, report
from gasledger.operators.balance import component_breakdown
from gasledger.operators.models import DEFAULT_MODEL, select_models
from gasledger.operators.revisions import get_current_figures, get_current_volumes
from gasledger.plans import create_store
from gasledger.plans.balances import daily_balance
from gasledger.workspace import unique_folder


def day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's headline and mark the day as partial, older than the latest, or current."""
    return report.build_day_summary(daily_balance(spark, data_dir))


def report_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the report index: available days, the default day and the balance trend."""
    return report.build_report_index(daily_balance(spark, data_dir))


def drilldown_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each report group to its sites and labels."""
    inputs = Inputs(spark, data_dir)
    return drilldown.build_drilldown_map(inputs.site_lists, inputs.catalogue)


def ranked_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sites in each report group by volume for each day."""
    inputs = Inputs(spark, data_dir)
    site_lists = inputs.site_lists
    catalogue = inputs.catalogue
    current = get_current_figures(
        inputs.log, drilldown.get_drilldown_items(site_lists, catalogue)
    )
    return drilldown.rank_drilldown_sites(current, site_lists, catalogue)


def ranked_breakdown(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Rank each day's components in display order, with the entry total split by origin."""
    inputs = Inputs(spark, data_dir)
    members = select_models(inputs.models, model)
    site_lists = inputs.site_lists
    current = get_current_volumes(
        inputs.log, members, report.get_entry_sites(site_lists)
    )
    breakdown = report.split_entry_total(
        component_breakdown(current, members), current, site_lists
    )
    return report.rank_breakdown(breakdown)


def drilldown_coverage(
    spark: SparkSession, data_dir: str, model: str = DEFAULT_MODEL
) -> DataFrame:
    """Compute how much of each reported component is covered by its drilldown sites."""
    inputs = Inputs(spark, data_dir)
    members = select_models(inputs.models, model)
    site_lists = inputs.site_lists
    drilldown_items = drilldown.get_drilldown_items(site_lists, inputs.catalogue)
    current = get_current_volumes(
        inputs.log, members, drilldown_items, report.get_entry_sites(site_lists)
    )
    breakdown = report.split_entry_total(
        component_breakdown(current, members), current, site_lists
    )
    return drilldown.compute_drilldown_coverage(breakdown, current, drilldown_items)


def top_power_stations(
    spark: SparkSession, data_dir: str, top_n: int = drilldown.TOP_STATIONS
) -> DataFrame:
    """Return the top power stations by gas burn for each month."""
    inputs = Inputs(spark, data_dir)
    return drilldown.get_top_power_stations(inputs.log, inputs.catalogue, top_n)


def _publish_report(
    inputs: Inputs, output: str | None, flat_sites: bool
) -> PublishedReport:
    store = create_store(inputs.spark)
    persist_balance(store, inputs.models, log=inputs.log)
    return publish_report(
        store,
        output or unique_folder(inputs.spark, "report").path,
        inputs.site_lists,
        figures=get_current_figures(
            inputs.log, get_reported_items(inputs.site_lists, inputs.catalogue)
        ),
        catalogue=inputs.catalogue,
        flat_sites=flat_sites,
    )


def report_payload(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Persist the balance, publish the report, and return its nested record for each day."""
    return _publish_report(Inputs(spark, data_dir), output, flat_sites=False).days


def report_sites(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the report with one ranked record per day and site, and return those records."""
    return _publish_report(Inputs(spark, data_dir), output, flat_sites=True).sites


def feeds_to_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import the history, run the scheduled pipeline and return the report's headlines."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark)
    import_history(store, inputs.catalogue, inputs.log, inputs.readings)
    return scheduled.run_scheduled_pipeline(
        store,
        output or unique_folder(spark, "report").path,
        gas_responses=inputs.gas_responses,
        generation_responses=inputs.generation_responses,
        models=inputs.models,
        site_lists=inputs.site_lists,
    )
