"""Queries for current figures, revision history and data quality in the gas log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from gasledger.inputs import Inputs
from gasledger.operators import history, log_quality, profiles, revisions, series
from gasledger.operators.links import get_linked_items
from gasledger.operators.revisions import FIGURE_KEY, VALUE_COLUMNS


def current_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current value of every figure in mcm, with its item's name and category."""
    inputs = Inputs(spark, data_dir)
    return (
        revisions.get_current_figures(inputs.log)
        .join(inputs.catalogue, "pubob_id", "left")
        .select(
            *FIGURE_KEY,
            "row_id",
            *VALUE_COLUMNS,
            "value_mcm",
            "applicable_at",
            "key_name",
            "category",
        )
    )


def figures_as_of(
    spark: SparkSession,
    data_dir: str,
    instant: datetime = datetime(2026, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Compare each figure as of ``instant`` with its current value."""
    return revisions.figures_as_of(Inputs(spark, data_dir).log, instant)


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence of revisions for every figure."""
    return history.revision_history(Inputs(spark, data_dir).log)


def revision_size_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the difference between each item's initial and current figures."""
    return history.compute_revision_size_by_item(Inputs(spark, data_dir).log)


def quality_flag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions between quality flags to help infer what the flags mean."""
    return history.count_quality_flag_transitions(Inputs(spark, data_dir).log)


def monthly_item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each series to a monthly sum, closing value or mean, depending on its type."""
    inputs = Inputs(spark, data_dir)
    return series.compute_monthly_rollup(
        revisions.get_current_figures(inputs.log), inputs.catalogue
    )


def signed_flow_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each site list's flows by direction."""
    inputs = Inputs(spark, data_dir)
    site_lists = inputs.site_lists
    return series.compute_signed_flows(
        revisions.get_current_figures(inputs.log, site_lists), site_lists
    )


def calorific_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volumes using each site's measured calorific value."""
    inputs = Inputs(spark, data_dir)
    links = inputs.links
    current = revisions.get_current_figures(
        inputs.log, get_linked_items(links, "calorific")
    )
    return series.convert_by_calorific_value(current, links)


def value_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect current figures far above the typical magnitude of their series."""
    return series.detect_value_spikes(
        revisions.get_current_figures(Inputs(spark, data_dir).log)
    )


def repair_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the values that would be filled in or lost by the unit repair."""
    return log_quality.build_repair_report(Inputs(spark, data_dir).log)


def unit_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items whose stored unit differs from the catalogue unit."""
    inputs = Inputs(spark, data_dir)
    return log_quality.detect_unit_drift(inputs.log, inputs.catalogue)


def cadence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items published far more or less often than their registered frequency."""
    inputs = Inputs(spark, data_dir)
    return log_quality.check_cadence(inputs.log, inputs.catalogue)


def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the log's monthly growth and duplication using sketches."""
    return profiles.profile_log(Inputs(spark, data_dir).log)


def approx_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from gas day to publication for each category's revisions."""
    inputs = Inputs(spark, data_dir)
    return profiles.compute_publication_lag(inputs.log, inputs.catalogue)


def approx_busiest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter items by log row count in each month."""
    return profiles.find_heavy_hitters(Inputs(spark, data_dir).log)
