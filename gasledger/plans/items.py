"""Queries for the catalogue and the relationships between items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gasledger.estimates.discovery import discover_members
from gasledger.inputs import Inputs
from gasledger.operators import catalogue, hierarchy, matching
from gasledger.operators.revisions import get_current_figures, get_current_volumes


def catalogue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the items that are registered, fetched and present in the log, per category."""
    inputs = Inputs(spark, data_dir)
    return catalogue.compute_catalogue_coverage(inputs.catalogue, inputs.log)


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the catalogue changes from importing the publisher's item list."""
    inputs = Inputs(spark, data_dir)
    return catalogue.classify_catalogue_changes(inputs.sheet, inputs.catalogue)


def untracked_entry_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entry sites in no site list, which explain the shortfall against the official total."""
    inputs = Inputs(spark, data_dir)
    return catalogue.find_untracked_entry_sites(
        inputs.catalogue, inputs.site_lists, inputs.log
    )


def total_hierarchy_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitive closure of each official total's members across nested subtotals."""
    return hierarchy.compute_transitive_members(Inputs(spark, data_dir).links)


def double_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gas flows that are double-counted within a model."""
    inputs = Inputs(spark, data_dir)
    return hierarchy.find_double_counts(inputs.models, inputs.links)


def matching_series_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of items that publish duplicate series."""
    return matching.find_matching_pairs(
        get_current_figures(Inputs(spark, data_dir).log)
    )


def matching_series_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all item IDs that publish the same series."""
    return matching.find_matching_groups(
        get_current_figures(Inputs(spark, data_dir).log)
    )


def copied_series_in_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find model members duplicated under other IDs, and the models that include both copies."""
    inputs = Inputs(spark, data_dir)
    current = get_current_volumes(inputs.log)
    return matching.find_duplicates_in_models(
        current, matching.find_matching_groups(current), inputs.models
    )


def total_member_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unlinked sites that explain an official total or the residual after known members."""
    inputs = Inputs(spark, data_dir)
    return discover_members(
        get_current_figures(inputs.log), inputs.catalogue, inputs.links
    )
