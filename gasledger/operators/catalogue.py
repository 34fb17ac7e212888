"""Build, filter and audit the item catalogue, which lists the available and ingested series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, trim

from gasledger.functions.columns import exprs
from gasledger.functions.labels import slugify
from gasledger.functions.parsing import is_filled
from gasledger.operators.merges import keep_last
from gasledger.operators.revisions import get_current_figures

# Relevant items in these categories are ingested from the gas feed.
INGESTED_CATEGORIES = (
    "Demand",
    "Supplies",
    "Storage",
    "Linepack",
    "Price",
    "LNG",
    "Weather",
    "Operating Margins",
    "Balancing",
    "Shrinkage",
)

# Alias and description patterns for power stations, their meters, regions and entry sites.
STATION_ALIAS_PATTERN = "(?is)nts_energy_offtaken.*power_station"
METER_ALIAS_PATTERN = "(?i)meter"
REGION_ALIAS_PATTERN = r"\AN?DM_[A-Z]{2}\z"
ENTRY_SITE_PATTERN = "(?i)system entry volume"

DEFAULT_VALUE_TYPE = "flow"
PUBLISHED_FIELDS = (
    "category",
    "description",
    "frequency",
    "native_unit",
    "publication_time",
    "relevant",
)


def is_active(categories: Sequence[str] = INGESTED_CATEGORIES) -> Column:
    """Return whether a catalogue item is ingested from the feed. Never null."""
    return coalesce(col("relevant") & col("category").isin(*categories), lit(False))


def active_items(
    catalogue: DataFrame, categories: Sequence[str] = INGESTED_CATEGORIES
) -> DataFrame:
    """Filter to ingested items, using only ``relevant`` if there is no ``category`` column."""
    return catalogue.where(
        is_active(categories) if "category" in catalogue.columns else "relevant"
    )


def filter_power_stations(catalogue: DataFrame) -> DataFrame:
    """Filter to station offtake items, excluding individual meters to avoid double counting."""
    alias = col("key_name")
    return catalogue.where(
        alias.rlike(STATION_ALIAS_PATTERN) & ~alias.rlike(METER_ALIAS_PATTERN)
    )


def filter_demand_regions(catalogue: DataFrame) -> DataFrame:
    """Filter to the daily-metered and non-daily-metered demand items of each distribution zone."""
    return catalogue.where(col("key_name").rlike(REGION_ALIAS_PATTERN))


def find_rows_without_id(item_list: DataFrame) -> DataFrame:
    return item_list.where(~is_filled("pubob_id"))


def deduplicate_item_list(item_list: DataFrame) -> DataFrame:
    """Deduplicate the publisher's item list, keeping the last row for each trimmed ID."""
    valid_rows = item_list.where(is_filled("pubob_id")).withColumn(
        "pubob_id", trim("pubob_id")
    )
    return keep_last(valid_rows, ["pubob_id"], ["sheet_row"])


def with_value_type(items: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``value_type`` from the lowest-numbered rule whose keyword occurs in the category.

    The rules are a small, manually maintained list, so a scalar subquery collects them into a
    single array.
    """
    sorted_rules = rules.selectExpr(
        "sort_array(collect_list(struct(rule_no, lower(keyword) AS keyword, value_type)))"
    )
    first_match = expr(
        "get(filter(_rules, r -> contains(lower(category), r.keyword)), 0)"
    )
    return (
        items.withColumn("_rules", sorted_rules.scalar())
        .withColumn(
            "value_type", coalesce(first_match["value_type"], lit(DEFAULT_VALUE_TYPE))
        )
        .drop("_rules")
    )


def build_catalogue_rows(item_list: DataFrame, rules: DataFrame) -> DataFrame:
    """Build catalogue rows from the item list. A curated alias overrides the derived one."""
    alias = coalesce(expr("nullif(trim(curated_name), '')"), slugify("description"))
    return with_value_type(
        deduplicate_item_list(item_list).withColumn("key_name", alias), rules
    )


def classify_catalogue_changes(item_list: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Classify each incoming item as an insert, update or unchanged relative to the catalogue."""
    fields = struct(*PUBLISHED_FIELDS, is_active().alias("active"))
    incoming = deduplicate_item_list(item_list).select("pubob_id", fields.alias("line"))
    diff_exprs = ", ".join(
        f"IF(line.{name} <=> held.{name}, NULL, '{name}')" for name in PUBLISHED_FIELDS
    )
    joined = incoming.join(
        catalogue.select("pubob_id", fields.alias("held")), "pubob_id", "left"
    )
    return joined.selectExpr(
        "*",
        f"IF(held IS NULL, array(), array_compact(array({diff_exprs}))) AS changed_fields",
    ).selectExpr(
        "pubob_id",
        """CASE WHEN held IS NULL THEN 'insert'
                WHEN size(changed_fields) > 0 THEN 'update'
                ELSE 'unchanged' END AS change_kind""",
        "changed_fields",
        "coalesce(held.active, false) AS was_active",
        "line.active AS is_active",
    )


def compute_catalogue_coverage(catalogue: DataFrame, log: DataFrame) -> DataFrame:
    """Count registered items, active items and items with data per category.

    Unregistered items are aggregated into a single row.
    """
    log_stats = log.groupBy("pubob_id").agg(
        *exprs("count(*) AS held_rows", "max(gas_day) AS last_day")
    )
    registered_items = catalogue.select(
        "pubob_id", "category", is_active().alias("active")
    )
    return (
        registered_items.join(log_stats, "pubob_id", "full")
        .groupBy(expr("active IS NOT NULL AS registered"), "category")
        .agg(
            *exprs(
                "count(*) AS item_count",
                "count_if(active) AS active_items",
                "count(held_rows) AS items_with_data",
                "count_if(active AND held_rows IS NULL) AS active_without_data",
                "coalesce(sum(held_rows), 0) AS log_rows",
                "max(last_day) AS latest_gas_day",
            )
        )
    )


def find_untracked_entry_sites(
    catalogue: DataFrame, site_lists: DataFrame, log: DataFrame
) -> DataFrame:
    """Return the entry sites that are not in any site list, with their flow statistics."""
    sites = (
        catalogue.where("category = 'Supplies'")
        .where(col("description").rlike(ENTRY_SITE_PATTERN))
        .join(site_lists, "pubob_id", "left_anti")
        .select("pubob_id", "description")
    )
    flow_stats = (
        get_current_figures(log, sites)
        .groupBy("pubob_id")
        .agg(
            *exprs(
                "count(value_mcm) AS days_with_data",
                "count_if(value_mcm != 0) AS days_flowing",
                "avg(value_mcm) AS mean_mcm",
                "max(IF(value_mcm IS NULL, NULL, gas_day)) AS last_day",
            )
        )
    )
    return sites.join(flow_stats, "pubob_id", "left").fillna(
        0, ["days_with_data", "days_flowing"]
    )
