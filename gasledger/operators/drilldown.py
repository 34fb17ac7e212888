"""Site-level drill-down. Site volumes are informational and may not sum to the component total."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    negative,
    row_number,
    translate,
)

from gasledger.functions.columns import exprs
from gasledger.functions.labels import alias_to_label
from gasledger.functions.numbers import round_volume_columns
from gasledger.operators.catalogue import filter_demand_regions, filter_power_stations
from gasledger.operators.revisions import get_current_figures
from gasledger.operators.sequences import count_before, scan_groups
from gasledger.operators.skew import fan_out

# Groups derived from the catalogue, and the alias prefixes and suffixes stripped from labels.
STATION_GROUP = "Power generation"
REGION_GROUP = "Residential/commercial"
OUTFLOW_PREFIX = "OUT_"
STATION_PREFIX = "nts_energy_offtaken_"
STATION_SUFFIX = "_nts_power_station"

SITE_DECIMALS = 4
TOP_STATIONS = 15


def get_drilldown_items(site_lists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the distinct drill-down ``(group_name, pubob_id)`` pairs, without labels."""
    return (
        site_lists.where("in_drilldown")
        .selectExpr("list_name AS group_name", "pubob_id")
        .union(filter_power_stations(catalogue).select(lit(STATION_GROUP), "pubob_id"))
        .union(filter_demand_regions(catalogue).select(lit(REGION_GROUP), "pubob_id"))
        .distinct()
    )


def build_drilldown_map(site_lists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Map each report group to its sites and labels, using site lists and catalogue aliases."""
    default_label = alias_to_label(coalesce("key_name", "pubob_id"), OUTFLOW_PREFIX)
    listed_sites = (
        site_lists.where("in_drilldown")
        .join(catalogue.select("pubob_id", "key_name"), "pubob_id", "left")
        .select("list_name", "pubob_id", coalesce("site_label", default_label))
    )
    stations = filter_power_stations(catalogue).select(
        lit(STATION_GROUP),
        "pubob_id",
        alias_to_label("key_name", STATION_PREFIX, STATION_SUFFIX),
    )
    regions = filter_demand_regions(catalogue).select(
        lit(REGION_GROUP), "pubob_id", translate("key_name", "_", " ")
    )
    return (
        listed_sites.union(stations)
        .union(regions)
        .toDF("group_name", "pubob_id", "label")
        .distinct()
    )


def compute_site_volumes(
    current: DataFrame, site_lists: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return each site's rounded daily volume, keeping days with non-zero flow before rounding."""
    nonzero_volumes = current.where("value_mcm != 0").select(
        "gas_day", "pubob_id", F.round("value_mcm", SITE_DECIMALS).alias("volume_mcm")
    )
    return nonzero_volumes.join(
        build_drilldown_map(site_lists, catalogue), "pubob_id"
    ).select("gas_day", "group_name", "pubob_id", "label", "volume_mcm")


def rank_drilldown_sites(
    current: DataFrame, site_lists: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Rank sites with non-zero flow by descending volume within each day and group."""
    ranked = scan_groups(
        compute_site_volumes(current, site_lists, catalogue),
        ["gas_day", "group_name"],
        [negative("volume_mcm"), "label", "pubob_id"],
        {"site_rank": count_before()},
        sizes=get_drilldown_items(site_lists, catalogue).select("group_name"),
    )
    return ranked.withColumn("site_rank", expr("CAST(site_rank + 1 AS INT)"))


def compute_drilldown_coverage(
    breakdown: DataFrame, current: DataFrame, items: DataFrame
) -> DataFrame:
    """Reconcile each component's daily volume with the sites in the group of the same name."""
    sites = items.selectExpr("group_name AS component", "pubob_id")
    site_counts = sites.groupBy("component").agg(expr("count(*) AS listed_sites"))
    site_totals = (
        fan_out(current, sites)
        .groupBy("gas_day", "component")
        .agg(
            *exprs("sum(value_mcm) AS sites_mcm", "count(value_mcm) AS reporting_sites")
        )
    )
    coverage = (
        breakdown.join(site_counts, "component")
        .join(site_totals, ["gas_day", "component"], "left")
        .fillna(0, ["sites_mcm", "reporting_sites"])
        .selectExpr(
            "gas_day",
            "component",
            "side",
            "volume_mcm AS component_mcm",
            "sites_mcm",
            "volume_mcm - sites_mcm AS unexplained_mcm",
            "listed_sites",
            "reporting_sites",
        )
    )
    return round_volume_columns(
        coverage, "component_mcm", "sites_mcm", "unexplained_mcm"
    )


def get_top_power_stations(
    log: DataFrame, catalogue: DataFrame, top_n: int = TOP_STATIONS
) -> DataFrame:
    """Return each month's top stations by gas consumption and their share of the monthly total."""
    stations = filter_power_stations(catalogue).select("pubob_id", "key_name")
    consumption = (
        get_current_figures(log, stations)
        .groupBy(expr("trunc(gas_day, 'month') AS month_start"), "pubob_id")
        .agg(
            *exprs(
                "round(sum(value_mcm), 6) AS volume_mcm",
                "count_if(value_mcm > 0) AS days",
            )
        )
        .where("volume_mcm > 0")
    )
    # Aggregate totals separately so the ranking window can apply its top-N limit before shuffling.
    monthly_totals = consumption.groupBy("month_start").agg(
        expr("sum(volume_mcm) AS month_mcm")
    )
    rank_window = Window.partitionBy("month_start").orderBy(
        desc("volume_mcm"), "pubob_id"
    )
    return (
        consumption.withColumn("station_rank", row_number().over(rank_window))
        .where(col("station_rank") <= top_n)
        .join(monthly_totals, "month_start")
        .join(stations, "pubob_id")
        .selectExpr(
            "month_start",
            "station_rank",
            "pubob_id",
            "key_name",
            "volume_mcm",
            "days AS running_days",
            "volume_mcm / month_mcm AS share",
        )
    )
