"""The report dataset: headline figures, ranked components and sites for every gas day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    lit,
    map_from_arrays,
    when,
)

from gasledger.functions.columns import exprs
from gasledger.functions.labels import format_signed_volume
from gasledger.functions.numbers import display_round
from gasledger.operators.balance import with_stored_names
from gasledger.operators.skew import join_daily

# The official entry total is reported as the two site lists in ENTRY_PARTS plus a residual.
ENTRY_TOTAL = "Subterminal entry (UKCS + Norway)"
ENTRY_PARTS = ("UKCS production", "Norway (Langeled)")
ENTRY_RESIDUAL = "Other entry sites"

VOLUME_DECIMALS = 3
TREND_DECIMALS = 2
HEADLINE_VOLUMES = ("total_supply_mcm", "total_demand_mcm", "balance_mcm")
HEADLINE_FIELDS = (*HEADLINE_VOLUMES, "status", "complete", "days_behind")

_SUM_EPSILON_MCM = 1e-9


def _round_for_display(
    df: DataFrame, *columns: str, places: int = VOLUME_DECIMALS
) -> DataFrame:
    return df.withColumns({name: display_round(name, places) for name in columns})


def get_entry_sites(site_lists: DataFrame) -> DataFrame:
    """Return the distinct items in the site lists used to split the entry total."""
    entry_sites = site_lists.where(col("list_name").isin(*ENTRY_PARTS))
    return entry_sites.select("list_name", "pubob_id").distinct()


def split_entry_total(
    breakdown: DataFrame, current: DataFrame, site_lists: DataFrame
) -> DataFrame:
    """Replace the entry total in the breakdown with its parts and a residual.

    The residual is clamped at zero, so the parts exceed the total on days when the site volumes do.
    """
    sums = [
        F.sum(when(col("list_name") == part, col("value_mcm"))) for part in ENTRY_PARTS
    ]
    daily_parts = (
        current.join(get_entry_sites(site_lists), "pubob_id")
        .groupBy("gas_day")
        .agg(array(*sums).alias("parts"))
    )
    volumes = {
        part: expr(f"coalesce(parts[{i}], 0D)") for i, part in enumerate(ENTRY_PARTS)
    }
    residual = col("volume_mcm") - sum(volumes.values())
    volumes[ENTRY_RESIDUAL] = when(residual >= _SUM_EPSILON_MCM, residual).otherwise(
        0.0
    )

    component_map = when(
        (col("component") == ENTRY_TOTAL) & (col("side") == "supply"),
        map_from_arrays(lit(list(volumes)), array(*volumes.values())),
    ).otherwise(create_map("component", "volume_mcm"))
    return (
        join_daily(breakdown, daily_parts, "left")
        .select(
            "gas_day", "side", explode(component_map).alias("component", "volume_mcm")
        )
        .select("gas_day", "component", "side", "volume_mcm")
    )


def rank_breakdown(breakdown: DataFrame) -> DataFrame:
    """Rank each day's components by volume, and add a display rank that puts supply first."""
    rank_sql = "row_number() OVER (PARTITION BY gas_day ORDER BY {}volume_mcm DESC, component, side)"
    ranked = breakdown.selectExpr(
        "*",
        rank_sql.format("") + " AS volume_rank",
        rank_sql.format("side != 'supply', ") + " AS display_rank",
    )
    return _round_for_display(ranked, "volume_mcm")


def build_headline_figures(balance: DataFrame) -> DataFrame:
    """Return each day's rounded totals, its lag behind the latest day and a default-day flag.

    The report defaults to the latest complete day, or the latest day if none is complete.
    """
    latest = "max(gas_day) OVER ()"
    latest_complete = "max(IF(complete, gas_day, NULL)) OVER ()"
    return _round_for_display(with_stored_names(balance), *HEADLINE_VOLUMES).selectExpr(
        "gas_day",
        *HEADLINE_VOLUMES,
        "status",
        "complete",
        f"datediff({latest}, gas_day) AS days_behind",
        f"gas_day = coalesce({latest_complete}, {latest}) AS is_default_day",
    )


def build_day_summary(balance: DataFrame) -> DataFrame:
    """Return the headline figures with a freshness status and display labels."""
    return build_headline_figures(balance).select(
        "gas_day",
        *HEADLINE_FIELDS,
        *exprs(
            """CASE WHEN NOT complete THEN 'partial'
                    WHEN days_behind > 0 THEN 'behind'
                    ELSE 'current' END AS freshness""",
            "concat(CAST(gas_day AS STRING), IF(complete, '', ' (partial)')) AS day_label",
        ),
        concat_ws(" · ", format_signed_volume("balance_mcm"), "status").alias(
            "headline"
        ),
    )


def build_report_index(balance: DataFrame) -> DataFrame:
    """Return one row with the days, default day and trend, or no rows if ``balance`` is empty."""
    summary = _round_for_display(
        balance, "balance_mcm", places=TREND_DECIMALS
    ).selectExpr(
        "sort_array(collect_list(struct(gas_day, balance_mcm, complete))) AS trend",
        "max(gas_day) AS latest_gas_day",
        "max(gas_day) FILTER (WHERE complete) AS latest_complete_day",
    )
    return summary.where("latest_gas_day IS NOT NULL").selectExpr(
        "coalesce(latest_complete_day, latest_gas_day) AS default_day",
        "latest_gas_day",
        "trend.gas_day AS days",
        "trend.balance_mcm AS trend_balance",
        "trend.complete AS trend_complete",
    )


def _collect_by_volume_desc(tiebreakers: str, fields: tuple[str, ...]) -> str:
    """Build a SQL aggregate that collects ``fields`` by descending volume, then ``tiebreakers``."""
    element = f"struct(-volume_mcm AS size, {tiebreakers}, struct({', '.join(fields)}) AS shown)"
    return f"sort_array(collect_list({element})).shown"


def build_day_records(balance: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Build one nested record per balance day, with its headline figures and ranked components."""
    components = _collect_by_volume_desc(
        "component, side", ("component", "side", "shown_mcm AS volume_mcm")
    )
    nested_breakdown = (
        breakdown.withColumn("shown_mcm", display_round("volume_mcm", VOLUME_DECIMALS))
        .groupBy("gas_day")
        .agg(expr(f"{components} AS breakdown"))
    )
    return (
        build_headline_figures(balance)
        .join(nested_breakdown, "gas_day", "left")
        .selectExpr(
            "gas_day",
            f"struct({', '.join(HEADLINE_FIELDS)}) AS balance",
            "coalesce(breakdown, array()) AS breakdown",
        )
    )


def with_nested_sites(day_records: DataFrame, sites: DataFrame) -> DataFrame:
    """Add each day's ranked sites, nested by group. All sites for a day are held in one row."""
    drilldown = (
        sites.groupBy("gas_day", "group_name")
        .agg(
            expr(
                _collect_by_volume_desc("label, pubob_id", ("label", "volume_mcm"))
            ).alias("sites")
        )
        .groupBy("gas_day")
        .agg(expr("sort_array(collect_list(struct(group_name, sites))) AS drilldown"))
    )
    return day_records.join(drilldown, "gas_day", "left").withColumn(
        "drilldown", expr("coalesce(drilldown, array())")
    )
