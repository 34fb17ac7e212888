"""Reconciliation of published figures against each other and against physical stock."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, when

from gasledger.functions.columns import exprs
from gasledger.functions.numbers import finite_or_null, round_volume_columns
from gasledger.functions.units import gwh_to_mcm, kwh_to_mcm
from gasledger.operators.links import get_link_roles
from gasledger.operators.skew import fan_out, join_daily, join_summary

# Site lists for linepack (gas held in the pipelines) at the start and end of a gas day.
OPENING_LINEPACK = "Opening linepack"
CLOSING_LINEPACK = "Closing linepack"

LINEPACK_TOLERANCE_MCM = 5.0
TOTAL_TOLERANCE_MCM = 0.00005
TOTAL_TOLERANCE_SHARE = 0.01
UNIT_TOLERANCE_SHARE = 0.1


def reconcile_totals(
    current: DataFrame,
    links: DataFrame,
    tolerance_mcm: float = TOTAL_TOLERANCE_MCM,
    rel_tolerance: float = TOTAL_TOLERANCE_SHARE,
) -> DataFrame:
    """Compare each official total with the sum of its direct members for each gas day."""
    roles = get_link_roles(links, "member").withColumnRenamed("from_id", "total_id")
    member_counts = roles.groupBy("total_id").agg(
        expr("count_if(role = 'member') AS members")
    )
    daily = (
        fan_out(current, roles)
        .groupBy("total_id", "gas_day")
        .agg(
            *exprs(
                "max(value_mcm) FILTER (WHERE role = 'self') AS total_mcm",
                "sum(value_mcm) FILTER (WHERE role = 'member') AS members_mcm",
                "count(value_mcm) FILTER (WHERE role = 'member') AS reporting_members",
            )
        )
        .where("coalesce(total_mcm, members_mcm) IS NOT NULL")
    )
    difference = expr("total_mcm - members_mcm")
    verdict = (
        when(isnull("total_mcm"), "no_total")
        .when(isnull("members_mcm"), "no_members")
        .when(
            F.abs(difference) <= F.abs("total_mcm") * rel_tolerance + tolerance_mcm,
            "agrees",
        )
        .otherwise("differs")
    )
    reconciled = daily.join(member_counts, "total_id").select(
        "total_id",
        "gas_day",
        "total_mcm",
        "members_mcm",
        difference.alias("difference_mcm"),
        "members",
        "reporting_members",
        verdict.alias("verdict"),
    )
    return round_volume_columns(
        reconciled, "total_mcm", "members_mcm", "difference_mcm"
    )


def verify_member_units(
    current: DataFrame, links: DataFrame, rel_tolerance: float = UNIT_TOLERANCE_SHARE
) -> DataFrame:
    """Infer each member's unit by comparing its values with the total minus the other members.

    A day is tested if the total has a volume and the member has a non-zero value. A unit is
    inferred if it matches on more than half of the tested days, regardless of the stored unit.
    """
    roles = get_link_roles(links.where("pubob_id != linked_id"), "member")
    figures = fan_out(
        current.select("gas_day", "pubob_id", "value_raw", "value_mcm"), roles
    )
    join_key = ["from_id", "gas_day"]
    unexplained = """max(value_mcm) FILTER (WHERE role = 'self')
                     - coalesce(sum(value_mcm) FILTER (WHERE role = 'member'), 0) AS unexplained"""
    totals = figures.groupBy(*join_key).agg(expr(unexplained)).dropna()
    members = figures.where(
        (col("role") == "member") & (finite_or_null("value_raw") != 0)
    )

    expected_mcm = expr("unexplained + coalesce(value_mcm, 0)")
    volumes = {
        "kwh": kwh_to_mcm("value_raw"),
        "gwh": gwh_to_mcm("value_raw"),
        "mcm": col("value_raw"),
        "stored_unit": col("value_mcm"),
    }
    match_counts = (
        count_if(F.abs(mcm - expected_mcm) <= rel_tolerance * F.abs(mcm)).alias(
            f"{unit}_days"
        )
        for unit, mcm in volumes.items()
    )
    when_clauses = (
        f"WHEN 2 * {unit}_days > tested_days THEN '{unit}'" for unit in [*volumes][:3]
    )
    return (
        join_summary(members, totals, join_key)
        .groupBy(*exprs("from_id AS total_id", "pubob_id AS member_id"))
        .agg(count("*").alias("tested_days"), *match_counts)
        .withColumn("inferred_unit", expr(f"CASE {' '.join(when_clauses)} END"))
    )


def get_linepack_sites(site_lists: DataFrame) -> DataFrame:
    linepack_sites = site_lists.where(
        col("list_name").isin(OPENING_LINEPACK, CLOSING_LINEPACK)
    )
    return linepack_sites.select("list_name", "pubob_id").distinct()


def check_linepack(
    balance: DataFrame,
    current: DataFrame,
    site_lists: DataFrame,
    tolerance_mcm: float = LINEPACK_TOLERANCE_MCM,
) -> DataFrame:
    """Add a ``verdict`` on whether each day's balance matches the change in linepack.

    A surplus with no matching increase in linepack means the model is double counting gas.
    """
    linepack = (
        current.join(get_linepack_sites(site_lists), "pubob_id")
        .groupBy("gas_day")
        .agg(
            *exprs(
                f"sum(value_mcm) FILTER (WHERE list_name = '{OPENING_LINEPACK}') AS opening_mcm",
                f"sum(value_mcm) FILTER (WHERE list_name = '{CLOSING_LINEPACK}') AS closing_mcm",
            )
        )
    )
    verdict = (
        when(expr("unexplained_mcm IS NULL OR NOT complete"), "unknown")
        .when(F.abs("unexplained_mcm") <= tolerance_mcm, "consistent")
        .otherwise("inconsistent")
    )
    return (
        join_daily(balance, linepack, "left")
        .selectExpr(
            "*",
            "round(balance_mcm - (closing_mcm - opening_mcm), 6) AS unexplained_mcm",
        )
        .withColumn("verdict", verdict)
    )


def check_storage_stock(current: DataFrame, links: DataFrame) -> DataFrame:
    """Compare each storage site's reported flows with its day-over-day change in stock."""
    daily = (
        fan_out(current, get_link_roles(links, "inflow", "outflow"))
        .groupBy(expr("from_id AS stock_id"), "gas_day")
        .agg(
            *exprs(
                "max(value_mcm) FILTER (WHERE role = 'self') AS stock_mcm",
                "coalesce(sum(value_mcm) FILTER (WHERE role = 'inflow'), 0D) AS inflow_mcm",
                "coalesce(sum(value_mcm) FILTER (WHERE role = 'outflow'), 0D) AS outflow_mcm",
            )
        )
    )
    window = "OVER (PARTITION BY stock_id ORDER BY gas_day)"
    changes = (
        daily.selectExpr(
            "stock_id",
            "gas_day",
            f"""IF(datediff(gas_day, lag(gas_day) {window}) = 1,
                   stock_mcm - lag(stock_mcm) {window}, NULL) AS stock_change_mcm""",
            "inflow_mcm",
            "outflow_mcm",
        )
        .where("stock_change_mcm IS NOT NULL")
        .selectExpr(
            "*", "stock_change_mcm - (inflow_mcm - outflow_mcm) AS unexplained_mcm"
        )
    )
    return round_volume_columns(
        changes, "stock_change_mcm", "inflow_mcm", "outflow_mcm", "unexplained_mcm"
    )
