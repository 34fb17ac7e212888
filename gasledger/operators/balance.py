"""Aggregate current figures into component volumes and the daily balance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, expr, when

from gasledger.functions.columns import ColumnOrName, column, exprs
from gasledger.functions.numbers import round_volume_columns
from gasledger.operators.skew import fan_out, join_summary

# A day counts as balanced if its balance is within this inclusive range (mcm).
BALANCED_BAND = (-2.0, 2.0)

# With many models, each member produces one row per day, so member count determines task size.
MEMBERS_PER_TASK = 2500

SIDE_SIGN = "decode(side, 'supply', 1, 'demand', -1, 0)"

# A member's contribution to its component, or null if its sign mode excludes it. A published null
# counts as 0 in a plain sum, so it suppresses the fallback just as a published 0 does.
_CONTRIBUTION = """
    CASE WHEN tier != 0 OR agg_mode = 'sum' THEN coalesce(value_mcm, 0D)
         WHEN agg_mode = 'sign_positive' AND value_mcm > 0 THEN value_mcm
         WHEN agg_mode = 'sign_negative' AND value_mcm < 0 THEN -value_mcm
    END"""


def balance_status(
    balance: ColumnOrName, band: tuple[float, float] = BALANCED_BAND
) -> Column:
    low, high = band
    balance = column(balance)
    return (
        when(balance > high, "surplus")
        .when(balance < low, "deficit")
        .otherwise("balanced")
    )


def estimate_task_count(members: DataFrame) -> int | None:
    """Estimate the task count for the members' daily rows, or return ``None`` for small inputs.

    Spark sizes tasks by compressed bytes, but these rows are many times larger in memory.
    """
    member_count = members.count()
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    return (
        max(member_count // MEMBERS_PER_TASK, parallelism)
        if member_count > MEMBERS_PER_TASK
        else None
    )


def tier_sums(
    current: DataFrame, members: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Sum official and site volumes per component and day. A sum with no contributions is null.

    With many models, partial aggregation in the join tasks would barely reduce the row count, so
    rows are first repartitioned by model and day. This also spreads a large model across tasks.
    """
    keys = [*group_cols, "gas_day", "component", "side"]
    tasks = estimate_task_count(members) if group_cols else None
    joined = fan_out(current, members.distinct(), tasks=tasks)
    joined = joined.withColumn("contribution", expr(_CONTRIBUTION))
    if tasks:
        joined = joined.select(*keys, "tier", "contribution").repartition(
            tasks, *group_cols, "gas_day"
        )
    return joined.groupBy(*keys).agg(
        *exprs(
            "sum(contribution) FILTER (WHERE tier = 0) AS official_mcm",
            "sum(contribution) FILTER (WHERE tier != 0) AS sites_mcm",
        )
    )


def component_breakdown(
    current: DataFrame, members: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each component's official volume per gas day, falling back to its site total.

    ``group_cols`` lists additional grouping columns that identify separate balances, such as
    ``model_name`` when ``members`` contains several models.
    """
    return (
        tier_sums(current, members, group_cols)
        .selectExpr(
            *group_cols,
            "gas_day",
            "component",
            "side",
            "coalesce(official_mcm, sites_mcm) AS volume_mcm",
        )
        .where("volume_mcm IS NOT NULL")
    )


def daily_balance(
    breakdown: DataFrame,
    group_cols: Sequence[str] = (),
    band: tuple[float, float] = BALANCED_BAND,
    tasks: int | None = None,
) -> DataFrame:
    """Compute supply, demand, balance and status per gas day.

    A day is ``complete`` if it has every component that appears anywhere in the breakdown.
    Counting each component on its first day gives the distinct count without a second pass, and
    no window partition holds more than a few rows per calendar day. For a breakdown with many
    models, pass ``estimate_task_count(members)`` as ``tasks``.
    """
    if tasks:
        breakdown = breakdown.repartition(tasks, *group_cols, "component")
    first_seen_day = F.min("gas_day").over(Window.partitionBy(*group_cols, "component"))
    day_window = Window.partitionBy(*group_cols, "component", "gas_day")
    daily_totals = (
        breakdown.withColumns(
            {"debut": first_seen_day, "counted_side": F.min("side").over(day_window)}
        )
        .groupBy(*group_cols, "gas_day")
        .agg(
            *exprs(
                "sum(IF(side = 'supply', volume_mcm, 0D)) AS total_supply",
                "sum(IF(side = 'demand', volume_mcm, 0D)) AS total_demand",
                "count_if(side = counted_side) AS components",
                "count_if(side = counted_side AND gas_day = debut) AS debuts",
            )
        )
    )
    if tasks and group_cols:
        daily_totals = daily_totals.repartition(tasks, *group_cols)
    balance = expr("total_supply - total_demand")
    return daily_totals.select(
        *group_cols,
        "gas_day",
        "total_supply",
        "total_demand",
        balance.alias("balance_mcm"),
        balance_status(balance, band).alias("status"),
        (
            col("components") == F.sum("debuts").over(Window.partitionBy(*group_cols))
        ).alias("complete"),
    )


def with_stored_names(balance: DataFrame) -> DataFrame:
    """Rename the total columns to match the store and report schemas."""
    return balance.withColumnsRenamed(
        {"total_supply": "total_supply_mcm", "total_demand": "total_demand_mcm"}
    )


def audit_fallbacks(current: DataFrame, members: DataFrame) -> DataFrame:
    """Report the source used by each component that has a fallback.

    ``masked`` flags days where an official total of zero hides a non-zero site total.
    """
    component_keys = ["model_name", "component", "side"]
    fallback_components = members.where("tier != 0").select(*component_keys).distinct()
    members = join_summary(members, fallback_components, component_keys, "left_semi")
    sums = tier_sums(current, members, ["model_name"])
    reported = sums.where("coalesce(official_mcm, sites_mcm) IS NOT NULL")
    return round_volume_columns(reported, "official_mcm", "sites_mcm").selectExpr(
        *component_keys,
        "gas_day",
        "official_mcm",
        "sites_mcm",
        "IF(official_mcm IS NULL, 'fallback', 'official') AS source",
        "coalesce(official_mcm = 0 AND sites_mcm != 0, false) AS masked",
    )


def build_component_calendar(breakdown: DataFrame) -> DataFrame:
    """Return every component for every day in the breakdown, with null for missing volumes."""
    days = breakdown.agg(collect_set("gas_day")).scalar()
    components = (
        breakdown.select("component", "side").distinct().withColumn("days", days)
    )
    calendar = components.selectExpr("explode(days) AS gas_day", "component", "side")
    return calendar.join(breakdown, ["gas_day", "component", "side"], "left")


def find_missing_components(breakdown: DataFrame) -> DataFrame:
    """Return each day's missing components with the day and volume they last reported."""
    window_clause = "OVER (PARTITION BY component, side ORDER BY gas_day)"
    return (
        build_component_calendar(breakdown)
        .selectExpr(
            "*",
            f"max(IF(volume_mcm IS NULL, NULL, gas_day)) {window_clause} AS last_seen_day",
            f"last(volume_mcm) IGNORE NULLS {window_clause} AS last_volume_mcm",
        )
        .where("volume_mcm IS NULL")
        .drop("volume_mcm")
    )


def compute_model_change_impact(breakdown: DataFrame, old: str, new: str) -> DataFrame:
    """Compare daily balances and list dropped components when switching from ``old`` to ``new``.

    ``breakdown`` must contain both models, identified by ``model_name``.
    """
    is_old = col("model_name") == old
    is_new = col("model_name") == new
    balances = (
        daily_balance(breakdown, ["model_name"])
        .groupBy("gas_day")
        .agg(
            *(
                F.max(when(condition, col(name))).alias(f"{prefix}_{name}")
                for prefix, condition in (("old", is_old), ("new", is_new))
                for name in ("balance_mcm", "status")
            )
        )
    )
    dropped = (
        breakdown.groupBy("gas_day", "component")
        .agg((bool_or(is_old) & ~bool_or(is_new)).alias("dropped"))
        .where("dropped")
        .groupBy("gas_day")
        .agg(expr("sort_array(collect_list(component)) AS names"))
    )
    return balances.join(dropped, "gas_day", "left").selectExpr(
        "gas_day",
        "old_balance_mcm",
        "new_balance_mcm",
        "round(new_balance_mcm - old_balance_mcm, 6) AS change_mcm",
        "old_status",
        "new_status",
        "old_status IS DISTINCT FROM new_status AS status_changed",
        "coalesce(names, array()) AS dropped_components",
    )
