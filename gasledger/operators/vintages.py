"""Point-in-time balances: when each day became complete and why it was later restated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from gasledger.functions.columns import exprs
from gasledger.functions.days import utc_date
from gasledger.functions.numbers import round_volume_columns
from gasledger.operators.balance import (
    SIDE_SIGN,
    component_breakdown,
    daily_balance,
    tier_sums,
)
from gasledger.operators.revisions import (
    FIGURE_KEY,
    figures_as_of,
    get_figures_by_age,
    summarise_items,
)
from gasledger.operators.skew import fan_out, join_daily
from gasledger.workspace import eager_checkpoint

VINTAGE_AGES = (1, 2, 3, 7, 30)


def compute_balance_vintages(
    log: DataFrame, members: DataFrame, ages: Sequence[int] = VINTAGE_AGES
) -> DataFrame:
    """Compare each gas day's balance as of ``ages`` days later with its final balance."""
    group_cols = ["age_days"]
    figures = get_figures_by_age(log, ages, members)
    final_value_sql = "max(IF(age_days IS NULL, {}, NULL)) OVER (PARTITION BY gas_day)"
    return (
        daily_balance(component_breakdown(figures, members, group_cols), group_cols)
        .selectExpr(
            "age_days",
            "gas_day",
            "balance_mcm",
            "status",
            "complete",
            f"{final_value_sql.format('status')} AS final_status",
            f"round({final_value_sql.format('balance_mcm')} - balance_mcm, 6) AS restated_mcm",
        )
        .where("age_days IS NOT NULL")
    )


def find_restatement_causes(
    log: DataFrame, members: DataFrame, instant: datetime
) -> DataFrame:
    """Find components that changed after ``instant``, on days that already had a balance by then.

    A day's ``balance_effect_mcm`` values sum to the change in its balance. ``cause`` is one of
    ``appeared``, ``vanished``, ``changed_source`` (switched between site-level figures and the
    official total) or ``revised``.
    """
    compare_as_of = partial(figures_as_of, instant=instant, with_later_figures=True)
    snapshots = (
        summarise_items(log, [members], compare_as_of)
        .selectExpr(
            *FIGURE_KEY,
            "then_row_id",
            "stack(2, false, then_mcm, true, now_mcm) AS (is_now, value_mcm)",
        )
        .where("is_now OR then_row_id IS NOT NULL")
    )
    volume_sql = "coalesce(official_mcm, sites_mcm)"
    changes = (
        tier_sums(snapshots, members, ["is_now"])
        .groupBy("gas_day", "component", "side")
        .agg(
            *exprs(
                f"max({volume_sql}) FILTER (WHERE NOT is_now) AS then_mcm",
                f"max({volume_sql}) FILTER (WHERE is_now) AS now_mcm",
                "count(official_mcm) = 1 AS changed_source",
            )
        )
        .selectExpr(
            "*",
            "round(coalesce(now_mcm, 0D) - coalesce(then_mcm, 0D), 6) AS change",
            "count(then_mcm) OVER (PARTITION BY gas_day) > 0 AS had_balance",
        )
        .where("had_balance AND change != 0")
        .selectExpr(
            "gas_day",
            "component",
            "side",
            "then_mcm",
            "now_mcm",
            f"change * {SIDE_SIGN} AS balance_effect_mcm",
            """CASE WHEN then_mcm IS NULL THEN 'appeared'
                    WHEN now_mcm IS NULL THEN 'vanished'
                    WHEN changed_source THEN 'changed_source'
                    ELSE 'revised' END AS cause""",
        )
    )
    return round_volume_columns(changes, "then_mcm", "now_mcm")


def compute_component_delays(log: DataFrame, members: DataFrame) -> DataFrame:
    """Summarise each component's delay in days from the gas day to its first ingested figure.

    ``days_missing`` counts days that are incomplete because this component is missing while others
    have arrived. ``days_last`` counts complete days on which it arrived last, including ties.
    """
    min_ingested_at = expr("min(ingested_at) AS first_stored")
    first_arrivals = summarise_items(
        log, [members], lambda df: df.groupBy(*FIGURE_KEY).agg(min_ingested_at)
    )
    delays = eager_checkpoint(
        fan_out(first_arrivals, members)
        .groupBy("gas_day", "component", "side")
        .agg(F.min(datediff(utc_date("first_stored"), "gas_day")).alias("delay"))
    )
    daily_stats = delays.groupBy("gas_day").agg(
        *exprs("count(*) AS arrived", "max(delay) AS longest")
    )
    component_count, day_count = delays.selectExpr(
        "count(DISTINCT struct(component, side))", "count(DISTINCT gas_day)"
    ).first()
    return (
        join_daily(delays, daily_stats)
        .groupBy("component", "side")
        .agg(
            *exprs(
                "count(*) AS days",
                f"{day_count} - count(*) AS days_missing",
                "median(delay) AS usual_delay_days",
                "max(delay) AS longest_delay_days",
                f"count_if(arrived = {component_count} AND delay = longest) AS days_last",
            )
        )
    )
