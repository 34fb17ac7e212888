"""Balance trends over time. Incomplete days are unreliable and excluded from all aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gasledger.functions.columns import exprs
from gasledger.operators.skew import join_daily


def compute_rolling_trend(balance: DataFrame) -> DataFrame:
    """Compute each day's 7-day rolling mean, running total and same-status streak length.

    The input has one row per calendar day, so even the unpartitioned windows stay small.
    """
    complete_balance = "IF(complete, balance_mcm, NULL)"
    by_status = "PARTITION BY complete, status"
    streaks = balance.selectExpr(
        "*",
        f"unix_date(gas_day) - row_number() OVER ({by_status} ORDER BY gas_day) AS run",
    )
    return streaks.selectExpr(
        "gas_day",
        "balance_mcm",
        "status",
        "complete",
        f"avg({complete_balance}) OVER (ORDER BY unix_date(gas_day) RANGE 6 PRECEDING) AS mean_7d_mcm",
        f"coalesce(sum({complete_balance}) OVER (ORDER BY unix_date(gas_day)), 0D) AS running_mcm",
        f"IF(complete, row_number() OVER ({by_status}, run ORDER BY gas_day), 0) AS streak_days",
    )


def compute_monthly_mix(breakdown: DataFrame, balance: DataFrame) -> DataFrame:
    """Compute each component's monthly volume, share of supply or demand, and peak day."""
    monthly_totals = (
        join_daily(breakdown, balance.where("complete"), "left_semi")
        .groupBy(expr("trunc(gas_day, 'month') AS month_start"), "side", "component")
        .agg(
            *exprs(
                "count(*) AS days",
                "sum(volume_mcm) AS volume_mcm",
                "min_by(gas_day, struct(-round(volume_mcm, 6), gas_day)) AS peak_day",
                "round(max(volume_mcm), 6) AS peak_mcm",
            )
        )
    )
    return monthly_totals.selectExpr(
        "month_start",
        "side",
        "component",
        "days",
        "volume_mcm",
        "try_divide(volume_mcm, sum(volume_mcm) OVER (PARTITION BY month_start, side)) AS share",
        "peak_day",
        "peak_mcm",
    )
