"""Compare gas burned for power with the electricity generated from it.

Half-hour periods are equi-joined on the gas day in which they start. This is equivalent to a range
join of each start time against the gas day bounds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from gasledger.functions.days import day_hours
from gasledger.functions.units import GWH_PER_MCM
from gasledger.operators.balance import component_breakdown
from gasledger.operators.revisions import with_day_bounds
from gasledger.operators.skew import join_daily

POWER_COMPONENT = "Power generation"


def filter_power_members(members: DataFrame) -> DataFrame:
    """Return the model members that measure gas burned for power."""
    return members.where(
        (col("component") == POWER_COMPONENT) & (col("side") == "demand")
    )


def compute_gas_burn(current: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the volume of gas burned for power per gas day."""
    volumes = component_breakdown(current, filter_power_members(members))
    return volumes.selectExpr("gas_day", "volume_mcm AS gas_mcm")


def is_fully_metered() -> Column:
    """Return a predicate that is true when every half hour of the gas day has a reading."""
    return col("half_hours") == day_hours("gas_day") * 2


def align_generation(figures: DataFrame, electricity: DataFrame) -> DataFrame:
    """Enrich daily gas figures with the gas day's bounds and gas-fired generation."""
    with_bounds = with_day_bounds(figures.select("gas_day", "pubob_id", "value_mcm"))
    with_bounds = with_bounds.withColumn("day_hours", day_hours("gas_day"))
    daily_generation = electricity.select("gas_day", "half_hours", "gas_fired_mwh")
    return join_daily(with_bounds, daily_generation, "left").fillna(0, ["half_hours"])


def efficiency(burn: DataFrame, electricity: DataFrame) -> DataFrame:
    """Compute the ratio of electricity output to gas energy input per gas day."""
    is_valid = (col("gas_mcm") > 0) & is_fully_metered()
    ratio = col("electricity_gwh") / (col("gas_mcm") * GWH_PER_MCM)
    return burn.join(electricity, "gas_day", "full").select(
        "gas_day",
        "gas_mcm",
        "electricity_gwh",
        expr("coalesce(half_hours, 0) AS half_hours"),
        when(is_valid, ratio).alias("efficiency"),
    )


def estimate_gas_burn(burn: DataFrame, electricity: DataFrame) -> DataFrame:
    """Estimate gas burn by linear regression on generation, including days with no gas figure."""
    x = "IF(trained_on, electricity_gwh, NULL)"
    has_variance = f"min({x}) OVER () < max({x}) OVER ()"
    return (
        electricity.where(is_fully_metered())
        .join(burn, "gas_day", "left")
        .selectExpr(
            "gas_day",
            "electricity_gwh",
            "gas_mcm",
            "coalesce(gas_mcm > 0, false) AS trained_on",
        )
        .selectExpr(
            "*",
            f"IF({has_variance}, regr_slope(gas_mcm, {x}) OVER (), NULL) AS slope",
            f"IF({has_variance}, regr_intercept(gas_mcm, {x}) OVER (), NULL) AS intercept",
        )
        .selectExpr("*", "intercept + slope * electricity_gwh AS estimated_mcm")
    )
