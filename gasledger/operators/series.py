"""Operations on each item's daily time series of current figures.

A series has one row per calendar day regardless of the number of revisions, so windows
partitioned by item stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, size, sort_array, struct, when

from gasledger.functions.columns import exprs, with_costly_columns
from gasledger.functions.numbers import finite_or_null, round_volume_columns
from gasledger.functions.units import GWH_PER_MCM, MJ_PER_KWH, is_volume_unit
from gasledger.operators.links import explode_link_endpoints
from gasledger.operators.skew import fan_out

SPIKE_RADIUS_DAYS = 14
SPIKE_NEIGHBOURS = 5
SPIKE_RATIO = 10.0


def compute_monthly_rollup(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate each item by month: sum for flows, closing level for stocks, mean otherwise."""
    monthly = (
        current.withColumn("value_raw", finite_or_null("value_raw"))
        .groupBy("pubob_id", expr("trunc(gas_day, 'month') AS month_start"))
        .agg(
            *exprs(
                "sum(value_mcm) AS total",
                "max_by(value_mcm, IF(value_mcm IS NULL, NULL, gas_day)) AS closing",
                "avg(value_raw) AS mean",
                "count(value_mcm) AS converted_days",
                "count(value_raw) AS raw_days",
            )
        )
    )
    agg_methods = catalogue.selectExpr(
        "pubob_id",
        "value_type",
        "decode(value_type, 'flow', 'sum', 'stock', 'last', 'mean') AS method",
    )
    return monthly.join(agg_methods, "pubob_id").selectExpr(
        "pubob_id",
        "month_start",
        "value_type",
        "method",
        "IF(method = 'mean', raw_days, converted_days) AS days",
        "decode(method, 'sum', total, 'last', closing, mean) AS monthly_value",
    )


def compute_signed_flows(current: DataFrame, site_lists: DataFrame) -> DataFrame:
    """Compute the positive, negative and net flow per site list and gas day."""
    flows = (
        fan_out(current, site_lists.select("list_name", "pubob_id").distinct())
        .groupBy("list_name", "gas_day")
        .agg(
            *exprs(
                "sum(value_mcm) FILTER (WHERE value_mcm > 0) AS positive_mcm",
                "sum(-value_mcm) FILTER (WHERE value_mcm < 0) AS negative_mcm",
            )
        )
        .selectExpr(
            "*", "coalesce(positive_mcm, 0D) - coalesce(negative_mcm, 0D) AS net_mcm"
        )
    )
    return round_volume_columns(flows, "positive_mcm", "negative_mcm", "net_mcm")


def convert_by_calorific_value(current: DataFrame, links: DataFrame) -> DataFrame:
    """Compute volumes from each site's latest measured calorific value, not the fixed factor.

    This is an as-of join: each link's figures and measurements are ordered by gas day and the
    latest measurement is forward-filled.
    """
    joined = fan_out(current, explode_link_endpoints(links, "calorific"))
    is_measurement = col("is_linked") & (finite_or_null("value_raw") > 0)
    window = "OVER (PARTITION BY from_id, to_id ORDER BY gas_day)"
    figures = (
        joined.select(
            "from_id",
            "to_id",
            "gas_day",
            expr("IF(is_linked, NULL, value_mcm) AS fixed_mcm"),
            is_volume_unit("unit_raw").alias("is_volume"),
            when(is_measurement, struct("gas_day", "value_raw")).alias("heat"),
        )
        .withColumn("heat", expr(f"last(heat) IGNORE NULLS {window}"))
        .where("fixed_mcm IS NOT NULL")
    )
    return figures.selectExpr(
        "from_id AS pubob_id",
        "to_id AS calorific_id",
        "gas_day",
        "fixed_mcm",
        "heat.gas_day AS calorific_day",
        "heat.value_raw AS calorific_value",
        f"""IF(is_volume OR heat IS NULL, fixed_mcm,
               fixed_mcm * {GWH_PER_MCM}D * {MJ_PER_KWH}D / heat.value_raw) AS measured_mcm""",
    )


def detect_value_spikes(
    current: DataFrame,
    radius_days: int = SPIKE_RADIUS_DAYS,
    min_neighbours: int = SPIKE_NEIGHBOURS,
    min_ratio: float = SPIKE_RATIO,
) -> DataFrame:
    """Return figures over ``min_ratio`` times the item's median magnitude on surrounding days."""
    window = f"""OVER (PARTITION BY pubob_id ORDER BY unix_date(gas_day)
                       RANGE BETWEEN {radius_days} PRECEDING AND {radius_days} FOLLOWING)"""
    # Prefilter against the window minimum so the median is computed for only a few candidates.
    candidates = (
        current.where("value_mcm != 0")
        .selectExpr("*", f"collect_list(abs(value_mcm)) {window} AS sizes")
        .where(F.abs("value_mcm") / array_min("sizes") > min_ratio)
        .where(size("sizes") > min_neighbours)
    )
    neighbours_sql = (
        "filter(sizes, (size, i) -> i + 1 != array_position(sizes, abs(value_mcm)))"
    )
    middle_sql = "get(around, shiftright(size(around) - {}, 1))"
    return (
        with_costly_columns(candidates, around=sort_array(expr(neighbours_sql)))
        .selectExpr(
            "pubob_id",
            "gas_day",
            "value_mcm",
            f"({middle_sql.format(1)} + {middle_sql.format(0)}) / 2 AS usual_mcm",
            "CAST(size(around) AS BIGINT) AS neighbours",
        )
        .selectExpr("*", "abs(value_mcm) / usual_mcm AS ratio")
        .where(col("ratio") > min_ratio)
    )
