"""Estimate the balance components that are missing for a gas day.

Several daily signals can predict a missing component: the sites that make up its official total,
gas-fired generation, the weather and its own recent level. A linear model is fitted per signal on
the days that have the component, and each gap is imputed with the best fit available for that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import percentile_approx

from gasledger.estimates.lines import with_fitted_line
from gasledger.functions.columns import exprs
from gasledger.functions.numbers import finite_or_null, round_volume_columns
from gasledger.operators.balance import (
    SIDE_SIGN,
    balance_status,
    build_component_calendar,
    daily_balance,
)
from gasledger.operators.links import filter_links
from gasledger.operators.merges import keep_first
from gasledger.operators.power import is_fully_metered
from gasledger.operators.skew import join_daily

COMPONENT_KEY = ("component", "side")
MIN_EXAMPLES = 10
RECENT_DAYS = 7
# Use the site signal only when the reporting sites cover at least this share of the typical flow.
MIN_SITE_COVERAGE = 0.5


def _get_component_sites(members: DataFrame, links: DataFrame) -> DataFrame:
    member_sites = members.where("tier = 0").join(
        filter_links(links, "member"), "pubob_id"
    )
    return member_sites.selectExpr(*COMPONENT_KEY, "linked_id AS pubob_id").distinct()


def _get_weather_items(links: DataFrame) -> DataFrame:
    return filter_links(links, "weather").selectExpr("linked_id AS pubob_id")


def get_signal_items(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the site and weather items that the estimates need in addition to the model's items."""
    return (
        _get_component_sites(members, links)
        .select("pubob_id")
        .union(_get_weather_items(links))
    )


def _compute_site_signal(
    current: DataFrame, members: DataFrame, links: DataFrame
) -> DataFrame:
    """Sum each component's site flows per day, imputing missing sites with their median flow."""
    site_flows = (
        current.where("value_mcm IS NOT NULL")
        .selectExpr(
            "*",
            "percentile(value_mcm, 0.5) OVER (PARTITION BY pubob_id) AS usual",
            "count(*) OVER (PARTITION BY pubob_id) AS days",
        )
        .join(_get_component_sites(members, links), "pubob_id")
    )
    # Divide each site's median by its day count so that summing over all days counts it once.
    daily_totals = site_flows.groupBy(*COMPONENT_KEY, "gas_day").agg(
        *exprs(
            "sum(value_mcm - usual) AS departure",
            "sum(abs(usual)) AS heard",
            "sum(usual / days) AS level_part",
            "sum(abs(usual) / days) AS size_part",
        )
    )
    component_window = f"OVER (PARTITION BY {', '.join(COMPONENT_KEY)})"
    return daily_totals.selectExpr(
        *COMPONENT_KEY,
        "gas_day",
        f"""IF(heard >= {MIN_SITE_COVERAGE} * sum(size_part) {component_window},
               sum(level_part) {component_window} + departure, NULL) AS sites""",
    )


def _compute_daily_signals(
    current: DataFrame, links: DataFrame, electricity: DataFrame
) -> DataFrame:
    weather = (
        current.join(_get_weather_items(links), "pubob_id", "left_semi")
        .groupBy("gas_day")
        .agg(percentile_approx(finite_or_null("value_raw"), 0.5).alias("weather"))
    )
    metered = electricity.where(is_fully_metered()).select("gas_day", "electricity_gwh")
    return weather.join(metered, "gas_day", "full")


def estimate_missing(
    breakdown: DataFrame,
    current: DataFrame,
    members: DataFrame,
    links: DataFrame,
    electricity: DataFrame,
) -> DataFrame:
    """Return one estimate per day and missing component, with its ``method`` and typical error.

    Estimates are clamped to the component's observed range of volumes.
    """
    recent_window = f"""OVER (PARTITION BY {", ".join(COMPONENT_KEY)} ORDER BY unix_date(gas_day)
                       RANGE BETWEEN {RECENT_DAYS} PRECEDING AND 1 PRECEDING)"""
    signals = (
        join_daily(
            build_component_calendar(breakdown),
            _compute_daily_signals(current, links, electricity),
            "left",
        )
        .join(
            _compute_site_signal(current, members, links),
            [*COMPONENT_KEY, "gas_day"],
            "left",
        )
        .selectExpr(
            "*", f"sort_array(collect_list(volume_mcm) {recent_window}) AS lately"
        )
        .selectExpr(
            "gas_day",
            *COMPONENT_KEY,
            "volume_mcm AS y",
            "volume_mcm IS NOT NULL AS training",
            """stack(5, 'sites', sites,
                        'generation', electricity_gwh,
                        'weather', weather,
                        'recent_level', get(lately, shiftright(size(lately), 1)),
                        'usual_level', 0D) AS (method, x)""",
        )
        .where("x IS NOT NULL")
    )
    series_key = [*COMPONENT_KEY, "method"]
    series_window = f"OVER (PARTITION BY {', '.join(series_key)})"
    candidates = (
        with_fitted_line(signals, series_key)
        .selectExpr(
            "*",
            f"least(greatest(fitted, min(y) {series_window}), max(y) {series_window}) AS estimated_mcm",
            f"percentile(abs(y - fitted), 0.5) {series_window} AS typical_error_mcm",
        )
        .where(
            f"NOT training AND (examples >= {MIN_EXAMPLES} OR method = 'usual_level')"
        )
        .select("gas_day", *series_key, "estimated_mcm", "typical_error_mcm")
    )
    candidates = round_volume_columns(candidates, "estimated_mcm", "typical_error_mcm")
    return keep_first(
        candidates, ["gas_day", *COMPONENT_KEY], ["typical_error_mcm", "method"]
    )


def with_nowcast_balance(estimates: DataFrame, breakdown: DataFrame) -> DataFrame:
    """Add each day's balance and status to the estimates, both as published and after imputation."""
    published = daily_balance(breakdown).selectExpr(
        "gas_day", "balance_mcm AS published_balance_mcm", "status AS published_status"
    )
    signed_estimate = f"estimated_mcm * {SIDE_SIGN}"
    nowcast = join_daily(estimates, published).selectExpr(
        "*",
        f"published_balance_mcm + sum({signed_estimate}) OVER (PARTITION BY gas_day) AS nowcast_balance_mcm",
    )
    nowcast = nowcast.withColumn(
        "nowcast_status", balance_status("nowcast_balance_mcm")
    )
    return round_volume_columns(nowcast, "published_balance_mcm", "nowcast_balance_mcm")
